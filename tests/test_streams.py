"""Streaming jobs: results equal the batch ones whatever the batch boundaries, across restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from corpusmill.operators import catalog, curate
from corpusmill.plans import curation, streams
from corpusmill.schemas import AUDIO_FILES, MEDIA_FILES
from corpusmill.sources.tables import Tables, stream_files
from corpusmill.streaming import catalog as catalog_stream
from corpusmill.streaming import corpus
from corpusmill.sources.catalog_store import CatalogStore


def _rows(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())


def _split(spark, df, folder, n):
    """Write ``df`` as ``n`` parquet files, one per part, in ``folder``."""
    for i, part in enumerate(df.randomSplit([1.0] * n, seed=11)):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(n)]


def _arrive(spark, parts, inbox, upto):
    for i, p in enumerate(parts[:upto]):
        dest = os.path.join(inbox, f"batch{i}.parquet")
        if not os.path.exists(dest):
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.makedirs(inbox, exist_ok=True)
            os.link(os.path.join(p, src), dest)


def test_corpus_stream_restarts(spark, odd, tmp_path):
    t = Tables(spark, odd)
    parts = _split(spark, t.clips, str(tmp_path / "parts"), 4)
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    _arrive(spark, parts, inbox, 2)
    corpus.run_corpus_stream(stream_files(spark, "clips", inbox, files_per_batch=1), t.audio_files, work)
    _arrive(spark, parts, inbox, 4)
    corpus.run_corpus_stream(stream_files(spark, "clips", inbox, files_per_batch=1), t.audio_files, work)
    joined = curate.join_sources(curate.filter_model(t.clips), t.audio_files, keep=[])
    expected = joined.groupBy("language").agg(F.count(F.lit(1)).alias("clips"), F.sum("duration").alias("s"))
    got = {r.language: (r.clips, r.seconds) for r in corpus.corpus_totals(spark, work).collect()}
    exp = {r.language: (r.clips, r.s) for r in expected.collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0] and abs(got[k][1] - exp[k][1]) < 1e-6
    table = spark.read.parquet(work + "/clip_table")
    assert table.count() == t.clips.count()


def test_good_dedup_stream_any_order(spark, odd, tmp_path):
    t = Tables(spark, odd)
    parts = _split(spark, t.clips, str(tmp_path / "parts"), 3)
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    _arrive(spark, parts[::-1], inbox, 1)
    corpus.run_good_dedup_stream(stream_files(spark, "clips", inbox, files_per_batch=1), t.audio_files, work)
    _arrive(spark, parts[::-1], inbox, 3)
    corpus.run_good_dedup_stream(stream_files(spark, "clips", inbox, files_per_batch=1), t.audio_files, work)
    assert _rows(corpus.good_dedup_export(spark, work)) == _rows(curation.dedup_clips(spark, odd))


def test_catalog_stream_equals_refresh(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    media = t.media_files
    scans = sorted(r.scan_ts for r in media.select("scan_ts").distinct().collect())
    inbox = str(tmp_path / "inbox")
    for i, ts in enumerate(scans):
        media.where(F.col("scan_ts") == F.lit(ts)).coalesce(1).write.parquet(str(tmp_path / f"s{i}"))
    work = str(tmp_path / "work")
    for upto in (2, len(scans)):
        for i in range(upto):
            p = str(tmp_path / f"s{i}")
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            dest = os.path.join(inbox, f"scan{i}.parquet")
            os.makedirs(inbox, exist_ok=True)
            if not os.path.exists(dest):
                os.link(os.path.join(p, src), dest)
        catalog_stream.run_catalog_stream(stream_files(spark, "media_files", inbox, files_per_batch=1), t.audio_files,
                                          work + "/catalog", work + "/ckpt")
    got = CatalogStore(spark, work + "/catalog").read().drop("date_added", "audio_id")
    expected = catalog.refresh_catalog(media, t.audio_files).drop("date_added", "audio_id")
    assert _rows(got) == _rows(expected)


def test_tables_of_part_files(spark, odd, tmp_path):
    t = Tables(spark, odd)
    for name in ("clips", "media_files", "audio_files"):
        getattr(t, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    parts = str(tmp_path)
    assert _rows(streams.stream_good_dedup(spark, parts)) == _rows(curation.dedup_clips(spark, odd))
    count = lambda df: {r.language: r.clips for r in df.collect()}
    assert count(streams.stream_corpus(spark, parts)) == count(streams.stream_corpus(spark, odd)) != {}
    fields = lambda df: _rows(df.drop("date_added", "audio_id"))
    assert fields(streams.stream_catalog(spark, parts)) == fields(catalog.refresh_catalog(t.media_files, t.audio_files))


def test_catalog_stream_takes_scans_in_any_order(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 1, n)
    # The newest scan comes first, and comes in two files.
    arrivals = [[("/d/new/abc__T.mp3", 1, day(3), day(3))], [("/d/zoo/abc__T.mp3", 1, day(3), day(3))],
                [("/d/old/abc__T.mp3", 1, day(1), day(1)), ("/d/old/xyz__U.mp3", 1, day(1), day(1))]]
    known = spark.createDataFrame([(5, "youtube", "abc", "first", "T", "u", "/d/first/abc__T.mp3", day(1))], AUDIO_FILES)
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, MEDIA_FILES).coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        catalog_stream.run_catalog_stream(stream_files(spark, "media_files", str(tmp_path / "inbox")), known,
                                          str(tmp_path / "catalog"), str(tmp_path / "progress"))
    got = {r.source_id: (r.audio_id, r.source_channel) for r in CatalogStore(spark, str(tmp_path / "catalog")).read().collect()}
    assert got == {"abc": (5, "zoo"), "xyz": (6, "old")}

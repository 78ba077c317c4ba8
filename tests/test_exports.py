"""Exports and the clip table: exact round trips, idempotent appends, quarantine."""

import pytest
from pyspark.sql import functions as F

from corpusmill.operators import curate, export
from corpusmill.plans.export import ingest_clips
from corpusmill.schemas import CLIPS, EXPORT
from corpusmill.sources import clip_table
from corpusmill.sources.tables import Tables
from corpusmill.sources.tsv import read_tsv, write_tsv


def _multiset(df):
    return sorted((tuple(repr(v) for v in r) for r in df.collect()))


def test_tsv_round_trip_tricky_text(spark, tmp_path):
    # Made-up rows with text that is hard to carry through TSV.
    texts = ["tab\there", 'say "hi"', "two\nlines", "  lead and trail  ", "nan", "NULL", "", None,
             "café", "　", "back\\slash"]
    rows = [(f"id{i}.mp3", t, 0.1 * i, 1e-5 * i, 1.0E20 / 3, "cy", None if i % 3 == 0 else 0.5015,
             i % 2 == 0, 1.0, "youtube", "x", None, "", "https://vid.example/x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, EXPORT)
    path = str(tmp_path / "export")
    write_tsv(df, path)
    assert _multiset(read_tsv(spark, path)) == _multiset(df)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_good_export_round_trip(spark, request, which, tmp_path):
    t = Tables(spark, request.getfixturevalue(which))
    good = curate.good_clips(t.clips, t.audio_files)
    write_tsv(good, str(tmp_path / "good"))
    assert _multiset(read_tsv(spark, str(tmp_path / "good"))) == _multiset(good)


def test_exports_are_read_by_name_and_replaced(spark, odd, tmp_path):
    t = Tables(spark, odd)
    for clips in (t.clips, t.clips.where("clip_seq < 2")):
        _, published = export.export_corpus(clips, t.audio_files, str(tmp_path))
        for name, rows in export.export_sets(clips, t.audio_files).items():
            assert published[name] == str(tmp_path / name)
            plain = spark.read.options(sep="\t", header=True, multiLine=True, escape='"').csv(str(tmp_path / name))
            assert plain.count() == rows.count() and plain.columns == EXPORT.fieldNames()


def test_a_second_batch_at_one_path_is_taken(spark, odd, tmp_path):
    clips, work = Tables(spark, odd).clips, str(tmp_path / "work")
    for n in (10, 20):
        clips.orderBy("audio_source_id", "clip_seq").limit(n).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "clips.parquet"))
        for _ in range(2):
            ingest_clips(spark, str(tmp_path), work)
    good = lambda n: clips.orderBy("audio_source_id", "clip_seq").limit(n).where(clip_table.problems().isNull()).count()
    assert clip_table.read_clip_table(spark, work + "/clips").count() == good(10) + good(20)


def test_append_whole_batches_once(spark, odd, tmp_path):
    clips = Tables(spark, odd).clips
    table = str(tmp_path / "table")
    assert not clip_table.append_batch(clips.limit(0), table, "empty")
    assert not (tmp_path / "table").exists()
    a, b = clips.randomSplit([0.5, 0.5], seed=7)
    assert clip_table.append_batch(a, table, "a")
    assert clip_table.append_batch(b, table, "b")
    assert not clip_table.append_batch(b, table, "b")
    assert _multiset(clip_table.read_clip_table(spark, table)) == _multiset(clips)


def test_ingest_splits_every_row_once(spark, tmp_path):
    rows = [
        (1, "a.mp3", "fine", 0.0, 1.0, 1.0, "m", 0.9, "cy", True, 1.0, 0, "1"),
        (1, "a.mp3", "fine", 0.0, 1.0, 1.0, "m", 0.9, "cy", True, 1.0, 0, "1"),
        (None, "b.mp3", "x", 0.0, 1.0, 1.0, "m", 0.9, "cy", True, 1.0, 1, "1"),
        (1, "c.mp3", " \t", 0.0, 1.0, 1.0, "m", 0.9, "cy", True, 1.0, 2, "1"),
        (1, "d.mp3", "y", 2.0, 1.0, -1.0, "m", 0.9, "cy", True, 1.0, 3, "1"),
        (1, "e.mp3", "z", 0.0, 1.0, 1.0, None, 0.9, "cy", True, 1.0, 4, "1"),
    ]
    raw = spark.createDataFrame(rows, CLIPS)
    base = str(tmp_path)
    good = clip_table.ingest(raw, base + "/t", base + "/q", "b1")
    assert good.count() == 2
    again = clip_table.ingest(raw, base + "/t", base + "/q", "b1")
    assert again.count() == 2
    reasons = sorted(r.reason for r in spark.read.parquet(base + "/q").collect())
    assert reasons == ["blank transcript", "ends before it starts", "missing audio_source_id", "missing model_name"]

"""Channels that leave the manifest, and subtitle files."""

from urllib.parse import quote

from pyspark.sql import functions as F

from corpusmill.plans import export
from corpusmill.sources.corpus_store import CorpusStore
from corpusmill.sources.tables import Tables


def test_withdrawn_channels_leave_nothing_behind(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    gone = {r.audio_id: r for r in export.withdraw_channels(spark, sf01, work=str(tmp_path)).collect()}
    sources, clips = CorpusStore(spark, str(tmp_path)).read()
    assert gone and sources.count() == t.audio_files.count() - len(gone)
    assert clips.count() == t.clips.count() - sum(r.clips for r in gone.values())
    assert not {r[0] for r in clips.select("audio_source_id").distinct().collect()} & set(gone)
    (run,) = (tmp_path / "withdrawals").iterdir()
    read = lambda name: {r[0] for r in spark.read.parquet(f"{run}/{name}").select(key[name]).collect()}
    key = {"media_files": "source_file_path", "clip_files": "clip_id"}
    ids = lambda df: {r[0] for r in df.select("clip_id").collect()}
    assert read("clip_files") == ids(t.clips) - ids(clips)
    paths = lambda df: {r[0] for r in df.select("source_file_path").collect()}
    assert read("media_files") == paths(t.audio_files) - paths(sources)
    exported = spark.read.options(sep="\t", header=True).csv(str(tmp_path / "exports/*.tsv"))
    assert exported.count() and exported.join(clips, "clip_id", "left_anti").count() == 0
    assert export.withdraw_channels(spark, sf01, work=str(tmp_path)).count() == 0
    assert CorpusStore(spark, str(tmp_path)).read()[1].count() == clips.count()


def test_subtitle_files_hold_the_texts(spark, odd, tmp_path):
    for _ in range(2):
        rows = export.write_subtitles(spark, odd, str(tmp_path)).where(F.col("audio_source_id").isNotNull()).collect()
    assert rows
    for r in rows:
        assert (tmp_path / f"{r.audio_source_id}.{quote(r.model_name, safe='')}.srt").read_bytes() == r.srt.encode()
    assert not [p for p in tmp_path.iterdir() if p.name.startswith("_tmp")]

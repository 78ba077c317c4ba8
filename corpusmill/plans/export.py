"""Publishing jobs: the clip table, corpus exports and the report over an export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.operators import curate, export, merge, report, subtitles, withdraw
from corpusmill.session import run_dir
from corpusmill.sources import clip_table
from corpusmill.sources.corpus_store import CorpusStore
from corpusmill.sources.subtitle_files import write_subtitle_files
from corpusmill.sources.tables import Tables, files_id, table_path
from corpusmill.sources.tsv import read_exports, read_tsv, replace_tsv, write_tsv


def export_corpus(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL, work: str | None = None) -> DataFrame:
    """Publish the all, good and deduplicated exports, which replace earlier ones in ``work``; rows and seconds per dataset."""
    t = Tables(spark, root)
    summary, _ = export.export_corpus(t.clips, t.audio_files, work or run_dir(spark, "exports"), pattern)
    return summary


def summarize_export(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """Write the exports, then report durations of the good one as read from its files."""
    t = Tables(spark, root)
    _, published = export.export_corpus(t.clips, t.audio_files, run_dir(spark, "exports"), pattern)
    good = report.dataset_names(pattern)[1]
    return export.summarize_export(read_tsv(spark, published[good]), good)


def export_roundtrip(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """The good export written as TSV and read back with its declared schema."""
    t = Tables(spark, root)
    path = run_dir(spark, "roundtrip")
    write_tsv(curate.good_clips(t.clips, t.audio_files, pattern), path)
    return read_tsv(spark, path)


def merge_exports(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Merge the exports in ``folder`` into ``out/merged_clips.tsv``, one row per clip; they stay as they are.

    ``out/hours.tsv`` reports the hours of each export read.
    """
    exports = read_exports(spark, folder)
    replace_tsv(report.dataset_lines(exports), out, "hours.tsv")
    return read_tsv(spark, replace_tsv(merge.best_clips(exports), out, "merged_clips.tsv"))


def merge_duplicate_recordings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Give every recording one catalog row and each of its runs once; the repaired clip table.

    In a ``work`` folder of an earlier run, its catalog and clip table are the ones repaired.
    """
    t = Tables(spark, root)
    store = CorpusStore(spark, work or run_dir(spark, "corpus"))
    store.publish(*merge.merge_duplicate_recordings(*(store.read() or (t.audio_files, t.clips))))
    return store.read()[1].select(*merge.KEYED_COLUMNS)


def withdraw_channels(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL, work: str | None = None) -> DataFrame:
    """Remove recordings whose channel left the manifest, with their clips, and write the exports anew; what was removed.

    In a ``work`` folder of an earlier run, its catalog and clip table are the ones cleared.  Each run has a folder
    below ``work/withdrawals``: ``media_files`` and ``clip_files`` there list the files to delete, which are those that
    nothing left in the corpus needs.  No sound is deleted here.
    """
    t = Tables(spark, root)
    base = (work or run_dir(spark, "corpus")).rstrip("/")
    store, out = CorpusStore(spark, base), f"{base}/withdrawals/{uuid.uuid4().hex}"

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    sources, clips = store.read() or (t.audio_files, t.clips)
    gone = save(withdraw.withdrawn_sources(t.channel_manifest, sources), "recordings")
    left = sources.join(gone, "audio_id", "left_anti")
    kept, removed = withdraw.split_clips(clips, gone)
    save(gone.select("source_file_path").distinct().join(left, "source_file_path", "left_anti"), "media_files")
    lost = save(withdraw.lost_audio(kept, removed), "clip_files")
    found = save(withdraw.withdrawal_report(gone, removed, lost), "report")
    store.publish(left, kept)
    sources, clips = store.read()
    export.export_corpus(clips, sources, base + "/exports", pattern)
    return found


def write_subtitles(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """A subtitle file in ``work`` for every recording and model that transcribed it; the texts written."""
    return write_subtitle_files(subtitles.subtitles(Tables(spark, root).clips), work or run_dir(spark, "subtitles"))


def append_clips(spark: SparkSession, root: str) -> DataFrame:
    """Append the clips table as one batch to a new clip table and read the table back."""
    table = run_dir(spark, "clip_table")
    clip_table.append_batch(Tables(spark, root).clips, table, "clips")
    return clip_table.read_clip_table(spark, table)


def ingest_clips(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Validate the clips table as a raw batch: good rows appended, bad ones quarantined.

    In one ``work`` folder the same files are taken once; new or changed ones are another batch.
    """
    base = work or run_dir(spark, "ingest")
    raw = Tables(spark, root).clips
    return clip_table.ingest(raw, base + "/clips", base + "/quarantine", files_id(spark, table_path(root, "clips")))

"""Streaming jobs over the clip table and the downloads-folder scans.

Each job streams the table's files, runs until the available input is
processed, and returns the result so far; rerunning it with the same work
folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.session import run_dir
from corpusmill.sources.catalog_store import CatalogStore
from corpusmill.sources.tables import Tables, stream_table
from corpusmill.streaming import catalog as catalog_stream
from corpusmill.streaming import corpus
from corpusmill.streaming import segments as segment_stream


def stream_corpus(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL, work: str | None = None) -> DataFrame:
    """Per-language clip totals maintained from the clip table read as a stream."""
    work = work or run_dir(spark, "stream_corpus")
    clips = stream_table(spark, root, "clips")
    corpus.run_corpus_stream(clips, Tables(spark, root).audio_files, work, pattern)
    return corpus.corpus_totals(spark, work)


def stream_good_dedup(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL,
                      work: str | None = None) -> DataFrame:
    """The deduplicated good export maintained from the clip table read as a stream."""
    work = work or run_dir(spark, "stream_good_dedup")
    clips = stream_table(spark, root, "clips")
    corpus.run_good_dedup_stream(clips, Tables(spark, root).audio_files, work, pattern)
    return corpus.good_dedup_export(spark, work)


def stream_catalog(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The catalog after every scan in ``media_files`` arrived as a stream."""
    work = work or run_dir(spark, "stream_catalog")
    scans = stream_table(spark, root, "media_files")
    catalog_stream.run_catalog_stream(scans, Tables(spark, root).audio_files, work + "/catalog", work + "/_checkpoint")
    return CatalogStore(spark, work + "/catalog").read()


def stream_segments(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The segments of all recordings after their frames arrived as a stream."""
    work = work or run_dir(spark, "stream_segments")
    segment_stream.run_segment_stream(stream_table(spark, root, "vad_frames"), work)
    return segment_stream.segments_so_far(spark, work)

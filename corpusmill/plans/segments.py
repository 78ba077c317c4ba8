"""Segmentation jobs over the stored per-frame detector decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.operators import segment
from corpusmill.session import run_dir
from corpusmill.sources.tables import Tables


def speech_segments(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Speech segments of one detector level over each whole recording."""
    return segment.speech_segments(Tables(spark, root).vad_frames, level)


def segment_recordings(spark: SparkSession, root: str) -> DataFrame:
    """The segment table: level-0 segments with long ones re-split at stricter levels.

    Written to the shared folder, sorted by
    ``(audio_id, segment_idx)`` within files, and returned as read back.
    """
    segments = segment.segment_recordings(Tables(spark, root).vad_frames)
    out = run_dir(spark, "segments")
    segments.sortWithinPartitions("audio_id", "segment_idx").write.parquet(out)
    return spark.read.parquet(out)


def speech_ratio(spark: SparkSession, root: str) -> DataFrame:
    return segment.speech_ratio(Tables(spark, root).vad_frames)


def segment_stats(spark: SparkSession, root: str) -> DataFrame:
    return segment.segment_stats(segment.segment_recordings(Tables(spark, root).vad_frames))

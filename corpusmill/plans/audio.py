"""Audio jobs over the stored recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.operators import audio
from corpusmill.session import run_dir
from corpusmill.sources import clip_files
from corpusmill.sources.snapshots import Versions
from corpusmill.sources.tables import Tables


def audio_info(spark: SparkSession, root: str) -> DataFrame:
    """Format audit of every stored recording."""
    return audio.audio_info(Tables(spark, root).recordings)


def frame_audio(spark: SparkSession, root: str) -> DataFrame:
    """30 ms frames of every usable recording."""
    return audio.frame_audio(Tables(spark, root).recordings)


def clip_audio_ids(spark: SparkSession, root: str) -> DataFrame:
    """Content ids of clips sliced from their recordings."""
    t = Tables(spark, root)
    return audio.clip_audio_ids(t.clips, t.recordings)


def raw_audio_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audio.raw_audio_hours(t.recordings, t.audio_files)


def corpus_yield(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audio.corpus_yield(t.recordings, t.clips)


def normalize_audio(spark: SparkSession, root: str) -> DataFrame:
    """Every recording converted to 16 kHz mono 16-bit PCM (or an error)."""
    return audio.normalize_audio(Tables(spark, root).recordings)


def flag_speech(spark: SparkSession, root: str) -> DataFrame:
    """Per-frame speech flags at four strictness levels for every readable recording."""
    return audio.flag_speech(audio.normalize_audio(Tables(spark, root).recordings))


def write_clip_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct clip audio of the default model to the shared folder; return the manifest."""
    t = Tables(spark, root)
    out = run_dir(spark, "clip_files")
    manifest = clip_files.write_clip_files(t.clips, t.recordings, out + "/clips")
    manifest.write.parquet(out + "/manifest")
    return spark.read.parquet(out + "/manifest")


def clip_sound_check(spark: SparkSession, root: str) -> DataFrame:
    """Clips of the default model that are cut off, silent or too loud show in their samples, peak and level."""
    t = Tables(spark, root)
    return audio.clip_sound_check(t.clips, t.tone_recordings)


def split_recordings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Cut recordings into speech segments for pre-training, without transcribing them.

    ``work/clips`` receives a file for each distinct segment.  Each run adds a
    version of the segments, the manifest of these files, and the recordings
    that could not be used, to ``work/split``.
    """
    recordings = Tables(spark, root).recordings
    out = work or run_dir(spark, "split")
    versions = Versions(spark, out + "/split")
    version, path = versions.new_path()
    audio.split_recordings(recordings).write.parquet(path + "/segments")
    segments = spark.read.parquet(path + "/segments")
    clip_files.write_segment_files(segments, recordings, out + "/clips").write.parquet(path + "/manifest")
    audio.unusable(recordings).write.parquet(path + "/unusable")
    versions.publish(version)
    return segments

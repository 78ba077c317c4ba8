"""Taking recordings out of the corpus when their channel leaves the manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.durations import exact_sum, seconds_of
from corpusmill.sources.manifest import channel_dir, channels


def channel_name(channel: Column) -> Column:
    """A channel's name as its folder has it, without the ending that only names its tab of streams."""
    return F.regexp_replace(channel_dir(channel), r"_streams\z", "")


def withdrawn_sources(manifest: DataFrame, sources: DataFrame) -> DataFrame:
    """Catalog rows of downloaded recordings whose channel, if any, isn't in the manifest; local recordings stay."""
    listed = channels(manifest).select(channel_name(F.col("channel")).alias("_channel")).distinct()
    return sources.where("source_type = 'youtube'").join(listed, channel_name(F.col("source_channel")) == F.col("_channel"), "left_anti")


def split_clips(clips: DataFrame, withdrawn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clips that stay, and those of the withdrawn recordings; clips of recordings outside the catalog stay."""
    ids = withdrawn.select(F.col("audio_id").alias("audio_source_id"))
    return clips.join(ids, "audio_source_id", "left_anti"), clips.join(ids, "audio_source_id", "left_semi")


def lost_audio(kept: DataFrame, removed: DataFrame) -> DataFrame:
    """Each ``clip_id`` that only removed clips have, with every recording it was in."""
    return removed.select("audio_source_id", "clip_id").distinct().join(kept.select("clip_id").distinct(), "clip_id", "left_anti").where(
        "clip_id IS NOT NULL")


def withdrawal_report(withdrawn: DataFrame, removed: DataFrame, lost: DataFrame) -> DataFrame:
    """What leaves with each withdrawn recording: clips, their seconds, and sounds that no remaining clip has."""
    sums = removed.groupBy("audio_source_id").agg(F.count(F.lit(1)).alias("clips"), exact_sum("duration").alias("_seconds"))
    sounds = lost.groupBy("audio_source_id").agg(F.count(F.lit(1)).alias("lost_audio"))
    per = sums.join(sounds, "audio_source_id", "left").withColumnRenamed("audio_source_id", "audio_id")
    none = F.lit(0).cast("long")
    return withdrawn.join(per, "audio_id", "left").select(
        "audio_id", "source_id", "source_channel", F.coalesce("clips", none).alias("clips"), seconds_of(F.col("_seconds")).alias("seconds"),
        F.coalesce("lost_audio", none).alias("lost_audio"))

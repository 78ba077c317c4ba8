"""Bringing together what several models, runs or catalogs hold twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.catalog import first_ids
from corpusmill.schemas import CLIP_COLUMNS, EXPORT_COLUMNS

CLIP_KEY = ["audio_source_id", "model_name", "clip_seq"]
#: The clip table's columns with its key in front.
KEYED_COLUMNS = CLIP_KEY + [c for c in CLIP_COLUMNS if c not in CLIP_KEY]


def best_clips(exports: DataFrame) -> DataFrame:
    """One export row per ``clip_id``: that of highest confidence, then the least of all its other columns in order.

    The order is total, so rows that stay equal are equal, and merging the
    result with its own sources again changes nothing.
    """
    rest = [c for c in EXPORT_COLUMNS if c not in ("clip_id", "confidence")]
    least = F.struct(F.col("confidence").isNull().alias("unknown"), (-F.col("confidence")).alias("doubt"), *rest, "confidence")
    return exports.groupBy("clip_id").agg(F.min(least).alias("row")).select("clip_id", "row.*").select(*EXPORT_COLUMNS)


def merge_duplicate_recordings(sources: DataFrame, clips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog with one row per recording, and the clip table with each run once.

    Catalog rows with the same ``source_type`` and ``source_id`` are one
    recording, known by its smallest ``audio_id``, to which all its clips move.
    Where a model has clips under several of the ids, those of the smallest stay.
    Clips of recordings outside the catalog stay as they are.
    """
    firsts = first_ids(sources)
    kept = sources.join(firsts.select("audio_id"), "audio_id", "left_semi")
    names = sources.join(firsts.withColumnRenamed("audio_id", "_first"), ["source_type", "source_id"]).select(
        F.col("audio_id").alias("audio_source_id"), "_first")
    known = clips.join(names, "audio_source_id", "left").withColumn("_first", F.coalesce("_first", "audio_source_id"))
    runs = known.groupBy("_first", "model_name").agg(F.min("audio_source_id").alias("audio_source_id"))
    own = known.join(runs, ["_first", "model_name", "audio_source_id"], "left_semi")
    return kept, own.withColumn("audio_source_id", F.col("_first")).dropDuplicates(CLIP_KEY).select(*KEYED_COLUMNS)

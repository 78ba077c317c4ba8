"""Clip curation: model filter, blank filter, joins to the catalog, quality gate, dedup.

All of these are narrow filters or one equi-join on the recording id, except
the two dedups, which are a single hash aggregation: ``min`` over a struct
whose leading fields are the ordering keys.  That aggregation is partial on
the map side, so a clip id that recurs in a tenth of all rows is reduced to
one row per map task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.matching import DEFAULT_MODEL, is_blank, model_matches
from corpusmill.schemas import CLIP_COLUMNS, EXPORT_COLUMNS

SOURCE_COLUMNS = ["source_type", "source_id", "source_channel", "source_name", "source_url"]


def filter_model(clips: DataFrame, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """Clips whose ``model_name`` matches the LIKE pattern, case ignored."""
    return clips.where(model_matches("model_name", pattern))


def drop_blank(clips: DataFrame) -> DataFrame:
    """Clips whose transcript holds at least one non-white-space character."""
    return clips.where(~is_blank("transcript"))


def gate(language: str = "cy", threshold: float = 0.5) -> Column:
    """The quality gate; NULL in any tested column fails it.

    Each conjunct is a plain comparison, so all four reach the Parquet scan
    as pushed filters.
    """
    return (
        (F.col("language") == F.lit(language))
        & (F.col("confidence") > F.lit(threshold))
        & (F.col("language_isreliable") == F.lit(True))
        & (F.col("language_probability") == F.lit(1.0))
    )


def passes_gate(language: str = "cy", threshold: float = 0.5) -> Column:
    return F.coalesce(gate(language, threshold), F.lit(False))


def join_sources(clips: DataFrame, sources: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Inner join of clips to their catalog rows; orphan clips drop out.

    The catalog side is narrowed to the id and the source columns first;
    Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles both sides on the recording id otherwise.
    """
    cols = keep if keep is not None else SOURCE_COLUMNS
    right = sources.select(F.col("audio_id"), *cols)
    return clips.join(right, clips["audio_source_id"] == right["audio_id"], "inner")


def clips_with_sources(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """One model's clips with their source fields, in export column order."""
    return join_sources(filter_model(clips, pattern), sources).select(*EXPORT_COLUMNS)


def good_clips(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
               language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """Clips passing the quality gate, joined to their sources (export columns)."""
    passed = filter_model(clips, pattern).where(gate(language, threshold))
    return join_sources(passed, sources).select(*EXPORT_COLUMNS)


def first_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """Keep the first row per ``key`` by ``order``, as one partial aggregation.

    ``min`` over ``struct(order..., payload...)`` picks the row with the
    smallest ordering keys; rows equal in all fields are interchangeable.
    """
    fields = [c for c in order if c != key] + [c for c in payload if c not in order and c != key]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return df.groupBy(key).agg(best).select(F.col(key), *[F.col("_first." + c).alias(c) for c in fields])


_DEDUP_ORDER = ["audio_source_id", "clip_seq", "model_name"]


def good_joined(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """Gate-passing clips joined to sources, keeping the ordering keys."""
    passed = filter_model(clips, pattern).where(gate(language, threshold))
    return join_sources(passed, sources)


def dedup_clips(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """Good clips with one row per ``clip_id``: the first by recording, position, model.

    The gate runs before deduplication, so a failing first copy never hides
    a passing later one.
    """
    joined = good_joined(clips, sources, pattern, language, threshold)
    first = first_per_key(joined, "clip_id", _DEDUP_ORDER, EXPORT_COLUMNS)
    return first.select(*EXPORT_COLUMNS)


def dedup_keyed(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """``dedup_clips`` that keeps the ordering keys for a later step."""
    joined = good_joined(clips, sources, pattern, language, threshold)
    return first_per_key(joined, "clip_id", _DEDUP_ORDER, EXPORT_COLUMNS)


def dedup_transcripts(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                      language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """Deduplicated good clips with repeated transcripts also removed (exact text)."""
    keyed = dedup_keyed(clips, sources, pattern, language, threshold)
    first = first_per_key(keyed, "transcript", _DEDUP_ORDER, EXPORT_COLUMNS)
    return first.select(*EXPORT_COLUMNS)


def pending_sources(sources: DataFrame, clips: DataFrame, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """Catalog rows that no clip of the model refers to (a left anti-join)."""
    done = filter_model(clips, pattern).select(F.col("audio_source_id"))
    return sources.join(done, sources["audio_id"] == done["audio_source_id"], "left_anti")


def orphan_clips(clips: DataFrame, sources: DataFrame) -> DataFrame:
    """Clips whose recording is not catalogued, summed per recording id and model."""
    from corpusmill.functions.durations import exact_sum, seconds_of

    ids = sources.select("audio_id")
    orphans = clips.join(ids, clips["audio_source_id"] == ids["audio_id"], "left_anti")
    return orphans.groupBy("audio_source_id", "model_name").agg(
        F.count(F.lit(1)).alias("clips"), seconds_of(exact_sum("duration")).alias("seconds")
    )


def clip_table_columns(df: DataFrame) -> DataFrame:
    return df.select(*CLIP_COLUMNS)


def reuploaded_recordings(clips: DataFrame, most: int = 20, least_share: float = 0.5) -> DataFrame:
    """Pairs of recordings that share at least ``least_share`` of the smaller one's clip audio.

    Audio heard in more than ``most`` recordings, such as station idents, says
    nothing about two of them and is left out first, so a clip makes a bounded
    number of pairs.
    """
    heard = clips.select(F.col("audio_source_id").alias("audio_id"), "clip_id").distinct()
    rare = heard.groupBy("clip_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= most).select("clip_id")
    sets = heard.join(rare, "clip_id")
    sizes = sets.groupBy("audio_id").agg(F.count(F.lit(1)).alias("size"))
    a, b = (sets.withColumnRenamed("audio_id", f"audio_id_{side}") for side in "ab")
    shared = a.join(b, "clip_id").where("audio_id_a < audio_id_b").groupBy("audio_id_a", "audio_id_b").agg(
        F.count(F.lit(1)).alias("shared"))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("audio_id").alias(f"audio_id_{side}"), F.col("size").alias(f"_{side}")),
                             f"audio_id_{side}")
    return shared.select("audio_id_a", "audio_id_b", "shared", (F.col("shared") / F.least("_a", "_b")).alias("share")).where(
        F.col("share") >= least_share)

"""One corpus from the clips of several models, in which no moment of a recording occurs twice."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.operators.curate import drop_blank
from corpusmill.operators.merge import CLIP_KEY, KEYED_COLUMNS
from corpusmill.session import ensure_importable

_BLOCK_SECONDS = 60


def finite(time: Column | str) -> Column:
    """Neither NULL, infinite nor not a number."""
    return F.abs(time) < F.lit(float("inf"))


def heaviest(starts: Sequence[float], ends: Sequence[float], weights: Sequence[int]) -> list[int]:
    """Positions of the spans of which no two overlap and whose weights have the greatest sum.

    Spans come in the order of their ends.  Of equal sums, the choice whose last span comes first wins, then the one
    whose last but one does, and so on.
    """
    best, before = [0], [bisect_right(ends, start) for start in starts]
    for weight, free in zip(weights, before):
        best.append(max(best[-1], weight + best[free]))
    chosen, at = [], len(weights)
    while at:
        if best[at] == best[at - 1]:
            at -= 1
        else:
            chosen.append(at - 1)
            at = before[at - 1]
    return chosen[::-1]


def between_pauses(clips: DataFrame) -> DataFrame:
    """``clips`` with ``_part``: clips of one recording that overlap are always in the same part.

    A part ends where a minute begins without a clip that reaches into its first one.  So a recording is spread over
    many groups, and only its minutes are ever put in order as a whole.
    """
    minute = clips.withColumn("_minute", F.floor(F.col("start_time") / _BLOCK_SECONDS))
    spans = minute.groupBy("audio_source_id", "_minute").agg(F.min("start_time").alias("_first"), F.max("end_time").alias("_last"))
    order = Window.partitionBy("audio_source_id").orderBy("_minute")
    reached = F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = spans.withColumn("_new", F.coalesce(F.col("_first") >= reached, F.lit(True)).cast("int")).select(
        F.col("audio_source_id").alias("_id"), F.col("_minute").alias("_at"), F.sum("_new").over(order).alias("_part"))
    return minute.join(parts, F.col("audio_source_id").eqNullSafe(F.col("_id")) & (F.col("_minute") == F.col("_at"))).drop(
        "_minute", "_id", "_at")


def combine_models(clips: DataFrame) -> DataFrame:
    """The clips of all models of which no two overlap, chosen for the greatest sum of length times confidence.

    Lengths count in whole milliseconds and confidence in whole thousandths.  Blank clips, those without a confidence
    above 0 and at most 1, and those without a length take no part.  Rows with the same recording, model and position
    are copies and count once.  A second run over the result changes nothing.
    """
    ensure_importable(clips.sparkSession)
    whole = lambda x: F.floor(F.round(x * 1000))
    known = drop_blank(clips.dropDuplicates(CLIP_KEY)).where(
        (F.col("confidence") > 0) & (F.col("confidence") <= 1) & finite("start_time") & finite("end_time"))
    weighed = known.withColumn("_ms", whole(F.col("end_time") - F.col("start_time"))).withColumn("_sure", whole(F.col("confidence")))
    rest = [c for c in KEYED_COLUMNS if c not in ("end_time", "model_name", "clip_seq")]
    row = F.struct("end_time", "model_name", "clip_seq", *rest, "_ms", "_sure")
    parts = between_pauses(weighed.where("_ms > 0 AND _sure > 0")).groupBy("audio_source_id", "_part").agg(
        F.sort_array(F.collect_list(row)).alias("rows"))

    @F.pandas_udf("array<int>")
    def choose(starts: pd.Series, ends: pd.Series, lengths: pd.Series, sure: pd.Series) -> pd.Series:
        return pd.Series([heaviest(a, b, [int(x) * int(y) for x, y in zip(n, s)]) for a, b, n, s in zip(starts, ends, lengths, sure)],
                         dtype=object)

    rows = F.col("rows")
    chosen = parts.withColumn("chosen", choose(rows["start_time"], rows["end_time"], rows["_ms"], rows["_sure"]))
    return chosen.select(F.inline(F.transform("chosen", lambda i: F.get(rows, i)))).select(*KEYED_COLUMNS)

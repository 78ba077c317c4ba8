"""Number rows within a key without a window over the whole key.

A window partitioned only by the key puts every row of a hot key (one long
recording, say) into one task.  Here rows are numbered inside fixed-size
blocks of an ordering column, and each block's offset comes from a running
sum over the small table of per-block counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, keys: list[str], order: list[str], block: Column, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... per ``keys`` in ``order``.

    ``block`` must be non-decreasing in ``order`` within a key (for example
    ``floor(start_ms / 600000)``); rows of one block are numbered together.
    """
    blocked = df.withColumn("_blk", block)
    local = Window.partitionBy(*keys, "_blk").orderBy(*order)
    ranked = blocked.withColumn("_local", F.row_number().over(local) - 1)
    counts = blocked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ranked.join(offsets, [*keys, "_blk"], "inner")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop("_blk", "_local", "_off")

"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.workspace import Workspace


def _towards_smallest(pairs: DataFrame, keep) -> DataFrame:
    """Per ``a``: link its neighbours ``b`` that ``keep`` names, and itself, to the smallest of them all."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(low, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        low.select("a", F.col("low").alias("b"))).where("a <> b")


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """``links`` (a, b) of any comparable type -> (a, b): every linked node ``a`` except the roots, with its
    component's smallest node ``b``.

    Each round hangs neighbours below the smallest node around them, so a chain of n links needs about log n
    rounds.  Only sums travel to the driver, and a hub's minimum is combined before the shuffle.
    """
    edges = work.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "links-0")
    state, turn = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state, turn = now, turn + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _towards_smallest(both, F.col("b") > F.col("a"))
        edges = work.save(_towards_smallest(wide, F.lit(True)).distinct(), f"links-{turn}")
        work.drop(f"links-{turn - 1}")

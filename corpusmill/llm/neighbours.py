"""Approximate nearest neighbours by permutations of pivots.

A vector is described by its nearest pivots in order; near vectors see the
pivots in a similar order.  Each block of vectors posts them in one list per
pivot.  A query walks the lists of its own pivots, which gives the footrule
distance between its order and that of every vector in them, and compares the
vectors of smallest distance exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.workspace import Workspace

#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


class PermutationIndex:
    """Pivot lists of the rows of ``vectors``; row order breaks ties."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, length: int):
        self.vectors, self.pivots, self.length = vectors, pivots, length
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        order = self.order(vectors)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.rows, self.places = by_pivot // length, by_pivot % length
        self.starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's nearest pivots, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.length]

    def search(self, query: np.ndarray, order: np.ndarray, share: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest among the ``share`` of rows with the smallest footrule distance."""
        # The distance is length * (length + 1) without a common pivot; each common one takes this much off.
        nearer = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order):
            part = slice(self.starts[pivot], self.starts[pivot + 1])
            nearer[self.rows[part]] += 2 * (self.length - np.maximum(place, self.places[part]).astype(np.int32))
        rows = np.sort(np.argsort(-nearer, kind="stable")[: max(10 * k, int(np.ceil(share * len(nearer))))])
        cosines = (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * np.sqrt((query * query).sum()))
        best = np.argsort(-cosines, kind="stable")[:k]
        return rows[best], cosines[best]


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: no null, infinite or NaN component, and not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 256, length: int = 64,
            share: float = 0.25) -> DataFrame:
    """query_id, rank, vec_id, score: for each query the ``k`` other vectors of largest cosine that the index finds.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.  Every vector is indexed.  The pivots
    are ``pivots`` different vectors, chosen by a hash of their id.  ``share`` of the rows is compared exactly; more of
    it means higher recall.  Ties go to the smaller vec_id.  Vectors without a direction, rows without an id and
    vectors of another length than most have no part in the search.  A repeated row counts once.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("v")))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = work.save(rows.where(F.size("v") == (usual[0] if usual else 0)).distinct(), "vectors")
    # Of equal vectors only the k + 1 of smallest id can be in an answer, the query itself being one of them.
    copies = Window.partitionBy("v").orderBy("vec_id")
    indexed = work.save(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "indexed")
    chosen = indexed.where("copy = 1").orderBy(F.xxhash64("vec_id")).limit(pivots).collect()
    points = np.array([r["v"] for r in chosen], float).reshape(len(chosen), usual[0] if usual else 0)
    points /= np.sqrt((points * points).sum(axis=1, keepdims=True))
    length = min(length, len(points))

    asked = rows.where(is_query)
    blocks, parts = (max(1, -(-x.count() // n)) for x, n in ((rows, BLOCK_VECTORS), (asked, BLOCK_QUERIES)))
    deal = lambda df, own, n, other, m, asks: df.select(
        "vec_id", "v", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n)).alias(own), F.lit(asks).alias("asks"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))
    both = deal(indexed, "block", blocks, "part", parts, False).unionByName(deal(asked, "part", parts, "block", blocks, True))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        held, asked = rows[~rows["asks"]], rows[rows["asks"]]
        if held.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index, queries = PermutationIndex(np.stack(held["v"]), points, length), np.stack(asked["v"])
        ids, found = held["vec_id"].to_numpy(), []
        for name, query, order in zip(asked["vec_id"], queries, index.order(queries)):
            near, cosines = index.search(query, order, share, k + 1)
            found.append(pd.DataFrame({"query_id": name, "vec_id": ids[near], "score": cosines}))
        return pd.concat(found)

    found = both.groupBy("block", "part").applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.where("query_id <> vec_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

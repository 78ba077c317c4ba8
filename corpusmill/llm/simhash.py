"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's fingerprint has 64 bits; near copies differ in few of them.  The
fingerprints of one group form a binary trie, kept as a sorted array in which
every node is a range.  The join walks pairs of nodes together from the top,
adds up the bits in which they differ and leaves a pair as soon as it is over
the allowed distance.

Two fingerprints within d bits agree in at least one of d + 1 blocks of bits.
Each fingerprint is therefore dealt d + 1 times, each time with another block
in front, and only tries below an equal front block are joined.  A front block
that holds too many fingerprints is split again by the same rule over the
remaining bits, so no task gets an unbounded trie and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.components import connected_components
from corpusmill.llm.workspace import Workspace

SEED = 42
#: Fingerprints below one front block that a task joins; more are split by further bits.
TRIE_LIMIT = 8192
#: Front bits from which tries are joined whole: what still shares them is one tight cluster, which no bits split.
SPLIT_BITS = 30
#: Fingerprints that one task gets, of many front blocks.
TASK_ROWS = 200_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the shingles of ``shingle`` words; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    span = min(shingle, len(words))
    starts = [0, *ends[: len(words) - span].tolist()]
    stops = (ends[span - 1:] - 1).tolist()
    hash_of = xxhash.xxh64_intdigest
    counts, n = np.zeros(64, np.int64), len(starts)
    for k in range(0, n, 1 << 16):
        part = zip(starts[k: k + (1 << 16)], stops[k: k + (1 << 16)])
        hashes = np.array([hash_of(joined[a:b], SEED) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def _products(a0, a1, b0, b1):
    """All index pairs of the ranges [a0, a1) x [b0, b1), row by row."""
    wide = b1 - b0
    size = (a1 - a0) * wide
    row = np.repeat(np.arange(len(size)), size)
    k = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    return a0[row] + k // wide[row], b0[row] + k % wide[row]


def trie_links(codes: np.ndarray, front: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct ``codes`` that agree in the first ``front`` bits and differ in at most
    ``radius`` bits; every such pair comes exactly once."""
    head = codes >> np.uint64(64 - front)
    cut = np.flatnonzero(np.r_[True, head[1:] != head[:-1], True])
    lo, hi = cut[:-1], cut[1:]
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    work = np.cumsum((hi - lo) ** 2) // 50_000_000
    for part in np.split(np.arange(len(lo)), np.flatnonzero(np.diff(work)) + 1):
        a0, a1 = lo[part], hi[part]
        b0, b1, differ = a0, a1, np.zeros(len(part), np.int8)
        for bit in range(63 - front, -2, -1):
            small = (a1 - a0) * (b1 - b0) <= 64
            if bit < 0:
                small[:] = True
            i, j = _products(a0[small], a1[small], b0[small], b1[small])
            near = (i < j) & (np.bitwise_count(codes[i] ^ codes[j]) <= radius)
            if near.any():
                yield i[near], j[near]
            a0, a1, b0, b1, differ = (x[~small] for x in (a0, a1, b0, b1, differ))
            if not len(a0):
                break
            ones = np.r_[0, np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
            am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            other = a0 != b0
            a0, a1, b0, b1, differ = (np.concatenate(x) for x in zip(
                (a0, am, b0, bm, differ), (am, a1, bm, b1, differ), (a0, am, bm, b1, differ + 1),
                (am[other], a1[other], b0[other], bm[other], differ[other] + 1)))
            live = (a1 > a0) & (b1 > b0) & (differ <= radius)
            a0, a1, b0, b1, differ = (x[live] for x in (a0, a1, b0, b1, differ))


def _spanning_links(codes: np.ndarray, front: int, radius: int) -> np.ndarray:
    """For each code the smallest index it is connected to by :func:`trie_links`."""
    root = np.arange(len(codes))
    for i, j in trie_links(codes, front, radius):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def _near_links(work: Workspace, prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all pairs within ``radius`` bits."""
    def deal(rows: DataFrame, front: int) -> tuple[DataFrame, int]:
        rest = 64 - front
        width = -(-rest // (radius + 1))
        low = F.col("code") if not front else F.col("code").bitwiseAND((1 << rest) - 1)
        fixed = F.lit(0).cast("long") if not front else F.col("code").bitwiseAND(-(1 << rest))
        turned = []
        for k in range(radius + 1):
            by = min(k * width, rest)
            left = F.shiftleft(low, by % 64) if by % rest else low
            if by % rest:
                left = left.bitwiseOR(F.shiftrightunsigned(low, rest - by))
            left = left if not front else left.bitwiseAND((1 << rest) - 1)
            turned.append(F.struct((F.col("path") * (radius + 1) + k).alias("path"), fixed.bitwiseOR(left).alias("code")))
        dealt = rows.select("print", F.explode(F.array(*turned)).alias("t")).select("print", "t.*")
        return dealt, front + min(width, rest)

    def join(front: int):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            codes = rows["code"].to_numpy().astype(np.int64).view(np.uint64)
            order = np.argsort(codes, kind="stable")
            root = _spanning_links(codes[order], front, radius)
            own = rows["print"].to_numpy()[order]
            tied = np.flatnonzero(root != np.arange(len(root)))
            return pd.DataFrame({"a": own[tied], "b": own[root[tied]]})
        return run

    links, rows, front = None, prints.select("print", F.lit(0).cast("long").alias("path"), F.col("print").alias("code")), 0
    while True:
        rows, front = deal(rows, front)
        rows = rows.withColumn("head", F.shiftrightunsigned("code", 64 - front))
        rows = work.save(rows, f"dealt-{front}")
        crowded = work.save(rows.groupBy("path", "head").count().where(F.col("count") > TRIE_LIMIT)
                            .select("path", "head"), f"crowded-{front}")
        more = front < SPLIT_BITS and not crowded.isEmpty()
        fit = rows.join(crowded, ["path", "head"], "left_anti") if more else rows
        tasks = max(1, rows.count() // TASK_ROWS)
        found = (fit.groupBy("path", F.pmod(F.xxhash64("head"), F.lit(tasks)).alias("task"))
                 .applyInPandas(join(front), "a long, b long"))
        links = found if links is None else links.union(found)
        if not more:
            return links
        rows = rows.join(crowded, ["path", "head"], "left_semi")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id (smallest doc_id that links of at most ``radius``
    differing bits reach).

    One row per input row.  Null texts and texts without words have the fingerprint 0 and link like any other;
    texts shorter than a shingle count as one shingle.  Rows without a doc_id get a component_id only from others.
    Other columns of ``docs`` are not read.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")

    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    rows = work.save(docs.select("doc_id", print_of(F.col("text").cast("binary")).alias("print")), "prints")
    prints = work.save(rows.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "distinct")
    roots = connected_components(work, _near_links(work, prints, radius)).select(F.col("a").alias("print"), F.col("b").alias("root"))
    rooted = prints.join(roots, "print", "left").select("print", "doc_id", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.select("print", "root").join(groups, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without the documents that have a near duplicate of smaller doc_id in their group."""
    found = near_duplicates(docs, shingle, radius)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)

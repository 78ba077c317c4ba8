"""Ranked lexical search with the Best Position Algorithm.

The documents are dealt into shards.  A shard keeps a list for every term of the
queries, with its documents by falling impact.  A query reads its terms' lists
from the top, all to the same depth, and looks up every new document in all of
them at once.  So places far below the reading depth become known too, and a
list's best position is the last one before the first place not yet seen.  No
unseen document can have more than the impacts at the first unseen places add up
to; when that is below the k-th best score, the search is over.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.workspace import Workspace

#: Entries of all lists of a shard.
SHARD_ENTRIES = 4_000_000
#: Terms of the queries that are searched together; more queries take further passes over the documents.
BATCH_TERMS = 2_000_000
#: Places of a list that are read in the first round; every round doubles them.
FIRST_DEPTH = 16

_LETTERS = string.ascii_letters + string.digits
#: ASCII letters in lower case, digits and bytes of other characters stay; all else parts terms.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in _LETTERS else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters; only A to Z are lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


def _stretches(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges [start, stop), one range after another."""
    size = stops - starts
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())


class ImpactLists:
    """The lists of one shard's documents, which are numbered in the order of ties."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        """``sizes``: terms of each document; ``terms`` and ``impacts``: theirs, one document after another."""
        self.first = np.r_[0, np.cumsum(sizes)]
        self.terms, self.impacts = terms, impacts
        docs = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        order = np.lexsort((-impacts, terms))
        self.docs, self.falling = docs[order], impacts[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents with a score above 0 for a query that has ``terms`` ``counts`` times."""
        weight = np.zeros(len(self.starts), np.int64)
        weight[terms] = counts
        seen, known = np.zeros(len(self.docs), bool), np.zeros(len(self.first) - 1, bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, stops, depth = self.starts[terms], self.starts[terms + 1], FIRST_DEPTH
        while (at < stops).any():
            read = self.docs[_stretches(at, np.minimum(at + depth, stops))]
            new = np.unique(read[~known[read]])
            known[new] = True
            if len(new):
                entries = _stretches(self.first[new], self.first[new + 1])
                times = weight[self.terms[entries]]
                seen[self.place[entries[times > 0]]] = True
                sums = np.r_[0, np.cumsum(times * self.impacts[entries])]
                ends = np.cumsum(self.first[new + 1] - self.first[new])
                best, scores = np.r_[best, new], np.r_[scores, sums[ends] - sums[np.r_[0, ends[:-1]]]]
                order = np.lexsort((best, -scores))[:k]
                best, scores = best[order], scores[order]
            at = self._first_unseen(at, stops, seen)
            live = at < stops
            if len(scores) == k and scores[-1] > (counts[live] * self.falling[at[live]]).sum():
                break
            depth *= 2
        return best[scores > 0], scores[scores > 0]

    @staticmethod
    def _first_unseen(at: np.ndarray, stops: np.ndarray, seen: np.ndarray) -> np.ndarray:
        at, live, wide = at.copy(), np.flatnonzero(at < stops), 64
        while len(live):
            places = at[live, None] + np.arange(wide)
            unseen = (places >= stops[live, None]) | ~seen[np.minimum(places, len(seen) - 1)]
            at[live] += np.where(unseen.any(axis=1), unseen.argmax(axis=1), wide)
            live, wide = live[~unseen.any(axis=1)], wide * 2
        return at


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n (its terms with repeats) and the queries' terms in it with their counts, for documents with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms_of(text)
                found = [(number[w], n) for w, n in Counter(words).items() if w in number]
                rows.append((doc_id, len(words), [t for t, _ in found], [n for _, n in found]))
            yield pd.DataFrame([r for r in rows if r[1]], columns=["doc_id", "n", "terms", "counts"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def _search_batch(work: Workspace, docs: DataFrame, items: list, k: int, name: str) -> DataFrame:
    queries = [(item_id, Counter(terms_of(text))) for item_id, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(q for _, q in queries))))}
    asked = [(i, np.array([numbers[t] for t in q], np.int64), np.array(list(q.values()), np.int64)) for i, (_, q) in enumerate(queries) if q]
    rows = work.save(_postings(docs, numbers), name)
    n_docs, length, entries = rows.agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    held = np.zeros(len(numbers), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        asked, weights = shared.value
        shard = shard.sort_values("doc_id", kind="stable")
        sizes = shard["terms"].map(len).to_numpy()
        terms, tf = (np.concatenate([*shard[c], np.zeros(0, np.int32)]).astype(np.int64) for c in ("terms", "counts"))
        longer = np.repeat(100 - 25 + 25 * shard["n"].to_numpy() * n_docs // length, sizes)
        lists = ImpactLists(sizes, terms, weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * longer)), len(weights))
        ids, found = shard["doc_id"].to_numpy(), [pd.DataFrame({"item": [], "doc_id": [], "score": []})]
        for item, query, counts in asked:
            best, scores = lists.search(query, counts, k)
            found.append(pd.DataFrame({"item": item, "doc_id": ids[best], "score": scores}))
        return pd.concat(found)

    shards = max(1, -(-(entries or 0) // SHARD_ENTRIES))
    found = rows.where(F.size("terms") > 0).groupBy(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(shards)).alias("shard")).applyInPandas(
        search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame(pd.DataFrame({"item": range(len(queries)), "item_id": [i for i, _ in queries]}), "item int, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(names, "item")
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the ``k`` documents that match the text of each item best.

    A term that ``df`` of N documents hold weighs w = floor(1000 ln((2N + 2) / (2 df + 1))).  A document with n terms,
    tf of them this one, gets w * (10^9 tf div (1000 tf + 12 m)) for it, where m is 75 + 25 n N div L and L the terms of
    all documents; a term that an item repeats counts each time.  Ties go to the smaller doc_id.  Only scores above 0
    are returned.  Documents without a term, and rows without an id, are in neither the counts nor the results.
    Repeated documents are ranked one after another, repeated items once.  ``docs`` has doc_id and text, ``items``
    item_id and text; other columns are not read.
    """
    work = Workspace(docs.sparkSession, "ranking")
    asked = items.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    batches = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 1) // (4 * BATCH_TERMS))
    found = None
    for batch in range(batches):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == batch).orderBy("item_id", "text").collect()
        ranked = _search_batch(work, docs, part, k, f"postings-{batch}")
        found = ranked if found is None else found.union(ranked)
    return found

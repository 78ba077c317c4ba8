"""Manifests, exact duplicates and ranked search against plain versions, on small rows made for the tests."""

import hashlib
import random
import re
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill.llm import copies, merkle, ranking

WORDS = [a + b for a in ("ba", "du", "ki", "lo", "me", "ra") for b in ("n", "st", "ra", "vel", "mo")]
SCHEMA = "doc_id long, text string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows, schema=SCHEMA):
    """The rows with more columns, named like columns that the operators make."""
    return spark.createDataFrame(rows, schema).withColumns({"record": F.lit("kept"), "proof": F.lit(1), "rank": F.lit(None).cast("int")})


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(leaves, fanout=3):
    """Root of a list of leaves, and each leaf's neighbours from the bottom up."""
    nodes, held, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for i in held[k]:
                    proofs[i] += [nodes[j] for j in run if j != k]
        nodes, held = [digest(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in held[k]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 7])
def test_proofs_match_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "STRETCH", 10)
    rng = random.Random(1)
    sizes = {None: 5, "": 1, "a": 34, "b": 27, "c": 28, "é": 2, "z": 1, "~": 12}
    rows = [(rng.randrange(10**6), source, prose(i, 3)) for source, n in sizes.items() for i in range(n)] + [(7, "a", None), (7, "a", None), (None, "a", "x")]
    docs = table(spark, rows, "doc_id long, source string, text string").withColumn("leaf", merkle.record_digest("doc_id", "source", "text"))
    got = merkle.prove(docs)
    assert got.columns == ["doc_id", "source", "text", "record", "rank", "leaf", "subroot", "root", "proof"]
    show = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees, want = {}, []
    for i, source, text in rows:
        trees.setdefault(source, []).append((-1 if i is None else i, digest(show(i), show(source), show(text))))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: plain_proofs([leaf for _, leaf in sorted(trees[s])]) for s in order}
    root, above = plain_proofs([below[s][0] for s in order])
    for s, upper in zip(order, above):
        want += [(i, leaf, below[s][0], root, digest(*lower, *upper)) for (i, leaf), lower in zip(sorted(trees[s]), below[s][1])]
    seen = got.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")).cast("binary"), 256),
                      merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root"), merkle.fold(F.lit("0" * 64), F.col("proof")) == F.col("root")).collect()
    assert sorted(tuple(r)[:5] for r in seen) == sorted(want)
    assert all(r[5] and not r[6] for r in seen)


def test_proofs_of_few_and_no_records(spark):
    docs = table(spark, [(1, "a", "x")], "doc_id long, source string, text string").withColumn("leaf", merkle.record_digest("text"))
    assert [(r.root, r["subroot"], r["leaf"]) for r in merkle.prove(docs).collect()] == [(digest("1:x"),) * 3]
    assert merkle.prove(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", [copies.TABLE_BYTES, 3000])
def test_exact_duplicates_match_plain_groups(spark, monkeypatch, size):
    monkeypatch.setattr(copies, "TABLE_BYTES", size)
    monkeypatch.setattr(copies, "FEW", 2)
    rows = [(i, prose(i % 40, 30)) for i in range(150)] + [(1000 + i, "the same text") for i in range(200)]
    rows += [(300, " the\tsame text\n"), (301, "thesametext\v\f\r"), (302, None), (303, ""), (304, " "), (305, "the same text"), (None, "alone"),
             (None, "the same text"), (7, prose(7, 30)), (306, prose(3, 40_000)), (307, prose(3, 40_000))]
    groups = {}
    for at, (i, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, at))
    want = []
    for text, members in groups.items():
        first = min(members)
        want += [(str(None if n else i), None if first[1] else first[2], len(members), at == first[3], digest(text)) for _, n, i, at in members]
    got = copies.exact_duplicates(table(spark, rows).repartition(5, "doc_id"), size).collect()
    # Either of two rows alike in length and doc_id may stay.
    loose = lambda found: sorted((a, str(b), c, d if a != "7" else None, e) for a, b, c, d, e in found)
    assert loose((str(r[0]), *r[1:]) for r in got) == loose(want)
    assert sum(r.kept for r in got) == len(groups)
    assert copies.exact_duplicates(table(spark, [])).count() == 0


def plain_ranking(docs, items, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, split(t)) for i, t in docs if i is not None and split(t)]
    total, out = sum(len(t) for _, t in held), []
    for item, text in set(items):
        if item is None or text is None:
            continue
        scores = []
        for i, terms in held:
            longer, score = 75 + 25 * len(terms) * len(held) // total, 0
            for t in split(text):
                df, tf = sum(t in x for _, x in held), terms.count(t)
                score += floor(1000 * log((2 * len(held) + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * longer))
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("entries", [ranking.SHARD_ENTRIES, 300])
def test_search_finds_the_best_documents(spark, monkeypatch, entries):
    monkeypatch.setattr(ranking, "SHARD_ENTRIES", entries)
    monkeypatch.setattr(ranking, "FIRST_DEPTH", 2)
    docs = [(i, prose(i, 5 + i % 50)) for i in range(90)] + [(200 + i, prose(3, 30)) for i in range(30)]
    docs += [(300, None), (301, ""), (302, "..."), (303, "É É é straße 12-ban"), (None, prose(3, 30)), (304, prose(5, 20_000)), (5, prose(5, 10))]
    items = [(1, prose(3, 12).upper()), (2, "ban, BAN; kist"), (3, "É straße"), (4, "unknown"), (5, None), (6, ""), (2, "ban, BAN; kist"), (None, "ban"), (7, prose(3, 30))]
    got = ranking.best_documents(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert sorted(map(tuple, got)) == plain_ranking(docs, items, 7)
    none = spark.createDataFrame([], "item_id long, text string")
    assert ranking.best_documents(table(spark, []), none).count() == 0 and ranking.best_documents(table(spark, docs), none).count() == 0
    assert ranking.best_documents(table(spark, []), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    impacts = np.sort(rng.integers(1, 10**6, (20_000, 2)) ** 2, axis=0)[::-1]
    lists = ranking.ImpactLists(np.full(20_000, 2), np.tile([0, 1], 20_000), impacts.ravel(), 2)
    reads = []
    falling, lists.docs = lists.docs, type("Read", (), {"__getitem__": lambda self, at: reads.append(len(at)) or falling[at], "__len__": lambda self: len(falling)})()
    best, scores = lists.search(np.array([0, 1]), np.array([1, 2]), 5)
    assert best.tolist() == [0, 1, 2, 3, 4] and (np.diff(scores) <= 0).all() and sum(reads) < 1000

"""Operators on documents against plain versions of the same rules, on small rows made for the tests."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpusmill.llm import decontaminate, lines, mixing, ngrams, quality, secrets, simhash
from corpusmill.llm.cuckoo import CuckooFilter
from corpusmill.llm.eliasfano import EliasFano
from corpusmill.session import run_dir

WORDS = [a + b for a in ("ba", "du", "ki", "lo", "me", "ra") for b in ("n", "st", "ra", "vel", "mo")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain, empty, null, repeated and very long texts, and copies with one changed word."""
    out = [(i, prose(i, 80)) for i in range(40)]
    out += [(100 + i, prose(3, 80)) for i in range(5)] + [(110 + i, prose(5, 80).replace("ban", f"x{i}", 1)) for i in range(5)]
    return out + [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, "one two"), (None, prose(4, 80)), (205, prose(9, 30_000)), (7, prose(7, 80))]


def table(spark, rows, schema="doc_id long, text string"):
    """The rows with more columns, named like columns that the operators make."""
    return spark.createDataFrame(rows, schema).withColumn("score", F.lit("kept")).withColumn("component_id", F.lit(None).cast("int"))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    want = sorted((str(i), f"{p:016x}", least[g]) for (i, p), g in zip(prints, group))
    assert sorted((str(r[0]), r[1], r[2]) for r in simhash.near_duplicates(table(spark, rows)).collect()) == want
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_trie_join_finds_every_close_pair_once():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 60, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 40, (60, 30, 2)).astype(np.uint64)
    codes = np.unique(np.r_[base, (base[:, None] ^ flips[:, :, 0] ^ flips[:, :, 1]).ravel()])
    found = [p for i, j in simhash.trie_links(codes, 16, 3) for p in zip(i.tolist(), j.tolist())]
    want = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
            if codes[i] >> np.uint64(48) == codes[j] >> np.uint64(48) and int(codes[i] ^ codes[j]).bit_count() <= 3}
    assert len(found) == len(set(found)) and set(found) == want


def test_crowded_tries_are_split_without_losing_links(spark, rows, monkeypatch):
    want = sorted(map(str, simhash.near_duplicates(table(spark, rows)).collect()))
    monkeypatch.setattr(simhash, "TRIE_LIMIT", 1)
    assert sorted(map(str, simhash.near_duplicates(table(spark, rows)).collect())) == want


def plain_lines(docs):
    held = collections.defaultdict(set)
    key = lambda x: x.encode().strip().lower().decode()
    for i, t in docs:
        for x in (t or "").split("\n"):
            held[key(x)].add(i)
    goes = lambda i, x: len(key(x)) >= 20 and len(held[key(x)]) >= 3 and i != max(held[key(x)])
    return sorted((i, "\n".join(x for x in (t or "").split("\n") if not goes(i, x))) for i, t in docs)


def test_line_dedup_is_reversible(spark):
    common = ["the same line in many texts", " The SAME line in many texts\t", "short", "é" * 20]
    docs = [(i, "\n".join([prose(i, 6), *common[: 1 + i % 4], prose(i % 5, 7)])) for i in range(30)] + [(90, None), (91, "")]
    index = lines.LineIndex(spark, run_dir(spark, "test-lines"))
    index.add(table(spark, docs[:20]))
    index.add(table(spark, docs))
    clean = lambda x: sorted((r[0], r[1]) for r in index.clean(table(spark, x)).collect())
    assert clean(docs) == plain_lines(docs)
    index.remove(spark.createDataFrame([(i,) for i in range(3, 30)], "doc_id long"))
    assert clean(docs[:3]) == plain_lines(docs[:3])


def test_cuckoo_filter_forgets_only_what_is_deleted():
    keys = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, (2, 20_000))
    held = CuckooFilter.for_size(10_000)
    assert held.insert(keys[0, :10_000], keys[1, :10_000]) and held.contains(keys[0, :10_000], keys[1, :10_000]).all()
    assert held.contains(keys[0, 10_000:], keys[1, 10_000:]).mean() < 0.01
    held.delete(keys[0, :5000], keys[1, :5000])
    assert held.contains(keys[0, 5000:10_000], keys[1, 5000:10_000]).all() and held.contains(keys[0, :5000], keys[1, :5000]).mean() < 0.01


def test_quality_is_learned_and_holds_on_unseen_texts(spark):
    docs = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! ")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = quality.score_quality(table(spark, [*docs, (900, None), (901, "")]), labels).collect()
    assert len(got) == 402 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in unseen]) > 0.95


def test_without_labels_nothing_is_rejected(spark, rows):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality.keep_good(table(spark, rows), none).count() == len(rows)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(i, prose(1000 + i, 40 + i)) for i in range(5)] + [(50, "Quite short, this one"), (51, None), (52, "..."), (53, "twoword item")]
    docs = [(i, prose(i, 200)) for i in range(10)] + [(20 + i, f"{prose(i, 30)}, {items[i][1].upper()}. {prose(i, 9)}") for i in range(5)]
    docs += [(30, items[2][1].replace(" ", "  ")), (31, items[3][1][:60]), (32, None), (33, "")]
    docs += [(40, "so: quite short THIS one."), (41, "quite short this"), (42, "twoword item"), (43, "twoword items"), (44, prose(7, 9) + " quite short this one")]
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(20 + i, i) for i in range(5)} | {(30, 2), (40, 50), (42, 53), (44, 50)}


def plain_leaks(docs, items, similarity=0.8):
    """Every pair of a document and an item that some window of the item's size repeats, found by trying them all."""
    split = lambda t: [w for w in re.split(r"[\W_]+", (t or "").lower()) if w]
    runs = lambda w: collections.Counter(tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4)))
    found = set()
    for (i, text), (j, item) in itertools.product(docs, items):
        words, wanted = split(text), split(item)
        for at in range(max(0, len(words) - 4)):
            held, own = runs(words[at: at + len(wanted)]), runs(wanted)
            shared = (held & own).total()
            if shared / (held | own).total() >= similarity:
                found.add((i, j))
    return found


@pytest.mark.parametrize("bits", [decontaminate.BITMAP_WORDS, 1])
def test_leaks_match_all_windows(spark, monkeypatch, bits):
    # A bitmap of one word lets nearly every run through; the result must not depend on that.
    monkeypatch.setattr(decontaminate, "BITMAP_WORDS", bits)
    items, docs = [(i, prose(3000 + i, 30 + 20 * i)) for i in range(8)], []
    for k in range(60):
        words = items[k % 8][1].split()
        for change in range(k // 8):
            words[(7 * change + k) % len(words)] = f"other{change}"
        docs.append((k, f"{prose(k, k % 9)} {' '.join(words[k % 3:])} {prose(k + 1, k % 11)}"))
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = plain_leaks(docs, items)
    assert 10 < len(want) < 50 and got == want


def test_leaks_followed_by_a_repeated_word_are_found(spark):
    items = [(i, prose(2000 + i, 220)) for i in range(12)]
    cut = lambda text, n: " ".join(text.split()[:n])
    docs = [(i, f"{prose(i, 30)} {cut(text, 200)} {'again ' * 60}") for i, text in items]
    docs += [(100 + i, f"{prose(i, 30)} {cut(text, 180)} {'again ' * 60}") for i, text in items]
    got = decontaminate.find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    # 196 of 216 runs are shared, so 236 are different in all.
    assert sorted((r.doc_id, r.item_id, round(r.similarity, 6)) for r in got) == [(i, i, round(196 / 236, 6)) for i, _ in items]


def test_mixing_meets_its_targets(spark):
    docs = [(i, ("tutu tyt ktk " if i % 4 else "zaza eze oho ") * (5 + i % 7)) for i in range(200)] + [(900, None)]
    known = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(50)], "doc_id long, domain string")
    got = mixing.domain_rates(table(spark, docs), known, {"a": 0.3, "b": 0.7}).collect()
    total = sum(r.n_tokens for r in got)
    assert len(got) == 201 and min(r.rate for r in got) >= 0
    assert abs(sum(r.n_tokens * r.rate * r.posterior["b"] for r in got) / total - 0.7) < 0.01


def test_mixing_meets_its_targets_for_rare_domains(spark):
    letters = {"a": "aaa ", "b": "ccc ", "c": "ddd ", "d": "eee "}
    docs = [(i, letters["d" if i % 500 == 0 else "c" if i % 100 == 1 else "ab"[i % 2]] * 40) for i in range(2000)]
    known = spark.createDataFrame([(i, next(k for k, x in letters.items() if t.startswith(x))) for i, t in docs], "doc_id long, domain string")
    got = mixing.domain_rates(table(spark, docs), known).collect()
    total = sum(r.n_tokens for r in got)
    assert all(abs(sum(r.n_tokens * r.rate * r.posterior[k] for r in got) / total - 0.25) < 0.002 for k in letters)


def test_rates_equal_plain_gradient_steps(spark):
    letters = {"a": "aaa bbb ", "b": "ccc bbb ", "c": "ddd aaa "}
    docs = [(i, letters["abc"[i % 7 % 3]] * (3 + i % 5) + "ccc " * (i % 3)) for i in range(90)]
    known = spark.createDataFrame([(i, "abc"[i % 7 % 3]) for i in range(90)], "doc_id long, domain string")
    goal = {"a": 0.2, "b": 0.3, "c": 0.5}
    got = mixing.domain_rates(table(spark, docs), known, goal).collect()
    tokens, p = np.array([r.n_tokens for r in got], float), np.array([[r.posterior[d] for d in goal] for r in got])
    rates, want, reached = np.ones(len(got)), np.array(list(goal.values())) * tokens.sum(), tokens @ p
    while np.abs(reached - want).max() > 1e-3 * tokens.sum():
        rates = np.maximum(0, rates - p @ ((reached - want) / (tokens @ p)))
        reached = (tokens * rates) @ p
    assert np.allclose(rates, [r.rate for r in got], atol=1e-9) and rates.std() > 0.1


def test_rates_belong_to_rows(spark):
    docs = [(i, "aaa " * 9 if i % 4 else "ccc " * 9) for i in range(40)] + [(1, "ccc " * 9), (None, "ccc " * 9), (None, "aaa " * 9), (50, None), (51, "")]
    known = spark.createDataFrame([(i, "a" if i % 4 else "c") for i in range(4, 40)], "doc_id long, domain string")
    got = mixing.mix(table(spark, docs).withColumn("rate", F.lit("old")), known)
    assert got.columns == ["doc_id", "text", "score", "component_id", "rate"]
    rows = got.collect()
    assert len(rows) == len(docs) and len({round(r.rate, 6) for r in rows if r.text == "ccc " * 9}) == 1
    assert sorted(map(str, (r.text for r in rows))) == sorted(str(t) for _, t in docs)
    assert mixing.mix(table(spark, docs), known.limit(0)).where("rate = 1").count() == len(docs)


def test_mixing_refuses_targets_out_of_reach(spark):
    # Nothing tells the domains apart, so both always get half of the tokens.
    docs = [(i, "same words") for i in range(20)]
    known = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(20)], "doc_id long, domain string")
    with pytest.raises(ValueError, match="a: .* instead of 0.9"):
        mixing.domain_rates(table(spark, docs), known, {"a": 0.9, "b": 0.1}, steps=20)
    with pytest.raises(ValueError, match="domains c"):
        mixing.domain_rates(table(spark, docs), known, {"a": 0.5, "c": 0.5})


def test_secrets_are_placed_and_scanned_once(spark):
    # All credentials here are made up for the test.
    docs = [(1, 'é password = "abcdef12" and AKIA' + "A1" * 8), (2, "token: abc token=longenough"), (3, "f" * 30 + " " + "0" * 23), (4, None), (5, "token: abc token=longenough")]
    ledger = run_dir(spark, "test-secrets")
    show = lambda: {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(table(spark, docs), ledger).collect()}
    want = {1: [("assign", 2, 22), ("access", 28, 48)], 2: [("assign", 11, 27)], 3: [("hex", 0, 30)], 4: [], 5: [("assign", 11, 27)]}
    assert show() == want
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 4 * 3 and show() == want and spark.read.parquet(ledger).count() == scanned


def test_elias_fano_gives_values_and_successors():
    rng = np.random.default_rng(4)
    for values in (np.arange(1), np.unique(rng.integers(0, 10**12, 3000)), np.unique(np.r_[np.arange(5000), rng.integers(0, 10**9, 50)])):
        code, x = EliasFano.encode(values), np.r_[values, rng.integers(0, values[-1] + 1, 500)]
        assert code.successor(np.array([values[-1] + 10**12]), np.array([0]), np.array([len(values)])) == len(values)
        assert (code.get(np.arange(len(values))) == values).all()
        assert (code.successor(x, np.zeros(len(x), int), np.full(len(x), len(values))) == np.searchsorted(values, x)).all()
        place = np.searchsorted(values, x)
        assert (code.find(x, np.zeros(len(x), int), np.full(len(x), len(values))) == np.where(values[place] == x, place, -1)).all()


def test_language_model_beats_single_words(spark):
    pairs = [(i, " ".join(f"{w} {w[::-1]}" for w in prose(i, 60).split())) for i in range(120)] + [(900, None), (901, ""), (902, "Unseen words")]
    got = ngrams.score_texts(table(spark, pairs), F.col("doc_id") % 10 == 0).collect()
    assert len(got) == 123 and all(r.n_tokens == len((dict(pairs)[r.doc_id] or "").split()) + 1 for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)
    assert all(r.score <= 0 for r in got)


def plain_score(texts, text):
    """The log10 probability of a text by word triples, pairs and single words, smoothed by Witten and Bell's rule."""
    runs = [collections.Counter(), collections.Counter(), collections.Counter()]
    for t in texts:
        words = ["", *t.split(), ""]
        for n in range(3):
            runs[n].update(tuple(words[i: i + n + 1]) for i in range(n == 0, len(words) - n))
    followers = collections.Counter(x[:-1] for n in (1, 2) for x in runs[n])
    total, score, words = sum(runs[0].values()), 0, ["", *text.split(), ""]
    for i in range(1, len(words)):
        chance = (runs[0][(words[i],)] + ngrams.EXTRA) / (total + ngrams.EXTRA * (len(runs[0]) + 1))
        for n in range(1, min(i, 2) + 1):
            before = tuple(words[i - n: i])
            if runs[n - 1][before]:
                chance = (runs[n][(*before, words[i])] + followers[before] * chance) / (runs[n - 1][before] + followers[before])
        score += np.log10(chance)
    return score


def test_language_model_sees_two_words_before(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "SHARD_WORDS", 10)
    docs = [(i, prose(i, 50 + i)) for i in range(60)] + [(70, ""), (80, "unseen ban words dust ban"), (90, prose(7, 40)), (91, "ban")]
    got = {r.doc_id: r for r in ngrams.score_texts(table(spark, docs), F.col("doc_id") % 10 == 0).collect()}
    known = [t for i, t in docs if i % 10]
    assert all(abs(got[i].score - plain_score(known, t)) < 0.001 * (len(t.split()) + 1) for i, t in docs)
    counts = collections.Counter(w for t in known for w in [*t.split(), ""])
    total = sum(counts.values())
    for i, t in docs:
        words = [*t.split(), ""]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(got[i].base_score - base) < 1e-9 * len(words)


def test_language_model_without_texts_to_learn_from(spark):
    docs = table(spark, [(1, "some words"), (2, None)])
    got = ngrams.score_texts(docs, F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got) == [(1, 3, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]
    assert not ngrams.score_texts(docs.where("doc_id > 9"), F.lit(False)).collect()

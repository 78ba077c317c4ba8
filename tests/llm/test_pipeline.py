"""Every stage of the cleaning pipeline, and the whole of it, on small tables made for the test."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ba", "du", "ki", "lo", "me", "ra") for b in ("n", "st", "ra", "vel", "mo")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, rate string"
LINE = "This very line stands in many of the documents."


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def good(i):
    return prose(i, 60) + (" eeee" if i % 2 else " oooo") * 9


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and shouted documents, shared lines, copies, a leak; null ids, repeated rows, null and empty texts."""
    texts = [(i, good(i)) for i in range(40)] + [(100 + i, good(i).upper().replace(" ", "!! ")) for i in range(20)]
    texts += [(200 + i, f"{good(200 + i)}\n{LINE}") for i in range(4)] + [(300, good(3)), (301, good(3) + " end")]
    texts += [(400, good(400) + " " + prose(9000, 30)), (None, good(500)), (None, good(501) + " " + prose(9000, 30)), (7, good(7)), (8, good(508))]
    texts += [(600, None), (601, "")]
    root = tmp_path_factory.mktemp("tables")
    docs = [(i, t, "xy"[(i or 0) % 2], "s", len(t or ""), "old") for i, t in texts]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(40), *range(100, 120)]], "doc_id long, quality int, toxic int").write.parquet(str(root / "labels.parquet"))
    spark.createDataFrame([(1, prose(9000, 30)), (2, None)], "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def ids(rows):
    return sorted(str(r.doc_id) for r in rows)


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    stages, everything = dict(corpus_pipeline.STAGES), docs.collect()
    without = lambda *gone: ids(r for r in everything if r.doc_id not in gone)

    kept = stages["quality classifier"](spark, docs, folder)
    named = [r for r in kept.collect() if r.text]
    assert kept.columns == docs.columns and ids(named) == without(*range(100, 120), 600, 601)

    kept = stages["line dedup"](spark, docs, folder)
    held = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == docs.columns and [LINE in held[200 + i] for i in range(4)] == [False] * 3 + [True]
    assert ids(r for r in kept.collect() if r.text) == without(600, 601)

    kept = stages["near-duplicate removal"](spark, docs, folder)
    found = ids(kept.collect())
    assert kept.columns == docs.columns and "3" in found and "300" not in found and "601" not in found and found.count("None") == 2
    assert set(map(str, range(40))) <= set(found)

    kept = stages["benchmark decontamination"](spark, docs, folder)
    assert kept.columns == docs.columns and sorted(map(str, (r.text for r in kept.collect()))) == sorted(
        str(r.text) for r in everything if prose(9000, 30) not in (r.text or ""))

    mixed = stages["mixing to target weights"](spark, docs, folder).collect()
    assert len(mixed) == len(everything) and all(r.rate > 0 for r in mixed)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0, name


def test_the_whole_pipeline_keeps_clean_documents(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in found}
    assert set(range(40)) | {200, 201, 202, 203, None} <= kept
    assert not kept & {*range(100, 120), 300, 400, 601} and sum(r.doc_id is None for r in found) == 1

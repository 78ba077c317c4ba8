"""Secrets and kept lines of whole documents against plain versions of the same rules."""

import hashlib
import random
import re

import pytest

from corpusmill.llm import jobs

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
RULES = [("assign", ASSIGN, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
BLANKS = " \t\n\v\f\r"
# Made-up pieces of credentials, cut so that many fall just short of a rule.
PIECES = ["password", "PassWd", "api_key", "apikey", "token", "=", ": ", '"', "'", " ", "\n", "AKIA", "AKIA" + "Q7" * 8, "0a1b2c3d", "deadbeef" * 3, "é", "😀", "x.y-z", "abc"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, sf001):
    """The documents with made-up ones, some of them null, empty or repeated."""
    rng, docs = random.Random(8), spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    lines = ["a line that many documents share", "  A line that MANY documents share\t", "short", "", "another line, in only two of them", "ÉCLAIR line that many documents share"]
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(300)] + ["\n".join(rng.choices(lines, k=rng.randrange(1, 6))) for _ in range(60)]
    rows = [(10**6 + i, text) for i, text in enumerate(texts + texts[:20] + [None, "", "\n"])]
    out = tmp_path_factory.mktemp("documents")
    docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string")).write.parquet(f"{out}/documents.parquet")
    return str(out)


def _texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secrets_equal_plain_matches(spark, folder):
    want = {}
    for doc_id, text in _texts(spark, folder).items():
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, rule, group, least) in enumerate(RULES) for m in rule.finditer(text) if len(m[group]) >= least)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        want[doc_id] = (*(sum(s[1] == k for s in spans) for k in range(3)), _digest(listed), listed)
    assert {r[0]: tuple(r[1:]) for r in jobs.document_secrets(spark, folder).collect()} == want
    assert all(any(w[k] for w in want.values()) for k in range(3))


def test_kept_lines_equal_plain_counts(spark, folder):
    texts, holders = _texts(spark, folder), {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANKS).translate(lower)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    want = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        want[doc_id] = (len(lines), len(lines) - len(kept), _digest("\n".join(kept)))
    got = jobs.deduplicated_lines(spark, folder)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got.collect()} == want
    assert any(w[1] for w in want.values())

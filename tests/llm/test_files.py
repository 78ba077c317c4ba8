"""Archives, token files and vectors: exact round trips and brute-force answers."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from corpusmill.llm import archive, neighbours, tokens
from corpusmill.session import run_dir


def test_archive_gives_back_every_record(spark):
    pages = [(i, f"http://example.com/{i}", "x" * (990 + i % 3 * 10) + "é") for i in range(9)] + [(20, None, None), (21, "a\r\nb", ""), (22, "u", "once")]
    root = run_dir(spark, "test-archive")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), root)
    records = archive.read_archive(spark, root)
    assert spark.read.parquet(f"{root}/payloads").count() == 5
    page = lambda x: F.regexp_extract(archive.header_field(x), "page:([0-9]+)", 1)
    got = {int(r[0]): tuple(r[1:]) for r in records.select(page("WARC-Record-ID"), "payload", "payload_digest", archive.header_field("WARC-Type"), page("WARC-Refers-To")).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        last = max(j for j, _, h in pages if (h or "").encode() == data)
        again = len(data) >= 1000 and last != i
        assert got[i] == (data, hashlib.sha1(data).hexdigest(), "revisit" if again else "response", str(last) if again else None)
    archive.export_warc(records, f"{root}/warc")
    whole = b"".join(r[0] for r in spark.read.format("binaryFile").load(f"{root}/warc").select("content").collect())
    assert whole.count(b"WARC/1.1\r\n") == len(pages) and whole.endswith(b"\r\n\r\n")


def test_token_counts_across_blocks(spark, tmp_path):
    data = np.random.default_rng(3).choice([1, 2, 9], 300).astype("<u2")
    data[50:120] = 1
    data.tofile(tmp_path / "a")
    (tmp_path / "empty").touch()
    ends = np.flatnonzero(data == 9)
    want = (np.diff(ends, prepend=-1) - 1).tolist() + ([len(data) - ends[-1] - 1] if ends[-1] < len(data) - 1 else [])
    for block in (7, 64, 1000):
        got = tokens.count_tokens(spark, str(tmp_path), 9, block=block).orderBy("document").collect()
        assert [r.n_tokens for r in got] == want and [r.document for r in got] == list(range(len(want)))


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(1500)] + [(2000 + i, [1.0] * 16) for i in range(300)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (None, [1.0] * 16), (5200, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = {i: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == i] for i in {r.query_id for r in found}}
    asked, hits = [i for i in ids if i % 50 == 0], 0
    assert set(got) == set(asked) and got[2000] == [2001, 2002, 2003, 2004, 2005] and got[2050] == [2000, 2001, 2002, 2003, 2004]
    for i in asked:
        near = np.where(ids == i, -9, np.round(x @ x[ids == i][0], 12))
        hits += len(set(ids[np.lexsort((ids, -near))[:5]].tolist()) & set(got[i]))
    assert hits >= 0.9 * 5 * len(asked)

"""Exact duplicates by recursive hash partitioning.

Texts count as equal when nothing but white space tells them apart.  While the
documents are read, every task keeps the texts of its own part in a table, so a
text that fills a third of the collection leaves each task once.  What is left is
dealt into buckets by hash.  A bucket that fits into memory goes through one
more table, which brings together its equal texts.  One that doesn't is
thinned out by tasks that each take a share of it, written out and dealt again
by another hash, until all buckets fit.

The tables are dictionaries from whole contents: open addressing finds the place
by hash, and only a comparison of all bytes makes two texts equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.workspace import Workspace

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of different texts that one table holds.
TABLE_BYTES = 64 << 20
#: What an entry of a table takes beside its text.
ENTRY_BYTES = 300
#: Texts that a table can hold however long they are.
FEW = 16

_COLUMNS = ["record", "size", "chars", "keep_id", "keep"]
_PASSED = pa.schema([("record", pa.int64()), ("leader", pa.int64()), ("doc_id", pa.int64()), ("size", pa.int64()), ("chars", pa.int64()),
                     ("keep_id", pa.int64()), ("keep", pa.int64()), ("content", pa.binary())])
_SETTLED = pa.schema([("record", pa.int64()), ("size", pa.int64()), ("keep_id", pa.int64()), ("keep", pa.int64()), ("digest", pa.string())])


class Table:
    """Entries by content.  An entry is its first record, how many rows it stands for and the row that stays."""

    def __init__(self) -> None:
        self.entries: dict[bytes, list] = {}
        self.bytes = 0

    def add(self, content: bytes, record: int, size: int, chars: int, keep_id: int | None, keep: int) -> int:
        """Count a record in; return the first one of its content."""
        rank = (-chars, keep_id is None, keep_id or 0, keep)
        entry = self.entries.get(content)
        if entry is None:
            self.entries[content] = [record, size, rank]
            self.bytes += len(content) + ENTRY_BYTES
            return record
        entry[1] += size
        entry[2] = min(entry[2], rank)
        return entry[0]

    def rows(self) -> Iterator[dict]:
        for content, (record, size, (chars, no_id, keep_id, keep)) in self.entries.items():
            yield {"leader": record, "size": size, "chars": -chars, "keep_id": None if no_id else keep_id, "keep": keep, "content": content}


def _pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record's leader, and each leader's entry and content when the table is full or the input ends."""
    table = Table()

    def leave(table: Table) -> Iterator[pa.RecordBatch]:
        part, held = [], 0
        for row in table.rows():
            part.append(row)
            held += len(row["content"])
            if held > TABLE_BYTES // 8:
                yield pa.RecordBatch.from_pylist(part, schema=_PASSED)
                part, held = [], 0
        yield pa.RecordBatch.from_pylist(part, schema=_PASSED)

    for batch in batches:
        ids = [batch.column(c).to_pylist() for c in _COLUMNS]
        leaders = []
        for content, *entry in zip(batch.column("content"), *ids):
            leaders.append(table.add(content.as_py().translate(None, WHITE_SPACE), *entry))
            if table.bytes > TABLE_BYTES:
                yield from leave(table)
                table = Table()
        n = len(leaders)
        blank = {f.name: pa.nulls(n, f.type) for f in _PASSED}
        yield pa.RecordBatch.from_pydict(blank | {"record": ids[0], "leader": leaders, "doc_id": ids[3]}, schema=_PASSED)
    yield from leave(table)


def _settle(bucket: pa.Table) -> pa.Table:
    """The final entry of every record of a whole bucket."""
    table = Table()
    columns = [bucket.column(c).to_pylist() for c in ("content", *_COLUMNS)]
    leaders = [table.add(*row) for row in zip(*columns)]
    found = {row["leader"]: (row["size"], row["keep_id"], row["keep"], hashlib.sha256(row["content"]).hexdigest()) for row in table.rows()}
    settled = [(record, *found[leader]) for record, leader in zip(columns[1], leaders)]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*settled), _SETTLED)], schema=_SETTLED)


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """doc_id, keep_id (that of the row that stays), group_size, kept and digest, one row per row of ``docs``.

    Of equal texts the row with the longest original text stays, then that of the smallest doc_id, one without a
    doc_id last; of rows alike in both, one stays.  ``digest`` is the SHA-256 of the text without white space.  Null
    texts count as empty ones.  ``docs`` needs doc_id and text; other columns are not read.
    """
    work = Workspace(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col("text"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    entries = docs.select(F.monotonically_increasing_id().alias("record"), doc_id.alias("keep_id"), text.alias("text")).select(
        "record", F.lit(1).cast("long").alias("size"), F.length("text").cast("long").alias("chars"), "keep_id",
        F.col("record").alias("keep"), F.col("text").cast("binary").alias("content"))
    passes, settled = [], None
    while True:
        turn = len(passes)
        passed = work.save(entries.mapInArrow(_pass, "record long, leader long, doc_id long, size long, chars long, keep_id long, keep long, content binary")
                           .withColumn("bytes", F.octet_length("content") + F.lit(ENTRY_BYTES)).withColumn("hash", F.xxhash64("content")), f"pass-{turn}")
        passes.append(passed.where("record is not null").select("record", "leader", "doc_id"))
        left = passed.where("record is null").select(F.col("leader").alias("record"), *_COLUMNS[1:], "content", "bytes", "hash")
        total = left.agg(F.sum("bytes")).first()[0] or 0
        buckets = max(1, -(-2 * total // table_bytes))
        left = left.withColumn("bucket", F.pmod(F.xxhash64("hash", F.lit(turn)), F.lit(buckets)))
        sizes = left.groupBy("bucket").agg(F.sum("bytes").alias("held"), F.count("*").alias("n"))
        crowded = work.save(sizes.where((F.col("held") > table_bytes) & (F.col("n") > FEW)), f"crowded-{turn}")
        over = crowded.agg(F.sum("held"), F.sum("n")).first()
        fit = left.join(crowded.select("bucket"), "bucket", "left_anti") if over[0] else left
        done = fit.select("bucket", *_COLUMNS, "content").groupBy("bucket").applyInArrow(
            _settle, "record long, size long, keep_id long, keep long, digest string")
        settled = done if settled is None else settled.union(done)
        if not over[0]:
            break
        shares = max(1, min(2 * over[0] // table_bytes, over[1] // FEW))
        entries = left.join(crowded.select("bucket"), "bucket", "left_semi").select(*_COLUMNS, "content").repartition(shares, "record")
    # A pass's records follow their leaders, which the next pass or a bucket has settled.
    for earlier in reversed(passes[1:]):
        settled = settled.union(earlier.where("record <> leader").join(settled.withColumnRenamed("record", "leader"), "leader").select(*settled.columns))
    return passes[0].join(settled.withColumnRenamed("record", "leader"), "leader").select(
        "doc_id", "keep_id", F.col("size").alias("group_size"), (F.col("record") == F.col("keep")).alias("kept"), "digest")

"""Removing lines that many documents repeat, reversibly and in increments.

A :class:`LineIndex` keeps which document holds which line as counted
references, so that documents can be added and taken out again.  From these
follow the repeated lines: an exact table, and cuckoo filters in shards, by
which a scan of texts finds the few lines worth looking up in that table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.cuckoo import CuckooFilter
from corpusmill.llm.workspace import Workspace, map_bytes, write_bytes
from corpusmill.session import ensure_importable
from corpusmill.sources.snapshots import Versions

REFS = "hi long, lo long, doc_id long, held int"
REPEATED = "hi long, lo long, last_doc long"
#: Repeated lines per filter shard, on average at most.
SHARD_KEYS = 1_000_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and letter case (A-Z); None if it is too short to count."""
    line = line.strip()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _keys(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _shard(hi: np.ndarray, shards: int) -> np.ndarray:
    return (hi.view(np.uint64) >> np.uint64(32)) % np.uint64(shards)


class LineIndex:
    """The lines of a document collection, in the folder ``root`` that all executors share.

    A line counts as repeated once ``min_docs`` documents hold it; lines under ``min_chars`` characters never do.
    """

    def __init__(self, spark: SparkSession, root: str, min_docs: int = 3, min_chars: int = 20):
        ensure_importable(spark)
        self.spark, self.root, self.min_docs, self.min_chars = spark, root.rstrip("/"), min_docs, min_chars
        self.versions = Versions(spark, f"{self.root}/repeated")

    def _scan(self, docs: DataFrame, filters: str | None = None, shards: int = 0) -> DataFrame:
        """(hi, lo, doc_id): each document's different line keys; with ``filters``, those they may hold."""
        min_chars = self.min_chars

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded: dict[int, CuckooFilter] = {}
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    found = [{k for line in (text.as_py() or b"").split(b"\n") if (k := line_key(line, min_chars))}
                             for text in part.column(1)]
                    row, keys = np.repeat(np.arange(len(found)), [len(x) for x in found]), _keys(k for x in found for k in x)
                    if filters:
                        hi, lo = np.ascontiguousarray(keys[:, 0]), np.ascontiguousarray(keys[:, 1])
                        at, hit = _shard(hi, shards), np.zeros(len(hi), bool)
                        for shard in np.unique(at).tolist():
                            if shard not in loaded:
                                loaded[shard] = CuckooFilter(map_bytes(f"{filters}/{shard}").view(np.uint16).reshape(-1, 4))
                            hit[at == shard] = loaded[shard].contains(hi[at == shard], lo[at == shard])
                        row, keys = row[hit], keys[hit]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[:, 0]), pa.array(keys[:, 1]), part.column(0).take(pa.array(row))],
                        ["hi", "lo", "doc_id"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
            scan, "hi long, lo long, doc_id long")

    def _refs(self) -> DataFrame:
        return self.spark.read.schema(REFS).parquet(f"{self.root}/references").groupBy("hi", "lo", "doc_id").agg(
            F.sum("held").alias("held")).where("held > 0")

    def _repeated(self) -> tuple[DataFrame, str, int]:
        """The published table of repeated lines, its folder and its number of filter shards."""
        path = self.versions.current()
        shards = self.spark.read.schema("shards long").parquet(f"{path}/shards").first()[0]
        return self.spark.read.schema(REPEATED).parquet(f"{path}/lines"), path, shards

    def add(self, docs: DataFrame) -> None:
        """Count the lines of new documents.  Adding a document again changes nothing."""
        self._scan(docs).withColumn("held", F.lit(1)).write.mode("append").parquet(f"{self.root}/references")
        self._publish()

    def remove(self, doc_ids: DataFrame) -> None:
        """Take documents (doc_id) out; lines that only they made repeated are free again."""
        gone = self._refs().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        gone.select("hi", "lo", "doc_id", (-F.col("held")).cast("int").alias("held")).write.mode("append").parquet(
            f"{self.root}/references")
        self._publish()

    def _publish(self) -> None:
        version, path = self.versions.new_path()
        (self._refs().groupBy("hi", "lo").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
         .where(F.col("n") >= self.min_docs).select("hi", "lo", "last_doc").write.parquet(f"{path}/lines"))
        lines = self.spark.read.schema(REPEATED).parquet(f"{path}/lines").select("hi", "lo")
        shards = 1 << max(0, -(-lines.count() // SHARD_KEYS) - 1).bit_length()
        before, old = None, self.versions.current()
        if old and (known := self._repeated())[2] == shards:
            before, lines = f"{old}/filters", lines.withColumn("now", F.lit(True)).join(
                known[0].select("hi", "lo", F.lit(True).alias("old")), ["hi", "lo"], "full")
        else:
            lines = lines.select("hi", "lo", F.lit(True).alias("now"), F.lit(None).cast("boolean").alias("old"))

        def build(rows: pd.DataFrame) -> pd.DataFrame:
            hi, lo, shard = rows["hi"].to_numpy(), rows["lo"].to_numpy(), int(rows["shard"].iloc[0])
            now, was = rows["now"].notna().to_numpy(), rows["old"].notna().to_numpy()
            done = False
            if before and was.any():
                held = CuckooFilter(map_bytes(f"{before}/{shard}").view(np.uint16).reshape(-1, 4).copy())
                held.delete(hi[was & ~now], lo[was & ~now])
                done = now.sum() < 0.9 * held.table.size and held.insert(hi[now & ~was], lo[now & ~was])
            size = now.sum()
            while not done:
                held = CuckooFilter.for_size(size)
                done, size = held.insert(hi[now], lo[now]), 2 * size
            write_bytes(f"{path}/filters/{shard}", held.table.tobytes())
            return pd.DataFrame({"shard": [shard]})

        shard = F.pmod(F.shiftrightunsigned("hi", 32), F.lit(shards))
        built = lines.withColumn("shard", shard).groupBy("shard").applyInPandas(build, "shard long")
        marks = built.agg(F.count("*")).first()[0]
        for empty in range(shards) if marks < shards else ():
            if not self._has(f"{path}/filters/{empty}"):
                write_bytes(f"{path}/filters/{empty}", CuckooFilter.for_size(1).table.tobytes())
        self.spark.range(1).select(F.lit(shards).cast("long").alias("shards")).write.parquet(f"{path}/shards")
        self.versions.publish(version)

    def _has(self, path: str) -> bool:
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(at)

    def cut(self, docs: DataFrame) -> DataFrame:
        """``doc``, each whole row of ``docs``, and ``cut``: its new text and numbers of lines."""
        repeated, path, shards = self._repeated()
        drops = (self._scan(docs, f"{path}/filters", shards).join(repeated, ["hi", "lo"])
                 .where("doc_id <> last_doc").groupBy("doc_id").agg(F.collect_set(F.struct("hi", "lo")).alias("keys"))
                 .select("doc_id", F.col("keys.hi").alias("hi"), F.col("keys.lo").alias("lo")))
        rows = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
        return rows.join(drops, "doc_id", "left").select(
            "doc", _cut(self.min_chars)(F.col("doc.text").cast("binary"), "hi", "lo").alias("cut"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, text) with repeated lines left only in the largest doc_id that holds them.

        Adds nothing to the index.  Returns doc_id, text, n_lines (before) and n_dropped, one row per input row.  A
        null text is one empty line, as is an empty one.  Rows without a doc_id keep all their lines.
        """
        return self.cut(docs.select("doc_id", "text")).select(
            "doc.doc_id", F.col("cut.text").cast("string").alias("text"), "cut.n_lines", "cut.n_dropped")


def _cut(min_chars: int):
    @F.pandas_udf("text binary, n_lines long, n_dropped long")
    def cut(text: pd.Series, hi: pd.Series, lo: pd.Series) -> pd.DataFrame:
        out = []
        for t, a, b in zip(text, hi, lo):
            lines = (t or b"").split(b"\n")
            kept = lines
            if a is not None:
                gone = set(map(bytes, np.column_stack([a, b]).astype("<i8").view("V16").ravel()))
                kept = [x for x in lines if line_key(x, min_chars) not in gone]
            out.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return cut


def dedup_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Index ``docs`` in a new folder and return them as :meth:`LineIndex.clean` does."""
    index = LineIndex(docs.sparkSession, Workspace(docs.sparkSession, "line-dedup").root, min_docs, min_chars)
    index.add(docs)
    return index.clean(docs)


def drop_repeated(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that lose all their text by it.

    Other columns stay as they are, but for n_chars, which follows the new text.
    """
    index = LineIndex(docs.sparkSession, Workspace(docs.sparkSession, "line-dedup").root, min_docs, min_chars)
    index.add(docs)
    cut = index.cut(docs).where(~((F.col("cut.n_dropped") > 0) & (F.trim(F.col("cut.text").cast("string")) == "")))
    text = F.when(F.col("doc.text").isNotNull(), F.col("cut.text").cast("string"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))

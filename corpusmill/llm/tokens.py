"""Token counts of the documents in flat token files, which have no index.

A file is token numbers one after another, each document closed by the same
end-of-document number.  Tasks read blocks of a file's tokens and find those
numbers in whole arrays.  A scan over the blocks' totals then numbers the
documents across blocks and closes those that end in a later block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.llm.workspace import Workspace, read_part


def _files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Names and sizes of the data files in a folder, or of the one file."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(at)
    return sorted((x.getPath().toString(), x.getLen()) for x in found
                  if x.isFile() and not x.getPath().getName().startswith(("_", ".")))


def count_tokens(spark: SparkSession, path: str, end: int, kind: str = "<u2", lead: int = 0,
                 block: int = 1 << 22) -> DataFrame:
    """file, document (from 0 within the file), lead, n_tokens and closed for every document of the files in ``path``.

    ``end`` closes a document, ``kind`` is the tokens' NumPy type.  A document's first ``lead`` tokens are returned as
    they are and, like its end, not counted.  What follows a file's last end is a document with ``closed`` false.
    Documents may be empty or longer than a block of ``block`` tokens; empty files have none.
    """
    wide = np.dtype(kind).itemsize
    blocks = [(name, n // wide) for name, n in _files(spark, path)]
    work = Workspace(spark, "token-counts")
    rows = (spark.createDataFrame(blocks, "file string, tokens long").where("tokens > 0")
            .select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block).cast("long"))).alias("at")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size, at in zip(*(c.to_pylist() for c in batch.columns)):
                # A document that starts at the block's end has its first tokens behind it.
                part = read_part(name, at * wide, min(block + 1 + lead, size - at) * wide).view(kind)
                ends = np.flatnonzero(part[:block] == end) + at
                starts = ends[ends + 1 < size] + 1
                if at == 0:
                    starts = np.r_[0, starts]
                stops = ends[at > 0:].tolist() + [None] * (len(starts) - len(ends[at > 0:]))
                heads = [part[s - at: s - at + lead].astype(np.int64).tolist() for s in starts]
                yield pa.RecordBatch.from_pydict(
                    {"file": [name], "size": [size], "at": [at], "starts": [starts.tolist()], "stops": [stops], "heads": [heads],
                     "n": [len(starts)], "first_end": [int(ends[0]) if len(ends) else None]}, schema)

    schema = pa.schema([("file", pa.string()), ("size", pa.int64()), ("at", pa.int64()), ("starts", pa.list_(pa.int64())), ("stops", pa.list_(pa.int64())),
                        ("heads", pa.list_(pa.list_(pa.int64()))), ("n", pa.int64()), ("first_end", pa.int64())])
    found = work.save(rows.repartition(max(1, min(10_000, sum(-(-n // block) for _, n in blocks))), "file", "at").mapInArrow(
        scan, "file string, size long, at long, starts array<long>, stops array<long>, heads array<array<long>>, n long, first_end long"), "blocks")

    # Only each block's totals are scanned in order; the documents' places stay where they are.
    order = Window.partitionBy("file").orderBy("at")
    sums = found.select("file", "at", F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                        F.min("first_end").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("next_end"))
    places = found.join(sums, ["file", "at"]).select(
        "file", "size", "before", "next_end", "heads", "stops", F.posexplode("starts").alias("k", "start"))
    stop = F.coalesce(F.get("stops", "k"), "next_end")
    return places.select("file", (F.col("before") + F.col("k")).alias("document"), F.get("heads", "k").alias("lead"),
                         (F.coalesce(stop, "size") - F.col("start")).alias("whole"), stop.isNotNull().alias("closed")).select(
        "file", "document", "lead", F.greatest(F.col("whole") - lead, F.lit(0)).alias("n_tokens"), "closed")

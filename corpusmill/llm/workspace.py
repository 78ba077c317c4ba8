"""Scratch tables and files of one job run, inside the cluster's shared folder."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from corpusmill.session import ensure_importable, run_dir


class Workspace:
    """A fresh folder for one run, below ``spark.checkpoint.dir``.

    Tables written here cut lineage: when an executor is lost, later stages
    read the files again instead of recomputing everything before them.  The
    result of a job may still read them, so only :meth:`drop` removes any.
    """

    def __init__(self, spark: SparkSession, job: str):
        ensure_importable(spark)
        self.spark = spark
        self.root = run_dir(spark, job)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the table that was written."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace wrote and nothing reads any more."""
        if name in self._made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(name)


def _local(uri: str) -> str | None:
    parts = urlparse(uri)
    return unquote(parts.path) if parts.scheme in ("", "file") else None


def write_bytes(uri: str, data: bytes) -> None:
    """Write one file from a task; a repeated attempt replaces it with the same bytes."""
    import uuid

    from pyarrow import fs

    store, path = (fs.LocalFileSystem(), _local(uri)) if _local(uri) else fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, path)


def read_part(uri: str, start: int, n: int) -> np.ndarray:
    """At most ``n`` bytes of a file from ``start`` on; nothing else of it is read."""
    from pyarrow import fs

    store, path = (fs.LocalFileSystem(), _local(uri)) if _local(uri) else fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_at(max(0, min(n, source.size() - start)), start), np.uint8)


def map_bytes(uri: str) -> np.ndarray:
    """The bytes of a file: memory-mapped on a mounted folder, else fetched from its store."""
    if _local(uri):
        return np.memmap(_local(uri), np.uint8, "r")
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), np.uint8)

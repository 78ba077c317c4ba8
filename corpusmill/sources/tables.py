"""Read the corpus tables from a folder of Parquet datasets, with fixed schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from corpusmill import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``root/name.parquet`` read with its declared schema.

    A declared schema keeps plans stable across snapshots and lets Parquet
    prune columns and push filters without a schema-inference pass.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def files_id(spark: SparkSession, path: str) -> str:
    """A name for what lies at ``path`` now: it changes with the files' names, lengths and times."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(at)
    state = sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in found)
    return hashlib.sha256(repr(state).encode()).hexdigest()[:32]


def stream_files(spark: SparkSession, name: str, folder: str, files: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Files of the table ``name`` arriving in ``folder`` as a stream; each batch takes all new ones unless told otherwise."""
    reader = spark.readStream.schema(schemas.TABLES[name]).option("pathGlobFilter", files)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``root/name.parquet`` as a stream, be it one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_files(spark, name, table_path(root, name))
    return stream_files(spark, name, root, f"{name}.parquet")


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

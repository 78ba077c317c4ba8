"""Recordings read from a downloads folder as it lies on disk.

Spark's own readers skip files and folders whose names start with ``_``, which
ids of recordings may.  So tasks list the folders themselves, one depth after
another, and read the files found.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.catalog import parse_path
from corpusmill.session import ensure_checkpoint_dir, ensure_importable, full_path
from corpusmill.sources.places import place

_CONTENT = pa.schema([("path", pa.string()), ("length", pa.int64()), ("wav", pa.binary())])


def _entries(folders):
    for batch in folders:
        for folder in batch.column("path").to_pylist():
            fs, where = place(folder)
            found = fs.get_file_info(pafs.FileSelector(where))
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([f"{folder.rstrip('/')}/{x.base_name}" for x in found], pa.string()),
                "is_folder": pa.array([x.type == pafs.FileType.Directory for x in found], pa.bool_())})


def _contents(files):
    for batch in files:
        for path in batch.column("path").to_pylist():
            fs, where = place(path)
            with fs.open_input_stream(where) as source:
                data = source.read()
            yield pa.RecordBatch.from_pylist([{"path": path, "length": len(data), "wav": data}], schema=_CONTENT)


def list_files(spark: SparkSession, folder: str, ending: str = ".mp3") -> DataFrame:
    """``path`` of every file at any depth below ``folder`` whose name ends so, empty and hidden ones included."""
    ensure_importable(spark)
    ensure_checkpoint_dir(spark)
    folders = spark.createDataFrame([(full_path(spark, folder),)], "path string")
    files = folders.limit(0)
    while not folders.isEmpty():
        entries = folders.repartition("path").mapInArrow(_entries, "path string, is_folder boolean").checkpoint()
        files = files.union(entries.where(~F.col("is_folder") & F.col("path").endswith(ending)).select("path"))
        folders = entries.where("is_folder").select("path")
    return files


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Source fields, length and content (``wav``) of every recording below ``folder``, which stays as it is."""
    files = list_files(spark, folder).repartition("path")
    return files.mapInArrow(_contents, "path string, length long, wav binary").select(*parse_path(F.col("path")), "length", "wav")


def import_downloads(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Store the recordings below ``folder`` as the new table ``table``; return what was found, with MD5 sums."""
    read_downloads(spark, folder).write.parquet(table)
    return spark.read.parquet(table).select(
        "source_id", "source_name", "source_channel", "length", F.md5("wav").alias("md5"))

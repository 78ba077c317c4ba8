"""Files that tasks read and write themselves, on whatever file system Spark finds them."""

from __future__ import annotations

import re

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def folder_of(spark: SparkSession, path: str):
    """``path`` and its file system as Spark's own objects."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def place(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that a full path names, and the path there; names may hold any characters."""
    scheme, host, rest = re.fullmatch(r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(/.*)", path, re.DOTALL).groups()
    if scheme in (None, "file"):
        return pafs.LocalFileSystem(), rest
    fs, top = pafs.FileSystem.from_uri(f"{scheme}://{host or ''}/")
    return fs, top.rstrip("/") + rest

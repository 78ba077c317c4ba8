"""Publish a folder's new version by pointer, without overwriting or deleting anything.

Each version is written to its own folder; a small pointer file, written
under a temporary name and renamed to a later-sorting name, makes it
current.  Readers follow the latest pointer, so they see the old or the new
version, never a half-written one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


class Versions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def new_path(self) -> tuple[str, str]:
        version = uuid.uuid4().hex
        return version, f"{self.root}/v-{version}"

    def current(self) -> str | None:
        folder = self._Path(self.root + "/_pointers")
        if not self._fs.exists(folder):
            return None
        names = sorted(st.getPath().getName() for st in self._fs.listStatus(folder))
        names = [n for n in names if not n.startswith("_")]
        if not names:
            return None
        stream = self._fs.open(self._Path(f"{self.root}/_pointers/{names[-1]}"))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return f"{self.root}/v-{reader.readLine().strip()}"
        finally:
            stream.close()

    def publish(self, version: str) -> str:
        name = f"{time.time_ns():020d}-{version}"
        tmp = self._Path(f"{self.root}/_pointers/_{name}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(version.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._Path(f"{self.root}/_pointers/{name}")):
            raise RuntimeError(f"could not publish {self.root} version {version}")
        return f"{self.root}/v-{version}"

"""Versioned catalog snapshots with an atomic switch.

Plain Parquet has no MERGE, so an update writes the whole new catalog and then
makes it current.  An update that changes no row leaves the old one current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import schemas
from corpusmill.sources.snapshots import Versions


class CatalogStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Versions(spark, root)

    def current_version(self) -> str | None:
        """The folder of the current snapshot."""
        return self._versions.current()

    def _snapshot(self, path: str) -> DataFrame:
        return self.spark.read.schema(schemas.AUDIO_FILES).parquet(path)

    def read(self) -> DataFrame | None:
        path = self.current_version()
        return None if path is None else self._snapshot(path)

    def _contents(self, path: str) -> tuple:
        """Number of rows and the sum of their hashes, whatever their order."""
        row = F.xxhash64(*schemas.AUDIO_FILES.fieldNames()).cast("decimal(38,0)")
        return tuple(self._snapshot(path).agg(F.count(F.lit(1)), F.sum(row)).first())

    def publish(self, catalog: DataFrame) -> str:
        """Write ``catalog`` as a new snapshot and switch readers to it if any row changed."""
        before = self.current_version()
        version, path = self._versions.new_path()
        catalog.select(*schemas.AUDIO_FILES.fieldNames()).write.parquet(path)
        if before and self._contents(before) == self._contents(path):
            return before
        return self._versions.publish(version)

"""Catalog and clip table as one: a change of both becomes visible at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill import schemas
from corpusmill.sources.snapshots import Versions


class CorpusStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Versions(spark, root)

    def read(self) -> tuple[DataFrame, DataFrame] | None:
        """The current catalog and clip table, which always belong together."""
        path = self._versions.current()
        if path is None:
            return None
        return (self.spark.read.schema(schemas.AUDIO_FILES).parquet(path + "/audio_files"),
                self.spark.read.schema(schemas.CLIPS).parquet(path + "/clips"))

    def publish(self, sources: DataFrame, clips: DataFrame) -> None:
        """Write both tables, then switch readers to them."""
        version, path = self._versions.new_path()
        sources.select(*schemas.AUDIO_FILES.fieldNames()).write.parquet(path + "/audio_files")
        clips.select(*schemas.CLIP_COLUMNS).write.parquet(path + "/clips")
        self._versions.publish(version)

"""The catalog kept current while scans of the downloads folder arrive as a stream, in any order.

Each micro-batch is merged into the latest published snapshot like a batch
refresh, and the result is published as a new snapshot.  Beside the snapshots
every batch leaves which scan each recording was last seen in, so files of an
older scan that arrive late don't undo newer ones.  That record also marks the
batch as applied: a replay after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators import catalog as ops
from corpusmill.sources.catalog_store import CatalogStore
from corpusmill.streaming.corpus import write_batch_once

_SEEN = "source_id string, seen struct<scan_ts: timestamp, path: string>, batch_id int"


def run_catalog_stream(scans: DataFrame, initial: DataFrame, store_root: str, checkpoint: str) -> None:
    """Apply all scan files available now to the catalog in ``store_root``, which starts as ``initial``."""
    spark = scans.sparkSession
    store = CatalogStore(spark, store_root)
    applied = f"{store_root}/applied"
    path = spark._jvm.org.apache.hadoop.fs.Path(applied)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(_SEEN).parquet(applied).where(F.col("batch_id") < batch_id)
        latest = earlier.groupBy("source_id").agg(F.max("seen").alias("before"))
        source_id = F.substring_index(ops.file_name(F.col("path")), "__", 1)
        files = batch.where(ops.is_recording_file(F.col("path"))).withColumn("source_id", source_id).withColumn(
            "seen", F.struct("scan_ts", "path"))
        newer = files.join(latest, "source_id", "left").where("before IS NULL OR seen > before")
        current = store.read()
        # The snapshot is written before the record: a crash in between
        # re-applies the same scans, which leaves the catalog unchanged.
        store.publish(ops.refresh_catalog(newer, initial if current is None else current))
        write_batch_once(files.groupBy("source_id").agg(F.max("seen").alias("seen")), applied, batch_id)

    query = (scans.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

"""The clip table: Parquet partitioned by model, appended one whole batch at a time.

Each batch lands in its own ``batch_id=...`` folder, partitioned by
``model_name`` inside.  It is written under a temporary (underscore, so
unread) name and renamed into place, so a batch is visible whole or not at
all, and a batch id that is already present is not written again: a
restarted run never appends a batch twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.matching import is_blank
from corpusmill.schemas import CLIP_COLUMNS, CLIPS
from corpusmill.sources.places import folder_of

TABLE_SCHEMA = T.StructType(list(CLIPS.fields) + [T.StructField("batch_id", T.StringType())])


def commit_batch(rows: DataFrame, table: str, batch_id: str, by: tuple[str, ...] = ()) -> bool:
    """Add ``rows`` to a table as the folder of one batch, whole or not at all; False if the batch was already there."""
    spark, table = rows.sparkSession, table.rstrip("/")
    final, fs = folder_of(spark, f"{table}/batch_id={batch_id}")
    if fs.exists(final):
        return False
    staging = f"{table}/_staging-{batch_id}-{uuid.uuid4().hex}"
    rows.write.partitionBy(*by).parquet(staging)
    if not fs.rename(folder_of(spark, staging)[0], final):
        if fs.exists(final):
            return False
        raise RuntimeError(f"could not commit batch {batch_id} to {table}")
    return True


def append_batch(batch: DataFrame, table: str, batch_id: str) -> bool:
    """Append ``batch`` to the table as one unit; False if the batch was already there or empty."""
    return not batch.isEmpty() and commit_batch(batch.select(*CLIP_COLUMNS), table, batch_id, ("model_name",))


def read_clip_table(spark: SparkSession, table: str, with_batch: bool = False) -> DataFrame:
    """The clip table's rows, with the declared clip schema (empty if nothing was appended)."""
    root, fs = folder_of(spark, table)
    if not fs.exists(root):
        df = spark.createDataFrame([], TABLE_SCHEMA)
    else:
        df = spark.read.schema(TABLE_SCHEMA).option("basePath", table).parquet(table)
    return df if with_batch else df.select(*CLIP_COLUMNS)


def problems() -> Column:
    """Why a raw clip row cannot be stored (the first reason that applies), or NULL."""
    reason = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"missing {c}") for c in
              ["audio_source_id", "clip_id", "transcript", "model_name", "start_time", "end_time"]]
    checks += [(is_blank("transcript"), "blank transcript"),
               (F.col("end_time") < F.col("start_time"), "ends before it starts")]
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def ingest(raw: DataFrame, table: str, quarantine: str, batch_id: str) -> DataFrame:
    """Validate a raw batch, quarantine bad rows with a reason and append the good ones.

    Every input row lands in exactly one of the two.  Returns the batch's
    good rows as stored in the clip table.
    """
    spark = raw.sparkSession
    checked = raw.select(*CLIP_COLUMNS, problems().alias("reason"))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    if not bad.isEmpty():
        commit_batch(bad, quarantine, batch_id)
    append_batch(good, table, batch_id)
    stored = read_clip_table(spark, table, with_batch=True)
    return stored.where(F.col("batch_id") == batch_id).select(*CLIP_COLUMNS)

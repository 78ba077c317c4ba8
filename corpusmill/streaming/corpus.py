"""Streaming corpus upkeep: clip batches appended with running totals, and the deduplicated good set.

Every sink is a ``foreachBatch`` that writes a folder named by the batch id
through a staging folder and a rename, and skips a batch id that is already
there.  A batch replayed after a failure therefore never doubles its output,
and the checkpoint makes a restarted query resume where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.durations import exact_sum, seconds_of
from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.operators import curate
from corpusmill.schemas import EXPORT_COLUMNS
from corpusmill.sources import clip_table


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as ``root/batch_id=N`` unless that batch is already there."""
    spark = df.sparkSession
    Path = spark._jvm.org.apache.hadoop.fs.Path
    final = Path(f"{root.rstrip('/')}/batch_id={batch_id}")
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(final):
        return
    staging = f"{root.rstrip('/')}/_staging-{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    fs.mkdirs(final.getParent())
    if not fs.rename(Path(staging), final) and not fs.exists(final):
        raise RuntimeError(f"could not commit batch {batch_id} under {root}")


def run_corpus_stream(clips: DataFrame, sources: DataFrame, work: str, pattern: str = DEFAULT_MODEL,
                      checkpoint: str | None = None) -> None:
    """Append each clip batch to the clip table and record its per-language totals.

    Runs until the available input is processed (``availableNow``).
    """
    table = f"{work}/clip_table"
    totals = f"{work}/totals"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        clip_table.append_batch(batch, table, f"stream-{batch_id}")
        joined = curate.join_sources(curate.filter_model(batch, pattern), sources, keep=[])
        part = joined.groupBy("language").agg(F.count(F.lit(1)).alias("clips"), exact_sum("duration").alias("exact"))
        write_batch_once(part, totals, batch_id)

    query = (clips.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint or f"{work}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def corpus_totals(spark: SparkSession, work: str) -> DataFrame:
    """Running totals so far: clips and seconds per language over all committed batches."""
    parts = spark.read.option("basePath", f"{work}/totals").parquet(f"{work}/totals")
    agg = parts.groupBy("language").agg(F.sum("clips").cast("bigint").alias("clips"), F.sum("exact").alias("_x"))
    return agg.select("language", "clips", seconds_of(F.col("_x")).alias("seconds"))


_ORDER = ["audio_source_id", "clip_seq", "model_name"]


def run_good_dedup_stream(clips: DataFrame, sources: DataFrame, work: str, pattern: str = DEFAULT_MODEL,
                          language: str = "cy", threshold: float = 0.5, checkpoint: str | None = None) -> None:
    """Keep the first good row per ``clip_id`` as clips arrive, in any order.

    Each batch stores its own first row per clip id under its batch id; the
    export takes the first of those.  No state grows with the stream.
    """
    payload = [c for c in EXPORT_COLUMNS if c != "clip_id"]
    updates = f"{work}/updates"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        passed = curate.filter_model(batch, pattern).where(curate.gate(language, threshold))
        best = curate.join_sources(passed, sources).groupBy("clip_id").agg(
            F.min(F.struct(*[F.col(c) for c in _ORDER + payload])).alias("_first"))
        write_batch_once(best, updates, batch_id)

    query = (clips.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint or f"{work}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def good_dedup_export(spark: SparkSession, work: str) -> DataFrame:
    """The deduplicated good set as maintained so far (the first row per clip id over all batches)."""
    ups = spark.read.option("basePath", f"{work}/updates").parquet(f"{work}/updates")
    first = ups.groupBy("clip_id").agg(F.min("_first").alias("_first"))
    return first.select("clip_id", *[F.col("_first." + c).alias(c) for c in EXPORT_COLUMNS if c != "clip_id"]).select(
        *EXPORT_COLUMNS)

"""The ledger of transcription attempts, which holds what each of them found.

An attempt is one row: the recording, the run, the model and its version, the
error if there was one, and the clips.  So a recording's clips and the fact that
it was tried are stored together or not at all, and a silent recording is known
to be done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources.clip_table import commit_batch
from corpusmill.sources.places import folder_of

CLIP = "clip_seq int, transcript string, start_time double, end_time double, duration double, confidence double"
ATTEMPT = ("audio_id long, run int, model_name string, model_version string, error string, "
           f"clips array<struct<{CLIP.replace(' ', ':').replace(',:', ',')}>>, batch_id string")


def read_attempts(spark: SparkSession, ledger: str) -> DataFrame:
    """All attempts stored so far."""
    root, fs = folder_of(spark, ledger)
    if not fs.exists(root):
        return spark.createDataFrame([], ATTEMPT).drop("batch_id")
    return spark.read.schema(ATTEMPT).option("basePath", ledger).parquet(ledger).drop("batch_id")


def store_attempts(attempts: DataFrame, ledger: str, batch_id: str) -> bool:
    """Add attempts as one batch, whole or not at all; False if the batch was there already."""
    return commit_batch(attempts, ledger, batch_id)


def finished(attempts: DataFrame, model_name: str, model_version: str | None = None) -> DataFrame:
    """``audio_id`` of the recordings that the model has read without an error, whether it found speech or not."""
    own = F.col("error").isNull() & (F.col("model_name") == model_name)
    if model_version is not None:
        own &= F.col("model_version") == model_version
    return attempts.where(own).select("audio_id")


def stored_clips(attempts: DataFrame) -> DataFrame:
    """One row per clip that the attempts found."""
    return attempts.select(F.col("audio_id").alias("audio_source_id"), "model_name", "model_version", F.inline("clips"))

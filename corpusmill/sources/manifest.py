"""The hand-kept channel manifest: one channel handle per text line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """A manifest text file as ``(line_no, line)``, line numbers from 1.

    Lines keep their trailing carriage returns and blanks; ``channels`` does
    the cleaning.  A manifest is a short hand-edited file, so it is read
    whole, which keeps the line order.
    """
    whole = spark.read.option("wholetext", "true").text(path)
    # A final newline ends the last line; it does not start another one.
    body = F.regexp_replace(F.col("value"), "\n$", "")
    lines = whole.select(F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def strip_blank(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and CR included)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def channels(manifest: DataFrame) -> DataFrame:
    """Distinct channels of a manifest, with their download folder.

    A line whose first character is '#' is a comment; an indented '#' line
    is not.  Lines empty after trimming are dropped.
    """
    live = manifest.where(~F.col("line").startswith("#"))
    cleaned = live.select(strip_blank(F.col("line")).alias("channel")).where(F.col("channel") != "")
    return cleaned.distinct().select("channel", channel_dir(F.col("channel")).alias("channel_dir"))


def channel_dir(channel: Column) -> Column:
    """The download folder of a channel: every '/' becomes '_'."""
    return F.replace(channel, F.lit("/"), F.lit("_"))

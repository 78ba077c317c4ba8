"""Web pages as WARC records in a content-addressed archive.

The archive is two tables.  ``payloads`` holds the bytes of every different
payload once, under their SHA-256 digest, which is checked again when they are
read.  ``records`` holds each record's header exactly as written, and the digest
of its payload.  A join of the two gives the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are repeated in full instead of referring to an equal record.
LEAST_REVISIT = 1000


def _line(name: str, *value: Column | str) -> Column:
    """One header line, or nothing if a part of its value is null."""
    parts = [F.lit(f"{name}: "), *(F.lit(x) if isinstance(x, str) else x for x in value), F.lit("\r\n")]
    return F.coalesce(F.concat(*parts), F.lit(""))


def write_archive(pages: DataFrame, root: str, crawled: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) in the new folder ``root``, one record per row.

    Of the records with equal payloads of at least LEAST_REVISIT bytes, the one with the largest page_id is a
    response and the others are revisits that refer to it; all others are responses.  A null html is an empty payload.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{root}/payloads")

    heads = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    latest = heads.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("latest"))
    refers = F.when(F.col("page_id") != F.col("latest"), F.col("latest"))
    name = lambda x: F.concat(F.lit("<urn:page:"), x.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(refers.isNotNull(), "revisit").otherwise("response")),
        _line("WARC-Record-ID", name(F.col("page_id"))), _line("WARC-Date", crawled),
        _line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _line("WARC-Payload-Digest", "sha1:", F.col("sha1")), _line("WARC-Refers-To", name(refers)),
        F.when(refers.isNotNull(), _line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")).otherwise(""),
        _line("Content-Length", F.when(refers.isNotNull(), 0).otherwise(F.col("size")).cast("string")), F.lit("\r\n"))
    heads.join(latest, "digest", "left").select("digest", header.alias("header")).write.parquet(f"{root}/records")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """header, payload, payload_bytes and payload_digest (SHA-1) of every record.

    ``payload`` is the full one for revisits as well.  Fails if stored bytes no longer have their digest.
    """
    stored = spark.read.schema("digest string, payload binary").parquet(f"{root}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    payloads = stored.select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), sound.alias("payload_digest"))
    records = spark.read.schema("digest string, header string").parquet(f"{root}/records")
    return records.join(payloads, "digest").select("header", "payload", "payload_bytes", "payload_digest")


def header_field(name: str) -> Column:
    """The value of a line of ``header``; null where it has none."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC files, which any WARC reader takes."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    # A record ends with two line breaks, which the text writer puts after every row.
    records.select(F.concat(F.col("header").cast("binary"), body).cast("string")).write.option("lineSep", "\r\n\r\n").text(path)

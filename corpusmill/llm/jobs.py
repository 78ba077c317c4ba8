"""Jobs over a folder of tables: each reads what it needs and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.archive import header_field, read_archive, write_archive
from corpusmill.llm.copies import exact_duplicates
from corpusmill.llm.decontaminate import find_leaks
from corpusmill.llm.lines import dedup_lines
from corpusmill.llm.mixing import domain_rates
from corpusmill.llm.neighbours import nearest
from corpusmill.llm.ngrams import score_texts
from corpusmill.llm.quality import score_quality
from corpusmill.llm.ranking import best_documents
from corpusmill.llm.secrets import find_secrets
from corpusmill.llm.simhash import near_duplicates
from corpusmill.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses to other documents, and the digest of the text that stays."""
    kept = dedup_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being of good quality, learned from the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat a benchmark item, with the item and how similar the passage is."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate at which to use every document so that all languages get equally many tokens.

    The languages are learned from the documents that have been reviewed, which are those with labels.
    """
    docs = _table(spark, folder, "documents")
    reviewed = docs.join(_table(spark, folder, "labels").select("doc_id"), "doc_id", "left_semi")
    return domain_rates(docs, reviewed.select("doc_id", F.col("lang").alias("domain")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page and list the records that the archive then gives back."""
    root = run_dir(spark, "page-archive")
    write_archive(_table(spark, folder, "pages"), root)
    page = lambda field: F.regexp_extract(header_field(field), "page:([0-9-]+)", 1).cast("long")
    return read_archive(spark, root).select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: how many of each kind, and where they stand."""
    found = find_secrets(_table(spark, folder, "documents"), run_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(listed.cast("binary"), 256).alias("base_sha256"), listed.alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; a fixed tenth of them, by the checksum of their id, is kept from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(_table(spark, folder, "documents"), held_out)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that differ in white space alone, and which document of it stays."""
    return exact_duplicates(_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match the text of each benchmark item best."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))

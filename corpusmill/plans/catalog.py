"""Catalog jobs: fetch planning, scans of the downloads folder and catalog upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.operators import catalog as ops
from corpusmill.session import run_dir
from corpusmill.sources.catalog_store import CatalogStore
from corpusmill.sources.tables import Tables


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The fetch plan: listed items each manifest channel still has to download.

    The plan is written for the fetcher as Parquet in the shared folder and
    returned as read back from there.
    """
    t = Tables(spark, root)
    plan = ops.plan_downloads(t.channel_manifest, t.channel_listing, t.download_archive)
    out = run_dir(spark, "fetch_plan")
    plan.write.parquet(out)
    return spark.read.parquet(out)


def channel_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.channel_backlog(t.channel_manifest, t.channel_listing, t.download_archive)


def scan_media(spark: SparkSession, root: str, scan_ts=None) -> DataFrame:
    return ops.scan_media(Tables(spark, root).media_files, scan_ts)


def parse_sources(spark: SparkSession, root: str, scan_ts=None) -> DataFrame:
    return ops.parse_sources(Tables(spark, root).media_files, scan_ts)


def resolve_source_ids(spark: SparkSession, root: str, scan_ts=None) -> DataFrame:
    t = Tables(spark, root)
    return ops.resolve_source_ids(t.media_files, t.audio_files, scan_ts)


def upsert_sources(spark: SparkSession, root: str, scan_ts=None) -> DataFrame:
    """Apply one scan to the catalog, publish the new snapshot and return it."""
    t = Tables(spark, root)
    store = CatalogStore(spark, run_dir(spark, "catalog"))
    store.publish(ops.upsert_sources(t.media_files, t.audio_files, scan_ts))
    return store.read()


def refresh_catalog(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Apply every scan to the catalog, publish the new snapshot and return it.

    With a ``work`` folder of an earlier run, its catalog is the one refreshed.
    """
    t = Tables(spark, root)
    store = CatalogStore(spark, work or run_dir(spark, "catalog"))
    current = store.read()
    store.publish(ops.refresh_catalog(t.media_files, t.audio_files if current is None else current))
    return store.read()


def moved_files(spark: SparkSession, root: str) -> DataFrame:
    return ops.moved_files(Tables(spark, root).media_files)


def missing_media(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.missing_media(t.audio_files, t.media_files)


def stale_archive(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.stale_archive(t.download_archive, t.media_files)


def catalog_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.catalog_audit(Tables(spark, root).audio_files)

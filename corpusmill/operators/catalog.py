"""The recording catalog: fetch planning, media scans, parsing and the upsert.

The catalog update is expressed as joins over whole scans instead of one
lookup and one write per file: a scan is reduced to one row per natural key
``(source_type, source_id)``, full-outer-joined to the catalog, and new keys
are numbered from per-bucket counts and offsets, so no step needs a global
sort or a single-partition window over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.sources.manifest import channels

DEFAULT_URL_PREFIX = "https://vid.example/"
_ID_BUCKETS = 256


def plan_downloads(manifest: DataFrame, listing: DataFrame, archive: DataFrame) -> DataFrame:
    """Listed items of manifest channels that the channel's folder has not archived."""
    chans = channels(manifest)
    listed = listing.select("channel", "source_id").join(chans, "channel", "inner")
    fetched = archive.select("channel_dir", "source_id").distinct()
    todo = listed.join(fetched, ["channel_dir", "source_id"], "left_anti")
    return todo.select("channel", "channel_dir", "source_id").distinct()


def channel_backlog(manifest: DataFrame, listing: DataFrame, archive: DataFrame) -> DataFrame:
    """Per manifest channel: distinct listed items, those archived, and those still planned."""
    chans = channels(manifest)
    listed = listing.select("channel", "source_id").distinct().join(chans, "channel", "inner")
    fetched = archive.select("channel_dir", "source_id").distinct().withColumn("_got", F.lit(1))
    marked = listed.join(fetched, ["channel_dir", "source_id"], "left")
    per = marked.groupBy("channel").agg(F.count(F.lit(1)).alias("listed"), F.count("_got").alias("archived"))
    out = chans.select("channel").join(per, "channel", "left")
    listed_n = F.coalesce(F.col("listed"), F.lit(0)).cast("bigint")
    archived_n = F.coalesce(F.col("archived"), F.lit(0)).cast("bigint")
    return out.select("channel", listed_n.alias("listed"), archived_n.alias("archived"),
                      (listed_n - archived_n).alias("planned"))


def latest_scan(media: DataFrame) -> Column:
    """The greatest ``scan_ts``, as a scalar subquery (the plan stays lazy)."""
    return media.agg(F.max("scan_ts")).scalar()


def scan_of(media: DataFrame, scan_ts=None) -> DataFrame:
    """The media rows of one scan, by default the latest."""
    if scan_ts is not None:
        return media.where(F.col("scan_ts") == F.lit(scan_ts).cast("timestamp"))
    return media.where(F.col("scan_ts") == latest_scan(media))


def is_recording_file(path: Column) -> Column:
    """A downloaded recording: the path ends in '.mp3' (case-sensitive)."""
    return path.endswith(".mp3")


def scan_media(media: DataFrame, scan_ts=None) -> DataFrame:
    """The recording files of one scan, as the catalog refresh sees them."""
    return scan_of(media, scan_ts).where(is_recording_file(F.col("path"))).select("path", "length")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def parse_path(path: Column, url_prefix: str = DEFAULT_URL_PREFIX) -> list[Column]:
    """Catalog source fields parsed from a recording's path.

    The id is the file name up to its first '__'; the title is the piece up
    to the next '__' with every '.mp3' removed (NULL when the name has no
    '__'); the channel is the parent folder.
    """
    name = file_name(path)
    source_id = F.substring_index(name, "__", 1)
    pieces = F.split(name, "__")
    title = F.when(F.size(pieces) > 1, F.replace(F.get(pieces, 1), F.lit(".mp3"), F.lit("")))
    return [
        F.lit("youtube").alias("source_type"),
        source_id.alias("source_id"),
        parent_folder(path).alias("source_channel"),
        title.alias("source_name"),
        F.concat(F.lit(url_prefix), source_id).alias("source_url"),
        path.alias("source_file_path"),
    ]


SOURCE_FIELDS = ["source_type", "source_id", "source_channel", "source_name", "source_url", "source_file_path"]


def parse_sources(media: DataFrame, scan_ts=None, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Catalog source fields of every recording file of one scan."""
    files = scan_of(media, scan_ts).where(is_recording_file(F.col("path")))
    return files.select(*parse_path(F.col("path"), url_prefix))


def parsed_all_scans(media: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    files = media.where(is_recording_file(F.col("path")))
    return files.select(F.col("scan_ts"), *parse_path(F.col("path"), url_prefix))


def first_ids(catalog: DataFrame) -> DataFrame:
    """The smallest ``audio_id`` of each natural key."""
    return catalog.groupBy("source_type", "source_id").agg(F.min("audio_id").alias("audio_id"))


def resolve_source_ids(media: DataFrame, catalog: DataFrame, scan_ts=None) -> DataFrame:
    """Each parsed key of a scan with its catalog id (smallest if repeated), or 0."""
    keys = parse_sources(media, scan_ts).select("source_type", "source_id").distinct()
    known = first_ids(catalog)
    out = keys.join(known, ["source_type", "source_id"], "left")
    return out.select("source_type", "source_id", F.coalesce(F.col("audio_id"), F.lit(0)).cast("bigint").alias("audio_id"))


def _latest_per_key(parsed: DataFrame) -> DataFrame:
    """One row per key: the fields of its latest scan, greatest path within it, and its first scan."""
    fields = ["source_channel", "source_name", "source_url", "source_file_path"]
    best = F.max(F.struct(F.col("scan_ts"), F.col("source_file_path").alias("_p"),
                          *[F.col(c) for c in fields])).alias("_b")
    agg = parsed.groupBy("source_type", "source_id").agg(best, F.min("scan_ts").alias("_first_scan"))
    return agg.select("source_type", "source_id", "_first_scan", *[F.col("_b." + c).alias(c) for c in fields])


def merge_batch(catalog: DataFrame, batch: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Apply a batch (one row per key, plus ``_first_scan``) to the catalog.

    Known keys update only their smallest ``audio_id`` row and keep its id and
    ``date_added``; every other catalog row is unchanged.  Unknown keys get
    fresh ids above the current maximum, numbered in order of first scan.
    """
    run_ts = F.current_timestamp() if run_ts is None else run_ts
    firsts = first_ids(catalog).withColumnRenamed("audio_id", "_first_id")
    upd = batch.join(firsts, ["source_type", "source_id"], "left")

    new_cols = ["source_channel", "source_name", "source_url", "source_file_path"]
    updates = upd.where(F.col("_first_id").isNotNull()).select(
        F.col("_first_id").alias("audio_id"), *[F.col(c).alias("_new_" + c) for c in new_cols])
    merged = catalog.join(updates, "audio_id", "left")
    kept = merged.select(
        "audio_id", "source_type", "source_id",
        *[F.when(F.col("_new_source_file_path").isNotNull(), F.col("_new_" + c)).otherwise(F.col(c)).alias(c)
          for c in new_cols],
        "date_added")

    fresh = upd.where(F.col("_first_id").isNull()).drop("_first_id")
    numbered = number_new_keys(fresh, catalog)
    added = numbered.select("audio_id", "source_type", "source_id", *new_cols, run_ts.alias("date_added"))
    return kept.unionByName(added)


def number_new_keys(fresh: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give each new key a distinct id above every existing id.

    Keys are spread over ``_ID_BUCKETS`` hash buckets per first scan; each
    bucket numbers its keys with a window over that bucket only.  A bucket's
    offset is what earlier scans and the scan's earlier buckets hold, so ids
    rise with the scan a key first appeared in.
    """
    bucket = F.pmod(F.xxhash64("source_type", "source_id"), F.lit(_ID_BUCKETS))
    keyed = fresh.withColumn("_bucket", bucket)
    w = Window.partitionBy("_first_scan", "_bucket").orderBy("source_type", "source_id")
    ranked = keyed.withColumn("_rank", F.row_number().over(w))
    counts = keyed.groupBy("_first_scan", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    within = Window.partitionBy("_first_scan").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    scans = counts.groupBy("_first_scan").agg(F.sum("_n").alias("n")).agg(F.collect_list(F.struct("_first_scan", "n"))).scalar()
    earlier = F.aggregate(F.filter("_scans", lambda s: s["_first_scan"] < F.col("_first_scan")), F.lit(0).cast("long"), lambda n, s: n + s["n"])
    offsets = counts.withColumn("_scans", scans).withColumn(
        "_offset", earlier + F.coalesce(F.sum("_n").over(within), F.lit(0))).drop("_n", "_scans")
    top = catalog.agg(F.coalesce(F.max("audio_id"), F.lit(0))).scalar()
    joined = ranked.join(offsets, ["_first_scan", "_bucket"], "inner")
    return joined.withColumn("audio_id", (top + F.col("_offset") + F.col("_rank")).cast("bigint"))


def upsert_sources(media: DataFrame, catalog: DataFrame, scan_ts=None, run_ts: Column | None = None) -> DataFrame:
    """The new catalog after applying one scan (default: the latest)."""
    parsed = scan_of(media, scan_ts).where(is_recording_file(F.col("path"))).select(
        F.col("scan_ts"), *parse_path(F.col("path")))
    return merge_batch(catalog, _latest_per_key(parsed), run_ts)


def refresh_catalog(media: DataFrame, catalog: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """The catalog after applying every scan in ``scan_ts`` order.

    Equivalent to one upsert per scan, in one pass: every key takes the
    fields of its latest scan, and new keys are numbered by first scan.
    """
    return merge_batch(catalog, _latest_per_key(parsed_all_scans(media)), run_ts)


def moved_files(media: DataFrame) -> DataFrame:
    """Recordings whose folder changed between consecutive scans."""
    parsed = parsed_all_scans(media)
    per = parsed.groupBy("source_id", "scan_ts").agg(F.max("source_file_path").alias("_path"))
    per = per.withColumn("channel", parent_folder(F.col("_path")))
    scans = media.agg(F.sort_array(F.collect_set("scan_ts"))).scalar()
    seq = per.withColumn("_seq", F.array_position(scans, F.col("scan_ts")))
    prev = seq.select("source_id", (F.col("_seq") + 1).alias("_seq"), F.col("channel").alias("from_channel"))
    cur = seq.select("source_id", "_seq", "scan_ts", F.col("channel").alias("to_channel"))
    pairs = cur.join(prev, ["source_id", "_seq"], "inner")
    return pairs.where(F.col("from_channel") != F.col("to_channel")).select(
        "source_id", "scan_ts", "from_channel", "to_channel")


def missing_media(catalog: DataFrame, media: DataFrame) -> DataFrame:
    """Catalogued downloads whose file is not in the latest scan, with when it was last seen."""
    latest_paths = scan_of(media).select(F.col("path").alias("source_file_path")).distinct()
    absent = catalog.where(F.col("source_type") == "youtube").join(latest_paths, "source_file_path", "left_anti")
    seen = media.groupBy(F.col("path").alias("source_file_path")).agg(F.max("scan_ts").alias("last_seen"))
    return absent.join(seen, "source_file_path", "left").select("audio_id", "source_file_path", "last_seen")


def stale_archive(archive: DataFrame, media: DataFrame) -> DataFrame:
    """Archive entries whose recording file is missing from that folder in the latest scan."""
    files = scan_of(media).where(is_recording_file(F.col("path")))
    present = files.select(parent_folder(F.col("path")).alias("channel_dir"),
                           F.substring_index(file_name(F.col("path")), "__", 1).alias("source_id")).distinct()
    entries = archive.select("channel_dir", "source_id").distinct()
    return entries.join(present, ["channel_dir", "source_id"], "left_anti")


def catalog_audit(catalog: DataFrame) -> DataFrame:
    """Catalog rows breaking its rules: a repeated natural key or a missing title."""
    firsts = first_ids(catalog).withColumnRenamed("audio_id", "_first")
    dup = catalog.join(firsts, ["source_type", "source_id"], "inner").where(F.col("audio_id") > F.col("_first"))
    dups = dup.select("audio_id", F.lit("duplicate_key").alias("problem"))
    untitled = catalog.where(F.col("source_name").isNull()).select("audio_id", F.lit("no_title").alias("problem"))
    return dups.unionByName(untitled)

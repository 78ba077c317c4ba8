"""Catalog upsert and refresh: laws that hold whatever ids are chosen for new keys."""

import datetime as dt

from pyspark.sql import functions as F

from corpusmill.operators import catalog
from corpusmill.schemas import AUDIO_FILES, MEDIA_FILES
from corpusmill.sources.catalog_store import CatalogStore
from corpusmill.sources.tables import Tables

def run_ts():
    return F.lit(dt.datetime(2030, 1, 1)).cast("timestamp")


def _rows(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())


def test_upsert_twice_equals_once(spark, sf01):
    t = Tables(spark, sf01)
    once = catalog.upsert_sources(t.media_files, t.audio_files, run_ts=run_ts()).checkpoint()
    twice = catalog.upsert_sources(t.media_files, once, run_ts=run_ts())
    assert _rows(once) == _rows(twice)


def test_refresh_laws(spark, sf01):
    t = Tables(spark, sf01)
    before = {r.audio_id: r for r in t.audio_files.collect()}
    after = catalog.refresh_catalog(t.media_files, t.audio_files, run_ts=run_ts()).collect()
    ids = [r.audio_id for r in after]
    assert len(ids) == len(set(ids))
    top = max(before)
    for r in after:
        if r.audio_id in before:
            assert r.date_added == before[r.audio_id].date_added
            assert (r.source_type, r.source_id) == (before[r.audio_id].source_type, before[r.audio_id].source_id)
        else:
            assert r.audio_id > top
    again = catalog.refresh_catalog(t.media_files, spark.createDataFrame(after, AUDIO_FILES), run_ts=run_ts())
    assert _rows(again) == _rows(spark.createDataFrame(after, AUDIO_FILES))


def test_moved_file_and_repeated_key(spark, tmp_path):
    ts1, ts2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    catalog_rows = [
        (5, "youtube", "abc", "old", "T", "u", "/d/old/abc__T.mp3", dt.datetime(2024, 1, 1)),
        (9, "youtube", "abc", "old", "T", "u", "/d/old/abc__T.mp3", dt.datetime(2024, 1, 2)),
        (7, "local", "abc", None, "x", None, "/l/abc.wav", dt.datetime(2024, 1, 3)),
    ]
    media_rows = [
        ("/d/old/abc__T.mp3", 10, ts1, ts1),
        ("/d/new/abc__T.mp3", 10, ts2, ts2),
        ("/d/new/zz__Fresh.mp3", 10, ts1, ts1),
        ("/d/new/yy__Later.mp3", 10, ts2, ts2),
        ("/d/new/notes.txt", 1, ts2, ts2),
    ]
    cat = spark.createDataFrame(catalog_rows, AUDIO_FILES)
    media = spark.createDataFrame(media_rows, MEDIA_FILES)
    out = {r.audio_id: r for r in catalog.refresh_catalog(media, cat, run_ts=run_ts()).collect()}
    assert out[5].source_channel == "new" and out[5].date_added == dt.datetime(2024, 1, 1)
    assert out[9].source_channel == "old"
    assert out[7].source_type == "local"
    fresh = {r.source_id: r.audio_id for r in out.values() if r.audio_id > 9}
    assert set(fresh) == {"zz", "yy"} and fresh["zz"] < fresh["yy"]
    store = CatalogStore(spark, str(tmp_path / "store"))
    store.publish(catalog.refresh_catalog(media, cat, run_ts=run_ts()))
    first = store.current_version()
    store.publish(catalog.refresh_catalog(media, store.read(), run_ts=run_ts()))
    assert store.current_version() == first
    assert store.read().count() == len(out)

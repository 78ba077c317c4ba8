"""The full resumable corpus build, composed from the operators.

    channels -> fetch plan; downloads folder -> catalog
      -> recordings without clips -> attempts -> clip rows with ids and languages
      -> exports and report
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.operators import audio, catalog, curate, language, report, transcribe
from corpusmill.operators.acoustic import ModelFactory
from corpusmill.operators.export import export_corpus
from corpusmill.schemas import CLIP_COLUMNS
from corpusmill.session import ensure_checkpoint_dir
from corpusmill.sources import attempts, clip_table
from corpusmill.sources.catalog_store import CatalogStore
from corpusmill.sources.snapshots import Versions


def clip_rows(found: DataFrame, recordings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Clips of transcription attempts as rows of the clip table: with the id of their sound and their language."""
    key = ["audio_source_id", "model_name", "clip_seq"]
    ids = audio.clip_audio_ids(found, recordings, "%", convert=True).select(*key, "clip_id")
    languages = language.detect(found, language.fit(language.training_rows(labelled)), key)
    return found.join(ids, key).join(languages, key).select(*CLIP_COLUMNS)


def transcribe_pending(recordings: DataFrame, vocabulary: DataFrame, sources: DataFrame, table: str, ledger: str, make_model: ModelFactory,
                       model_version: str, model_name: str = DEFAULT_MODEL, per_commit: int = 1000) -> None:
    """Transcribe catalogued recordings without clips of the model, and append their clips to the clip table.

    The ledger remembers what was tried, so silent recordings aren't tried again and a run that was stopped goes on.
    """
    spark = recordings.sparkSession
    ensure_checkpoint_dir(spark)
    clips = clip_table.read_clip_table(spark, table)
    pending = curate.pending_sources(sources, clips, model_name).select("audio_id")
    todo = recordings.join(pending, "audio_id", "left_semi")
    transcribe.run_transcription(todo, vocabulary, make_model, ledger, model_name, model_version, per_commit=per_commit, convert=True)
    found = attempts.stored_clips(attempts.read_attempts(spark, ledger)).where(F.col("model_name") == model_name)
    fresh = found.join(clips.select("audio_source_id", "model_name").distinct(), ["audio_source_id", "model_name"], "left_anti").checkpoint()
    n, code = fresh.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("audio_source_id", "model_name", "clip_seq"))).first()
    if n:
        clip_table.append_batch(clip_rows(fresh, recordings, clips), table, f"transcribed-{n}-{code}")


def build_corpus(spark: SparkSession, tables, work: str, model_name: str = DEFAULT_MODEL, make_model: ModelFactory | None = None,
                 model_version: str = "1", recordings: DataFrame | None = None) -> DataFrame:
    """One resumable build: plan fetches, refresh the catalog, transcribe what is pending,
    publish the three exports and return the report.

    Without an acoustic model recordings stay pending and every other step
    runs.  Rerunning with the same ``work`` folder goes on from its catalog,
    clip table and ledger of attempts.
    """
    plans = Versions(spark, f"{work}/fetch_plan")
    version, path = plans.new_path()
    catalog.plan_downloads(tables.channel_manifest, tables.channel_listing, tables.download_archive).write.parquet(path)
    plans.publish(version)

    store = CatalogStore(spark, f"{work}/catalog")
    base = store.read()
    store.publish(catalog.refresh_catalog(tables.media_files, tables.audio_files if base is None else base))
    sources = store.read()

    table = f"{work}/clip_table"
    clip_table.append_batch(tables.clips, table, "initial")
    if make_model:
        transcribe_pending(tables.recordings if recordings is None else recordings, tables.vocabulary, sources, table,
                           f"{work}/attempts", make_model, model_version, model_name)
    clips = clip_table.read_clip_table(spark, table)

    export_corpus(clips, sources, f"{work}/exports", model_name)
    return report.corpus_summary(clips, sources, model_name)

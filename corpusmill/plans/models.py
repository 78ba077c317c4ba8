"""Model jobs: language identification, beam search, transcription and the full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.operators import decode, language, transcribe
from corpusmill.operators.tones import tone_reader
from corpusmill.plans import pipeline
from corpusmill.session import run_dir
from corpusmill.sources import attempts
from corpusmill.sources.tables import Tables


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Language, reliable flag and probability for every clip, from a model fit on confident labels."""
    return language.detect_language(Tables(spark, root).clips)


def detect_language_heldout(spark: SparkSession, root: str) -> DataFrame:
    """Welsh and English told apart on clips kept out of the learning."""
    return language.detect_held_out(Tables(spark, root).clips)


def ctc_beam_decode(spark: SparkSession, root: str) -> DataFrame:
    """Ranked beams (width 10, top 40 tokens per step) of every stored segment's logits."""
    return decode.ctc_beam_decode(Tables(spark, root).segment_logits)


def transcribe_recordings_tones(spark: SparkSession, root: str, work: str | None = None, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """The clips of all recordings that are spoken in tones.

    ``work`` keeps the attempts, with the errors of recordings that can't be used; a second run there adds nothing.
    """
    t = Tables(spark, root)
    ledger = work or run_dir(spark, "attempts")
    transcribe.run_transcription(t.tone_recordings, t.vocabulary, tone_reader(t.tone_codes, model_name), ledger, model_name)
    return attempts.stored_clips(attempts.read_attempts(spark, ledger)).select(
        "audio_source_id", "clip_seq", "transcript", "start_time", "end_time", "duration", "confidence")


def build_corpus(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL, work: str | None = None) -> DataFrame:
    """The full build, with a reader of tones as its acoustic model; returns the corpus report."""
    t = Tables(spark, root)
    stored = t.recordings.unionByName(t.tone_recordings.join(t.recordings.select("audio_id"), "audio_id", "left_anti"))
    return pipeline.build_corpus(spark, t, work or run_dir(spark, "build"), model_name, tone_reader(t.tone_codes, model_name), recordings=stored)

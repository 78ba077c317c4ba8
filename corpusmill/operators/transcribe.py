"""Transcription of recordings into timed clips, in runs that pick up where others stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.binding import let
from corpusmill.functions.matching import is_blank
from corpusmill.operators.acoustic import ModelFactory, read_recordings
from corpusmill.operators.align import MAX_CLIP_SECONDS, clips_of, with_vocabulary, words_of
from corpusmill.session import ensure_checkpoint_dir
from corpusmill.sources.attempts import CLIP, finished, read_attempts, store_attempts

#: Word times are whole milliseconds in binary notation; this keeps equal ones equal.
ROUNDING = 1e-6


def _segment_clips(part: Column) -> Column:
    """The clips of one segment, with its confidence."""
    step = (part["end_ms"] - part["start_ms"]) / part["n_steps"]
    chars = F.zip_with(part["tokens"], part["steps"], lambda token, at: F.struct(
        F.element_at(F.col("_vocab"), token).alias("ch"), ((part["start_ms"] + at * step) / 1000).alias("ts")))
    clips = let(words_of(chars, step / 1000), lambda words: clips_of(words, max_seconds=MAX_CLIP_SECONDS + ROUNDING))
    return F.transform(clips, lambda clip: clip.withField("confidence", part["confidence"]))


def transcripts(recordings: DataFrame, vocabulary: DataFrame, make_model: ModelFactory, model_name: str, convert: bool = False) -> DataFrame:
    """audio_id, error and clips (see :data:`CLIP`) of every recording: one row each, however many clips it has.

    Nothing but the vocabulary is joined, and nothing is shuffled.  Clips without text drop out.
    """
    read = with_vocabulary(read_recordings(recordings, make_model, convert=convert).withColumn("model_name", F.lit(model_name)), vocabulary)
    found = F.filter(F.flatten(F.transform("segments", _segment_clips)), lambda clip: ~is_blank(clip["transcript"]))
    numbered = let(found, lambda clips: F.transform(clips, lambda clip, i: F.struct(
        i.alias("clip_seq"), clip["transcript"].alias("transcript"), clip["start_time"].alias("start_time"), clip["end_time"].alias("end_time"),
        (clip["end_time"] - clip["start_time"]).alias("duration"), clip["confidence"].alias("confidence"))))
    kind = ",".join(field.strip().replace(" ", ":") for field in CLIP.split(","))
    return read.select("audio_id", "error", numbered.cast(f"array<struct<{kind}>>").alias("clips"))


def run_transcription(recordings: DataFrame, vocabulary: DataFrame, make_model: ModelFactory, ledger: str, model_name: str,
                      model_version: str = "1", run: int | None = None, per_commit: int = 1000, convert: bool = False) -> None:
    """Attempt every recording without a finished attempt by this version of the model, and store what comes of it.

    About ``per_commit`` recordings are stored at a time, each with its clips.  A run that was stopped goes on with what
    it hasn't attempted, if it is given the same number; without a number it is the next one.  Failed attempts are made
    again by later runs.
    """
    spark = recordings.sparkSession
    ensure_checkpoint_dir(spark)
    attempts = read_attempts(spark, ledger)
    if run is None:
        run = (attempts.agg(F.max("run")).first()[0] or 0) + 1
    done = finished(attempts, model_name, model_version).union(
        attempts.where((F.col("run") == run) & (F.col("model_name") == model_name)).select("audio_id"))
    todo = recordings.select("audio_id").distinct().join(done, "audio_id", "left_anti").checkpoint()
    groups = -(-todo.count() // per_commit)
    for k in range(groups):
        group = todo.where(F.pmod(F.xxhash64("audio_id"), F.lit(groups)) == k)
        n, code = group.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("audio_id", F.lit(f"{model_name} {model_version}")))).first()
        if n:
            found = transcripts(recordings.join(group, "audio_id", "left_semi"), vocabulary, make_model, model_name, convert)
            store_attempts(found.select("audio_id", F.lit(run).alias("run"), F.lit(model_name).alias("model_name"),
                                        F.lit(model_version).alias("model_version"), "error", "clips"), ledger, f"{run}-{n}-{code}")


def attempt_report(attempts: DataFrame) -> DataFrame:
    """One row per attempt: its error, or how many clips and seconds it found."""
    return attempts.select("audio_id", "run", "error", F.size("clips").cast("long").alias("clips"),
                           F.aggregate("clips", F.lit(0.0), lambda total, clip: total + clip["duration"]).alias("seconds"))

"""Acoustic models over recordings: from sound to tokens.

A model maps one segment's 16 kHz mono PCM to logits, steps by tokens.  The
caller supplies a function that makes it; every Python worker calls that once.
A recording goes through its worker in one piece: speech is found, cut into
segments, and each is read by the model.  Only the tokens leave the worker, one row
a recording, so what follows needs neither the sound nor the logits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators import audio, segment
from corpusmill.operators.decode import BLANK_ID, log_softmax
from corpusmill.session import ensure_importable

#: Makes a model: PCM bytes in, an array of steps by tokens out.
ModelFactory = Callable[[], Callable[[bytes], np.ndarray]]
#: From logits to the tokens, the step of each and how sure they are, from 0 to 1.
Decoder = Callable[[np.ndarray], tuple[list[int], list[int], float]]


def greedy(logits: np.ndarray) -> tuple[list[int], list[int], float]:
    """The likeliest token of each step, runs of one token taken once and blanks left out."""
    if not len(logits):
        return [], [], 0.0
    best = logits.argmax(axis=1)
    steps = np.flatnonzero(np.r_[True, best[1:] != best[:-1]] & (best != BLANK_ID))
    return best[steps].tolist(), steps.tolist(), float(np.exp(log_softmax(logits).max(axis=1).mean()))


_READ = pa.schema([("audio_id", pa.int64()), ("error", pa.string()), ("segments", pa.list_(pa.struct([
    ("start_ms", pa.int64()), ("end_ms", pa.int64()), ("n_steps", pa.int32()), ("tokens", pa.list_(pa.int32())),
    ("steps", pa.list_(pa.int32())), ("confidence", pa.float64())])))])


def read_recordings(recordings: DataFrame, make_model: ModelFactory, decode: Decoder = greedy, convert: bool = False) -> DataFrame:
    """audio_id, error and segments of every recording, each segment with its time, tokens, their steps and confidence.

    ``error`` says why a recording could not be read; it then has no segments.  An error that the model raises for one
    recording doesn't touch others.  With ``convert``, sound of other formats is converted first.
    """
    ensure_importable(recordings.sparkSession)

    def read(model, wav) -> dict:
        pcm, error = audio.sound_of(wav.as_buffer() if wav.is_valid else None, convert)
        if error:
            return {"error": error}
        found = []
        for start, end, _ in segment.resplit(audio.speech_tracks(pcm)):
            logits = np.asarray(model(pcm[start * 32:end * 32].tobytes()))
            tokens, steps, confidence = decode(logits)
            found.append({"start_ms": start, "end_ms": end, "n_steps": len(logits), "tokens": tokens, "steps": steps, "confidence": confidence})
        return {"segments": found}

    def run(batches):
        model = make_model()
        for batch in batches:
            for audio_id, wav in zip(batch.column("audio_id").to_pylist(), batch.column("wav")):
                try:
                    row = read(model, wav)
                except Exception as problem:
                    row = {"error": f"{type(problem).__name__}: {problem}"}
                yield pa.RecordBatch.from_pylist([{"audio_id": audio_id, "error": None, "segments": []} | row], schema=_READ)

    return recordings.select("audio_id", "wav").mapInArrow(
        run, "audio_id long, error string, segments array<struct<start_ms:long,end_ms:long,n_steps:int,tokens:array<int>,"
             "steps:array<int>,confidence:double>>")


def acoustic_logits(segments: DataFrame, recordings: DataFrame, model_name: str, make_model: ModelFactory) -> DataFrame:
    """Per-step logits of stored ``segments`` (audio_id, segment_idx, start_ms, end_ms), for decoding them later.

    The layout is that of the segment_logits table, with ``error`` for a segment that the model fails on; its logits
    are NULL then.
    """
    ensure_importable(segments.sparkSession)
    spans = segments.groupBy("audio_id").agg(F.collect_list(F.struct("segment_idx", "start_ms", "end_ms")).alias("_segments"))
    schema = pa.schema([("audio_id", pa.int64()), ("segment_idx", pa.int32()), ("start_ms", pa.int64()), ("end_ms", pa.int64()),
                        ("model_name", pa.string()), ("logits", pa.list_(pa.list_(pa.float32()))), ("error", pa.string())])

    def run(batches):
        model = make_model()
        for batch in batches:
            for audio_id, found, wav in zip(*(batch.column(c) for c in ("audio_id", "_segments", "wav"))):
                pcm, error = audio.sound_of(wav.as_buffer() if wav.is_valid else None, convert=True)
                for s in found.as_py():
                    row = {"audio_id": audio_id.as_py(), **s, "model_name": model_name, "logits": None, "error": error}
                    try:
                        if not error:
                            row["logits"] = np.asarray(model(pcm[s["start_ms"] * 32:s["end_ms"] * 32].tobytes()), np.float32).tolist()
                    except Exception as problem:
                        row["error"] = f"{type(problem).__name__}: {problem}"
                    yield pa.RecordBatch.from_pylist([row], schema=schema)

    return spans.join(recordings.select("audio_id", "wav"), "audio_id").mapInArrow(
        run, "audio_id long, segment_idx int, start_ms long, end_ms long, model_name string, logits array<array<float>>, error string")

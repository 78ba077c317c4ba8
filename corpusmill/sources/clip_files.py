"""Clip audio files: each distinct clip audio written once, named by its content id."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.functions.wav import wav_bytes
from corpusmill.operators.audio import TARGET_RATE, cut_clips
from corpusmill.session import full_path
from corpusmill.sources.places import place

MANIFEST = T.StructType([
    T.StructField("clip_id", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
])


def _file_name(clip_id: str, extension: str) -> str:
    stem = clip_id[:-4] if clip_id.endswith(".mp3") else clip_id
    return stem + extension


def store_sound(fs: pafs.FileSystem, base: str, clip_id: str, extension: str, pieces: Iterable[bytes], n_bytes: int) -> str:
    """Write a sound's file unless it is there, and return its path.

    It is written under a temporary name and moved into place, so a retried task never leaves half a file.
    """
    path = f"{base}/{_file_name(clip_id, extension)}"
    info = fs.get_file_info(path)
    if info.type != pafs.FileType.File or info.size != n_bytes:
        tmp = f"{base}/_tmp-{uuid.uuid4().hex}{extension}"
        with fs.open_output_stream(tmp) as out:
            for piece in pieces:
                out.write(piece)
        fs.move(tmp, path)
    return path


def write_clip_files(clips: DataFrame, recordings: DataFrame, out_dir: str, pattern: str = DEFAULT_MODEL,
                     encode=wav_bytes, extension: str = ".wav") -> DataFrame:
    """Write each distinct clip audio once and return the manifest ``(clip_id, path, n_bytes)``.

    The recordings are joined to their clips once.  Where a clip is cut, its
    content id is worked out, and its file is written unless it exists.
    ``encode`` turns 16 kHz mono PCM into file bytes; WAVE by default.
    """
    where = full_path(clips.sparkSession, out_dir)

    def write(_clip, pcm):
        fs, base = place(where)
        fs.create_dir(base, recursive=True)
        clip_id, data = hashlib.md5(pcm).hexdigest() + ".mp3", encode(bytes(pcm))
        return clip_id, store_sound(fs, base, clip_id, extension, [data], len(data)), len(data)

    return cut_clips(clips, recordings, pattern, write, MANIFEST).distinct()


def write_segment_files(segments: DataFrame, recordings: DataFrame, out_dir: str) -> DataFrame:
    """Write each distinct segment's sound once, like ``write_clip_files``."""
    first = segments.groupBy("clip_id").agg(F.min(F.struct("audio_id", "segment_idx", "start_time", "end_time")).alias("_k"))
    # Half a sample more keeps rounded seconds from falling just short of the sample they stand for.
    bound = lambda name: (F.round(F.col(f"_k.{name}") * TARGET_RATE) + 0.5) / TARGET_RATE
    spans = first.select(F.col("_k.audio_id").alias("audio_source_id"), F.lit("").alias("model_name"),
                         F.col("_k.segment_idx").alias("clip_seq"), bound("start_time").alias("start_time"),
                         bound("end_time").alias("end_time"))
    return write_clip_files(spans, recordings, out_dir, "%")

"""Audio files of any length, such as day-long live streams, cut into speech segments.

No task needs a whole file.  A file is read in ranges of whole frames, which
leave one byte a frame: at how many levels it is speech.  A file's bytes, about
3 MB for a day, go through one task in order, which finds the segments and never holds
them all.  Every segment's sound is then read from its own place in the file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.wav import read_header, wav_header
from corpusmill.operators.audio import FRAME_BYTES, FRAME_MS, TARGET_RATE, loudness
from corpusmill.operators.segment import split_frames
from corpusmill.session import ensure_importable, full_path
from corpusmill.sources.clip_files import store_sound
from corpusmill.sources.downloads import list_files
from corpusmill.sources.places import place

#: Frames that one range of a file has: about 8 minutes, 16 MB.
RANGE_FRAMES = 1 << 14
#: Bytes of a segment that are read at a time.
PIECE = 1 << 24
#: Segments that are passed on at a time.
SEGMENTS = 4096


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            fs, where = place(path)
            with fs.open_input_file(where) as source:
                info = read_header(lambda at, n: source.read_at(n, at), source.size())
            error = info["error"] or (None if info["rate"] == TARGET_RATE else "rate not 16000")
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([path], pa.string()), "first_byte": pa.array([info["data_offset"]], pa.int64()),
                "frames": pa.array([(info["data_bytes"] or 0) // FRAME_BYTES], pa.int64()), "error": pa.array([error], pa.string())})


def wave_files(spark: SparkSession, folder: str, ending: str = ".wav") -> DataFrame:
    """path, first_byte (of the samples), frames and error of every WAVE file below ``folder``."""
    ensure_importable(spark)
    return list_files(spark, folder, ending).repartition("path").mapInArrow(
        _headers, "path string, first_byte long, frames long, error string")


def frame_loudness(files: DataFrame, range_frames: int = RANGE_FRAMES) -> DataFrame:
    """path, first_byte, at and loud for every range of the usable files: a byte a frame, from frame ``at`` on."""
    ranges = files.where("error IS NULL AND frames > 0").select("path", "first_byte", "frames", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("frames") - 1, F.lit(range_frames).cast("long"))).alias("at"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, first_byte, frames, at in rows.itertuples(index=False):
                fs, where = place(path)
                with fs.open_input_file(where) as source:
                    pcm = source.read_at(min(range_frames, frames - at) * FRAME_BYTES, first_byte + at * FRAME_BYTES)
                yield pd.DataFrame({"path": [path], "first_byte": [first_byte], "at": [at], "loud": [loudness(memoryview(pcm)).tobytes()]})

    return ranges.repartition("path", "at").mapInPandas(read, "path string, first_byte long, at long, loud binary")


def _pieces(fs: pafs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    with fs.open_input_file(path) as source:
        for at in range(start, end, PIECE):
            yield source.read_at(min(PIECE, end - at), at)


def split_files(spark: SparkSession, folder: str, out_dir: str, range_frames: int = RANGE_FRAMES) -> DataFrame:
    """file, segment_idx, start_time, end_time, level and clip_id of the speech segments of all WAVE files below ``folder``.

    ``folder`` may be any path that Spark can read.  Segments are those of
    :func:`corpusmill.operators.audio.split_recordings` for a recording as long as the file; it makes no difference how
    the file is divided into ranges.  Each distinct segment's sound is written once to ``out_dir``, named by its
    ``clip_id``.  Files that aren't 16 kHz mono 16-bit WAVE give no rows; :func:`wave_files` says what is wrong with them.
    """
    sounds = full_path(spark, out_dir)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranges = (x for rows in batches for x in zip(rows["path"], rows["first_byte"], rows["loud"]))
        for (path, first_byte), parts in groupby(ranges, itemgetter(0, 1)):
            found = enumerate(split_frames(np.frombuffer(loud, np.uint8) for _, _, loud in parts))
            for some in batched(found, SEGMENTS):
                yield pd.DataFrame([(path, first_byte, k, *segment) for k, segment in some],
                                   columns=["path", "first_byte", "segment_idx", "start_ms", "end_ms", "level"])

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, base = place(sounds)
        out.create_dir(base, recursive=True)
        for rows in batches:
            names = []
            for path, first_byte, start_ms, end_ms in rows[["path", "first_byte", "start_ms", "end_ms"]].itertuples(index=False):
                fs, where = place(path)
                start, end = (first_byte + ms * FRAME_BYTES // FRAME_MS for ms in (start_ms, end_ms))
                digest = hashlib.md5()
                for piece in _pieces(fs, where, start, end):
                    digest.update(piece)
                names.append(digest.hexdigest() + ".mp3")
                header = wav_header(end - start)
                store_sound(out, base, names[-1], ".wav", (x for part in ([header], _pieces(fs, where, start, end)) for x in part),
                            len(header) + end - start)
            yield pd.DataFrame({"file": rows["path"].str.rsplit("/", n=1).str[-1], "segment_idx": rows["segment_idx"],
                                "start_time": rows["start_ms"] / 1000, "end_time": rows["end_ms"] / 1000, "level": rows["level"], "clip_id": names})

    ranges = frame_loudness(wave_files(spark, folder), range_frames)
    segments = ranges.repartition("path").sortWithinPartitions("path", "at").mapInPandas(
        cut, "path string, first_byte long, segment_idx int, start_ms long, end_ms long, level int")
    return segments.repartition("path", "segment_idx").mapInPandas(
        store, "file string, segment_idx int, start_time double, end_time double, level int, clip_id string")

"""Speech segments of live recordings, cut while their frames are still arriving.

Frames may come in any order, in any number of batches and more than once.  For
each recording Spark keeps, between batches, the frames from which the detector
still has something to find: those of the open segment, or the last few of a
pause.  A segment is closed as soon as all frames up to its end are there at all
levels; what lies behind that is worked out anew with each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from corpusmill.operators.segment import BUFFER, DEEPEST_LEVEL, FRAME_MS, Track, resplit
from corpusmill.session import ensure_importable
from corpusmill.streaming.corpus import write_batch_once

LEVELS = range(DEEPEST_LEVEL + 1)
#: Frames that travel together.
WORD = 64
_PACKED = "audio_id long, word long, frames binary"
_PIECES = "array<struct<start_ms:long,end_ms:long,level:int>>"
_FOUND = f"audio_id long, first_idx int, closed {_PIECES}, open {_PIECES}"
_STATE = "first long, n_closed int, frames binary"


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames' bytes, joined for every :data:`WORD` of them."""
    for rows in batches:
        rows = rows.assign(word=rows["frame_idx"] // WORD)
        packed = []
        for (audio_id, word), part in rows.groupby(["audio_id", "word"]):
            frames = np.zeros(WORD, np.uint8)
            np.bitwise_or.at(frames, part["frame_idx"].to_numpy() % WORD, part["bits"].to_numpy(np.uint8))
            packed.append((audio_id, word, frames.tobytes()))
        yield pd.DataFrame(packed, columns=["audio_id", "word", "frames"])


def _tracks(first: int, frames: np.ndarray) -> dict[int, Track]:
    held = {level: np.flatnonzero(frames >> level & 1) for level in LEVELS}
    return {level: Track(first + at, (frames[at] >> (4 + level) & 1).astype(bool)) for level, at in held.items()}


def advance(first: int, frames: np.ndarray) -> tuple[list, list, int]:
    """Segments that no later frame can change, those found behind them for now, and the first frame still needed."""
    missing = np.flatnonzero(frames & 15 != 15)
    end = int(missing[0]) if len(missing) else len(frames)
    whole = _tracks(first, frames[:end])
    spans = whole[0].segments()
    closed = [span for span in spans if span[1] < (first + end) * FRAME_MS]
    settled = closed[-1][1] if closed else -1
    if len(spans) > len(closed):
        needed = spans[-1][0] // FRAME_MS
    else:
        needed = max(first, settled // FRAME_MS + 1, first + end - BUFFER + 1)
    final = [piece for piece in resplit(whole) if piece[1] <= settled]
    return final, resplit(_tracks(needed, frames[needed - first:])), needed


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first, n_closed, held = state.get if state.exists else (0, 0, b"")
    frames = np.frombuffer(held, np.uint8).copy()
    for rows in batches:
        for word, new in zip(rows["word"], rows["frames"]):
            at = int(word) * WORD - first
            new = np.frombuffer(new, np.uint8)[max(0, -at):]
            at = max(0, at)
            # Copies of frames from before ``first`` come too late to matter.
            if len(new):
                frames = np.pad(frames, (0, max(0, at + len(new) - len(frames))))
                frames[at: at + len(new)] |= new
    frames = frames[: np.flatnonzero(frames).max(initial=-1) + 1]
    closed, still_open, needed = advance(first, frames)
    state.update((needed, n_closed + len(closed), frames[needed - first:].tobytes()))
    as_rows = lambda found: [{"start_ms": s, "end_ms": e, "level": level} for s, e, level in found]
    yield pd.DataFrame({"audio_id": [key[0]], "first_idx": [n_closed], "closed": [as_rows(closed)], "open": [as_rows(still_open)]})


def run_segment_stream(frames: DataFrame, work: str) -> None:
    """Take in all detector frames available now; a later run with the same ``work`` folder goes on from there."""
    ensure_importable(frames.sparkSession)
    # A frame's byte has bit ``level`` if the level has a decision, and bit ``4 + level`` if that is speech.
    bits = F.expr("shiftleft(if(is_speech, 17, 1), level)")
    usable = frames.where(F.col("audio_id").isNotNull() & (F.col("frame_idx") >= 0) & F.col("level").isin(*LEVELS)).select(
        "audio_id", "frame_idx", bits.alias("bits"))
    found = usable.mapInPandas(_pack, _PACKED).groupBy("audio_id").applyInPandasWithState(
        _follow, _FOUND, _STATE, "update", GroupStateTimeout.NoTimeout)
    query = (found.writeStream.outputMode("update").foreachBatch(lambda batch, i: write_batch_once(batch, f"{work}/found", i))
             .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def segments_so_far(spark: SparkSession, work: str, closed_only: bool = False) -> DataFrame:
    """audio_id, segment_idx, start_ms, end_ms and level of all segments found; open ones end with the last frame so far."""
    found = spark.read.schema(f"{_FOUND}, batch_id long").parquet(f"{work}/found")
    listed = lambda rows, name: rows.select("audio_id", "first_idx", F.posexplode(name).alias("at", "s")).select(
        "audio_id", (F.col("first_idx") + F.col("at")).cast("int").alias("segment_idx"), "s.*")
    closed = listed(found, "closed")
    if closed_only:
        return closed
    latest = found.groupBy("audio_id").agg(F.max_by(F.struct((F.col("first_idx") + F.size("closed")).alias("first_idx"), "open"), "batch_id").alias("x"))
    return closed.union(listed(latest.select("audio_id", "x.*"), "open"))

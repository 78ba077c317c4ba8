"""Speech segmentation of per-frame detector decisions, with re-splitting of long segments.

A detector starts silent.  It changes its state at the frame that completes
6 frames of the other kind among the 10 latest since its last change; a
segment then starts with the oldest of those 10, or ends before the frame
that closes it.

Frames are packed into 64-bit words before anything is shuffled, so a
recording travels as two words for every 64 frames of a level, and frames
stored twice fall together.  One task then segments a recording at all levels.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.session import ensure_importable

FRAME_MS = 30
BUFFER = 10
TRIGGER = 6
MAX_SEGMENT_MS = 15000
DEEPEST_LEVEL = 3


def frame_words(vad_frames: DataFrame) -> DataFrame:
    """``(audio_id, level, word, held, speech)``: one bit per frame that exists, and one per speech frame.

    Bit ``b`` of word ``w`` stands for frame ``64 * w + b``.  A frame without a decision is silent; one without a
    number is left out.
    """
    bit = F.expr("shiftleft(1L, frame_idx & 63)")
    return vad_frames.where(F.col("frame_idx").isNotNull()).groupBy(
        "audio_id", "level", F.shiftright("frame_idx", 6).alias("word")).agg(
        F.bit_or(bit).alias("held"), F.bit_or(F.when(F.col("is_speech"), bit).otherwise(F.lit(0).cast("long"))).alias("speech"))


def _crowded(speech: np.ndarray, kind: bool) -> tuple[list[int], list[int]]:
    """First and last positions of every TRIGGER successive frames of a kind that fit into the buffer."""
    at = np.flatnonzero(speech == kind)
    first, last = at[: max(0, len(at) - TRIGGER + 1)], at[TRIGGER - 1:]
    near = last - first < BUFFER
    return first[near].tolist(), last[near].tolist()


class Track:
    """The frames of one recording at one level, in order."""

    def __init__(self, frames: np.ndarray, speech: np.ndarray):
        self.frames, self.speech = frames, speech

    @classmethod
    def unpack(cls, words: pd.DataFrame) -> Track:
        words = words.sort_values("word")
        held, speech = (np.unpackbits(words[name].to_numpy("<i8").view(np.uint8), bitorder="little").astype(bool)
                        for name in ("held", "speech"))
        at = np.flatnonzero(held)
        return cls(words["word"].to_numpy(np.int64)[at >> 6] * 64 + (at & 63), speech[at])

    def between(self, start_ms: int, end_ms: int) -> Track:
        part = slice(*np.searchsorted(self.frames, [start_ms // FRAME_MS, end_ms // FRAME_MS]))
        return Track(self.frames[part], self.speech[part])

    def segments(self) -> list[tuple[int, int]]:
        """Start and end in milliseconds; a segment still open at the last frame ends with it."""
        changes = {kind: _crowded(self.speech, kind) for kind in (True, False)}
        found, since = [], 0
        while True:
            first, last = changes[True]
            k = bisect_left(first, since)
            if k == len(first):
                return found
            start = int(self.frames[max(since, last[k] - BUFFER + 1)]) * FRAME_MS
            since = last[k] + 1
            first, last = changes[False]
            k = bisect_left(first, since)
            if k == len(first):
                return [*found, (start, (int(self.frames[-1]) + 1) * FRAME_MS)]
            found.append((start, int(self.frames[last[k]]) * FRAME_MS))
            since = last[k] + 1


def resplit(tracks: dict[int, Track], first: int = 0, deepest: int = DEEPEST_LEVEL,
            max_ms: int = MAX_SEGMENT_MS) -> list[tuple[int, int, int]]:
    """``(start_ms, end_ms, level)`` of one recording's segments in order, from its track at each level."""
    none = Track(np.zeros(0, np.int64), np.zeros(0, bool))
    kept, whole = [], tracks.get(first, none).segments()
    for level in range(first, deepest + 1):
        long = [(s, e) for s, e in whole if e - s > max_ms and level < deepest]
        kept += [(s, e, level) for s, e in whole if e - s <= max_ms or level == deepest]
        whole = [x for s, e in long for x in tracks.get(level + 1, none).between(s, e).segments()]
    return sorted(kept)


class Splitter:
    """:func:`resplit` for frames that arrive in order and without gaps, of which only the latest are held.

    A frame is given as the number of levels at which it is speech.  As soon as an open segment is too long for its
    level, its frames go on to a splitter of the next level, so not even a segment is ever held as a whole.
    """

    def __init__(self, first: int = 0, level: int = 0):
        self.level, self.first, self.held = level, first, np.zeros(0, np.uint8)
        #: The first frame since the latest change, and where the open segment starts.
        self.since, self.start = first, None
        self.deeper: Splitter | None = None

    @property
    def end(self) -> int:
        return self.first + len(self.held)

    def _go_deeper(self, end: int, closed: bool) -> Iterator[tuple[int, int, int]]:
        self.deeper = self.deeper or Splitter(self.start, self.level + 1)
        yield from self.deeper.add(self.held[self.deeper.end - self.first: end - self.first], closed)

    def _too_long(self, end: int) -> bool:
        return self.level < DEEPEST_LEVEL and (end - self.start) * FRAME_MS > MAX_SEGMENT_MS

    def _close(self, end: int) -> Iterator[tuple[int, int, int]]:
        if self._too_long(end):
            yield from self._go_deeper(end, True)
        else:
            yield self.start * FRAME_MS, end * FRAME_MS, self.level
        self.start = self.deeper = None

    def add(self, loud: np.ndarray, closed: bool = False) -> Iterator[tuple[int, int, int]]:
        """``(start_ms, end_ms, level)`` of the segments that these frames complete; ``closed`` says that no more follow."""
        self.held = np.concatenate([self.held, loud])
        changes = {kind: _crowded(self.held > self.level, kind) for kind in (True, False)}
        while True:
            first, last = changes[self.start is None]
            k = bisect_left(first, self.since - self.first)
            if k == len(first):
                break
            change = self.first + last[k]
            if self.start is None:
                self.start = max(self.since, change - BUFFER + 1)
            else:
                yield from self._close(change)
            self.since = change + 1
        needed = max(self.since, self.end - BUFFER + 1)
        if self.start is not None:
            if closed:
                yield from self._close(self.end)
            elif self._too_long(self.end):
                yield from self._go_deeper(self.end, False)
            elif self.level < DEEPEST_LEVEL:
                needed = self.start
        self.first, self.held = needed, self.held[needed - self.first:]


def split_frames(parts: Iterable[np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """What :func:`resplit` finds in a recording whose frames come in parts; it makes no difference how they are divided."""
    whole = Splitter()
    for loud in parts:
        yield from whole.add(loud)
    yield from whole.add(np.zeros(0, np.uint8), True)


def _segment_levels(vad_frames: DataFrame, first: int, deepest: int, max_ms: int) -> DataFrame:
    """Segments of level ``first``; longer ones than ``max_ms`` give way to those found in them a level deeper."""
    ensure_importable(vad_frames.sparkSession)

    def segment(words: pd.DataFrame) -> pd.DataFrame:
        tracks = {level: Track.unpack(part) for level, part in words.groupby("level")}
        out = pd.DataFrame(resplit(tracks, first, deepest, max_ms), columns=["start_ms", "end_ms", "level"])
        return out.assign(audio_id=words["audio_id"].iloc[0], segment_idx=range(len(out)))

    wanted = vad_frames.where(F.col("level").between(first, deepest) & F.col("audio_id").isNotNull())
    return frame_words(wanted).groupBy("audio_id").applyInPandas(
        segment, "audio_id long, segment_idx int, start_ms long, end_ms long, level int")


def speech_segments(vad_frames: DataFrame, level: int = 0) -> DataFrame:
    """Segments of one detector level over each whole recording."""
    return _segment_levels(vad_frames, level, level, MAX_SEGMENT_MS).drop("level")


def segment_recordings(vad_frames: DataFrame, max_ms: int = MAX_SEGMENT_MS, deepest: int = DEEPEST_LEVEL) -> DataFrame:
    """Level-0 segments, with any longer than ``max_ms`` re-split at stricter levels.

    Segments of the deepest level stay at any length.  A long segment in which the next level finds no speech goes.
    """
    return _segment_levels(vad_frames, 0, deepest, max_ms)


def speech_ratio(vad_frames: DataFrame) -> DataFrame:
    """Share of speech frames per recording and level."""
    total = lambda name: F.sum(F.bit_count(name)).cast("bigint")
    agg = frame_words(vad_frames).groupBy("audio_id", "level").agg(
        total("held").alias("frames"), total("speech").alias("speech_frames"))
    return agg.withColumn("ratio", F.col("speech_frames") / F.col("frames"))


def segment_stats(segments: DataFrame, max_ms: int = MAX_SEGMENT_MS) -> DataFrame:
    """Per recording: segment count, speech time, longest segment, segments over the limit, deepest level."""
    length = F.col("end_ms") - F.col("start_ms")
    return segments.groupBy("audio_id").agg(
        F.count(F.lit(1)).alias("segments"), F.sum(length).cast("bigint").alias("speech_ms"),
        F.max(length).cast("bigint").alias("longest_ms"), F.count(F.when(length > max_ms, 1)).alias("over_limit"),
        F.max("level").cast("int").alias("deepest_level"))

"""Speech segmentation: worked examples and agreement with a sequential version on the tables."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill.operators import segment
from corpusmill.schemas import VAD_FRAMES
from corpusmill.sources.tables import Tables
from tests import brute

V, S = True, False


def frames_df(spark, flags_by_audio, level=0):
    rows = []
    for audio_id, flags in flags_by_audio.items():
        rows += [(audio_id, level, i, f) for i, f in enumerate(flags)]
    return spark.createDataFrame(rows, VAD_FRAMES)


CASES = [
    ([S] * 10 + [V] * 20 + [S] * 10, [(180, 1050)]),
    ([V] * 6, [(0, 180)]),
    ([V] * 5 + [S] * 10, []),
    ([V, S] * 10, []),
    ([V] * 10 + [S] * 5 + [V] * 10, [(0, 750)]),
    ([V] * 10 + [S] * 6 + [V] * 10, [(0, 450), (480, 780)]),
]


@pytest.mark.parametrize("flags,expected", CASES)
def test_worked_examples(spark, flags, expected):
    got = segment.speech_segments(frames_df(spark, {1: flags})).orderBy("segment_idx").collect()
    assert [(r.start_ms, r.end_ms) for r in got] == expected
    assert [r.segment_idx for r in got] == list(range(len(expected)))


def test_chunks_cross_blocks_and_long_runs(spark):
    # A recording long enough to span several frame blocks, with long speech
    # and pauses, runs too short to sync, and a segment open at the end.
    pattern = ([V] * 700 + [S] * 40 + [V, S, V, V, S] * 900 + [S] * 30 + [V] * 5000 + [S] * 3 + [V] * 2500)
    got = segment.speech_segments(frames_df(spark, {7: pattern})).orderBy("segment_idx").collect()
    assert [(r.start_ms, r.end_ms) for r in got] == brute.segments(pattern)


def test_resplit_examples(spark):
    def run(levels):
        rows = []
        for lvl, flags in enumerate(levels):
            rows += [(1, lvl, i, f) for i, f in enumerate(flags)]
        df = spark.createDataFrame(rows, VAD_FRAMES)
        return [(r.start_ms, r.end_ms, r.level) for r in segment.segment_recordings(df).orderBy("segment_idx").collect()]

    assert run([[V] * 500] * 4) == [(0, 15000, 0)]
    assert run([[V] * 501] * 4) == [(0, 15030, 3)]
    lvl1 = [V] * 300 + [S] * 100 + [V] * 300
    assert run([[V] * 700, lvl1, lvl1, lvl1]) == [(0, 9150, 1), (11880, 21000, 1)]
    assert run([[V] * 600, [S] * 600, [S] * 600, [S] * 600]) == []


def test_stats_and_ratio(spark):
    frames = frames_df(spark, {1: [V] * 501 + [S] * 20 + [V] * 10, 2: [S] * 30})
    stricter = [frames_df(spark, {1: [V] * 501 + [S] * 30}, level) for level in (1, 2, 3)]
    every = frames.union(frames)
    for more in stricter:
        every = every.union(more)
    # The long segment ends at the sixth silent frame, which is frame 506.
    rows = segment.segment_stats(segment.segment_recordings(every)).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 506 * 30 + 14 * 30, 506 * 30, 1, 3)]
    ratios = {(r.audio_id, r.level): (r.frames, r.speech_frames, r.ratio) for r in segment.speech_ratio(every).collect()}
    assert ratios[1, 0] == (531, 511, 511 / 531) and ratios[2, 0] == (30, 0, 0.0)


def test_no_frames(spark):
    assert segment.segment_recordings(frames_df(spark, {1: [V]}).limit(0)).count() == 0


def _by_recording(spark, root):
    rows = Tables(spark, root).vad_frames.distinct().collect()
    levels = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        levels[r.audio_id][r.level][r.frame_idx] = r.is_speech
    out = {}
    for audio_id, per in levels.items():
        n = max(len(v) for v in per.values())
        out[audio_id] = [[per[lvl][i] for i in range(n)] for lvl in range(4)]
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_tables_match_sequential_rule(spark, request, which):
    root = request.getfixturevalue(which)
    recs = _by_recording(spark, root)
    vad = Tables(spark, root).vad_frames
    got = defaultdict(list)
    for r in segment.segment_recordings(vad).orderBy("audio_id", "segment_idx").collect():
        got[r.audio_id].append((r.start_ms, r.end_ms, r.level))
    expected = {a: brute.resplit(levels) for a, levels in recs.items()}
    expected = {a: v for a, v in expected.items() if v}
    assert dict(got) == expected
    level0 = defaultdict(list)
    for r in segment.speech_segments(vad, 0).orderBy("audio_id", "segment_idx").collect():
        level0[r.audio_id].append((r.start_ms, r.end_ms))
    assert dict(level0) == {a: brute.segments(l[0]) for a, l in recs.items() if brute.segments(l[0])}


@pytest.mark.parametrize("loud", [0, 1, 4])
def test_days_of_sound_are_never_held_as_a_whole(loud):
    part = np.full(1 << 14, loud, np.uint8)
    tracemalloc.start()
    found = list(segment.split_frames(part for _ in range(40)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == ([(0, 40 * len(part) * 30, 3)] if loud == 4 else [])
    assert most < 10e6

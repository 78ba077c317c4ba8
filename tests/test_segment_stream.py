"""Segments cut from arriving frames equal those of whole recordings, however the frames are divided."""

import random

import numpy as np
import pytest

from corpusmill.operators.segment import resplit, segment_recordings
from corpusmill.plans.streams import stream_segments
from corpusmill.sources.tables import Tables, stream_files
from corpusmill.streaming.segments import _tracks, advance, run_segment_stream, segments_so_far


def _rows(df):
    return sorted(map(tuple, df.select("audio_id", "segment_idx", "start_ms", "end_ms", "level").collect()))


def test_state_keeps_only_what_is_needed():
    rng = random.Random(3)
    for _ in range(60):
        runs = [[rng.choice([0, 0, 1, 3, 7, 15])] * rng.choice([2, 5, 9, 40, 700]) for _ in range(30)]
        frames = np.array([15 + 16 * speech for run in runs for speech in run], np.uint8)
        first, held, closed, longest = 0, np.zeros(0, np.uint8), [], 0
        while len(frames):
            n = rng.randrange(1, 400)
            held, frames = np.r_[held, frames[:n]], frames[n:]
            final, still_open, needed = advance(first, held)
            closed, held, first = closed + final, held[needed - first:], needed
            assert len(held) < 10 or _tracks(0, held)[0].segments()
        whole = np.array([15 + 16 * speech for run in runs for speech in run], np.uint8)
        assert closed + still_open == resplit(_tracks(0, whole))


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_any_division_gives_the_same_segments(spark, odd, tmp_path, files_per_batch):
    frames = Tables(spark, odd).vad_frames
    want = _rows(segment_recordings(frames))
    inbox, work = tmp_path / "inbox", str(tmp_path / "work")
    inbox.mkdir()
    parts = frames.union(frames.sample(0.2, 5)).randomSplit([1.0] * 5, seed=files_per_batch)
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part-{k}"))
        next((tmp_path / f"part-{k}").glob("*.parquet")).rename(inbox / f"{k}.parquet")
        if k != 1:
            run_segment_stream(stream_files(spark, "vad_frames", str(inbox), files_per_batch=files_per_batch), work)
    assert _rows(segments_so_far(spark, work)) == want
    assert set(_rows(segments_so_far(spark, work, closed_only=True))) < set(want)


def test_one_batch_gives_the_same_segments(spark, sf01, tmp_path):
    want = _rows(segment_recordings(Tables(spark, sf01).vad_frames))
    for _ in range(2):
        assert _rows(stream_segments(spark, sf01, str(tmp_path))) == want

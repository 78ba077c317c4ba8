"""Clips of several models made one corpus, against trying every choice."""

import random
from itertools import combinations

import pytest

from corpusmill.operators.combine import combine_models, heaviest
from corpusmill.operators.merge import KEYED_COLUMNS
from corpusmill.schemas import CLIPS
from corpusmill.sources.tables import Tables


def every_choice(spans):
    """The best choice of ``(end, start, weight)`` spans, found by trying all."""
    free = lambda chosen: all(a[0] <= b[1] or b[0] <= a[1] for a, b in combinations([spans[i] for i in chosen], 2))
    choices = [c for n in range(len(spans) + 1) for c in combinations(range(len(spans)), n) if free(c)]
    return list(min(choices, key=lambda c: (-sum(spans[i][2] for i in c), c[::-1])))


def test_heaviest_equals_trying_every_choice():
    rng = random.Random(3)
    for _ in range(300):
        starts = [rng.randrange(12) for _ in range(rng.randrange(9))]
        spans = sorted((s + rng.randrange(1, 6), s, rng.randrange(1, 4)) for s in starts)
        ends, starts, weights = zip(*spans) if spans else ((), (), ())
        assert heaviest(starts, ends, weights) == every_choice(spans)


def _clip(model, seq, start, end, confidence, text="gair", audio_id=1):
    return (audio_id, f"{model}{seq}", text, start, end, None if end is None else end - start, model, confidence, "cy", True, 1.0, seq, "1")


def test_surest_clips_without_overlap(spark):
    nan, inf = float("nan"), float("inf")
    clips = [_clip("a", 0, 0.0, 10.0, 0.5), _clip("b", 0, 0.0, 4.0, 0.9), _clip("b", 1, 4.0, 10.0, 0.4), _clip("b", 1, 4.0, 10.0, 0.4),
             _clip("a", 1, 50.0, 70.0, 0.5), _clip("b", 2, 59.0, 61.0, 1.0), _clip("b", 3, 69.0, 80.0, 1.0),
             _clip("a", 2, 200.0, 201.0, None), _clip("a", 3, 200.0, 201.0, 1.5), _clip("a", 4, 200.0, nan, 0.5), _clip("a", 5, 200.0, inf, 0.5),
             _clip("a", 6, 200.0, None, 0.5), _clip("a", 7, 200.0, 201.0, 0.5, "　"), _clip("a", 8, 201.0, 200.0, 0.5),
             _clip("a", 0, 1.0, 2.0, 0.5, audio_id=None)]
    got = combine_models(spark.createDataFrame(clips, CLIPS))
    assert got.columns == KEYED_COLUMNS
    assert sorted((r.audio_source_id or 0, r.clip_id) for r in got.collect()) == [(0, "a0"), (1, "b0"), (1, "b1"), (1, "b2"), (1, "b3")]
    assert combine_models(spark.createDataFrame([], CLIPS)).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_parts_give_what_whole_recordings_give(spark, request, which):
    clips = Tables(spark, request.getfixturevalue(which)).clips
    got = combine_models(clips).collect()
    recordings = {}
    for r in {(r.audio_source_id, r.model_name, r.clip_seq): r for r in clips.where("confidence > 0 AND confidence <= 1").collect()}.values():
        weight = int((r.end_time - r.start_time) * 1000 + 0.5) * int(r.confidence * 1000 + 0.5)
        if r.transcript and r.transcript.strip() and weight > 0:
            recordings.setdefault(r.audio_source_id, []).append((r.end_time, r.model_name, r.clip_seq, r.start_time, weight))
    want = set()
    for audio_id, rows in recordings.items():
        ends, models, seqs, starts, weights = zip(*sorted(rows))
        want |= {(audio_id, models[i], seqs[i]) for i in heaviest(starts, ends, weights)}
    assert len(got) == len(want) and {(r.audio_source_id, r.model_name, r.clip_seq) for r in got} == want
    assert sorted(map(repr, combine_models(spark.createDataFrame(got, clips.select(*KEYED_COLUMNS).schema)).collect())) == sorted(map(repr, got))

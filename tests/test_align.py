"""Words and clips from timed characters: worked examples and agreement with a sequential version."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.operators import align
from corpusmill.sources.tables import Tables
from tests import brute

CHAR = T.ArrayType(T.StructType([T.StructField("ch", T.StringType()), T.StructField("ts", T.DoubleType())]))
WORD = T.ArrayType(T.StructType([T.StructField("word", T.StringType()), T.StructField("start", T.DoubleType()),
                                 T.StructField("end", T.DoubleType())]))


def run_words(spark, chars, step):
    df = spark.createDataFrame([(chars, step)], T.StructType([T.StructField("c", CHAR), T.StructField("step", T.DoubleType())]))
    row = df.select(align.words_of(F.col("c"), F.col("step")).alias("w")).first()
    return [(w.word, w.start, w.end) for w in row.w]


def run_clips(spark, words, max_words=14, max_seconds=15.0):
    df = spark.createDataFrame([(words,)], T.StructType([T.StructField("w", WORD)]))
    row = df.select(align.clips_of(F.col("w"), max_words, max_seconds).alias("k")).first()
    return [(k.transcript, k.start_time, k.end_time, k.n_words) for k in row.k]


@pytest.mark.parametrize("text,times,expected", [
    ("da i", [1.00, 1.04, 1.10, 1.20], [("da", 1.00, 1.10), ("i", 1.20, 1.22)]),
    ("a bc", [1.00, 1.10, 1.20, 1.30], [("a", 1.00, 1.10), ("bc", 1.20, 1.30)]),
    (" a", [20.00, 20.10], [("", 0.0, 20.00), ("a", 20.10, 20.12)]),
    ("a  b", [1.00, 1.10, 1.20, 1.30], [("a", 1.00, 1.10), ("", 1.00, 1.20), ("b", 1.30, 1.32)]),
    ("a ", [1.00, 1.10], [("a", 1.00, 1.10)]),
])
def test_word_examples(spark, text, times, expected):
    got = run_words(spark, list(zip(text, times)), 0.02)
    assert [(w, round(s, 6), round(e, 6)) for w, s, e in got] == [(w, round(s, 6), round(e, 6)) for w, s, e in expected]


def test_unknown_token_stays_one_entry(spark):
    got = run_words(spark, [("<unk>", 1.0), ("a", 1.1), (" ", 1.2)], 0.02)
    assert got == [("<unk>a", 1.0, 1.2)]


def _sizes(clips):
    return [n for _, _, _, n in clips]


def test_clip_examples(spark):
    w31 = [(f"w{i}", i * 0.1, i * 0.1 + 0.05) for i in range(31)]
    assert _sizes(run_clips(spark, w31)) == [15, 15, 1]
    assert _sizes(run_clips(spark, [("a", 0.0, 0.1), ("b", 15.0, 15.05), ("c", 15.1, 15.2)])) == [2, 1]
    starts = [0, 10, 16, 31, 32]
    assert _sizes(run_clips(spark, [(f"x{s}", float(s), s + 0.5) for s in starts])) == [2, 2, 1]
    blank_first = run_clips(spark, [("", 0.0, 20.0), ("a", 20.1, 20.12)])
    assert [t for t, *_ in blank_first] == ["", "a"]
    assert run_clips(spark, []) == []


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_tables_match_sequential_rules(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    seg = align.with_vocabulary(t.beam_results, t.vocabulary).select(
        "audio_id", "segment_idx", align.best_chars().alias("c"), align.step_seconds().alias("step")).collect()
    expected_words, expected_clips = {}, {}
    for r in seg:
        ws = brute.words([(c.ch, c.ts) for c in r.c], r.step)
        expected_words[(r.audio_id, r.segment_idx)] = ws
        expected_clips[(r.audio_id, r.segment_idx)] = brute.pack(ws)
    got_words = {}
    for r in align.assemble_words(t.beam_results, t.vocabulary).orderBy("audio_id", "segment_idx", "word_idx").collect():
        got_words.setdefault((r.audio_id, r.segment_idx), []).append((r.word, r.start, r.end))
    assert got_words == {k: v for k, v in expected_words.items() if v}
    got_clips = {}
    for r in align.pack_clips(t.beam_results, t.vocabulary).orderBy("audio_id", "segment_idx", "clip_idx").collect():
        got_clips.setdefault((r.audio_id, r.segment_idx), []).append((r.transcript, r.start_time, r.end_time, r.n_words))
    assert got_clips == {k: v for k, v in expected_clips.items() if v}


def test_clips_from_beams_numbering(spark, sf01):
    t = Tables(spark, sf01)
    rows = align.clips_from_beams(t.beam_results, t.vocabulary).collect()
    by_rec = {}
    for r in rows:
        by_rec.setdefault((r.audio_source_id, r.model_name), []).append(r)
        assert r.transcript.strip() != ""
        assert r.duration == r.end_time - r.start_time
    for recs in by_rec.values():
        assert sorted(r.clip_seq for r in recs) == list(range(len(recs)))
    packed = align.pack_clips(t.beam_results, t.vocabulary).collect()
    assert len(rows) == sum(1 for p in packed if p.transcript.strip())

"""Official words find the clips in which they are spoken."""

import random

from corpusmill.operators.correct import (BLOCK, correct_transcripts, corrected_texts, edits_to_starts, heard_clips, longest_rise, sure_starts,
                                          text_parts)
from corpusmill.schemas import CLIPS
from tests.test_merge import plain_edits


def test_edits_to_every_start():
    rng = random.Random(2)
    for _ in range(60):
        a, b = ([rng.randrange(5) for _ in range(rng.choice([0, 1, 8, 70]))] for _ in "ab")
        assert edits_to_starts(a, b).tolist() == [plain_edits(a[:i], b) for i in range(len(a) + 1)]


def test_shares_of_the_official_words():
    clips = [["bore", "da", "bawb"], [], ["croeso", "i'r", "cyfarfod"]]
    assert corrected_texts("Bore da, bawb. Croeso i'r cyfarfod".split(), clips) == ["Bore da, bawb.", None, "Croeso i'r cyfarfod"]
    assert corrected_texts(["da", "croesi"], clips) == ["da", None, "croesi"]
    assert corrected_texts([], clips) == [None] * 3 and corrected_texts(["a", "b"], [[], []]) == ["a b", None]


def test_long_texts_keep_every_word():
    rng = random.Random(5)
    words = [f"w{rng.randrange(300)}" for _ in range(5000)]
    clips = [words[i:i + 8] for i in range(0, 5000, 8)]
    official = [w for w in words if rng.random() > 0.1]
    texts = corrected_texts(official, clips)
    assert " ".join(t for t in texts if t) == " ".join(official)


def test_copies_missing_texts_and_blanks(spark):
    row = lambda i, seq, text, model="m": (i, "x", text, 0.0, 1.0, 1.0, model, 0.9, "cy", True, 1.0, seq, "1")
    clips = [row(1, 1, "pawb yma"), row(1, 0, "dyma  ni"), row(1, 0, "dyma  ni"), row(1, 2, None), row(2, 0, "dim"), row(None, 0, "neb", None)]
    official = spark.createDataFrame([(1, "m", "Dyma ni bawb yma"), (None, None, "Neb")], "audio_source_id long, model_name string, text string")
    got = correct_transcripts(spark.createDataFrame(clips, CLIPS), official)
    assert got.columns == ["audio_source_id", "model_name", "clip_seq", "transcript", "corrected"]
    assert {tuple(r) for r in got.collect()} == {(1, "m", 0, "dyma  ni", "Dyma ni"), (1, "m", 1, "pawb yma", "bawb yma"), (1, "m", 2, None, None),
                                                (2, "m", 0, "dim", None), (None, None, 0, "neb", "Neb")} and got.count() == 5


def test_long_recordings_are_compared_in_pieces(spark):
    rng = random.Random(8)
    words = [[f"w{rng.randrange(900)}" for _ in range(rng.randrange(1, 12))] for _ in range(20 * BLOCK)]
    said = [[("x" + w if rng.random() < 0.1 else w) for w in clip if rng.random() > 0.1] for clip in words]
    clips = spark.createDataFrame([(i, "x", " ".join(w), 0.0, 1.0, 1.0, "m", 0.9, "cy", True, 1.0, seq, "1")
                                   for i in (1, None) for seq, w in enumerate(words)], CLIPS)
    official = spark.createDataFrame([(i, "m", " ".join(w for clip in said for w in clip)) for i in (1, None)], "audio_source_id long, model_name string, text string")
    starts = sorted(r.clip_seq for r in sure_starts(heard_clips(clips), text_parts(official)).where("run.audio_source_id = 1").collect())
    assert max(b - a for a, b in zip([0, *starts], [*starts, len(words)])) <= 4 * BLOCK
    rows = correct_transcripts(clips, official).collect()
    assert len(rows) == 2 * len(words)
    for run in (1, None):
        texts = [r.corrected for r in sorted((r for r in rows if r.audio_source_id == run), key=lambda r: r.clip_seq)]
        assert " ".join(filter(None, texts)) == " ".join(w for clip in said for w in clip)
        assert sum(text == (" ".join(w) or None) for text, w in zip(texts, said)) > 0.95 * len(said)


def test_longest_rise():
    places = [5, 1, 2, 9, 3, 3, 4]
    assert longest_rise([]) == [] and [places[i] for i in longest_rise(places)] == [1, 2, 3, 4]

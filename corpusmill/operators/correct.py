"""Correcting clips from a transcript of the whole recording that someone else made, such as official minutes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.operators.compare import plain_word, rises_and_falls
from corpusmill.operators.merge import CLIP_KEY
from corpusmill.operators.rescore import words_in
from corpusmill.session import ensure_checkpoint_dir, ensure_importable

RUN = ("audio_source_id", "model_name")
#: Positions of clips among which one place to cut a long recording is looked for.
BLOCK = 256
#: Recordings of no more blocks are compared as a whole.
WHOLE = 8
#: Characters of an official text that are searched at once.
PART = 1 << 16
#: Words at the start of a clip by which it is found in the official text.
OPENING = 4
#: One opening in so many, picked by its own words, is looked up.
ONE_IN = 4


def edits_to_starts(words: Sequence, text: Sequence) -> np.ndarray:
    """Edits between ``text`` and the first 0, 1, 2, ... of ``words``."""
    n = len(words)
    up, down = (np.unpackbits(np.frombuffer(x.to_bytes(n // 8 + 1, "little"), np.uint8), count=n, bitorder="little").astype(np.int64)
                for x in rises_and_falls(words, text))
    return len(text) + np.concatenate([[0], np.cumsum(up - down)])


def heard_at(official: Sequence[str], heard: Sequence[str]) -> list[int]:
    """For each official word the position of the heard word that it stands for, never falling.

    Equal words at both ends belong together.  The official words between them are halved again and again, and what was
    heard is cut where both halves need the fewest edits; so memory grows only with the number of words.  A word that nothing heard is left for goes with the word before it.
    """
    found = [0] * len(official)
    todo = [(0, len(official), 0, len(heard))] if official else []
    while todo:
        first, last, low, high = todo.pop()
        while first < last and low < high and official[first] == heard[low]:
            found[first] = low
            first, low = first + 1, low + 1
        while first < last and low < high and official[last - 1] == heard[high - 1]:
            found[last - 1] = high - 1
            last, high = last - 1, high - 1
        if first == last:
            continue
        if low == high:
            found[first:last] = [max(low - 1, 0)] * (last - first)
        elif last - first == 1:
            likeness = lambda at: SequenceMatcher(None, official[first], heard[at], False).ratio()
            found[first] = max(range(low, high), key=likeness)
        else:
            middle, part = (first + last) // 2, heard[low:high]
            left = edits_to_starts(part, official[first:middle])
            right = edits_to_starts(part[::-1], official[middle:last][::-1])[::-1]
            cut = low + int(np.argmin(left + right))
            todo += [(first, middle, low, cut), (middle, last, cut, high)]
    return found


def corrected_texts(official: Sequence[str], clips: Sequence[Sequence[str]]) -> list[str | None]:
    """Each clip's share of the official words; joined, they give all of them in order."""
    clip_of = [i for i, words in enumerate(clips) for _ in words] or [0]
    places = heard_at([*map(plain_word, official)], [plain_word(w) for words in clips for w in words])
    texts: list[list[str]] = [[] for _ in clips]
    for word, at in zip(official, places):
        texts[clip_of[at]].append(word)
    return [" ".join(words) if words else None for words in texts]


def numbers_of(words: Sequence[str]) -> np.ndarray:
    """A number for each word, the same wherever the word occurs; letter case and the way that accents are composed don't count."""
    codes, known = pd.factorize(np.array(words, dtype=object))
    return pd.util.hash_array(np.array([plain_word(w) for w in known], dtype=object), categorize=False)[codes]


def openings(numbers: np.ndarray) -> np.ndarray:
    """One number for every ``OPENING`` words in a row, along the last axis."""
    n = max(numbers.shape[-1] - OPENING + 1, 0)
    return sum(numbers[..., k:k + n] * np.uint64(0x9E3779B97F4A7C15 ** (k + 1) % 2 ** 64) for k in range(OPENING)).astype(np.int64)


def longest_rise(places: Sequence) -> list[int]:
    """Which of ``places`` to keep so that each is greater than the one before, and as many as possible stay."""
    ends: list[int] = []
    before: list[int | None] = []
    for i, place in enumerate(places):
        k = bisect_left(ends, place, key=lambda j: places[j])
        before.append(ends[k - 1] if k else None)
        ends[k:k + 1] = [i]
    kept, at = [], ends[-1] if ends else None
    while at is not None:
        kept.append(at)
        at = before[at]
    return kept[::-1]


def heard_clips(clips: DataFrame) -> DataFrame:
    """run, block, clip_seq and transcript of every clip, copies left out."""
    return clips.select(*CLIP_KEY, "transcript").dropDuplicates(CLIP_KEY).select(
        F.struct(*RUN).alias("run"), F.floor(F.col("clip_seq") / BLOCK).alias("block"), "clip_seq", "transcript")


def text_parts(official: DataFrame) -> DataFrame:
    """run, part and text of official texts, cut between words."""
    return official.select(F.struct(*RUN).alias("run"), F.posexplode(F.regexp_extract_all(
        "text", F.lit(rf"(?sU).{{1,{PART}}}\S*"), F.lit(0))).alias("part", "text")).repartition("run", "part")


def sure_starts(heard: DataFrame, parts: DataFrame) -> DataFrame:
    """Clips of long recordings that are known to begin at a certain word of the official text: run, block, clip_seq, part and word.

    They are found by their first words, where these occur once in the text and begin one clip only.  There is at most
    one clip for each block but the first, and both the clips and their places in the text rise.
    """
    long = heard.groupBy("run").agg(F.min("block").alias("first"), F.max("block").alias("last")).where(F.col("last") - F.col("first") >= WHOLE)

    @F.pandas_udf("long")
    def opening(words: pd.Series) -> pd.Series:
        return pd.Series(openings(numbers_of([w for part in words for w in part]).reshape(-1, OPENING))[:, 0])

    @F.pandas_udf("array<struct<word: int, opening: long>>")
    def all_openings(words: pd.Series) -> pd.Series:
        found = (openings(numbers_of(part)) for part in words)
        return pd.Series([[{"word": i, "opening": x[i]} for i in np.flatnonzero(x % ONE_IN == 0)] for x in found], dtype=object)

    begin = F.slice(words_in(F.col("transcript")), 1, OPENING)
    clips = heard.join(long, "run").where(F.col("block") > F.col("first")).select("run", "block", "clip_seq", begin.alias("words")).where(
        F.size("words") == OPENING).withColumn("opening", opening("words")).where(F.col("opening") % ONE_IN == 0)
    text = parts.join(long, "run", "left_semi").select("run", "part", F.inline(all_openings(words_in(F.col("text")))))
    once = lambda rows, *names: rows.groupBy("run", "opening").agg(F.count(F.lit(1)).alias("n"), *(F.min(x).alias(x) for x in names)).where("n = 1").drop("n")
    pairs = once(clips, "block", "clip_seq").join(once(text, "part", "word"), ["run", "opening"])
    first = pairs.groupBy("run", "block").agg(F.min(F.struct("clip_seq", "part", "word")).alias("cut")).select("run.*", "block", "cut.*")

    def rising(cuts: pd.DataFrame) -> pd.DataFrame:
        cuts = cuts.sort_values("clip_seq")
        return cuts.iloc[longest_rise([*zip(cuts["part"], cuts["word"])])]

    return first.groupBy(*RUN).applyInPandas(rising, first.schema).select(F.struct(*RUN).alias("run"), "block", "clip_seq", "part", "word")


def correct_transcripts(clips: DataFrame, official: DataFrame) -> DataFrame:
    """Every clip with ``corrected``, the words of its recording's ``official`` text that are spoken in it.

    ``official`` has one ``text`` for each ``audio_source_id`` and ``model_name``.  Clips without any of its words, and
    those of recordings without a text, get NULL.  Letter case doesn't count when words are compared.  Rows with the
    same recording, model and position are copies and count once.

    A long recording is cut, together with its text, at clips whose first words have one place only in both.  The
    pieces are compared apart from each other, so the work grows with the number of words and is spread over all tasks.
    """
    ensure_importable(clips.sparkSession)
    ensure_checkpoint_dir(clips.sparkSession)
    heard, parts = heard_clips(clips), text_parts(official)
    cuts = sure_starts(heard, parts).checkpoint()

    before = lambda last, *order: F.last(last, True).over(Window.partitionBy("run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    cut_runs = cuts.select("run").distinct()
    # The piece that a block or part begins in is that of the last cut before it.
    blocks = heard.join(cut_runs, "run", "left_semi").select("run", "block").distinct().join(
        cuts.select("run", "block", F.col("clip_seq").alias("cut")), ["run", "block"], "left").withColumn("before", before("cut", "block"))
    piece = F.when(F.col("clip_seq") >= F.col("cut"), F.col("cut")).otherwise(F.col("before"))
    pieces = heard.join(blocks, ["run", "block"], "left").groupBy("run", piece.alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("clip_seq", "transcript"))).alias("clips"))

    begins = cuts.groupBy("run", "part").agg(F.sort_array(F.collect_list(F.struct("word", F.col("clip_seq").alias("piece")))).alias("begins"))
    places = parts.join(cut_runs, "run", "left_semi").select("run", "part").join(begins, ["run", "part"], "left").withColumn(
        "before", before(F.get("begins", F.size("begins") - 1)["piece"], "part"))
    begins = F.concat(F.array(F.struct(F.lit(0).alias("word"), F.col("before").alias("piece"))), F.coalesce("begins", F.array()))
    end = lambda i: F.coalesce(F.get("begins", i + 1)["word"], F.lit(PART))
    share = lambda b, i: F.struct(b["piece"].alias("piece"), F.slice("words", b["word"] + 1, end(i) - b["word"]).alias("words"))
    texts = parts.join(places, ["run", "part"], "left").select("run", "part", words_in(F.col("text")).alias("words"), begins.alias("begins")).select(
        "run", "part", F.inline(F.transform("begins", share)))
    texts = texts.groupBy(F.col("run").alias("_run"), F.col("piece").alias("_piece")).agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("part", "words")))["words"]).alias("_official"))
    known = pieces.join(texts, (F.col("run") == F.col("_run")) & F.col("piece").eqNullSafe(F.col("_piece")), "left")

    @F.pandas_udf("array<string>")
    def correct(words: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([corrected_texts([] if w is None else list(w), p) for w, p in zip(words, parts)], dtype=object)

    spoken = F.transform("clips", lambda c: F.coalesce(words_in(c["transcript"]), F.array().cast("array<string>")))
    done = known.withColumn("texts", correct("_official", spoken))
    row = F.arrays_zip(F.col("clips")["clip_seq"].alias("clip_seq"), F.col("clips")["transcript"].alias("transcript"), F.col("texts").alias("corrected"))
    return done.select("run.*", F.inline(row)).toDF(*CLIP_KEY, "transcript", "corrected")

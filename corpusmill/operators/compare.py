"""How far two models' transcripts of the same recordings differ."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.matching import DEFAULT_MODEL, model_matches
from corpusmill.operators.merge import CLIP_KEY
from corpusmill.operators.rescore import words_in
from corpusmill.session import ensure_importable

OTHER_MODEL = "voxhen/wav2vec2-base-cy"


def rises_and_falls(a: Sequence, b: Sequence) -> tuple[int, int]:
    """Where the number of edits from a start of ``a`` to all of ``b`` rises and falls by one as that start grows.

    A column of the usual table is kept as these two whole numbers, one bit for
    each word of ``a``; so one step takes in a whole word of ``b``.
    """
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(a)) - 1
    rises, falls = whole, 0
    for word in b:
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        right_up, right_down = falls | (whole & ~(level | rises)), rises & level
        right_up, right_down = right_up << 1 | 1, right_down << 1
        rises, falls = (right_down | ~(same | falls | right_up)) & whole, right_up & (same | falls) & whole
    return rises, falls


def edits(a: Sequence, b: Sequence) -> int:
    """The fewest insertions, deletions and substitutions that turn ``a`` into ``b``."""
    rises, falls = rises_and_falls(a, b)
    return len(b) + rises.bit_count() - falls.bit_count()


def plain_word(word: str) -> str:
    """A word without letter case and with its accents composed."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", word).casefold())


def model_word_errors(clips: DataFrame, reference: str = DEFAULT_MODEL, hypothesis: str = OTHER_MODEL) -> DataFrame:
    """Words of each model, errors between them and word error rate of every recording that both have transcribed.

    ``reference`` and ``hypothesis`` are patterns of model names.  The words of a recording are compared as a whole, in
    the order of the clips' times; letter case and the way that accents are composed don't count.
    """
    ensure_importable(clips.sparkSession)
    order = ["start_time", "clip_seq", "model_name"]
    sides = {"reference": model_matches("model_name", reference), "hypothesis": model_matches("model_name", hypothesis)}
    rows = clips.where(sides["reference"] | sides["hypothesis"]).dropDuplicates(CLIP_KEY)
    clip = F.struct(*order, words_in(F.col("transcript")).alias("words"))
    texts = rows.groupBy("audio_source_id").agg(*(F.sort_array(F.collect_list(F.when(own, clip))).alias(name) for name, own in sides.items()))
    both = texts.where((F.size("reference") > 0) & (F.size("hypothesis") > 0)).select(
        "audio_source_id", *(F.flatten(F.col(name)["words"]).alias(name) for name in sides))

    @F.pandas_udf("long")
    def differ(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edits([*map(plain_word, x)], [*map(plain_word, y)]) for x, y in zip(a, b)], dtype="int64")

    n = F.size("reference").cast("long")
    return both.select("audio_source_id", n.alias("reference_words"), F.size("hypothesis").cast("long").alias("hypothesis_words"),
                       differ("reference", "hypothesis").alias("errors")).withColumn(
        "word_error_rate", F.when(F.col("reference_words") > 0, F.col("errors") / F.col("reference_words")))

"""Language identification of clip transcripts: a character n-gram naive Bayes fit and scored with Spark.

Fitting is a grouped count of (n-gram, language) over labelled transcripts.
Scoring explodes the n-grams of each different transcript and joins them to the
model, which has one row per n-gram.  Where the model is small enough to be sent
to every worker, the n-grams themselves are never shuffled.
"""

from __future__ import annotations

from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.binding import let
from corpusmill.functions.matching import is_blank
from corpusmill.session import ensure_checkpoint_dir

#: N-grams up to which the model is sent to every worker.
BROADCAST_GRAMS = 500_000
NGRAM_SIZES = (2, 3)
RELIABLE_PROBABILITY = 0.7


def _cutter(text: Column, size: int):
    return lambda i: F.substring(text, i, size)


def ngrams(text: Column) -> Column:
    """Lower-cased character n-grams of the text padded with one space on each side."""
    padded = F.concat(F.lit(" "), F.lower(F.regexp_replace(text, r"(?U)\s+", " ")), F.lit(" "))

    def cut(padded: Column) -> Column:
        sizes = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
                             _cutter(padded, n)) for n in NGRAM_SIZES]
        return F.filter(F.flatten(F.array(*sizes)), lambda g: F.length(F.trim(g)) > 0)

    return let(padded, cut)


def training_rows(clips: DataFrame) -> DataFrame:
    """Confidently labelled distinct (transcript, language) pairs."""
    labelled = clips.where(F.col("language").isNotNull() & F.col("language_isreliable")
                           & (F.col("language_probability") >= 0.9) & (F.col("language") != "und"))
    return labelled.select("transcript", "language").distinct()


class Model(NamedTuple):
    """``grams`` has a row for each n-gram, with what it adds to the score of each language that it was seen in."""

    grams: DataFrame
    languages: list[str]
    priors: list[float]
    unseen: list[float]


def fit(labelled: DataFrame) -> Model:
    """Learn from (transcript, language) rows; the driver gets one row a language."""
    ensure_checkpoint_dir(labelled.sparkSession)
    grams = labelled.select("language", F.explode(ngrams(F.col("transcript"))).alias("gram"))
    counts = grams.groupBy("gram", "language").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    docs = labelled.groupBy("language").agg(F.count(F.lit(1)).alias("docs"))
    found = sorted(totals.join(docs, "language").collect())
    known = counts.select("gram").distinct().count()
    # With one added to every count, a seen n-gram's log-probability exceeds an unseen one's by log(n + 1).
    gains = [F.max(F.when(F.col("language") == r["language"], F.log1p("n"))) for r in found]
    return Model(counts.groupBy("gram").agg(F.array(*gains).cast("array<double>").alias("gains")), [r["language"] for r in found],
                 [log(r["docs"] / sum(x["docs"] for x in found)) for r in found], [-log(r["total"] + known) for r in found])


def detect(clips: DataFrame, model: Model, key: list[str]) -> DataFrame:
    """Language, reliable flag and probability for each row of ``clips`` (keyed by ``key``).

    A transcript's score for a language is its prior plus, for every n-gram, the
    language's log-probability of it (or its unseen value).  Languages are
    candidates when at least one n-gram was seen in them.  The probability
    is the softmax share of the best language, held as single precision.
    Each different transcript is scored once.
    """
    grams = model.grams.checkpoint()
    if grams.count() <= BROADCAST_GRAMS:
        grams = F.broadcast(grams)
    texts = clips.select("transcript").distinct().withColumn("_grams", ngrams(F.col("transcript")))
    hits = texts.select("transcript", F.size("_grams").alias("_n"), F.explode("_grams").alias("gram")).join(grams, "gram")
    order = range(len(model.languages))
    sums = hits.groupBy("transcript", "_n").agg(*(F.sum(F.get("gains", F.lit(i))).alias(f"_{i}") for i in order))
    scores = F.array(*(F.struct((F.col(f"_{i}") + model.priors[i] + F.col("_n") * model.unseen[i]).alias("score"), F.lit(-i).alias("at"))
                       for i in order)).cast("array<struct<score:double,at:int>>")
    best = let(F.filter(scores, lambda s: s["score"].isNotNull()), lambda seen: let(F.array_max(seen), lambda top: F.struct(
        F.get(F.array(*map(F.lit, model.languages)), -top["at"]).cast("string").alias("language"),
        (1 / F.aggregate(seen, F.lit(0.0), lambda z, s: z + F.exp(s["score"] - top["score"]))).cast("float").cast("double").alias("probability"))))
    found = sums.select("transcript", best.alias("_best")) if model.languages else texts.select(
        "transcript", F.lit(None).cast("struct<language:string,probability:double>").alias("_best"))
    return clips.select(*key, "transcript").join(found, "transcript", "left").select(
        *key, F.coalesce("_best.language", F.lit("und")).alias("language"),
        F.coalesce(F.col("_best.probability") >= RELIABLE_PROBABILITY, F.lit(False)).alias("language_isreliable"),
        F.coalesce("_best.probability", F.lit(0.0)).alias("language_probability"))


def detect_language(clips: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Fit on confidently labelled clips (or ``labelled``) and label every clip row's transcript."""
    model = fit(training_rows(clips) if labelled is None else labelled)
    keyed = clips.select("audio_source_id", "model_name", "clip_seq", "transcript").dropDuplicates(
        ["audio_source_id", "model_name", "clip_seq"])
    return detect(keyed, model, ["audio_source_id", "model_name", "clip_seq"])


def detect_held_out(clips: DataFrame, languages: tuple[str, ...] = ("cy", "en")) -> DataFrame:
    """Tell ``languages`` apart on clips kept out of the learning, to measure how well that works.

    A quarter of all clips, by the first digit of their audio's id, is for
    testing; of these, transcripts that were also learned from are left out.
    A transcript without any known n-gram gets the most frequent language.
    """
    key = ["audio_source_id", "model_name", "clip_seq"]
    known = clips.where(F.col("language").isin(*languages) & ~is_blank("transcript")).select(
        *key, "clip_id", "transcript", "language").dropDuplicates(key)
    held_out = F.substring("clip_id", 1, 1).isin("0", "1", "2", "3")
    learned = known.where(~held_out)
    tests = known.where(held_out).drop("clip_id").join(learned.select("transcript"), "transcript", "left_anti")
    model = fit(learned.select("transcript", "language"))
    prior, usual = max(zip(model.priors, model.languages), default=(0.0, None))
    found = detect(tests.withColumn("truth", F.col("language")), model, [*key, "transcript", "truth"])
    unknown = F.col("language") == "und"
    return found.select(*key, "transcript", F.col("truth").alias("language"), F.when(unknown, F.lit(usual)).otherwise(F.col("language")).alias("detected"),
                        F.when(unknown, F.lit(exp(prior))).otherwise(F.col("language_probability")).alias("probability"))

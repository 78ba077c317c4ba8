"""Choosing among a segment's beams with a language model of word pairs learned from the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.align import with_vocabulary


def words_in(text: Column) -> Column:
    """The runs of characters between white space (Unicode)."""
    return F.filter(F.split(text, r"(?U)\s+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Every word with the one before it, which is NULL at the start of the text."""
    return F.transform(words, lambda w, i: F.struct(F.when(i > 0, F.get(words, i - 1)).alias("before"), w.alias("word")))


def learn_pairs(clips: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Counts of word pairs and of their first words over the different transcripts, and the number of different words."""
    texts = clips.select("transcript").distinct().select(words_in(F.col("transcript")).alias("words"))
    pairs = texts.select(F.inline(word_pairs(F.col("words")))).groupBy("before", "word").agg(F.count(F.lit(1)).alias("n"))
    return pairs, pairs.groupBy("before").agg(F.sum("n").alias("n_before")), pairs.select(F.count_distinct("word")).scalar()


def rescore_beams(beams: DataFrame, vocabulary: DataFrame, clips: DataFrame, alpha: float = 0.5, beta: float = 1.0) -> DataFrame:
    """The beam of each segment with the greatest total, its position, text and total.

    The total is ``alpha`` times the log-probability of the beam's words, plus ``beta`` for each word, less the beam's
    score, which is a cost.  A word's probability after another is their count as a pair plus one, over the count of
    the first word plus the number of different words.  Of equal totals the earlier beam wins; beams without a score
    take no part.

    Each different text is scored once, and each different pair looked up once, however many beams hold it.
    """
    pairs, firsts, known = learn_pairs(clips)
    text = lambda beam: F.array_join(F.transform(F.coalesce(beam["tokens"], F.array().cast("array<int>")),
                                                 lambda t: F.element_at(F.col("_vocab"), t)), "")
    each = with_vocabulary(beams, vocabulary).select(
        "audio_id", "segment_idx", F.posexplode(F.transform("beams", lambda b: F.struct(text(b).alias("text"), b["score"].alias("score"))))
        .alias("beam_idx", "beam")).select("audio_id", "segment_idx", "beam_idx", "beam.*").where("score IS NOT NULL AND NOT isnan(score)")
    found = each.select("text").distinct().select("text", F.inline(word_pairs(words_in(F.col("text")))))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    wanted = found.select("before", "word").distinct()
    scored = (wanted.join(pairs, same(wanted, pairs, "before", "word"), "left").select(wanted["before"], wanted["word"], "n"))
    scored = scored.join(firsts, same(scored, firsts, "before"), "left").select(
        scored["before"], "word", F.log((F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("n_before", F.lit(0)) + known)).alias("logp"))
    sums = (found.join(scored, same(found, scored, "before", "word")).groupBy("text")
            .agg(F.sum("logp").alias("logp"), F.count(F.lit(1)).alias("words")))
    total = alpha * F.coalesce("logp", F.lit(0.0)) + beta * F.coalesce("words", F.lit(0)) - F.col("score")
    best = F.max(F.struct(total.alias("total"), (-F.col("beam_idx")).alias("at"), "text")).alias("best")
    return (each.join(sums, "text", "left").groupBy("audio_id", "segment_idx").agg(best)
            .select("audio_id", "segment_idx", (-F.col("best.at")).cast("int").alias("beam_idx"), "best.text", "best.total"))

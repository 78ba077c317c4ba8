"""From decoded beams to timed characters, words and clips.

Every step here is local to one segment row: words are slices of the best beam
between its spaces, clips come from a fold over the words, and the results are exploded
only at the end, by outer explodes: for others Spark adds a filter that folds
everything again.  Nothing is shuffled except the small vocabulary, which is
joined as one map per model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.binding import let
from corpusmill.functions.matching import is_blank
from corpusmill.functions.numbering import number_within

WORD_DELIMITER = "|"
MAX_CLIP_WORDS = 14
MAX_CLIP_SECONDS = 15.0


def vocabulary_maps(vocabulary: DataFrame) -> DataFrame:
    """One row per model: ``token_id -> token`` with the word delimiter as a space.

    A model's vocabulary is its output layer (tens to a few thousand
    tokens), so this table stays small however many clips there are.
    """
    token = F.when(F.col("token") == WORD_DELIMITER, F.lit(" ")).otherwise(F.col("token"))
    return vocabulary.groupBy("model_name").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("token_id"), token))).alias("_vocab"))


def with_vocabulary(segments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Attach each segment's vocabulary map (matched on the exact model name)."""
    return segments.join(vocabulary_maps(vocabulary), "model_name", "left")


def step_seconds() -> Column:
    """Seconds per model output step: the segment's length over its step count."""
    return (F.col("end_ms") - F.col("start_ms")) / F.lit(1000.0) / F.col("n_steps")


def best_chars() -> Column:
    """The best beam as ``array<struct<ch, ts>>`` in recording seconds."""
    best = F.get(F.col("beams"), 0)
    step = step_seconds()
    start = F.col("start_ms") / F.lit(1000.0)
    return F.zip_with(
        F.coalesce(best["tokens"], F.array().cast("array<int>")),
        F.coalesce(best["steps"], F.array().cast("array<int>")),
        lambda tok, st: F.struct(F.element_at(F.col("_vocab"), tok).alias("ch"), (start + st * step).alias("ts")))


def align_chars(beams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per position of each segment's best beam: character and time."""
    chars = with_vocabulary(beams, vocabulary).select("audio_id", "segment_idx", best_chars().alias("_c"))
    return chars.select("audio_id", "segment_idx", F.posexplode("_c").alias("pos", "_x")).select(
        "audio_id", "segment_idx", F.col("pos").cast("int").alias("pos"), F.col("_x.ch").alias("ch"),
        F.col("_x.ts").alias("ts"))


_WORD = "struct<word:string,start:double,end:double>"


def words_of(chars: Column, step: Column) -> Column:
    """Timed words: what stands before each space and after the last one.

    A word starts with its first character and ends at the space behind it.
    One without characters, before a leading or repeated space, starts where
    the last word before it did (0.0 if none).  A final word ends at its last
    character, or one step after it when it has one character.
    """
    def word(chars, spaces, k):
        first = F.when(k == 0, F.lit(0)).otherwise(F.get(spaces, k - 1) + 1)
        after = F.coalesce(F.get(spaces, k), F.size(chars))
        own = F.slice(chars, first + 1, after - first)
        before = F.filter(F.slice(chars, 1, first), lambda c, i: (c["ch"] != " ") & ((i == 0) | (F.get(chars, i - 1)["ch"] == " ")))
        start = F.when(after > first, F.get(own, 0)["ts"]).otherwise(F.coalesce(F.get(before, F.size(before) - 1)["ts"], F.lit(0.0)))
        last = F.get(chars, after - 1)["ts"] + F.when(after - first == 1, step).otherwise(F.lit(0.0))
        return F.struct(F.array_join(own["ch"], "").alias("word"), start.alias("start"),
                        F.coalesce(F.get(chars, after)["ts"], last).alias("end")).cast(_WORD)

    def cut(chars, spaces):
        closed = F.size(chars) == F.coalesce(F.get(spaces, F.size(spaces) - 1) + 1, F.lit(0))
        words = F.size(spaces) + F.when(closed, F.lit(0)).otherwise(F.lit(1))
        return F.when(words > 0, F.transform(F.sequence(F.lit(0), words - 1), lambda k: word(chars, spaces, k))).otherwise(
            F.array().cast(f"array<{_WORD}>"))

    places = lambda chars: F.filter(F.transform(chars, lambda c, i: F.when(c["ch"] == " ", i)), lambda i: i.isNotNull())
    return let(chars, lambda chars: let(places(chars), lambda spaces: cut(chars, spaces)))


def with_words(beams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    seg = with_vocabulary(beams, vocabulary)
    return seg.withColumn("_words", words_of(best_chars(), step_seconds()))


def assemble_words(beams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per timed word of each segment's best beam."""
    seg = with_words(beams, vocabulary)
    out = seg.select("audio_id", "segment_idx", F.posexplode_outer("_words").alias("word_idx", "_w")).where("word_idx IS NOT NULL")
    return out.select("audio_id", "segment_idx", F.col("word_idx").cast("int").alias("word_idx"),
                      F.col("_w.word").alias("word"), F.col("_w.start").alias("start"), F.col("_w.end").alias("end"))


_SPAN = "struct<at:int,n:int>"


def clips_of(words: Column, max_words: int = MAX_CLIP_WORDS, max_seconds: float = MAX_CLIP_SECONDS) -> Column:
    """Greedily pack timed words into clips.

    A word opens a new clip when the current one already has more than
    ``max_words`` words or the word starts later than the clip's start plus
    ``max_seconds``.  Empty words count toward the cap but add no text.
    """
    def span(acc):
        return F.struct(acc["at"].alias("at"), acc["n"].alias("n")).cast(_SPAN)

    def add(acc, w):
        full = (acc["n"] > max_words) | (w["start"] > acc["s"] + F.lit(max_seconds))
        return F.when(full, F.struct(
            F.array_append(acc["spans"], span(acc)).alias("spans"), (acc["at"] + acc["n"]).alias("at"), F.lit(1).alias("n"),
            w["start"].alias("s"))).otherwise(
            F.struct(acc["spans"].alias("spans"), acc["at"].alias("at"), (acc["n"] + 1).alias("n"), acc["s"].alias("s")))

    start = F.struct(F.array().cast(f"array<{_SPAN}>").alias("spans"), F.lit(1).alias("at"), F.lit(0).alias("n"),
                     F.get(words, 0)["start"].alias("s"))
    spans = F.aggregate(words, start, add, lambda acc: F.array_append(acc["spans"], span(acc)))

    def clip(k):
        own = F.slice(words, k["at"], k["n"])
        return F.struct(
            F.array_join(F.filter(own["word"], lambda w: w != ""), " ").alias("transcript"),
            F.element_at(words, k["at"])["start"].alias("start_time"),
            F.element_at(words, k["at"] + k["n"] - 1)["end"].alias("end_time"), k["n"].alias("n_words"))

    return F.transform(F.when(F.size(words) > 0, spans).otherwise(F.array().cast(f"array<{_SPAN}>")), clip)


def pack_clips(beams: DataFrame, vocabulary: DataFrame, max_words: int = MAX_CLIP_WORDS,
               max_seconds: float = MAX_CLIP_SECONDS) -> DataFrame:
    """One row per packed clip of each segment, blank clips included."""
    seg = with_words(beams, vocabulary).withColumn("_clips", clips_of(F.col("_words"), max_words, max_seconds))
    out = seg.select("audio_id", "segment_idx", F.posexplode_outer("_clips").alias("clip_idx", "_k")).where("clip_idx IS NOT NULL")
    return out.select("audio_id", "segment_idx", F.col("clip_idx").cast("int").alias("clip_idx"),
                      F.col("_k.transcript").alias("transcript"), F.col("_k.start_time").alias("start_time"),
                      F.col("_k.end_time").alias("end_time"), F.col("_k.n_words").alias("n_words"))


def confidence_of(beams: Column) -> Column:
    """Softmax of the first beam over the absolute beam scores, to three decimals.

    Rounding is half-to-even on the binary value (``rint(x * 1000) / 1000``).
    """
    def share(x: Column, top: Column) -> Column:
        return F.exp(F.get(x, 0) - top) / F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.exp(v - top))

    sizes = F.transform(beams, lambda b: F.abs(b["score"]))
    p = let(sizes, lambda x: let(F.array_max(x), lambda top: share(x, top)))
    return F.rint(p * 1000) / 1000


def beam_confidence(beams: DataFrame) -> DataFrame:
    """Confidence of every segment with at least one beam."""
    has = beams.where(F.size("beams") > 0)
    return has.select("audio_id", "segment_idx", confidence_of(F.col("beams")).alias("confidence"))


def beam_texts(beams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Best-beam text (token strings joined, untrimmed), beam count and confidence."""
    seg = with_vocabulary(beams.where(F.size("beams") > 0), vocabulary)
    toks = F.coalesce(F.get(F.col("beams"), 0)["tokens"], F.array().cast("array<int>"))
    text = F.array_join(F.transform(toks, lambda t: F.element_at(F.col("_vocab"), t)), "")
    return seg.select("audio_id", "segment_idx", text.alias("text"), F.size("beams").cast("int").alias("n_beams"),
                      confidence_of(F.col("beams")).alias("confidence"))


def clips_from_beams(beams: DataFrame, vocabulary: DataFrame, max_words: int = MAX_CLIP_WORDS,
                     max_seconds: float = MAX_CLIP_SECONDS) -> DataFrame:
    """Stored clip rows of decoded segments: packed, scored, blanks dropped, numbered.

    ``clip_seq`` numbers a recording's clips per model by segment and clip
    order, using block-wise numbering so a long recording is not one task.
    """
    seg = with_words(beams.where(F.size("beams") > 0), vocabulary)
    seg = seg.select("audio_id", "model_name", "segment_idx", confidence_of(F.col("beams")).alias("confidence"),
                     clips_of(F.col("_words"), max_words, max_seconds).alias("_clips"))
    rows = seg.select("audio_id", "model_name", "segment_idx", "confidence",
                      F.posexplode_outer("_clips").alias("clip_idx", "_k")).where("clip_idx IS NOT NULL")
    rows = rows.select("audio_id", "model_name", "segment_idx", "clip_idx", "confidence",
                       F.col("_k.transcript").alias("transcript"), F.col("_k.start_time").alias("start_time"),
                       F.col("_k.end_time").alias("end_time")).where(~is_blank("transcript"))
    numbered = number_within(rows, ["audio_id", "model_name"], ["segment_idx", "clip_idx"],
                             F.floor(F.col("segment_idx") / 1024), "clip_seq")
    return numbered.select(
        F.col("audio_id").alias("audio_source_id"), "model_name", "clip_seq", "transcript", "start_time",
        "end_time", (F.col("end_time") - F.col("start_time")).alias("duration"), "confidence")

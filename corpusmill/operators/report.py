"""Duration reports over clip sets: totals, per-language lines and corpus summaries.

Every report is one hash aggregation (partial on the map side) over a clip
set, so its shuffle carries one row per group and map task, whatever the
size of the clip table.  Sums use ``exact_sum`` so the rendered H:MM:SS does
not depend on how partitions were combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.durations import exact_sum, format_hms, seconds_of
from corpusmill.functions.matching import DEFAULT_MODEL, export_base
from corpusmill.operators import curate

DEFAULT_LANGUAGES = ("cy", "en")


def _total(df: DataFrame, cond: Column | None = None):
    dur = F.col("duration") if cond is None else F.when(cond, F.col("duration"))
    cnt = F.lit(1) if cond is None else F.when(cond, F.lit(1))
    return exact_sum(dur), F.count(cnt)


def total_duration(joined: DataFrame) -> DataFrame:
    """One row: total seconds, clip count and H:MM:SS of a clip set."""
    total, clips = _total(joined)
    agg = joined.agg(total.alias("_exact"), clips.alias("clips"))
    return agg.select(
        seconds_of(F.col("_exact")).alias("seconds"), F.col("clips"),
        format_hms(F.col("_exact")).alias("hms"),
    )


def _language_line(lang: Column, hms: Column, clips: Column) -> Column:
    return F.concat(F.lit("Duration of "), lang, F.lit(" only : "), hms, F.lit(" from "),
                    clips.cast("string"), F.lit(" clips"))


def _summary_rows(df: DataFrame, name: str | Column | None, languages, cond: Column | None = None) -> list[Column]:
    """Aggregates for one total line and one line per language, as structs.

    One pass computes all of them with conditional sums; ``inline`` later
    turns the single aggregated row into report lines.
    """
    structs = []
    total, clips = _total(df, cond)
    structs.append((None, total, clips))
    for lang in languages:
        c = F.col("language") == F.lit(lang)
        if cond is not None:
            c = c & cond
        t, n = _total(df, c)
        structs.append((lang, t, n))
    out = []
    for lang, t, n in structs:
        hms = format_hms(t)
        seconds = seconds_of(t)
        if lang is None:
            shown = name if isinstance(name, Column) else F.lit(name)
            line = F.concat(F.lit("Duration of "), shown, F.lit(" : "), hms)
            lang_col = F.lit(None).cast("string")
        else:
            lang_col = F.lit(lang)
            line = _language_line(lang_col, hms, n)
        out.append(F.struct(
            lang_col.alias("language"), seconds.alias("seconds"), n.alias("clips"),
            hms.alias("hms"), line.alias("line"),
        ))
    return out


def language_duration(joined: DataFrame, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """Seconds, clips, H:MM:SS and report line per requested language, zeros included."""
    rows = _summary_rows(joined, None, languages)[1:]
    return joined.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def summary_lines(df: DataFrame, name: str, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """The total line and one line per language for one dataset."""
    rows = _summary_rows(df, name, languages)
    return df.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def dataset_lines(df: DataFrame, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """The same lines for every ``dataset`` that the rows name."""
    rows = _summary_rows(df, F.col("dataset"), languages)
    return df.groupBy("dataset").agg(F.array(*rows).alias("_rows")).select("dataset", F.inline("_rows"))


def dataset_names(pattern: str = DEFAULT_MODEL, language: str = "cy") -> tuple[str, str, str]:
    """File names of the all, good and deduplicated exports of a model."""
    base = export_base(pattern)
    good = f"{base}_clips_good_{language}.tsv"
    return f"{base}_clips.tsv", good, f"{base}_clips_good_{language}_deduplicated_inprogress.tsv"


def corpus_summary(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                   language: str = "cy", threshold: float = 0.5,
                   languages=DEFAULT_LANGUAGES) -> DataFrame:
    """Total and per-language lines for the all, good and deduplicated clip sets.

    The all and good sets come from one scan and one aggregation (the gate is
    a condition inside the sums); the deduplicated set needs its own
    aggregation by ``clip_id`` first.
    """
    all_name, good_name, dedup_name = dataset_names(pattern, language)
    joined = curate.join_sources(curate.filter_model(clips, pattern), sources, keep=[])
    good = curate.passes_gate(language, threshold)
    both = joined.agg(F.array(
        *[F.struct(F.lit(all_name).alias("dataset"), s.alias("r"))
          for s in _summary_rows(joined, all_name, languages)],
        *[F.struct(F.lit(good_name).alias("dataset"), s.alias("r"))
          for s in _summary_rows(joined, good_name, languages, good)],
    ).alias("_rows")).select(F.inline("_rows"))
    dedup = curate.dedup_clips(clips, sources, pattern, language, threshold)
    deduped = summary_lines(dedup, dedup_name, languages).select(
        F.lit(dedup_name).alias("dataset"), F.struct("*").alias("r"))
    return both.unionByName(deduped).select("dataset", "r.*")


def _joined(clips: DataFrame, sources: DataFrame, pattern: str, keep=None) -> DataFrame:
    return curate.join_sources(curate.filter_model(clips, pattern), sources, keep=keep)


def recording_hms(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """Per catalogued recording with clips: clip count, seconds and H:MM:SS."""
    joined = _joined(clips, sources, pattern, keep=[])
    agg = joined.groupBy("audio_id").agg(F.count(F.lit(1)).alias("clips"), exact_sum("duration").alias("_x"))
    return agg.select("audio_id", "clips", seconds_of(F.col("_x")).alias("seconds"),
                      format_hms(F.col("_x")).alias("hms"))


def hours_per_language_model(clips: DataFrame) -> DataFrame:
    """Clip count, seconds and H:MM:SS per stored model name and language."""
    agg = clips.groupBy("model_name", "language").agg(
        F.count(F.lit(1)).alias("clips"), exact_sum("duration").alias("_x"))
    return agg.select("model_name", "language", "clips", seconds_of(F.col("_x")).alias("seconds"),
                      format_hms(F.col("_x")).alias("hms"))


def hours_per_channel(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                      language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """Per source channel: all and good clip counts and seconds."""
    joined = _joined(clips, sources, pattern, keep=["source_channel"])
    good = curate.passes_gate(language, threshold)
    agg = joined.groupBy("source_channel").agg(
        F.count(F.lit(1)).alias("clips"), exact_sum("duration").alias("_all"),
        F.count(F.when(good, 1)).alias("good_clips"),
        exact_sum(F.when(good, F.col("duration"))).alias("_good"))
    return agg.select("source_channel", "clips", seconds_of(F.col("_all")).alias("seconds"),
                      "good_clips", seconds_of(F.col("_good")).alias("good_seconds"))


def _gate_any_language(threshold: float = 0.5) -> Column:
    return F.coalesce(
        F.col("language").isNotNull() & (F.col("confidence") > F.lit(threshold))
        & (F.col("language_isreliable") == F.lit(True)) & (F.col("language_probability") == F.lit(1.0)),
        F.lit(False))


def gate_pass_rates(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                    threshold: float = 0.5) -> DataFrame:
    """Per detected language: clips, clips passing the gate for that language, and the rate."""
    joined = _joined(clips, sources, pattern, keep=[])
    agg = joined.groupBy("language").agg(
        F.count(F.lit(1)).alias("clips"), F.count(F.when(_gate_any_language(threshold), 1)).alias("passed"))
    return agg.select("language", "clips", "passed",
                      (F.col("passed") / F.col("clips")).cast("double").alias("pass_rate"))


def good_clips_by_language(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                           threshold: float = 0.5) -> DataFrame:
    """Size of the gated set for every detected language: rows, seconds, distinct audio."""
    joined = _joined(clips, sources, pattern, keep=[]).where(F.col("language").isNotNull())
    passed = _gate_any_language(threshold)
    per_clip = joined.groupBy("language", "clip_id").agg(
        F.count(F.when(passed, 1)).alias("_n"), exact_sum(F.when(passed, F.col("duration"))).alias("_x"))
    agg = per_clip.groupBy("language").agg(
        F.sum("_n").alias("clips"), F.sum("_x").alias("_x"),
        F.count(F.when(F.col("_n") > 0, 1)).alias("distinct_clips"))
    return agg.select("language", F.col("clips").cast("bigint").alias("clips"),
                      seconds_of(F.col("_x")).alias("seconds"),
                      F.col("distinct_clips").cast("bigint").alias("distinct_clips"))


def top_recordings_good_hours(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                              language: str = "cy", threshold: float = 0.5, k: int = 10) -> DataFrame:
    """The k recordings with the most good clip time (ties: smaller audio_id)."""
    good = curate.filter_model(clips, pattern).where(curate.gate(language, threshold))
    per = good.groupBy("audio_source_id").agg(F.count(F.lit(1)).alias("clips"), exact_sum("duration").alias("_x"))
    cat = sources.select("audio_id", "source_channel", "source_name")
    joined = per.join(cat, per["audio_source_id"] == cat["audio_id"], "inner")
    top = joined.orderBy(F.col("_x").desc(), F.col("audio_id").asc()).limit(k)
    w = Window.orderBy(F.col("_x").desc(), F.col("audio_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "audio_id", "source_channel",
                      "source_name", seconds_of(F.col("_x")).alias("seconds"), "clips")


def top_channels_hours(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL, k: int = 5) -> DataFrame:
    """The k source channels with the most clip time (ties: channel in code-point order)."""
    joined = _joined(clips, sources, pattern, keep=["source_channel"]).where(F.col("source_channel").isNotNull())
    per = joined.groupBy("source_channel").agg(F.count(F.lit(1)).alias("clips"), exact_sum("duration").alias("_x"))
    top = per.orderBy(F.col("_x").desc(), F.col("source_channel").asc()).limit(k)
    w = Window.orderBy(F.col("_x").desc(), F.col("source_channel").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "source_channel",
                      seconds_of(F.col("_x")).alias("seconds"), "clips")


def approx_distinct_clips(clips: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact rows and an HLL estimate of distinct clip audio per language.

    The DataSketches HLL sketch keeps exact coupon lists for small sets and
    switches to registers (about 0.8% error at lg_k 14) for large ones; the
    sketches merge on the map side, so nothing per clip id is shuffled.
    """
    agg = clips.groupBy("language").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("clip_id", lg_k)).alias("distinct_clips"))
    return agg.select("language", "rows", F.col("distinct_clips").cast("bigint").alias("distinct_clips"))


def approx_duration_quantiles(clips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of clip duration per language, by Greenwald-Khanna sketches."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = clips.where(F.col("language").isNotNull()).groupBy("language").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("language", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def duplicate_clip_report(clips: DataFrame) -> DataFrame:
    """Clip audio occurring in more than one row, with its spread over recordings, texts and models."""
    agg = clips.groupBy("clip_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("audio_source_id").alias("recordings"),
        F.countDistinct("transcript").alias("transcripts"), F.countDistinct("model_name").alias("models"))
    return agg.where(F.col("rows") > 1)


def repeated_transcript_report(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL,
                               language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """Transcripts held by two or more deduplicated good clips."""
    dedup = curate.dedup_clips(clips, sources, pattern, language, threshold)
    agg = dedup.groupBy("transcript").agg(F.count(F.lit(1)).alias("clips"), exact_sum("duration").alias("_x"))
    return agg.where(F.col("clips") >= 2).select("transcript", "clips", seconds_of(F.col("_x")).alias("seconds"))


def confidence_by_model(clips: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per stored model: clips, mean confidence, clips above the threshold, NULL confidences."""
    return clips.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("clips"), F.avg("confidence").alias("mean_confidence"),
        F.count(F.when(F.col("confidence") > threshold, 1)).alias("above_half"),
        F.count(F.when(F.col("confidence").isNull(), 1)).alias("null_confidence"))


def model_coverage(sources: DataFrame, clips: DataFrame) -> DataFrame:
    """Per catalogued recording: the sorted distinct models that clipped it and the clip rows.

    Rows are first reduced to one per (recording, model), so the later
    ``collect_list`` holds at most one entry per model.
    """
    per_model = clips.groupBy("audio_source_id", "model_name").agg(F.count(F.lit(1)).alias("_n"))
    per_rec = per_model.groupBy("audio_source_id").agg(
        F.sort_array(F.collect_list("model_name")).alias("models"), F.sum("_n").alias("clips"))
    ids = sources.select("audio_id")
    joined = ids.join(per_rec, ids["audio_id"] == per_rec["audio_source_id"], "left")
    return joined.select(
        "audio_id", F.coalesce(F.col("models"), F.array().cast("array<string>")).alias("models"),
        F.coalesce(F.col("clips"), F.lit(0)).cast("bigint").alias("clips"))


def _run_rows(clips: DataFrame) -> DataFrame:
    """One row per (recording, model, clip_seq); stored copies count once."""
    return clips.dropDuplicates(["audio_source_id", "model_name", "clip_seq"])


def overlapping_clips(clips: DataFrame, bucket_seconds: float = 15.0) -> DataFrame:
    """Pairs of clips of one recording and model whose time ranges overlap.

    Each clip is listed under every time bucket it touches and pairs are
    formed only inside a bucket, then kept once, in the bucket where their
    overlap starts.  Candidate pairs are thus limited to clips that are near
    each other in time, never all pairs of a recording.
    """
    runs = _run_rows(clips).select("audio_source_id", "model_name", "clip_seq", "start_time", "end_time")
    width = float(bucket_seconds)
    bucketed = runs.withColumn(
        "_b", F.explode(F.sequence(
            F.floor(F.col("start_time") / width),
            F.greatest(F.floor(F.col("start_time") / width), F.floor(F.col("end_time") / width)))))
    a = bucketed.alias("a")
    b = bucketed.alias("b")
    cond = (
        (F.col("a.audio_source_id") == F.col("b.audio_source_id"))
        & (F.col("a.model_name") == F.col("b.model_name"))
        & (F.col("a._b") == F.col("b._b"))
        & (F.col("a.clip_seq") < F.col("b.clip_seq"))
        & (F.col("a.start_time") < F.col("b.end_time"))
        & (F.col("b.start_time") < F.col("a.end_time"))
    )
    pairs = a.join(b, cond, "inner").where(
        F.col("a._b") == F.floor(F.greatest(F.col("a.start_time"), F.col("b.start_time")) / width))
    return pairs.select(
        F.col("a.audio_source_id").alias("audio_source_id"), F.col("a.model_name").alias("model_name"),
        F.col("a.clip_seq").alias("seq_a"), F.col("b.clip_seq").alias("seq_b"),
        (F.least(F.col("a.end_time"), F.col("b.end_time"))
         - F.greatest(F.col("a.start_time"), F.col("b.start_time"))).alias("overlap_seconds"))


def recording_timeline(clips: DataFrame) -> DataFrame:
    """Per recording and model: clips, covered span, spoken seconds and the longest pause.

    Clips are ranked by ``clip_seq`` block-wise and each is paired with the
    next one by an equi-join on the rank, so no window spans a whole
    recording.
    """
    from corpusmill.functions.numbering import number_within

    keys = ["audio_source_id", "model_name"]
    runs = _run_rows(clips).select(*keys, "clip_seq", "start_time", "end_time", "duration")
    ranked = number_within(runs, keys, ["clip_seq"], F.floor(F.col("clip_seq") / 4096), "_r")
    nxt = ranked.select(*keys, (F.col("_r") - 1).alias("_r"), F.col("start_time").alias("_next_start"))
    paired = ranked.join(nxt, [*keys, "_r"], "left")
    agg = paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("clips"), F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"), exact_sum("duration").alias("_x"),
        F.max(F.col("_next_start") - F.col("end_time")).alias("max_gap"))
    return agg.select(*keys, "clips", "first_start", "last_end",
                      seconds_of(F.col("_x")).alias("spoken_seconds"), "max_gap")


def model_comparison(clips: DataFrame, pattern_a: str = DEFAULT_MODEL,
                     pattern_b: str = "voxhen/wav2vec2-base-cy") -> DataFrame:
    """Per recording clipped by both models: rows and seconds of each."""
    from corpusmill.functions.matching import model_matches

    is_a = model_matches("model_name", pattern_a)
    is_b = model_matches("model_name", pattern_b)
    agg = clips.where(is_a | is_b).groupBy("audio_source_id").agg(
        F.count(F.when(is_a, 1)).alias("clips_a"), exact_sum(F.when(is_a, F.col("duration"))).alias("_a"),
        F.count(F.when(is_b, 1)).alias("clips_b"), exact_sum(F.when(is_b, F.col("duration"))).alias("_b"))
    return agg.where((F.col("clips_a") > 0) & (F.col("clips_b") > 0)).select(
        "audio_source_id", "clips_a", seconds_of(F.col("_a")).alias("seconds_a"),
        "clips_b", seconds_of(F.col("_b")).alias("seconds_b"))


def word_count(text: Column) -> Column:
    """Number of non-empty pieces when the text is split at U+0020."""
    return F.size(F.filter(F.split(text, " "), lambda piece: piece != F.lit(""))).cast("int")


def clip_word_counts(clips: DataFrame, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """How many clips of a model have each number of words."""
    matched = curate.filter_model(clips, pattern)
    return matched.groupBy(word_count(F.col("transcript")).alias("n_words")).agg(F.count(F.lit(1)).alias("clips"))

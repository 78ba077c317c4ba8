"""The three corpus exports of a model and the report over a written export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.durations import exact_sum, seconds_of
from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.operators import curate, report
from corpusmill.sources.tsv import read_tsv, replace_tsv


def export_sets(clips: DataFrame, sources: DataFrame, pattern: str = DEFAULT_MODEL, language: str = "cy",
                threshold: float = 0.5) -> dict[str, DataFrame]:
    """Dataset name -> rows, for the all, good and deduplicated exports."""
    all_name, good_name, dedup_name = report.dataset_names(pattern, language)
    return {
        all_name: curate.clips_with_sources(clips, sources, pattern),
        good_name: curate.good_clips(clips, sources, pattern, language, threshold),
        dedup_name: curate.dedup_clips(clips, sources, pattern, language, threshold),
    }


def export_corpus(clips: DataFrame, sources: DataFrame, out_root: str, pattern: str = DEFAULT_MODEL,
                  language: str = "cy", threshold: float = 0.5) -> tuple[DataFrame, dict[str, str]]:
    """Write all three exports as tab-separated folders below ``out_root``, in place of earlier ones.

    Returns the per-dataset summary read back from the written files, and
    the folder of each export.  All three are always written.
    """
    spark = clips.sparkSession
    published = {}
    summaries = []
    for name, rows in export_sets(clips, sources, pattern, language, threshold).items():
        published[name] = replace_tsv(rows, out_root, name)
        back = read_tsv(spark, published[name])
        summaries.append(back.agg(F.count(F.lit(1)).alias("rows"), exact_sum("duration").alias("_x")).select(
            F.lit(name).alias("dataset"), "rows", seconds_of(F.col("_x")).alias("seconds")))
    out = summaries[0]
    for part in summaries[1:]:
        out = out.unionByName(part)
    return out, published


def summarize_export(export: DataFrame, name: str, languages=report.DEFAULT_LANGUAGES) -> DataFrame:
    """Total, cy and en lines of one written export, as the report command prints them."""
    return report.summary_lines(export, name, languages)

"""Curation and reporting jobs over the clip table and the recording catalog.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.operators import combine, compare, curate, report
from corpusmill.sources.tables import Tables


def filter_model(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """The clips of one transcription model."""
    return curate.filter_model(Tables(spark, root).clips, pattern)


def drop_blank(spark: SparkSession, root: str) -> DataFrame:
    """Clips whose transcript is not empty or white space."""
    return curate.drop_blank(Tables(spark, root).clips)


def clips_with_sources(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """The rows of the 'all clips' export of one model."""
    t = Tables(spark, root)
    return curate.clips_with_sources(t.clips, t.audio_files, pattern)


def good_clips(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL,
               language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """The rows of the good export: clips passing the quality gate."""
    t = Tables(spark, root)
    return curate.good_clips(t.clips, t.audio_files, pattern, language, threshold)


def dedup_clips(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL,
                language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """The rows of the deduplicated good export."""
    t = Tables(spark, root)
    return curate.dedup_clips(t.clips, t.audio_files, pattern, language, threshold)


def dedup_transcripts(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL,
                      language: str = "cy", threshold: float = 0.5) -> DataFrame:
    """Deduplicated good clips, one per transcript as well."""
    t = Tables(spark, root)
    return curate.dedup_transcripts(t.clips, t.audio_files, pattern, language, threshold)


def pending_sources(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """Recordings the model has not transcribed yet."""
    t = Tables(spark, root)
    return curate.pending_sources(t.audio_files, t.clips, pattern)


def orphan_clips(spark: SparkSession, root: str) -> DataFrame:
    """Clips whose recording is missing from the catalog."""
    t = Tables(spark, root)
    return curate.orphan_clips(t.clips, t.audio_files)


def good_clips_by_language(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """The gated set's size for every detected language."""
    t = Tables(spark, root)
    return report.good_clips_by_language(t.clips, t.audio_files, pattern)


def total_duration(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """Total seconds, clips and H:MM:SS of a model's exported clips."""
    t = Tables(spark, root)
    return report.total_duration(curate.join_sources(curate.filter_model(t.clips, pattern), t.audio_files, keep=[]))


def language_duration(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL,
                      languages=report.DEFAULT_LANGUAGES) -> DataFrame:
    """Report lines for each requested language."""
    t = Tables(spark, root)
    joined = curate.join_sources(curate.filter_model(t.clips, pattern), t.audio_files, keep=[])
    return report.language_duration(joined, languages)


def corpus_summary(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    """The three-part corpus report."""
    t = Tables(spark, root)
    return report.corpus_summary(t.clips, t.audio_files, pattern)


def recording_hms(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    t = Tables(spark, root)
    return report.recording_hms(t.clips, t.audio_files, pattern)


def hours_per_language_model(spark: SparkSession, root: str) -> DataFrame:
    return report.hours_per_language_model(Tables(spark, root).clips)


def hours_per_channel(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    t = Tables(spark, root)
    return report.hours_per_channel(t.clips, t.audio_files, pattern)


def gate_pass_rates(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    t = Tables(spark, root)
    return report.gate_pass_rates(t.clips, t.audio_files, pattern)


def top_recordings_good_hours(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    t = Tables(spark, root)
    return report.top_recordings_good_hours(t.clips, t.audio_files, pattern)


def top_channels_hours(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    t = Tables(spark, root)
    return report.top_channels_hours(t.clips, t.audio_files, pattern)


def approx_distinct_clips(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_distinct_clips(Tables(spark, root).clips)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_duration_quantiles(Tables(spark, root).clips)


def duplicate_clip_report(spark: SparkSession, root: str) -> DataFrame:
    return report.duplicate_clip_report(Tables(spark, root).clips)


def repeated_transcript_report(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    t = Tables(spark, root)
    return report.repeated_transcript_report(t.clips, t.audio_files, pattern)


def confidence_by_model(spark: SparkSession, root: str) -> DataFrame:
    return report.confidence_by_model(Tables(spark, root).clips)


def model_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return report.model_coverage(t.audio_files, t.clips)


def overlapping_clips(spark: SparkSession, root: str) -> DataFrame:
    return report.overlapping_clips(Tables(spark, root).clips)


def recording_timeline(spark: SparkSession, root: str) -> DataFrame:
    return report.recording_timeline(Tables(spark, root).clips)


def model_comparison(spark: SparkSession, root: str, pattern_a: str = DEFAULT_MODEL,
                     pattern_b: str = "voxhen/wav2vec2-base-cy") -> DataFrame:
    return report.model_comparison(Tables(spark, root).clips, pattern_a, pattern_b)


def clip_word_counts(spark: SparkSession, root: str, pattern: str = DEFAULT_MODEL) -> DataFrame:
    return report.clip_word_counts(Tables(spark, root).clips, pattern)


def reuploaded_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings uploaded more than once under different ids, found by the clip audio they share."""
    return curate.reuploaded_recordings(Tables(spark, root).clips)


def model_word_errors(spark: SparkSession, root: str) -> DataFrame:
    """Word error rate between two models on every recording that both have transcribed."""
    return compare.model_word_errors(Tables(spark, root).clips)


def combine_models(spark: SparkSession, root: str) -> DataFrame:
    """The most confident clips of all models, without any moment of a recording twice."""
    return combine.combine_models(Tables(spark, root).clips)

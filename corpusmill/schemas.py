"""Explicit schemas of every table the corpus builder reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

CHANNEL_MANIFEST = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

VOCABULARY = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("token_id", T.IntegerType()),
    T.StructField("token", T.StringType()),
])

CHANNEL_LISTING = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

DOWNLOAD_ARCHIVE = T.StructType([
    T.StructField("channel_dir", T.StringType()),
    T.StructField("source_id", T.StringType()),
])

MEDIA_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("scan_ts", T.TimestampType()),
])

AUDIO_FILES = T.StructType([
    T.StructField("audio_id", T.LongType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("source_channel", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("source_file_path", T.StringType()),
    T.StructField("date_added", T.TimestampType()),
])

RECORDINGS = T.StructType([
    T.StructField("audio_id", T.LongType()),
    T.StructField("wav", T.BinaryType()),
])

TONE_CODES = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("token_id", T.IntegerType()),
    T.StructField("hz", T.IntegerType()),
])

VAD_FRAMES = T.StructType([
    T.StructField("audio_id", T.LongType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("frame_idx", T.IntegerType()),
    T.StructField("is_speech", T.BooleanType()),
])

BEAM = T.StructType([
    T.StructField("tokens", T.ArrayType(T.IntegerType())),
    T.StructField("steps", T.ArrayType(T.IntegerType())),
    T.StructField("score", T.DoubleType()),
])

BEAM_RESULTS = T.StructType([
    T.StructField("audio_id", T.LongType()),
    T.StructField("segment_idx", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("n_steps", T.IntegerType()),
    T.StructField("beams", T.ArrayType(BEAM)),
])

SEGMENT_LOGITS = T.StructType([
    T.StructField("audio_id", T.LongType()),
    T.StructField("segment_idx", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("logits", T.ArrayType(T.ArrayType(T.FloatType()))),
])

CLIPS = T.StructType([
    T.StructField("audio_source_id", T.LongType()),
    T.StructField("clip_id", T.StringType()),
    T.StructField("transcript", T.StringType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("language", T.StringType()),
    T.StructField("language_isreliable", T.BooleanType()),
    T.StructField("language_probability", T.DoubleType()),
    T.StructField("clip_seq", T.IntegerType()),
    T.StructField("model_version", T.StringType()),
])

CLIP_COLUMNS = [f.name for f in CLIPS.fields]

# The 14 columns of every corpus export, in the order they are written:
# nine clip columns, then five source columns.
EXPORT_COLUMNS = [
    "clip_id", "transcript", "start_time", "end_time", "duration", "language",
    "confidence", "language_isreliable", "language_probability",
    "source_type", "source_id", "source_channel", "source_name", "source_url",
]

EXPORT = T.StructType(
    [CLIPS[c] for c in EXPORT_COLUMNS[:9]] + [AUDIO_FILES[c] for c in EXPORT_COLUMNS[9:]]
)

TABLES = {
    "channel_manifest": CHANNEL_MANIFEST,
    "vocabulary": VOCABULARY,
    "channel_listing": CHANNEL_LISTING,
    "download_archive": DOWNLOAD_ARCHIVE,
    "media_files": MEDIA_FILES,
    "audio_files": AUDIO_FILES,
    "recordings": RECORDINGS,
    "tone_recordings": RECORDINGS,
    "tone_codes": TONE_CODES,
    "vad_frames": VAD_FRAMES,
    "beam_results": BEAM_RESULTS,
    "segment_logits": SEGMENT_LOGITS,
    "clips": CLIPS,
}

"""Transcripts as subtitle files, to be read along with the sound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.combine import finite
from corpusmill.operators.curate import drop_blank
from corpusmill.operators.merge import CLIP_KEY


def clock(seconds: Column) -> Column:
    """Seconds as ``HH:MM:SS,mmm``; what is left of a millisecond is cut off."""
    ms = F.floor(seconds * 1000)
    part = lambda unit, size: F.floor(ms / unit) % size
    return F.format_string("%02d:%02d:%02d,%03d", F.floor(ms / 3600000), part(60000, 60), part(1000, 60), ms % 1000)


def subtitles(clips: DataFrame) -> DataFrame:
    """One SubRip text for each recording and model, and the number of its cues.

    Cues follow the clips' start times and may overlap.  White space within a transcript becomes single spaces.  Blank
    clips and those without a sensible time are left out; rows with the same recording, model and position are copies
    and count once.  A recording's subtitles are one file, so they are put together in one task.
    """
    known = drop_blank(clips.dropDuplicates(CLIP_KEY)).where(
        finite("start_time") & finite("end_time") & (F.col("start_time") >= 0) & (F.col("end_time") >= F.col("start_time")))
    line = F.trim(F.regexp_replace("transcript", r"(?U)\s+", " ")).alias("line")
    cue = F.struct("start_time", "clip_seq", "end_time", line)
    text = lambda c, i: F.concat((i + 1).cast("string"), F.lit("\n"), clock(c["start_time"]), F.lit(" --> "), clock(c["end_time"]),
                                 F.lit("\n"), c["line"], F.lit("\n\n"))
    runs = known.groupBy("audio_source_id", "model_name").agg(F.sort_array(F.collect_list(cue)).alias("cues"))
    return runs.select("audio_source_id", "model_name", F.size("cues").cast("long").alias("cues"),
                       F.array_join(F.transform("cues", text), "").alias("srt"))

"""Jobs from decoder output to clips: alignment, words, packing, confidence, greedy decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import align, decode, rescore
from corpusmill.schemas import CLIPS
from corpusmill.session import run_dir
from corpusmill.sources import clip_table
from corpusmill.sources.tables import Tables, files_id, table_path


def align_chars(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return align.align_chars(t.beam_results, t.vocabulary)


def assemble_words(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return align.assemble_words(t.beam_results, t.vocabulary)


def pack_clips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return align.pack_clips(t.beam_results, t.vocabulary)


def beam_confidence(spark: SparkSession, root: str) -> DataFrame:
    return align.beam_confidence(Tables(spark, root).beam_results)


def beam_texts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return align.beam_texts(t.beam_results, t.vocabulary)


def clips_from_beams(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append the clips of all decoded segments to a clip table as one batch and return the table as read back.

    In one ``work`` folder the same files are taken once; new or changed ones are another batch.

    What beams cannot tell, such as ``clip_id``, stays NULL in the table.
    """
    t = Tables(spark, root)
    clips = align.clips_from_beams(t.beam_results, t.vocabulary)
    table = work or run_dir(spark, "beam_clips")
    unknown = {f.name: F.lit(None).cast(f.dataType) for f in CLIPS.fields if f.name not in clips.columns}
    clip_table.append_batch(clips.withColumns(unknown), table, files_id(spark, table_path(root, "beam_results")))
    return clip_table.read_clip_table(spark, table).select(*clips.columns)


def ctc_greedy_decode(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decode.ctc_greedy_decode(t.segment_logits, t.vocabulary)


def rescore_beams(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's transcript, chosen among its beams with word pairs learned from the stored clips."""
    t = Tables(spark, root)
    return rescore.rescore_beams(t.beam_results, t.vocabulary, t.clips)

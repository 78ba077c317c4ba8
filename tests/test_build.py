"""The full build, repeated in one folder, and transcription with a model that reads tones."""

import datetime as dt
import hashlib
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle

from corpusmill.operators import align
from corpusmill.plans import decoding, export, pipeline
from corpusmill.plans.models import build_corpus
from corpusmill.schemas import AUDIO_FILES, RECORDINGS, VOCABULARY
from corpusmill.sources.attempts import read_attempts
from corpusmill.sources.clip_table import append_batch, read_clip_table
from corpusmill.sources.tables import Tables
from tests import tones
from tests.test_audio import wav


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_rerun_changes_nothing(spark, odd, tmp_path):
    first = _rows(build_corpus(spark, odd, work=str(tmp_path)))
    clips = _rows(read_clip_table(spark, str(tmp_path / "clip_table")))
    assert len(clips) > Tables(spark, odd).clips.count()
    assert _rows(build_corpus(spark, odd, work=str(tmp_path))) == first
    assert _rows(read_clip_table(spark, str(tmp_path / "clip_table"))) == clips


def test_pending_recordings_are_transcribed_once(spark, odd, tmp_path):
    # Made-up sound: a tenth of a second of one tone for each token, then silence.
    tokens = ["<pad>", "|", "a", "b", "c"]
    time = np.arange(1600) / 16000
    sound = [np.sin(2 * np.pi * (200 + 100 * tokens.index(ch)) * time) / 2 for ch in "ab|ca"]
    pcm = (np.concatenate([*sound, np.zeros(9600)]) * 32767).astype("<i2").tobytes()
    tables = SimpleNamespace(
        recordings=spark.createDataFrame([(n, bytearray(wav(pcm))) for n in (-1, -2, -3)], RECORDINGS),
        vocabulary=spark.createDataFrame([("tones", i, token) for i, token in enumerate(tokens)], VOCABULARY))
    day = dt.datetime(2025, 1, 1)
    sources = spark.createDataFrame([(n, "local", str(n), None, None, None, f"/{n}.wav", day) for n in (-1, -2)], AUDIO_FILES)
    table = str(tmp_path / "clips")
    append_batch(Tables(spark, odd).clips, table, "initial")
    before = read_clip_table(spark, table).count()
    cloudpickle.register_pickle_by_value(tones)
    for _ in range(2):
        pipeline.transcribe_pending(tables.recordings, tables.vocabulary, sources, table, str(tmp_path / "attempts"),
                                    lambda: tones.ToneModel(len(tokens)), "1", "tones", per_commit=1)
        clips = read_clip_table(spark, table)
        new = clips.where("model_name = 'tones'").orderBy("audio_source_id").collect()
        assert [(r.audio_source_id, r.transcript) for r in new] == [(-2, "ab ca"), (-1, "ab ca")]
        first, last = (int(t * 16000) for t in (new[0].start_time, new[0].end_time))
        assert {r.clip_id for r in new} == {hashlib.md5(pcm[first * 2:last * 2]).hexdigest() + ".mp3"}
        assert clips.count() == before + 2
        assert read_attempts(spark, str(tmp_path / "attempts")).count() == 2


def test_repeated_writes_change_nothing(spark, odd, tmp_path):
    t = Tables(spark, odd)
    for job in (decoding.clips_from_beams, export.export_corpus, export.ingest_clips):
        work = str(tmp_path / job.__name__)
        first = _rows(job(spark, odd, work=work))
        assert first and _rows(job(spark, odd, work=work)) == first
    clips = decoding.clips_from_beams(spark, odd, work=str(tmp_path / "clips_from_beams"))
    assert _rows(clips) == _rows(align.clips_from_beams(t.beam_results, t.vocabulary))

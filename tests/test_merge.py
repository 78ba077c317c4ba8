"""Merged exports, repaired catalogs and word errors against plain versions of the same rules."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from corpusmill.operators import compare, merge
from corpusmill.operators.curate import join_sources
from corpusmill.plans import export
from corpusmill.schemas import CLIPS, EXPORT, EXPORT_COLUMNS
from corpusmill.sources.corpus_store import CorpusStore
from corpusmill.sources.tables import Tables
from corpusmill.sources.tsv import write_tsv


def _rows(df):
    return sorted(map(repr, df.collect()))


def _files(folder):
    return {p: p.read_bytes() for p in folder.rglob("*") if p.is_file()}


def test_merged_exports_keep_the_surest_clip(spark, odd, tmp_path):
    t = Tables(spark, odd)
    joined = join_sources(t.clips, t.audio_files).select("model_name", *EXPORT_COLUMNS)
    # Made-up rows with text that is hard to carry, and ties of every kind.
    hard = [(f"h{i // 4}", text, 1.0, 2.0 + i % 3, 1.0, None, [0.5, None, 0.5, 0.25][i % 4], i % 2 == 0, 1.0, "local", "x", None, "", None)
            for i, text in enumerate(["nan", "NULL", "", None, "tab\t", 'q"', "two\nlines", " blanks "] * 3)]
    files = {"a b+c%.tsv": joined.where("model_name LIKE '%xls%'").drop("model_name"), "one.tsv": spark.createDataFrame(hard, EXPORT).coalesce(1),
             "_hidden.tsv": joined.drop("model_name").limit(5), "other.tsv": joined.where("model_name NOT LIKE '%xls%'").drop("model_name").union(joined.drop("model_name").limit(9))}
    for name, rows in files.items():
        write_tsv(rows, str(tmp_path / "in" / name))
    before = _files(tmp_path / "in")
    rows = [r for name, df in files.items() if name != "_hidden.tsv" for r in df.collect()]
    first = lambda v: (v is not None, v if v is not None else 0)
    order = lambda r: (r.confidence is None, -(r.confidence or 0), [first(r[c].encode() if isinstance(r[c], str) else r[c]) for c in EXPORT_COLUMNS[1:]])
    want = {}
    for r in sorted(rows, key=order):
        want.setdefault(r.clip_id, r)
    got = export.merge_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert got.columns == EXPORT_COLUMNS and _rows(got) == sorted(map(repr, want.values()))
    hours = spark.read.options(sep="\t", header=True).csv(str(tmp_path / "out/hours.tsv")).collect()
    assert {(r.dataset, int(r.clips)) for r in hours if r.language is None} == {(n, df.count()) for n, df in files.items() if n != "_hidden.tsv"}
    assert any(r.line.startswith("Duration of a b+c%.tsv : ") for r in hours)
    assert _files(tmp_path / "in") == before
    write_tsv(got, str(tmp_path / "in/merged.tsv"))
    assert _rows(export.merge_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))) == sorted(map(repr, want.values()))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_recordings_held_twice_become_one(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    ids, clips = {}, [r.asDict() for r in t.clips.distinct().collect()]
    for r in t.audio_files.collect():
        ids.setdefault((r.source_type, r.source_id), []).append(r.audio_id)
    name = {i: min(group) for group in ids.values() for i in group}
    runs = {}
    for c in clips:
        runs.setdefault((name.get(c["audio_source_id"], c["audio_source_id"]), c["model_name"]), set()).add(c["audio_source_id"])
    want = {(first, model, c["clip_seq"]): c["clip_id"] for (first, model), own in runs.items() for c in clips
            if c["model_name"] == model and c["audio_source_id"] == min(own)}
    got = export.merge_duplicate_recordings(spark, root, str(tmp_path))
    held = _rows(got)
    assert len(held) == len(want) and {(r.audio_source_id, r.model_name, r.clip_seq): r.clip_id for r in got.collect()} == want
    sources, stored = CorpusStore(spark, str(tmp_path)).read()
    assert sorted(r.audio_id for r in sources.collect()) == sorted(map(min, ids.values())) and stored.count() == len(want)
    assert _rows(export.merge_duplicate_recordings(spark, root, str(tmp_path))) == held


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edits_equal_the_plain_table():
    rng = random.Random(1)
    for _ in range(400):
        a, b = ([rng.randrange(1 + rng.randrange(6)) for _ in range(rng.choice([0, 1, 5, 70, 130]))] for _ in "ab")
        assert compare.edits(a, b) == plain_edits(a, b) == compare.edits(b, a)
    assert compare.edits(range(5000), range(0, 5000, 2)) == 2500


def test_word_errors_of_whole_recordings(spark, odd):
    row = lambda i, seq, model, start, text: (i, "x", text, start, start + 1, 1.0, model, 0.9, "cy", True, 1.0, seq, "1")
    clips = [row(1, 0, "a", 5.0, "Tŷ  Mawr　iawn"), row(1, 1, "a", 1.0, "dyma"), row(1, 0, "b", 1.0, unicodedata.normalize("NFD", "dyma tŷ")),
             row(1, 1, "b", 5.0, "mawr wedi"), row(1, 1, "b", 5.0, "mawr wedi"), row(2, 0, "a", 0.0, "dim"), row(3, 0, "a", 0.0, " "), row(3, 0, "b", 0.0, "un dau")]
    got = compare.model_word_errors(spark.createDataFrame(clips, CLIPS), "a", "b").orderBy("audio_source_id").collect()
    assert [tuple(r) for r in got] == [(1, 4, 4, 1, 0.25), (3, 0, 2, 2, None)]
    whole = Tables(spark, odd).clips
    both = compare.model_word_errors(whole).select("audio_source_id", "errors")
    assert both.count() and _rows(both) == _rows(compare.model_word_errors(whole, compare.OTHER_MODEL, compare.DEFAULT_MODEL).select("audio_source_id", "errors"))
    assert compare.model_word_errors(whole, compare.DEFAULT_MODEL, compare.DEFAULT_MODEL).agg(F.max("errors")).first()[0] == 0

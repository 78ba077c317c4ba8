"""Subtitle files, one for each recording and model."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame

from corpusmill.session import ensure_importable, full_path
from corpusmill.sources.places import place


def file_name(audio_id: int | None, model_name: str | None) -> str:
    """``ID.MODEL.srt``, with the characters of the model's name escaped that a file name can't hold."""
    return ".".join(str(part) for part in (audio_id, model_name and quote(model_name, safe=""), "srt") if part is not None)


def write_subtitle_files(subtitles: DataFrame, out_dir: str) -> DataFrame:
    """``subtitles`` as they are; each row's text is written below ``out_dir`` as it passes, in place of an earlier one.

    A file is written under a temporary name and moved into place, so a retried task never leaves half of one.
    """
    ensure_importable(subtitles.sparkSession)
    where = full_path(subtitles.sparkSession, out_dir)

    def write(batches):
        fs, base = place(where)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                beside = f"{base}/_tmp-{uuid.uuid4().hex}"
                with fs.open_output_stream(beside) as out:
                    out.write(row["srt"].encode())
                fs.move(beside, f"{base}/{file_name(row['audio_source_id'], row['model_name'])}")
            yield batch

    return subtitles.mapInArrow(write, subtitles.schema)

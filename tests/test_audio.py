"""Audio jobs: header audit, framing, clip ids and files, against straightforward versions."""

import hashlib
import os
import struct

import pytest
from pyspark.sql import functions as F
from corpusmill.schemas import CLIPS, RECORDINGS
from corpusmill.sources.clip_files import write_clip_files


def wav(pcm: bytes, rate=16000, channels=1, bits=16, extra=b""):
    fmt = struct.pack("<HHIIHH", 1, channels, rate, rate * channels * bits // 8, channels * bits // 8, bits)
    body = b"WAVE" + b"fmt " + struct.pack("<I", 16) + fmt + extra + b"data" + struct.pack("<I", len(pcm)) + pcm
    return b"RIFF" + struct.pack("<I", len(body)) + body


def _recs(spark, rows):
    return spark.createDataFrame(rows, RECORDINGS)


def test_known_clip_id():
    assert hashlib.md5(struct.pack("<hh", 2, 3)).hexdigest() + ".mp3" == "7cf97e9ab8bc4100939ce7927cd2c8f9.mp3"

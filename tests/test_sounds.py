"""Segments and clip checks straight from samples, on sounds made up for the test."""

import hashlib

import numpy as np
from pyspark.sql import functions as F
from corpusmill.operators import language
from corpusmill.schemas import CLIPS
from corpusmill.sources.tables import Tables


def _noise(levels):
    """One 30 ms frame of a square wave for each level."""
    return np.repeat(np.array(levels, "<i2"), 480) * np.tile(np.array([1, -1], "<i2"), 240 * len(levels))


def test_languages_are_told_apart_on_held_out_clips(spark, sf01, odd):
    found = language.detect_held_out(Tables(spark, sf01).clips).cache()
    right = found.groupBy("language").agg(F.avg((F.col("detected") == F.col("language")).cast("int"))).collect()
    assert {r[0] for r in right} == {"cy", "en"} and all(r[1] >= 0.9 for r in right), right
    assert found.where("detected NOT IN ('cy', 'en') OR probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    assert found.groupBy("transcript").agg(F.countDistinct("detected", "probability").alias("n")).where("n > 1").isEmpty()
    assert language.detect_held_out(Tables(spark, odd).clips).where("detected IS NULL").isEmpty()

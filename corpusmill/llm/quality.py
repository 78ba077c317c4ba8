"""A text classifier: logistic regression over hashed word n-grams.

The weights are learned by following the regularised leader (FTRL-proximal),
which leaves most of them at exactly zero.  A text's score is the sparse dot
product of these weights with the shares of its n-grams.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.session import ensure_importable

#: Runs of letters, digits and non-ASCII characters, and runs of punctuation, both with letter case.
TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")
BITS = 20
#: The n-gram that stands for any word followed by itself.
REPEAT = np.uint32(zlib.crc32(b"<repeat>"))
#: A text's n-gram shares add up to this, so that common n-grams move the score at a useful pace.
SCALE = 20.0
#: FTRL-proximal settings: step size, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.1


def features(text: bytes | None) -> np.ndarray:
    """Weight index of every single word and pair of neighbouring words, repeats included.

    Pairs of equal words all have one index, which finds texts that say the same word over and over."""
    words = TOKEN.findall(text or b"")
    single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = (single[:-1] * np.uint32(0x9E3779B1) ^ single[1:]) * np.uint32(0x85EBCA6B)
    pairs = np.where(single[:-1] == single[1:], REPEAT, pairs)
    return np.concatenate([single, pairs]) >> np.uint32(32 - BITS)


class FollowTheLeader:
    """Logistic regression learned one example at a time; index 2**BITS is the bias."""

    def __init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, found: np.ndarray, label: float) -> None:
        at, count = np.unique(found, return_counts=True)
        at, x = np.r_[at, 1 << BITS], np.r_[SCALE * count / max(1, len(found)), 1.0]
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        step = (np.sqrt(self.n[at] + slope**2) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += slope - step * w
        self.n[at] += slope**2


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, passes: int = 5) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most ``sample`` labelled documents are used, the same ones on every run, chosen by a hash of their id; they
    are learned one after another in one task.  Rows without an id or a label take no part; without any labelled
    row all weights are zero, which scores 0.5.
    """
    ensure_importable(docs.sparkSession)
    chosen = (labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        model = FollowTheLeader()
        rows = rows.sort_values(["turn", "doc_id"])
        found = [features(t) for t in rows["text"]]
        for _ in range(passes):
            for x, label in zip(found, rows["label"]):
                model.learn(x, label)
        return pd.DataFrame({"weights": [zlib.compress(model.weights().astype("<f4").tobytes(), 1)]})

    learned = rows.withColumn("turn", F.xxhash64("doc_id")).groupBy().applyInPandas(learn, "weights binary").first()
    return np.frombuffer(zlib.decompress(learned[0]), "<f4") if learned else np.zeros((1 << BITS) + 1, "<f4")


def scorer(docs: DataFrame, weights: np.ndarray):
    """A column function: the probability of label 1 for a text.  Null and empty texts have the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = shared.value
        sums = [SCALE * float(w[x].sum(dtype=np.float64)) / max(1, len(x)) for x in map(features, texts)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + w[-1], -35, 35))))

    return lambda text: score(F.col(text).cast("binary"))


def held_out() -> Column:
    """Documents kept from learning: a fixed quarter by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for label 1) and predicted (score at least ``threshold``).

    One row per row of ``docs`` (doc_id, text); ``labels`` has doc_id and quality, of which held-out rows are not read.
    """
    weights = fit(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", held_out().alias("held_out"), scorer(docs, weights)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score below ``threshold``; all their columns stay.

    Null and empty texts are judged by the bias alone.  Without any label to learn from, nothing is rejected.
    """
    weights = fit(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    return docs.where(scorer(docs, weights)("text") >= threshold) if weights.any() else docs

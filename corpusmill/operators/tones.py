"""Reading recordings that are spoken in tones: one pitch for each token."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from corpusmill.operators.acoustic import ModelFactory

RATE = 16000
FRAME_SAMPLES = 480
#: The share of a frame's power that a tone must have to count as heard.
HEARD = 0.5


class ToneReader:
    """A bank of filters, one for each pitch; steps are frames of 30 ms, and token 0 is the blank.

    One matrix product gives every pitch's share of the power of every frame.  Loudness doesn't matter, and hum at
    another pitch is no token.
    """

    def __init__(self, token_ids: list[int], hz: list[float]):
        self.token_ids = np.array(token_ids, np.int64)
        turns = 2 * np.pi * np.outer(np.arange(FRAME_SAMPLES), np.array(hz, float)) / RATE
        self.filters = np.hstack([np.cos(turns), np.sin(turns)]) * np.sqrt(2 / FRAME_SAMPLES)

    def __call__(self, pcm: bytes) -> np.ndarray:
        samples = np.frombuffer(pcm, "<i2", len(pcm) // (2 * FRAME_SAMPLES) * FRAME_SAMPLES).astype(float)
        frames = samples.reshape(-1, FRAME_SAMPLES)
        heard = (frames @ self.filters) ** 2
        share = (heard[:, : len(self.token_ids)] + heard[:, len(self.token_ids):]) / np.maximum((frames**2).sum(axis=1), 1)[:, None]
        logits = np.zeros((len(frames), self.token_ids.max(initial=0) + 1))
        logits[:, self.token_ids] = 20 * (share - HEARD)
        return logits


def tone_reader(codes: DataFrame, model_name: str) -> ModelFactory:
    """Makes the reader for one model's row of ``codes`` (model_name, token_id, hz), which has a row for each token."""
    rows = codes.where(codes["model_name"] == model_name).select("token_id", "hz").dropna().collect()
    ids, hz = [r[0] for r in rows], [r[1] for r in rows]
    return lambda: ToneReader(ids, hz)

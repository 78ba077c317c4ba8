"""Transcription of tone recordings against the rules stated plainly, and the ledger of attempts."""

import numpy as np
import pytest

from corpusmill.functions.matching import DEFAULT_MODEL
from corpusmill.operators.tones import ToneReader
from corpusmill.plans.models import transcribe_recordings_tones
from corpusmill.sources.attempts import read_attempts, stored_clips


def test_tones_are_heard_through_hum_and_at_any_volume():
    time = np.arange(480) / 16000
    tone = lambda f, size: size * np.sin(2 * np.pi * f * time)
    frames = [tone(700, 9000), tone(700, 90), tone(300, 5000), tone(900, 5000) + tone(300, 3000), np.zeros(480), tone(300, 5000) + tone(900, 3000)]
    logits = ToneReader([3, 5], [700, 900])(np.concatenate(frames).astype("<i2").tobytes())
    assert logits.argmax(axis=1).tolist() == [3, 3, 0, 5, 0, 0]


class Fragile:
    """A reader that fails on recordings that hold the pitch of token 3, as a broken model might."""

    def __init__(self, read):
        self.read = read

    def __call__(self, pcm):
        logits = self.read(pcm)
        if (logits.argmax(axis=1) == 3).any():
            raise RuntimeError("no memory left")
        return logits

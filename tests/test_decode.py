"""Beam search against exhaustive CTC, and a tone-reading test model."""

import itertools
import struct

import numpy as np

from tests.tones import ToneModel
from corpusmill.operators.decode import log_softmax, prefix_beam_search


def _exhaustive(logits):
    lp = log_softmax(logits)
    best = {}
    for path in itertools.product(range(logits.shape[1]), repeat=logits.shape[0]):
        label, prev = [], None
        for c in path:
            if c != prev and c != 0:
                label.append(c)
            prev = c
        key = tuple(label)
        best[key] = np.logaddexp(best.get(key, -np.inf), sum(lp[t, c] for t, c in enumerate(path)))
    return max(best.items(), key=lambda kv: kv[1])


def test_wide_beam_finds_most_likely_labelling():
    rng = np.random.default_rng(3)
    for _ in range(15):
        logits = rng.normal(size=(4, 3)) * 2
        label, logp = _exhaustive(logits)
        got = prefix_beam_search(logits, width=100, top_k=3)[0]
        assert tuple(got[0]) == label and abs(got[2] - logp) < 1e-9


def test_beams_are_ranked_and_steps_rise():
    rng = np.random.default_rng(5)
    beams = prefix_beam_search(rng.normal(size=(30, 6)) * 3)
    assert len(beams) <= 10
    assert all(a[2] >= b[2] for a, b in zip(beams, beams[1:]))
    assert all(list(b[1]) == sorted(b[1]) and len(b[0]) == len(b[1]) for b in beams)


def test_tone_model_reads_its_tones():
    model = ToneModel(10)
    t = np.arange(320) / 16000.0
    # Made-up test audio: three 60 ms tones for tokens 3, 7, 7 with silence between the 7s.
    pieces = []
    for token in (3, 7, 0, 7):
        freq = 200 + 100 * token
        wave = 0.5 * np.sin(2 * np.pi * freq * np.tile(t, 3)) if token else np.zeros(960)
        pieces.append(wave)
    pcm = (np.concatenate(pieces) * 32767).astype("<i2").tobytes()
    beams = prefix_beam_search(model(pcm))
    assert beams[0][0] == [3, 7, 7]

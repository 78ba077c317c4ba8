"""An acoustic model made up for tests: it reads pure tones, not speech."""

import numpy as np

STEP_SAMPLES = 320  # 20 ms at 16 kHz
TONE_BASE_HZ = 200.0
TONE_SPACING_HZ = 100.0
SILENCE_DBFS = -45.0


class ToneModel:
    """Token k (k >= 1) is a pure tone at ``200 + 100 k`` Hz; silence is the blank (id 0)."""

    def __init__(self, vocab_size: int):
        self.vocab_size = vocab_size
        self.freqs = TONE_BASE_HZ + TONE_SPACING_HZ * np.arange(vocab_size)

    def __call__(self, pcm: bytes) -> np.ndarray:
        x = np.frombuffer(pcm[: len(pcm) // 2 * 2], dtype="<i2").astype(np.float64) / 32768.0
        steps = len(x) // STEP_SAMPLES
        out = np.full((steps, self.vocab_size), -10.0, dtype=np.float32)
        if steps == 0:
            return out
        frames = x[: steps * STEP_SAMPLES].reshape(steps, STEP_SAMPLES)
        level = 20 * np.log10(np.maximum(np.sqrt((frames ** 2).mean(axis=1)), 1e-10))
        spectrum = np.abs(np.fft.rfft(frames * np.hanning(STEP_SAMPLES), axis=1))
        peak_hz = spectrum.argmax(axis=1) * 16000.0 / STEP_SAMPLES
        voiced = level >= SILENCE_DBFS
        distance = (peak_hz[:, None] - self.freqs[None, :]) / TONE_SPACING_HZ
        scores = (5.0 - 10 * distance ** 2).astype(np.float32)
        scores[:, 0] = -10.0
        out[voiced] = scores[voiced]
        out[~voiced, 0] = 5.0
        return out

"""Decoding acoustic-model logits into tokens.

Greedy decoding is pure array expressions in the JVM.  Beam search is a
per-segment NumPy helper run in Arrow-batched Python workers, one segment
per row, so segments decode in parallel across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.binding import let
from corpusmill.operators.align import with_vocabulary
from corpusmill.session import ensure_importable

BLANK_ID = 0


def argmax_ids(logits: Column) -> Column:
    """Best token id per step; ties go to the smallest id."""
    return F.transform(logits, lambda step: (F.array_position(step, F.array_max(step)) - 1).cast("int"))


def collapse(ids: Column) -> Column:
    """Merge runs of equal consecutive ids, then drop the blank id."""
    kept = let(ids, lambda ids: F.filter(ids, lambda x, i: (i == 0) | (x != F.get(ids, i - 1))))
    return F.filter(kept, lambda x: x != F.lit(BLANK_ID))


def ctc_greedy_decode(segment_logits: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Greedy transcript of every segment: best token per step, collapsed, blanks dropped."""
    seg = with_vocabulary(segment_logits, vocabulary)
    ids = collapse(argmax_ids(F.col("logits")))
    text = F.array_join(F.transform(ids, lambda t: F.element_at(F.col("_vocab"), t)), "")
    return seg.select("audio_id", "segment_idx", F.trim(text).alias("text"))


#: What a token adds to the log-probability of the tokens before it, for example by a language model.
Scorer = Callable[[tuple[int, ...], int], float]

BEAM_WIDTH = 10
TOP_TOKENS = 40


def log_softmax(logits: np.ndarray) -> np.ndarray:
    top = logits.max(axis=1, keepdims=True)
    return logits - top - np.log(np.exp(logits - top).sum(axis=1, keepdims=True))


def prefix_beam_search(logits: np.ndarray, width: int = BEAM_WIDTH, top_k: int = TOP_TOKENS, blank: int = BLANK_ID,
                       scorer: Scorer | None = None):
    """CTC prefix beam search.

    Returns up to ``width`` beams ``(tokens, steps, logp)``, best first;
    ``steps`` holds the time step at which each token was emitted.  Only the
    ``top_k`` most likely tokens of each step are expanded.  ``scorer`` gives
    what a token adds to the score of the tokens before it.
    """
    logp = log_softmax(np.asarray(logits, dtype=np.float64)) if len(logits) else np.zeros((0, 1))
    beams = [((), ())]
    # Log-probability of each beam ending in a blank and in its last token.
    in_blank, in_token = np.zeros(1), np.full(1, -np.inf)
    for t, row in enumerate(logp):
        likely = np.argsort(-row, kind="stable")[:top_k]
        tokens = likely[likely != blank]
        last = np.array([prefix[-1] if prefix else blank for prefix, _ in beams])
        total = np.logaddexp(in_blank, in_token)

        # A repeated token counts anew only after a blank.
        grown = np.where(tokens == last[:, None], in_blank[:, None], total[:, None]) + row[tokens]
        if scorer:
            grown += [[scorer(prefix, int(token)) for token in tokens] for prefix, _ in beams]
        stay_blank = total + (row[blank] if blank in likely else -np.inf)
        stay_token = np.where(np.isin(last, tokens), in_token + row[last], -np.inf)
        place = {prefix: i for i, (prefix, _) in enumerate(beams)}
        for i, (prefix, _) in enumerate(beams):
            before = place.get(prefix[:-1]) if prefix else None
            if before is not None:
                at = np.flatnonzero(tokens == prefix[-1])
                stay_token[i] = np.logaddexp.reduce([stay_token[i], *grown[before, at]])
                grown[before, at] = -np.inf

        scores = np.concatenate([np.logaddexp(stay_blank, stay_token), grown.ravel()])
        least = np.partition(scores, -width)[-width] if len(scores) > width else -np.inf
        found = []
        for k in np.flatnonzero((scores >= least) & (scores > -np.inf)):
            if k < len(beams):
                found.append((-scores[k], *beams[k], stay_blank[k], stay_token[k]))
            else:
                i, c = divmod(k - len(beams), len(tokens))
                prefix, steps = beams[i]
                found.append((-scores[k], (*prefix, int(tokens[c])), (*steps, t), -np.inf, scores[k]))
        found = sorted(found)[:width]
        beams = [(prefix, steps) for _, prefix, steps, _, _ in found]
        in_blank, in_token = (np.array([beam[k] for beam in found]) for k in (3, 4))
    return [(list(prefix), list(steps), float(score))
            for (prefix, steps), score in zip(beams, np.logaddexp(in_blank, in_token))]


_BEAMS = T.StructType([
    T.StructField("audio_id", T.LongType()), T.StructField("segment_idx", T.IntegerType()),
    T.StructField("start_ms", T.LongType()), T.StructField("end_ms", T.LongType()),
    T.StructField("model_name", T.StringType()), T.StructField("n_steps", T.IntegerType()),
    T.StructField("beams", T.ArrayType(T.StructType([
        T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("steps", T.ArrayType(T.IntegerType())),
        T.StructField("score", T.DoubleType())]))),
])


def _decode_batches(width: int, top_k: int, scorer: Scorer | None):
    def run(pdf_iter):
        for pdf in pdf_iter:
            rows = []
            for r in pdf.itertuples(index=False):
                steps = [np.asarray(s, dtype=np.float64) for s in r.logits] if r.logits is not None else []
                mat = np.vstack(steps) if steps else np.zeros((0, 1))
                beams = prefix_beam_search(mat, width, top_k, scorer=scorer)
                worst = min((b[2] for b in beams), default=0.0)
                rows.append((r.audio_id, r.segment_idx, r.start_ms, r.end_ms, r.model_name, len(steps),
                             [{"tokens": b[0], "steps": b[1], "score": b[2] - worst} for b in beams]))
            yield pd.DataFrame(rows, columns=[f.name for f in _BEAMS.fields])
    return run


def ctc_beam_decode(segment_logits: DataFrame, width: int = BEAM_WIDTH, top_k: int = TOP_TOKENS,
                    scorer: Scorer | None = None) -> DataFrame:
    """Beam-search decoding of each segment's logits into ranked beams.

    Scores are each beam's log-probability minus the worst kept beam's, so
    they are non-negative and the best beam has the largest.
    """
    spark = segment_logits.sparkSession
    ensure_importable(spark)
    cols = segment_logits.select("audio_id", "segment_idx", "start_ms", "end_ms", "model_name", "logits")
    # Decoding takes long for each segment, so segments are first dealt out evenly.
    return cols.repartition("audio_id", "segment_idx").mapInPandas(_decode_batches(width, top_k, scorer), _BEAMS)

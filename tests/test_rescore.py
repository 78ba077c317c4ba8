"""Rescored beams against the model stated plainly."""

from collections import Counter
from math import log

import pytest

from corpusmill.operators.align import with_vocabulary
from corpusmill.operators.rescore import rescore_beams
from corpusmill.sources.tables import Tables


def plain(beams, texts, alpha, beta):
    pairs = Counter(pair for text in texts for pair in zip([None, *text.split()], text.split()))
    firsts = Counter()
    for (before, _), n in pairs.items():
        firsts[before] += n
    known = len({w for _, w in pairs})
    out = {}
    for key, found in beams.items():
        totals = []
        for i, (text, score) in enumerate(found):
            if score is not None:
                words = text.split()
                chance = sum(log((pairs[p] + 1) / (firsts[p[0]] + known)) for p in zip([None, *words], words))
                totals.append((alpha * chance + beta * len(words) - score, -i, text))
        if totals:
            out[key] = max(totals)
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("alpha,beta", [(0.5, 1.0), (0.0, 0.0)])
def test_best_totals_win(spark, request, which, alpha, beta):
    t = Tables(spark, request.getfixturevalue(which))
    beams = {(r.audio_id, r.segment_idx): [("".join(r._vocab[x] or "" for x in b.tokens or []), b.score) for b in r.beams]
             for r in with_vocabulary(t.beam_results, t.vocabulary).collect()}
    want = plain(beams, {r.transcript for r in t.clips.select("transcript").collect()}, alpha, beta)
    got = {(r.audio_id, r.segment_idx): r for r in rescore_beams(t.beam_results, t.vocabulary, t.clips, alpha, beta).collect()}
    assert want and set(got) == set(want)
    for key, (total, at, text) in want.items():
        assert abs(got[key].total - total) < 1e-9 and (got[key].beam_idx, got[key].text) == (-at, text)
        if not alpha:
            assert -total == min(score for _, score in beams[key] if score is not None)

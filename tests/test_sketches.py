"""Sketch-based reports stay within their stated error against exact answers."""

import math
import os

from tests.compare import duck

from corpusmill.operators import report
from corpusmill.sources.tables import Tables


def test_distinct_clip_estimates(spark, sf01, odd):
    for root in (sf01, odd, os.path.join(os.path.dirname(sf01), "sf0.1")):
        exact = duck("SELECT language, count(*) AS n, count(DISTINCT clip_id) AS d FROM clips GROUP BY language", root)
        want = {(r.language if isinstance(r.language, str) else None): (r.n, r.d) for r in exact.itertuples()}
        got = {r.language: (r.rows, r.distinct_clips) for r in report.approx_distinct_clips(Tables(spark, root).clips).collect()}
        assert got.keys() == want.keys()
        for lang, (n, d) in want.items():
            assert got[lang][0] == n
            if d < 100:
                assert got[lang][1] == d
            elif d >= 1000:
                assert abs(got[lang][1] - d) <= 0.05 * d


def test_duration_quantile_ranks(spark, sf01):
    clips = Tables(spark, sf01).clips
    durations = {}
    for r in clips.select("language", "duration").collect():
        if r.language is not None:
            durations.setdefault(r.language, []).append(r.duration)
    for r in report.approx_duration_quantiles(clips).collect():
        values = sorted(durations[r.language])
        n = len(values)
        assert r.rows == n
        for q, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(q / 100 * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

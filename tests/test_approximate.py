"""Approximate jobs against exact answers, within their stated error."""

from __future__ import annotations

import math

from sensorkit.plans import readings_jobs, text_jobs
from sensorkit.plans.text_sql import DISTINCT_WORDS_PER_FILE_SQL
from tests.conftest import duck


def test_distinct_words_per_file_within_error(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        exact = dict(duck(folder).execute(DISTINCT_WORDS_PER_FILE_SQL).fetchall())
        got = {r.path: r.distinct_words for r in text_jobs.approx_distinct_words_per_file(spark, folder).collect()}
        assert set(got) == set(exact)
        close = 0
        for path, n in exact.items():
            if n == 0:
                assert got[path] == 0
                close += 1
                continue
            err = abs(got[path] - n) / n
            assert err <= 0.25, (path, got[path], n)
            close += err <= 0.10
        assert close >= 0.95 * len(exact)


def test_quantiles_within_rank_error(spark, odd_dir):
    con = duck(odd_dir)
    values = {}
    for k, v in con.execute(
            "SELECT field_1, field_3 FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1) "
            "WHERE field_1 IS NOT NULL AND field_3 IS NOT NULL AND NOT isnan(field_3)").fetchall():
        values.setdefault(k, []).append(v)
    for r in readings_jobs.approx_quantiles_per_key(spark, odd_dir).collect():
        vals = sorted(values.get(r.field_1, []))
        if not vals:
            assert r.p50 is None and r.p90 is None
            continue
        n = len(vals)
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack, (r.field_1, q, got)

"""Ordered operators against a plain Python loop on random small inputs.

The inputs are generated: few keys (so keys repeat), values with ties, null
and NaN, redelivered copies of rows, and bucket widths small enough that
every key spans several buckets.
"""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from sensorkit.operators import changelog, ordered
from tests.frames import diff_rows, rows_of

READINGS = "seq BIGINT, field_1 STRING, field_2 BIGINT, field_3 DOUBLE"


def random_readings(seed: int, n: int = 120):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        key = rnd.choice(["a", "b", "b", "b", "c", None])
        value = rnd.choice([None, float("nan"), 100.0, 5.0, 15.0, 25.5, 7.0, 7.0, 3.0,
                            round(rnd.uniform(-50, 150), 2)])
        rows.append((seq, key, rnd.randint(0, 40), value))
    # redelivered copies, identical in every column
    rows += rnd.sample(rows, 15)
    rnd.shuffle(rows)
    return rows


def once_in_order(rows):
    seen = {}
    for r in rows:
        seen[r[0]] = r
    return [seen[s] for s in sorted(seen)]


def is_nan(v):
    return v is not None and math.isnan(v)


def brute_jump_alerts(rows, initial=0.0, threshold=10.0):
    prev, out = {}, []
    for seq, key, _, value in once_in_order(rows):
        if key is None or value is None:
            continue
        p = prev.get(key, initial)
        if p is not None and not is_nan(p) and not is_nan(value) and abs(value - p) > threshold:
            out.append((seq, key, p, value))
        prev[key] = value
    return out


def brute_top_two_changelog(rows):
    best, out = {}, []
    for seq, key, _, value in once_in_order(rows):
        if key is None or value is None or is_nan(value):
            continue
        old = best.get(key, [])
        new = sorted(old + [value], reverse=True)[:2]
        old_rows = set(enumerate(old, 1))
        new_rows = set(enumerate(new, 1))
        out += [(seq, False, key, r, t) for r, t in sorted(old_rows - new_rows)]
        out += [(seq, True, key, r, t) for r, t in sorted(new_rows - old_rows)]
        best[key] = new
    return out


def brute_mean_changelog(rows):
    sums, out = {}, []
    for seq, key, _, value in once_in_order(rows):
        if key is None:
            continue
        old = sums.get(key)
        total, n, nan = old or (Fraction(0), 0, False)
        if is_nan(value):
            nan = True
        elif value is not None:
            total, n = total + Fraction(repr(value)), n + 1
        sums[key] = total, n, nan
        means = ["nan" if s[2] else s[0] / s[1] if s[1] else None for s in (old, sums[key]) if s]
        shown = [math.nan if m == "nan" else m if m is None else float(m) for m in means]
        if old is None:
            out.append((seq, True, key, shown[0]))
        elif means[0] != means[1]:
            out += [(seq, False, key, shown[0]), (seq, True, key, shown[1])]
    return out


def brute_moving(rows):
    by_key = {}
    for seq, key, t, value in once_in_order(rows):
        if key is not None:
            by_key.setdefault(key, []).append((t, seq, value))
    out = []
    for key, items in by_key.items():
        items.sort()
        for i, (t, seq, _) in enumerate(items):
            frame = [v for _, _, v in items[max(0, i - 2): i + 1]]
            nums = [v for v in frame if v is not None]
            mean = sum(nums) / len(nums) if nums else None
            out.append((seq, key, t, len(frame), mean))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_jump_alerts_against_loop(spark, seed):
    rows = random_readings(seed)
    df = spark.createDataFrame(rows, READINGS)
    for initial in (0.0, None):
        got = rows_of(ordered.jump_alerts(df, initial=initial, width=7))
        problem = diff_rows(got, brute_jump_alerts(rows, initial))
        assert problem is None, problem


@pytest.mark.parametrize("seed", [4, 5])
def test_top_two_changelog_against_loop(spark, seed):
    rows = random_readings(seed)
    got = rows_of(changelog.top_two_changelog(spark.createDataFrame(rows, READINGS), width=5))
    problem = diff_rows(got, brute_top_two_changelog(rows))
    assert problem is None, problem


@pytest.mark.parametrize("seed", [8, 9])
def test_mean_changelog_against_loop(spark, seed):
    rows = random_readings(seed)
    scales = [1e-7, 3e-7, 2e-7, 0.1, 1e-20, 123456789.25, -1e-7, 1e22, -2.5]
    rows += [(1000 + k, f"scale {k % 3}", 0, scales[k * seed % 9]) for k in range(60)] + [(2000, "one", 0, 1e-7), (2001, "one", 0, 3e-7)]
    rows += [(3000 + k, "thirds", 0, v) for k, v in enumerate([0.1, 0.2, 0.15, 0.15, 0.1, 0.2])]
    got = rows_of(changelog.mean_changelog(spark.createDataFrame(rows, READINGS), width=5))
    expected = brute_mean_changelog(rows)
    assert sorted(r[:3] for r in got) == sorted(r[:3] for r in expected)
    means = {r[:3]: r[3] for r in expected}
    assert all(means[r[:3]] == r[3] or is_nan(r[3]) and is_nan(means[r[:3]]) or math.isclose(r[3], means[r[:3]], rel_tol=1e-12) for r in got)


@pytest.mark.parametrize("seed", [6, 7])
def test_moving_stats_against_loop(spark, seed):
    rows = random_readings(seed)
    got = rows_of(ordered.moving_stats(spark.createDataFrame(rows, READINGS), bucket_seconds=3,
                                       hot_rows=20, hot_bucket_seconds=1))
    problem = diff_rows(got, brute_moving(rows))
    assert problem is None, problem

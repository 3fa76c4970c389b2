"""Episodes, outages and late windows against plain loops, with ranges small enough to cut through them."""

from __future__ import annotations

import pytest

from sensorkit.operators import periods
from sensorkit.operators.aggregates import unique_readings, window_stats
from tests.frames import diff_rows, rows_of
from tests.test_bruteforce import READINGS, once_in_order, random_readings


def plain_episodes(rows):
    by_key = {}
    for seq, key, time, value in once_in_order(rows):
        if key is not None:
            by_key.setdefault(key, []).append((time, seq, value))
    out = []
    for key, items in by_key.items():
        run = []
        for item in [*sorted(items, key=lambda i: i[:2]), (0, 0, None)]:
            if item[2] is not None and item[2] > 100:
                run.append(item)
            elif run:
                out.append((key, run[0][1], run[0][0], run[-1][0], len(run), max(v for _, _, v in run)))
                run = []
    return out


@pytest.mark.parametrize("range_rows", [1, 4, 30, 1 << 20])
@pytest.mark.parametrize("limit", [0, 10_000])
def test_episodes_across_ranges(spark, monkeypatch, range_rows, limit):
    monkeypatch.setattr(periods, "BROADCAST_KEYS", limit)
    rows = random_readings(11, 60) + [(1000 + k, "b", 5 + k, 101.0 + k % 7) for k in range(40)] + [(2000, "hot", 3, 150.0)]
    got = periods.high_episodes(spark.createDataFrame(rows, READINGS), range_rows=range_rows)
    problem = diff_rows(rows_of(got), plain_episodes(rows))
    assert problem is None, problem


@pytest.mark.parametrize("silence", [1, 3, 7])
def test_outages(spark, silence):
    rows = random_readings(12, 50) + [(900, None, 60, 1.0), (901, "d", -9, None)]
    end, expected = max(r[2] for r in rows), []
    for key in {r[1] for r in rows} - {None}:
        times = sorted({r[2] for r in rows if r[1] == key})
        for last, following in zip(times, [*times[1:], None], strict=True):
            silent = (end if following is None else following) - last
            if silent > silence:
                expected.append((key, last, following, silent))
    problem = diff_rows(rows_of(periods.outages(spark.createDataFrame(rows, READINGS), silence=silence)), expected)
    assert problem is None, problem


@pytest.mark.parametrize("size,delay", [(10, 1), (5, 0), (2, 7)])
def test_late_windows(spark, size, delay):
    # some days apart, so that a reading of a later day closes windows of earlier ones
    rows = [(s, k, t + 86400 * (s // 50), v) for s, k, t, v in random_readings(13, 200)]
    readings = spark.createDataFrame(rows, READINGS)
    got = rows_of(periods.late_window_losses(readings, size=size, delay=delay))
    newest, late = None, {}
    for seq, key, time, _ in once_in_order(rows):
        end = time - time % size + size
        if key is not None:
            late.setdefault((key, end), []).append(newest is not None and end <= newest - delay)
        newest = time if newest is None else max(newest, time)
    assert {(r[0], r[1]): (r[2], r[4]) for r in got} == {k: (v.count(False), len(v)) for k, v in late.items() if any(v)}
    every = {(r[0], r[1]): r[2:] for r in rows_of(window_stats(unique_readings(readings), size))}
    problem = diff_rows([r[4:] for r in got], [every[r[0], r[1]] for r in got])
    assert problem is None, problem


def test_no_readings(spark):
    empty = spark.createDataFrame([], READINGS)
    assert [f(empty).collect() for f in (periods.high_episodes, periods.outages, periods.late_window_losses)] == [[], [], []]

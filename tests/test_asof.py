"""The as-of join against a plain loop, with keys in one range and in many."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sensorkit.operators.asof import as_of_join

ROWS, LOG = "id INT, k STRING, t BIGINT, v DOUBLE", "k STRING, t BIGINT, o BIGINT, v DOUBLE"


def joined(spark, rows, log, range_rows):
    got = as_of_join(spark.createDataFrame(rows, ROWS), spark.createDataFrame(log, LOG), "k", "t", "o",
                     {"t": "log_t", "v": "log_v"}, range_rows)
    assert got.columns == ["id", "k", "t", "v", "log_t", "log_v"]
    return Counter(map(tuple, got.collect()))


@pytest.mark.parametrize("range_rows", [3, 1 << 20])
def test_equals_plain_loop(spark, range_rows):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["a", "b", "", None]
    rows = [(n, rng.choice(keys), rng.choice([None, *range(-20, 60)]), 1.5) for n in range(150)]
    rows += rows[:5] + [(200, "unknown", 5, None)]
    log = [(rng.choice(keys), rng.choice([None, *range(0, 50, 3)]), o, rng.choice([None, 2.5, 3.5])) for o in range(60)]
    expected = Counter()
    for row in rows:
        past = [(t, o, v) for k, t, o, v in log if None not in (k, t, row[2]) and k == row[1] and t <= row[2]]
        t, _, v = max(past, key=lambda x: x[:2], default=(None, None, None))
        expected[*row, t, v] += 1
    assert joined(spark, rows, log, range_rows) == expected


def test_empty_tables(spark):
    assert not joined(spark, [], [("a", 1, 1, 1.0)], 3)
    assert joined(spark, [(1, "a", 5, None)], [], 3) == {(1, "a", 5, None, None, None): 1}

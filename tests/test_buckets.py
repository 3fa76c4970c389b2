"""Splitting keys into buckets must not change results.

The ordered operators split each key's history by ranges of its order so
that a hot key spreads over many tasks. With tiny buckets every carry
between buckets is exercised; the results must equal one bucket per key.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorkit.operators import changelog, ordered
from sensorkit.operators.text import running_word_counts
from sensorkit.sources.tables import read_table
from tests.frames import diff_rows, rows_of

WIDE = 1 << 40


@pytest.fixture(scope="module")
def readings(spark, odd_dir):
    return read_table(spark, odd_dir, "readings").cache()


@pytest.mark.parametrize("op", [
    lambda r, w: ordered.jump_alerts(r, width=w),
    lambda r, w: ordered.jump_alerts(r, initial=None, width=w),
    lambda r, w: ordered.route_changes(r, width=w),
    lambda r, w: ordered.rolling_min_record(r, width=w),
    lambda r, w: ordered.rolling_reduce_max_min(r, width=w),
    lambda r, w: ordered.late_rows(r, width=w).select("seq", "max_before", "late"),
    lambda r, w: changelog.count_changelog(r, width=w),
    lambda r, w: changelog.mean_changelog(r, width=w),
    lambda r, w: changelog.top_two_changelog(r, width=w),
], ids=["jump", "jump_skip_first", "route_changes", "rolling_min", "rolling_reduce", "late",
        "count_log", "mean_log", "top2_log"])
@pytest.mark.parametrize("width", [3, 97])
def test_small_buckets_equal_one_bucket(readings, op, width):
    problem = diff_rows(rows_of(op(readings, width)), rows_of(op(readings, WIDE)))
    assert problem is None, problem


@pytest.mark.parametrize("seconds,hot_rows", [(1, 1 << 40), (60, 1 << 40), (86400, 50), (10 ** 9, 0)])
def test_moving_stats_time_buckets(readings, seconds, hot_rows):
    one = ordered.moving_stats(readings, bucket_seconds=10 ** 9, hot_rows=1 << 40)
    split = ordered.moving_stats(readings, bucket_seconds=seconds, hot_rows=hot_rows,
                                 hot_bucket_seconds=1)
    problem = diff_rows(rows_of(split), rows_of(one))
    assert problem is None, problem


def test_running_word_counts_line_blocks(spark, small_dir):
    lines = read_table(spark, small_dir, "text_lines")
    problem = diff_rows(rows_of(running_word_counts(lines, lines_per_bucket=2)),
                        rows_of(running_word_counts(lines, lines_per_bucket=1 << 30)))
    assert problem is None, problem


@pytest.mark.parametrize("frame_rows", [1, 2, 5])
def test_moving_stats_of_other_lengths(readings, frame_rows):
    split = ordered.moving_stats(readings, bucket_seconds=60, frame_rows=frame_rows)
    w = Window.partitionBy("field_1").orderBy("field_2", "seq").rowsBetween(1 - frame_rows, 0)
    plain = readings.where("field_1 IS NOT NULL").dropDuplicates(["seq"]).select(
        "seq", "field_1", "field_2", F.count(F.lit(1)).over(w), F.avg("field_3").over(w))
    problem = diff_rows(rows_of(split), rows_of(plain))
    assert problem is None, problem

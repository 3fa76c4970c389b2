"""Streams that hand a key's state on: any split into micro-batches gives the result of one batch."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sensorkit.operators import ordered
from sensorkit.plans import stream_jobs
from sensorkit.streaming import handover
from tests.conftest import duck
from tests.frames import diff_rows, rows_of

LINES = "path STRING, line_no BIGINT, value STRING"


def made_up_lines(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    values = ["1.5", "12.0", "30", "1e-7", "3e-7", "NaN", "bad", "100", "99.5", "-4"]
    return [(f"f{k // 20}", k % 20 + 1, f"{rnd.choice('aabbbc')},{k},{rnd.choice(values)}") for k in range(120)]


@pytest.mark.parametrize("job", [stream_jobs.resumable_jump_alerts, stream_jobs.resumable_top_two_changelog])
def test_line_jobs_in_any_split(spark, tmp_folder, monkeypatch, job):
    lines = made_up_lines(5)
    whole = f"{tmp_folder}/whole"
    spark.createDataFrame(lines, LINES).write.parquet(f"{whole}/reading_lines.parquet")
    expected = rows_of(job(spark, whole))
    assert len(expected) > 20
    monkeypatch.setattr(handover.Follower.__init__, "__defaults__", (3,))  # narrow ranges
    for k, cut in enumerate([(20, 120), (40, 60, 80, 120)]):
        folder, start = f"{tmp_folder}/parts{k}", 0
        for end in cut:  # a file arrives, then the job runs on from where it stopped
            spark.createDataFrame(lines[start:end], LINES).coalesce(1).write.mode("append").parquet(f"{folder}/reading_lines.parquet")
            got, start = job(spark, folder, base=f"{folder}/job"), end
        problem = diff_rows(rows_of(got), expected)
        assert problem is None, problem


def test_repeated_batch_changes_nothing(spark, tmp_folder):
    """A micro-batch that failed after it wrote its state starts from the state before it."""
    rows = [[("a", 1, 5.0), ("a", 2, 9.0)], [("a", 3, 7.0), ("b", 4, 1.0)], [("a", 5, 8.0)]]
    follower = handover.Follower(tmp_folder, "k", ["n"], handover.top_two_changes("v"))
    for batch in (0, 0, 1, 1, 2, 1, 2):
        follower.handle(spark.createDataFrame(rows[batch], "k STRING, n BIGINT, v DOUBLE"), batch)
    got = handover.read_results(spark, follower.out, "n BIGINT, is_add BOOLEAN, rank INT, tmp DOUBLE")
    assert sorted(map(tuple, got.collect())) == sorted([
        (1, True, 1, 5.0), (2, False, 1, 5.0), (2, True, 1, 9.0), (2, True, 2, 5.0), (3, False, 2, 5.0), (3, True, 2, 7.0),
        (4, True, 1, 1.0), (5, False, 2, 7.0), (5, True, 2, 8.0)])


def test_frequent_key_is_spread(spark):
    """No task of the scan gets more than a range of a key's rows."""
    seen = spark.range(1000).select(F.lit("hot").alias("k"), F.col("id").alias("n"), F.lit(1.0).alias("v"))
    follower = handover.Follower("unused", "k", ["n"], handover.top_two_changes("v"), width=50)
    placed = follower._placed(seen.withColumn(handover.SLOT, F.lit(0)), True, [F.col("n")])
    assert placed.groupBy("k", handover.RANGE).count().agg(F.max("count")).first()[0] == 50


def test_exact_sums_keep_small_values(spark):
    row = ordered.with_exact_sums(spark.createDataFrame([(1e-7,)], "v DOUBLE"), "v").first()
    assert (row.num, int(row.whole), int(row.part), row.nans) == (1, 0, 10 ** 20, 0)


def later_than_first(reduced: tuple, reading: tuple) -> tuple:
    """Depends on the order of readings: differences, not sums."""
    return reduced[0] + "+", reading[1] - reduced[1], reading[2] - reduced[2]


def test_caller_function_in_any_split(spark, tmp_folder):
    lines = [(p, n, v) for p, n, v in made_up_lines(6) if "NaN" not in v]
    held, expected = {}, []
    for path, n, text in lines:
        key, time, value = text.split(",")
        if value != "bad":
            reading = (key, int(time), float(value))
            held[key] = later_than_first(held[key], reading) if key in held else reading
            expected.append((path, n, *held[key]))
    ends = [k for k in range(1, len(lines)) if lines[k][0] != lines[k - 1][0]][::2] + [len(lines)]
    start = 0
    for end in ends:
        spark.createDataFrame(lines[start:end], LINES).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/reading_lines.parquet")
        got, start = stream_jobs.caller_rolling_reduce(spark, tmp_folder, later_than_first, base=f"{tmp_folder}/job"), end
    problem = diff_rows(rows_of(got), expected)
    assert problem is None, problem


def test_changes_by_delivery_in_any_order(spark, odd_dir, tmp_folder):
    """Files hold shuffled parts of several deliveries, some of them twice."""
    from sensorkit.plans.stream_sql import STREAM_TABLE_AGGREGATE_CHANGES_SQL
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet").withColumn("part", F.pmod(F.xxhash64("seq", "field_1"), F.lit(3)))
    for part in (2, 0, 0, 1):
        readings.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_folder}/readings.parquet")
        got = stream_jobs.stream_table_aggregate_changes(spark, tmp_folder, base=f"{tmp_folder}/job")
    problem = diff_rows(rows_of(got), [tuple(r) for r in duck(odd_dir).execute(STREAM_TABLE_AGGREGATE_CHANGES_SQL).fetchall()])
    assert problem is None, problem


@pytest.mark.parametrize("job,sql", [(stream_jobs.caller_table_aggregate_stream, "CALLER_TABLE_AGGREGATE_STREAM_SQL"),
                                     (stream_jobs.count_changelog_stream, "COUNT_CHANGELOG_STREAM_SQL"),
                                     (stream_jobs.last_values_per_key_stream, "LAST_VALUES_PER_KEY_STREAM_SQL")])
def test_reading_jobs_in_any_split(spark, odd_dir, tmp_folder, job, sql):
    from sensorkit.plans import stream_sql
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet")
    cuts = [0, *readings.approxQuantile("seq", [0.3, 0.6], 0.0), 1 << 60]
    for low, high in zip(cuts, cuts[1:]):
        # the last readings of the part before are delivered again
        readings.where((F.col("seq") >= low - 30) & (F.col("seq") < high)).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/readings.parquet")
        got = job(spark, tmp_folder, base=f"{tmp_folder}/job")
    problem = diff_rows(rows_of(got), [tuple(r) for r in duck(odd_dir).execute(getattr(stream_sql, sql)).fetchall()])
    assert problem is None, problem

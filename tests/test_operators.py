"""Operators on a few readings each, made up for the test, and edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorkit.functions.jvm import jvm_split, scaled_key_hash, utf16_length
from sensorkit.functions.udf import TopN, table_aggregate
from sensorkit.operators import aggregates as agg
from sensorkit.operators import changelog, ordered
from sensorkit.operators.routing import filter_key, filter_threshold, route_by_threshold, select_routes

READINGS = "seq BIGINT, field_1 STRING, field_2 BIGINT, field_3 DOUBLE"

def java_hash(text):
    """``String.hashCode`` of an ASCII text."""
    h = 0
    for c in text:
        h = (31 * h + ord(c)) % 2**32
    return h


def _readings(spark, *rows):
    """Readings of ``(key, time, value)`` that arrive in this order."""
    return spark.createDataFrame([(k, *r) for k, r in enumerate(rows, 1)], READINGS)


def _by_seq(df, *cols):
    return {r[0]: tuple(r[1:]) for r in df.select("seq", *cols).collect()}


def test_routes_and_filters(spark):
    readings = _readings(spark, ("pump", 5, 99.9), ("pump", 6, 100.1), ("fan", 7, -3.0), ("fan", 7, 2500.0))
    routed = route_by_threshold(readings)
    assert _by_seq(routed, "tags") == {1: (["low"],), 2: (["high"],), 3: (["low"],), 4: (["high"],)}
    assert filter_threshold(readings).count() == 2
    assert [r.seq for r in filter_key(readings, "fan").collect()] == [3, 4]
    assert [r.seq for r in select_routes(routed, ["all", "low"]).collect()] == [1, 3]


def test_rolling_min_and_reduce(spark):
    readings = _readings(spark, ("a", 70, 8.0), ("b", 1, 0.5), ("a", 20, 3.0), ("a", 90, 5.0))
    assert _by_seq(ordered.rolling_min_record(readings), "min_seq") == {1: (1,), 2: (2,), 3: (3,), 4: (3,)}
    reduced = _by_seq(ordered.rolling_reduce_max_min(readings), "max_field_2", "min_field_3")
    assert reduced == {1: (70, 8.0), 2: (1, 0.5), 3: (70, 3.0), 4: (90, 3.0)}


def test_jump_alerts_initial_and_skip_first(spark):
    readings = _readings(spark, ("a", 1, 9.0), ("a", 2, 20.0), ("b", 2, -11.0), ("a", 3, 30.0), ("b", 4, 0.0))
    assert _by_seq(ordered.jump_alerts(readings, initial=0.0), "previous") == {2: (9.0,), 3: (0.0,), 5: (-11.0,)}
    assert _by_seq(ordered.jump_alerts(readings, initial=None), "previous") == {2: (9.0,), 5: (-11.0,)}


def test_moving_stats(spark):
    # in event time the values are 1, 2, 6, 10
    readings = _readings(spark, ("a", 40, 10.0), ("a", 10, 1.0), ("a", 30, 6.0), ("b", 10, 4.0), ("a", 20, 2.0))
    assert _by_seq(ordered.moving_stats(readings), "cnt", "mean") == {
        2: (1, 1.0), 5: (2, 1.5), 3: (3, 3.0), 1: (3, 6.0), 4: (1, 4.0)}


def test_final_results_per_key(spark):
    readings = _readings(spark, ("a", 19, 4.0), ("b", 20, 7.0), ("a", 12, 1.0), ("a", 19, 2.5))
    by_key = lambda rows, column: {r.field_1: r[column] for r in rows.collect()}
    assert by_key(agg.group_count(readings), "count") == {"a": 3, "b": 1}
    assert by_key(agg.keyed_mean(readings), "mean") == {"a": 2.5, "b": 7.0}
    assert by_key(agg.window_stats(readings, 10), "window_end") == {"a": 20, "b": 30}
    assert by_key(agg.latest_per_key(readings, ["field_1"]), "field_3") == {"a": 2.5, "b": 7.0}
    assert agg.top_n_per_key(readings, n=2).count() == 3 and agg.top_n_per_key(readings, n=2, pad=True).count() == 4
    timers = agg.distinct_timers(readings).collect()
    assert sorted((r.field_1, r.fire_time) for r in timers) == [("a", 22), ("a", 29), ("b", 30)]


def test_key_hash_equals_the_jvm_rule(spark):
    keys = ["a", "Kessel 7", "x" * 300]
    hashes = spark.createDataFrame([(k,) for k in keys], "s STRING").select("s", scaled_key_hash("s").alias("h")).collect()
    assert {r.s: r.h % 2**32 for r in hashes} == {k: (23 * java_hash(k) - 10000) % 2**32 for k in keys}


def test_count_changelog_and_late_audit(spark):
    readings = _readings(spark, ("a", 50, 1.0), ("a", 49, 1.0), ("b", 51, 1.0), ("a", 50, 1.0), ("c", 51, 1.0))
    log = _by_seq(changelog.count_changelog(readings).where("is_add"), "count")
    assert log == {1: (1,), 2: (2,), 3: (1,), 4: (3,), 5: (1,)}
    assert changelog.count_changelog(readings).where("NOT is_add").count() == 2
    assert sorted(r.seq for r in ordered.late_rows(readings, delay=1).where("late").collect()) == [2, 4]


def test_jvm_split_cases(spark):
    rows = [("a__b__",), ("_a",), ("__",), ("",), ("\U0001F600",), (None,)]
    df = spark.createDataFrame(rows, "s STRING")
    got = [r.parts for r in df.select(jvm_split("s", "_").alias("parts")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [], [""], ["\U0001F600"], None]
    assert df.select(utf16_length("s").alias("n")).collect()[4].n == 2


def test_hash_edge_cases(spark):
    df = spark.createDataFrame([("",), ("\U0001F600",), (None,)], "s STRING")
    assert [r.h for r in df.select(scaled_key_hash("s").alias("h")).collect()] == [-10000, 40766677, None]


def test_threshold_edges(spark):
    df = spark.createDataFrame([(1, "k", 1, 100.0), (2, "k", 2, float("nan")), (3, "k", 3, None)], READINGS)
    assert filter_threshold(df).count() == 0
    assert {r.tags[0] for r in route_by_threshold(df).collect()} == {"low"}


def test_single_alert_and_ties(spark):
    df = spark.createDataFrame([(1, "k", 1, 5.0), (2, "k", 2, 15.0), (3, "k", 3, 25.5), (4, "k", 4, 20.0)],
                               READINGS)
    alerts = ordered.jump_alerts(df, initial=None).collect()
    assert [(r.previous, r.current) for r in alerts] == [(15.0, 25.5)]
    tie = spark.createDataFrame([(1, "k", 1, 7.0), (2, "k", 2, 7.0), (3, "k", 3, 3.0)], READINGS)
    assert sorted((r["rank"], r.tmp) for r in agg.top_n_per_key(tie).collect()) == [(1, 7.0), (2, 7.0)]
    mins = _by_seq(ordered.rolling_min_record(tie.union(
        spark.createDataFrame([(4, "k", 4, 3.0)], READINGS))), "min_seq")
    assert mins[4] == (3,)


def test_window_ends(spark):
    df = spark.createDataFrame([(i, "k", t, 1.0) for i, t in enumerate([9, 10, 19, 20])], READINGS)
    ends = sorted(r.window_end for r in df.select(
        (F.col("field_2") - F.pmod("field_2", F.lit(10)) + 10).alias("window_end")).collect())
    assert ends == [10, 20, 20, 30]
    assert sorted((r.window_end, r.cnt) for r in agg.window_stats(df, 10).collect()) == [(10, 1), (20, 2), (30, 1)]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], READINGS)
    for out in [ordered.jump_alerts(empty), ordered.rolling_min_record(empty),
                ordered.moving_stats(empty), changelog.mean_changelog(empty),
                changelog.top_two_changelog(empty), agg.top_n_per_key(empty)]:
        assert out.count() == 0
        assert len(out.columns) > 0


def test_table_aggregate_merges_a_group_over_many_batches(spark):
    rows = [(k, float(v)) for v in range(40) for k in (None, 1, 2)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = table_aggregate(df, ["k"], TopN("v", 2), "rank int, tmp double").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = [(k, rank, tmp) for k in (None, 1, 2) for rank, tmp in ((1, 39.0), (2, 38.0))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)

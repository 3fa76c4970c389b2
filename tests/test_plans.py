"""Physical plans: filters and column pruning reach the scan, built-in
operators stay in the JVM, and ordered operators spread a key over buckets."""

from __future__ import annotations

import contextlib
import io

import pytest

from sensorkit.operators import aggregates as agg
from sensorkit.operators.routing import filter_key
from sensorkit.plans import readings_jobs, text_jobs
from sensorkit.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "AggregateInPandas", "FlatMapGroupsInArrow")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_key_filter_and_pruning_reach_the_scan(spark, small_dir):
    readings = read_table(spark, small_dir, "readings")
    plan = plan_of(filter_key(readings, "boiler_1").select("field_1", "field_3"))
    assert "PushedFilters: [IsNotNull(field_1), EqualTo(field_1,boiler_1)]" in plan
    assert "ReadSchema: struct<field_1:string,field_3:double>" in plan


@pytest.mark.parametrize("job", [
    readings_jobs.jump_alerts, readings_jobs.rolling_min_record, readings_jobs.mean_changelog,
    readings_jobs.top_two_changelog, readings_jobs.moving_stats_three_rows,
    readings_jobs.late_row_audit, readings_jobs.hourly_stats_per_key, readings_jobs.key_hash,
    readings_jobs.key_word_split, readings_jobs.last_values_per_key, text_jobs.batch_word_count,
    text_jobs.running_word_count_trace,
])
def test_builtin_jobs_have_no_python_step(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_ordered_scan_partitions_by_key_and_bucket(spark, small_dir):
    plan = plan_of(readings_jobs.jump_alerts(spark, small_dir))
    # rows move by (key, bucket), never by key alone: a hot key spreads over tasks
    parts = [ln for ln in plan.splitlines() if "hashpartitioning(" in ln]
    assert any("field_1#" in ln and "_bucket#" in ln for ln in parts)


def test_top_n_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(agg.top_n_per_key(read_table(spark, small_dir, "readings")))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan or plan.count("WindowGroupLimit") >= 2


def test_word_count_aggregates_partially(spark, small_dir):
    plan = plan_of(text_jobs.batch_word_count(spark, small_dir))
    assert "partial_count" in plan

"""Event-time jobs on streams: any split into micro-batches gives the result of one pass, and only rows that the
watermark has not passed are kept."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorkit.plans import stream_jobs
from sensorkit.plans.stream_sql import MOVING_STATS_STREAM_SQL, TUMBLING_STATS_STREAM_SQL
from sensorkit.sources.tables import READINGS_DDL
from sensorkit.streaming import jobs as S
from tests.conftest import duck
from tests.frames import diff_rows, rows_of


def made_up_readings(seed: int) -> list[tuple]:
    """Readings whose times never fall, so that none is late; some are equal."""
    rnd = random.Random(seed)
    values = [1.5, 12.0, None, float("nan"), 100.0, -4.0]
    return [(k, rnd.choice(["a", "b", "b", "b", "c", None]), 1000 + k - rnd.choice([0, 1]), rnd.choice(values), 0) for k in range(1, 240)]


@pytest.mark.parametrize("job,sql", [(stream_jobs.tumbling_stats_stream, TUMBLING_STATS_STREAM_SQL),
                                     (stream_jobs.moving_stats_stream, MOVING_STATS_STREAM_SQL)])
@pytest.mark.parametrize("cuts", [(239,), (60, 61, 150, 239)])
def test_event_time_jobs_in_any_split(spark, tmp_folder, job, sql, cuts):
    readings = made_up_readings(3)
    os.makedirs(f"{tmp_folder}/whole")
    columns = dict(zip(["seq", "field_1", "field_2", "field_3", "batch_id"], map(list, zip(*readings))))
    pq.write_table(pa.table(columns), f"{tmp_folder}/whole/readings.parquet")
    expected = [tuple(r) for r in duck(f"{tmp_folder}/whole").execute(sql).fetchall()]
    start, base, late = 0, f"{tmp_folder}/job", 0
    for end in cuts:
        # the newest readings of the part before come again; those behind its watermark are late
        again = readings[max(start - 9, 0):start]
        newest = max((r[2] for r in readings[:start] if r[1]), default=0)
        late += sum(r[1] is not None and r[2] <= newest - 1 for r in again + readings[start:end])
        part = spark.createDataFrame(again + readings[start:end] * 2, READINGS_DDL).coalesce(1)
        part.write.mode("append").parquet(f"{tmp_folder}/in/readings.parquet")
        got, start = job(spark, f"{tmp_folder}/in", base=base), end
    problem = diff_rows(rows_of(got), expected)
    assert problem is None, problem
    assert spark.read.parquet(f"{base}/out-metrics").first()[0] == late
    # what waits is newer than the watermark or in an open window; no state store holds the rest
    assert spark.read.parquet(f"{base}/waiting/{len(cuts) - 1}").count() < 60
    assert not os.path.exists(f"{base}/checkpoint/state")


def test_windows_shuffle_their_rows_once(spark):
    readings = spark.createDataFrame([(1, "a", 11, 2.0), (2, "a", 12, 4.0), (3, "b", 25, None)] * 2,
                                     "seq BIGINT, field_1 STRING, field_2 BIGINT, field_3 DOUBLE")
    found = S.windowed_stats(readings.withColumn("ts", F.timestamp_seconds("field_2")), order="seq")
    assert sorted(map(tuple, found.collect())) == [("a", 20, 2, 3.0), ("b", 30, 1, None)]
    plan = S.windowed_stats(readings.withColumn("ts", F.timestamp_seconds("field_2")), order="seq")._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 1, plan.toString()

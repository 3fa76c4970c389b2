"""Sinks and parsing modes: type checks before writing, replays that leave a
target unchanged, and malformed input that stops a job or is set aside.

The lines and records here are made up for the tests, some deliberately malformed.
"""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorkit.sinks import files
from sensorkit.sinks.tables import KeyedTable, merge_latest
from sensorkit.sources import kafka

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"

# made-up lines: valid, too short, bad time, extra field, spaces, CR, NaN, header
LINES = [("f", 1, "a,1"), ("f", 2, "a,x,1.0"), ("f", 3, "a,1,2.0,extra"), ("f", 4, "b, 7 ,3e1\r"),
         ("f", 5, "c,5,NaN"), ("f", 6, "field_1,field_2,field_3"), ("f", 7, ""), ("f", 8, "d,1.5,2"),
         ("f", 9, "e;1;2"), ("f", 10, "Test(a,1,2.0)")]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "path STRING, line_no BIGINT, value STRING")


def test_kafka_decode_fail_mode_names_record(spark):
    recs = spark.createDataFrame(
        [(b"k", b"k,1,2.0", "sensor-readings", 0, 5), (None, None, "sensor-readings", 3, 9)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT") \
        .withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
    with pytest.raises(PySparkException, match="partition=3 offset=9"):
        kafka.decode_readings(recs, mode="fail").collect()
    assert kafka.decode_readings(recs, mode="quarantine").count() == 1


def test_csv_insert_rejects_lossy_types_before_writing(spark, tmp_folder):
    df = spark.createDataFrame([("kiln", 8.25)], "field_1 STRING, field_3 DOUBLE")
    target = f"{tmp_folder}/table"
    with pytest.raises(TypeError):
        files.insert_into_csv(df, target, "field_1 STRING, field_3 BIGINT")
    assert not os.path.exists(target)
    files.insert_into_csv(df, target, "key STRING, value DOUBLE")
    back = files.read_csv_table(spark, target, "key STRING, value DOUBLE").collect()
    assert [tuple(r) for r in back] == [("kiln", 8.25)]


def _values(rows):
    return sorted((r.field_1, str(r.field_3)) for r in rows.collect())


def test_keyed_table_replayed_batch(spark, tmp_folder):
    table = KeyedTable(f"{tmp_folder}/t", ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, n BIGINT")
    table.upsert(first, 0)
    table.upsert(spark.createDataFrame([("a", 5)], "k STRING, n BIGINT"), 1)
    once = sorted(tuple(r) for r in table.read(spark).collect())
    table.upsert(spark.createDataFrame([("a", 5)], "k STRING, n BIGINT"), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == once == [("a", 5), ("b", 2)]


def test_keyed_table_snapshots_bound_the_read(spark, tmp_folder):
    table = KeyedTable(f"{tmp_folder}/snap", ["k"], snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]
    for i, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "k STRING, n BIGINT"), i)
    table.upsert(spark.createDataFrame([("c", 3)], "k STRING, n BIGINT"), 2)
    table.upsert(spark.createDataFrame([("b", 4)], "k STRING, n BIGINT"), 4)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 5), ("b", 4), ("c", 3)]
    assert sorted(r.batch_id for r in spark.read.parquet(table.snapshots).select("batch_id").distinct().collect()) == [2, 4]


def test_merge_latest_keeps_unmatched_and_takes_null(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "field_1 STRING, field_3 DOUBLE")
    latest = spark.createDataFrame([("a", None), ("c", 3.0)], "field_1 STRING, field_3 DOUBLE")
    got = sorted(tuple(r) for r in merge_latest(target, latest).collect())
    assert got == [("a", None), ("b", 2.0), ("c", 3.0)]


class FolderService:
    """Stands in for a service in these tests: keeps each call as a file."""

    def __init__(self, folder, refused=None):
        self.folder, self.refused = folder, refused
        os.makedirs(folder, exist_ok=True)

    def _keep(self, kind, what):
        with tempfile.NamedTemporaryFile("w", dir=self.folder, prefix=f"{kind}-", delete=False) as f:
            json.dump(what, f)

    def client(self):
        return self

    def send(self, rows):
        if any(r["value"] == self.refused for r in rows):
            raise ValueError("refused")
        self._keep("send", rows)

    def close(self):
        self._keep("close", None)

    def commit(self, number):
        self._keep("end", f"commit {number}")

    def abort(self):
        self._keep("end", "abort")

    def _kept(self, kind):
        return [json.load(open(path)) for path in sorted(glob.glob(f"{self.folder}/{kind}-*"))]

    def received(self):
        return [r for call in self._kept("send") for r in call]

    def ended(self):
        return self._kept("end")

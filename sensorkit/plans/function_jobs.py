"""Jobs that run caller-supplied functions over the readings: a table
aggregate (several rows per group) and a map with a per-task resource.
"""

from __future__ import annotations

import sqlite3

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.functions.udf import TopN, map_with_resource, table_aggregate
from sensorkit.operators.aggregates import unique_readings
from sensorkit.sources.tables import read_table

KEY, TIME, VALUE, ORDER = "field_1", "field_2", "field_3", "seq"


def caller_table_aggregate(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """A caller's table aggregate (here: top n values per sensor) run in two
    phases: accumulators per sensor inside every task, then one merge per
    sensor, so a hot sensor is accumulated by every task that reads it."""
    readings = unique_readings(read_table(spark, folder, "readings")).where(F.col(KEY).isNotNull())
    readings = readings.where(F.col(VALUE).isNotNull() & ~F.isnan(VALUE)).select(ORDER, KEY, VALUE)
    return table_aggregate(readings, [KEY], TopN(VALUE, n), "rank INT, tmp DOUBLE")


def open_sites() -> sqlite3.Connection:
    """A database in the task's memory that knows the site of each key: the key up to its last '_'."""
    sites = sqlite3.connect(":memory:")
    sites.execute("CREATE TABLE sites (sensor TEXT PRIMARY KEY, site TEXT)")
    return sites


def site_of(sites: sqlite3.Connection, readings: pd.DataFrame) -> pd.DataFrame:
    keys = [k for k in readings[KEY].unique() if isinstance(k, str)]
    sites.executemany("INSERT OR IGNORE INTO sites VALUES (?, ?)", [(k, k.rpartition("_")[0] if "_" in k else None) for k in keys])
    known = {k: sites.execute("SELECT site FROM sites WHERE sensor = ?", (k,)).fetchone()[0] for k in keys}
    return readings.assign(site=[known.get(k) for k in readings[KEY]])


def per_task_resource_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each reading to its sensor's site with a caller function whose resource, a connection to a
    database in memory, is opened once per task and closed after the task's last batch."""
    readings = unique_readings(read_table(spark, folder, "readings")).select(ORDER, KEY)
    return map_with_resource(readings, open_sites, site_of, "seq BIGINT, field_1 STRING, site STRING", sqlite3.Connection.close)

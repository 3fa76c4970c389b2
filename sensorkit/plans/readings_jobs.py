"""Jobs over the ``readings`` table: keyed state, rolling aggregates, windows,
top-n, changelogs and user functions.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. A reading is one ``seq``: redelivered copies are dropped, either by
a shuffle on ``seq`` or, for order-dependent jobs, inside the ordered scan.
Keys compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.functions.common import epoch_window_end
from sensorkit.functions.jvm import jvm_split, scaled_key_hash, utf16_length
from sensorkit.operators import aggregates as agg
from sensorkit.operators import changelog, ordered, periods
from sensorkit.operators.routing import route_by_threshold
from sensorkit.session import work_path
from sensorkit.sources.tables import read_table

KEY, TIME, VALUE, ORDER = "field_1", "field_2", "field_3", "seq"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Readings once each, without null keys."""
    return agg.unique_readings(_readings(spark, folder)).where(F.col(KEY).isNotNull())


# -- keyed state ------------------------------------------------------------

def jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert when a sensor's value moves more than 10 from its previous value."""
    return ordered.jump_alerts(_readings(spark, folder), initial=0.0)


def jump_alerts_skip_first(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts where each sensor's first value only sets the previous value."""
    return ordered.jump_alerts(_readings(spark, folder), initial=None)


def alerts_per_key_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Number of jump alerts per sensor and epoch hour of event time."""
    alerts = ordered.jump_alerts(_readings(spark, folder), initial=0.0, keep=(TIME,))
    return (alerts.withColumn("window_end", epoch_window_end(TIME, 3600))
            .groupBy(KEY, "window_end").agg(F.count(F.lit(1)).alias("alerts")))


def route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings where a sensor switches between high and low at 100."""
    return ordered.route_changes(_readings(spark, folder), threshold=100.0)


def event_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Timers at event time + 10 s per sensor; on bounded input all of them fire."""
    readings = _readings(spark, folder).where(F.col(KEY).isNotNull())
    return agg.distinct_timers(readings, delay=10)


def latest_value_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently arrived value per sensor (keyed value state)."""
    readings = _readings(spark, folder).where(F.col(KEY).isNotNull())
    return agg.latest_per_key(readings, [KEY], ORDER, VALUE)


def last_values_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The last five arrived values per sensor, oldest first (keyed list state)."""
    return agg.last_n_per_key(_keyed(spark, folder), n=5)


def latest_value_per_key_day(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently arrived value per sensor and UTC day (keyed map state)."""
    readings = _readings(spark, folder).where(F.col(KEY).isNotNull())
    return agg.latest_per_key_day(readings)


# -- rolling aggregates -------------------------------------------------------

def rolling_min_record(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the sensor's reading with the smallest value so far."""
    return ordered.rolling_min_record(_readings(spark, folder))


def rolling_reduce_max_min(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the sensor's running largest time and smallest value."""
    return ordered.rolling_reduce_max_min(_readings(spark, folder))


def count_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per key; the null key is its own group with count 0."""
    return agg.group_count(agg.unique_readings(_readings(spark, folder)))


def total_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of values per sensor."""
    return agg.keyed_total(_keyed(spark, folder))


def mean_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mean value per sensor from a (sum, count) accumulator."""
    return agg.keyed_mean(_keyed(spark, folder))


# -- changelogs ---------------------------------------------------------------

def count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retract/add changelog of the per-sensor count as readings arrive."""
    return changelog.count_changelog(_readings(spark, folder))


def mean_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retract/add changelog of the per-sensor mean as readings arrive."""
    return changelog.mean_changelog(_readings(spark, folder))


def top_two_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retract/add changelog of the per-sensor top two values as readings arrive."""
    return changelog.top_two_changelog(_readings(spark, folder))


# -- windows ------------------------------------------------------------------

def tumbling_stats_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean per sensor and ten-second event-time window."""
    return agg.window_stats(_keyed(spark, folder), 10)


def hourly_stats_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean per sensor and event-time hour."""
    return agg.window_stats(_keyed(spark, folder), 3600)


def daily_range_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max and mean per sensor and UTC day."""
    return agg.daily_range(_keyed(spark, folder))


def high_low_counts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """High and low readings per sensor and event-time hour at threshold 100."""
    return agg.high_low_counts(_keyed(spark, folder), 3600)


def moving_stats_three_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean over each reading and the two before it, in event-time order."""
    return ordered.moving_stats(_readings(spark, folder))


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late for a one-second watermark, in arrival order."""
    rows = ordered.late_rows(_readings(spark, folder), delay=1)
    return rows.where("late").select(ORDER, KEY, TIME, "max_before")


def late_rows_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Late and total readings per sensor under a one-second watermark."""
    rows = ordered.late_rows(_readings(spark, folder), delay=1).where(F.col(KEY).isNotNull())
    return rows.groupBy(KEY).agg(F.count(F.when(F.col("late"), 1)).alias("late"),
                                 F.count(F.lit(1)).alias("total"))


# -- periods in event time ------------------------------------------------------

def high_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a sensor stayed above 100: start, end, number of readings and peak."""
    return periods.high_episodes(_readings(spark, folder), KEY, TIME, ORDER, VALUE, 100.0)


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than a day in which a sensor sent nothing, also those still open at the end."""
    return periods.outages(_readings(spark, folder), KEY, TIME, 86400)


def late_window_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second windows that a live job closes too early, with what they miss."""
    return periods.late_window_losses(_readings(spark, folder), KEY, TIME, ORDER, VALUE, size=10, delay=1)


# -- top n and quantiles ------------------------------------------------------

def top_two_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The two largest values per sensor, ranked 1 and 2."""
    return agg.top_n_per_key(_keyed(spark, folder), n=2)


def top_two_per_key_padded(spark: SparkSession, folder: str) -> DataFrame:
    """The two largest values per sensor, always two rows, padded with the most negative double."""
    return agg.top_n_per_key(_keyed(spark, folder), n=2, pad=True)


def approx_quantiles_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile per sensor."""
    return agg.approx_quantiles(_keyed(spark, folder))


# -- routing and functions ----------------------------------------------------

def route_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every reading ['high'] or ['low'] at 100."""
    readings = agg.unique_readings(_readings(spark, folder))
    return route_by_threshold(readings, threshold=100.0).select(ORDER, KEY, VALUE, "tags")


def key_hash(spark: SparkSession, folder: str, factor: int = 23) -> DataFrame:
    """Each reading with the 32-bit scaled hash of its key."""
    readings = agg.unique_readings(_readings(spark, folder))
    return readings.select(ORDER, KEY, scaled_key_hash(KEY, factor).alias("key_hash"))


def key_word_split(spark: SparkSession, folder: str, separator: str = "_") -> DataFrame:
    """Each reading paired with the parts of its key and their UTF-16 lengths."""
    parts = _keyed(spark, folder).select(
        ORDER, KEY, F.posexplode(jvm_split(KEY, separator)).alias("position", "word"))
    return parts.select(ORDER, KEY, (F.col("position") + 1).cast("int").alias("position"),
                        "word", utf16_length("word").alias("length"))


# -- tables written --------------------------------------------------------------

def dedup_replayed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings table without redelivered copies and read it back."""
    out = work_path(spark, "dedup_replayed_readings")
    agg.unique_readings(_readings(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def merge_current_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each sensor's latest value into the keyed target table and write it."""
    from sensorkit.sinks.tables import merge_latest
    target = read_table(spark, folder, "temp_current")
    readings = _readings(spark, folder).where(F.col(KEY).isNotNull())
    latest = agg.latest_per_key(readings, [KEY], ORDER, VALUE).select(KEY, VALUE)
    out = work_path(spark, "merge_current_temperatures")
    merge_latest(target, latest, KEY, VALUE).write.parquet(out)
    return spark.read.parquet(out)

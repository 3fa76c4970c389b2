"""Periods in event time: stretches above a threshold, silences, and windows that closed too early.

A key's history is only cut into ranges where it is long (``with_time_range``).
What a range needs from its neighbours comes from summaries with one row per range,
so a key that holds a third of all readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.functions.common import epoch_window_end
from sensorkit.operators.aggregates import unique_readings
from sensorkit.operators.routing import is_high

RANGE_ROWS = 1 << 20      # readings of one key that are sorted in one task
BROADCAST_KEYS = 10_000   # a list of long keys up to this size goes to every task
RANGE = "_range"


def with_time_range(readings: DataFrame, key: str, time: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``readings`` with RANGE, which doesn't fall as event time grows: 0, or a number for a key with
    more than ``range_rows`` rows.

    Long keys are counted first. Their list has at most one entry for each
    ``range_rows`` rows; it is broadcast only after its size was checked.
    """
    t = F.col(time)
    held = readings.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi"))
    width = F.expr(f"greatest(1, (hi - lo + 1) * {int(range_rows)} div n)")
    long = held.where(F.col("n") > range_rows).select(F.col(key).alias("_key"), F.col("lo").alias("_lo"), width.alias("_width"))
    few = long.limit(BROADCAST_KEYS + 1).collect()
    if not few:
        return readings.withColumn(RANGE, F.lit(0).cast("bigint"))
    if len(few) <= BROADCAST_KEYS:
        long = F.broadcast(readings.sparkSession.createDataFrame(few, long.schema))
    joined = readings.join(long, readings[key] == long["_key"], "left")
    return joined.withColumn(RANGE, F.coalesce(F.expr(f"({time} - _lo) div _width"), F.lit(0))).drop("_key", "_lo", "_width")


def high_episodes(readings: DataFrame, key: str = "field_1", time: str = "field_2", order: str = "seq",
                  value: str = "field_3", threshold: float = 100.0, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Longest unbroken runs of readings above ``threshold`` per key, in event-time order (ties by ``order``).

    Null, NaN and the threshold itself end an episode. Readings repeated with the
    same ``order`` count once; null keys are left out. Each range counts the breaks
    before every high reading; readings with as many breaks before them in the key's whole
    history are one episode, in however many ranges it lies.
    """
    rows = with_time_range(readings.where(F.col(key).isNotNull()).select(key, time, order, value), key, time, range_rows)
    w = Window.partitionBy(key, RANGE).orderBy(time, order)
    rows = rows.withColumn("_before", F.lag(order).over(w)).where(~F.col(order).eqNullSafe(F.col("_before")))
    high = is_high(value, threshold)
    rows = (rows.withColumn("_breaks", F.count(F.when(~high, 1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_is_last", F.lead(order).over(w).isNull()))
    # a range's last reading stays even if it isn't high: it tells how many breaks the range has
    parts = rows.where(high | F.col("_is_last")).groupBy(key, RANGE, "_breaks").agg(
        F.min(F.when(high, F.struct(time, order))).alias("first"), F.max(F.when(high, F.col(time))).alias("end_time"),
        F.count(F.when(high, 1)).alias("cnt"), F.max(F.when(high, F.col(value))).alias("peak"))
    in_range = parts.groupBy(key, RANGE).agg(F.max("_breaks").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(key).orderBy(RANGE)) - F.col("n")
    parts = parts.join(in_range.select(key, RANGE, earlier.alias("_earlier")), [key, RANGE]).where("cnt > 0")
    episodes = parts.groupBy(key, (F.col("_earlier") + F.col("_breaks")).alias("_episode")).agg(
        F.min("first").alias("first"), F.max("end_time").alias("end_time"), F.sum("cnt").alias("cnt"), F.max("peak").alias("peak"))
    return episodes.select(key, F.col(f"first.{order}").alias(f"first_{order}"), F.col(f"first.{time}").alias("start_time"),
                           "end_time", "cnt", "peak")


def outages(readings: DataFrame, key: str = "field_1", time: str = "field_2", silence: int = 86400) -> DataFrame:
    """Periods of more than ``silence`` seconds without a reading, per key: ``last_seen, next_seen, silent_seconds``.

    The end of the data, null keys included, closes the last period: ``next_seen``
    is then null. Two readings in the same stretch of ``silence`` seconds are never
    further apart than that, so each stretch is reduced to its first and last time
    before anything is sorted. Copies and the order of arrival don't matter.
    """
    end = readings.select(F.max(time).alias("end")).scalar()
    stretch = F.expr(f"floor({time} / {int(silence)})")
    seen = (readings.where(F.col(key).isNotNull()).groupBy(key, stretch.alias("_stretch"))
            .agg(F.min(time).alias("first"), F.max(time).alias("last_seen")))
    following = F.lead("first").over(Window.partitionBy(key).orderBy("_stretch"))
    periods = seen.withColumn("next_seen", following).withColumn(
        "silent_seconds", F.coalesce("next_seen", end) - F.col("last_seen"))
    return periods.where(F.col("silent_seconds") > silence).select(key, "last_seen", "next_seen", "silent_seconds")


def window_closings(readings: DataFrame, time: str = "field_2", order: str = "seq", size: int = 10, delay: int = 1) -> DataFrame:
    """``window_end, closed_by``: the first reading in ``order`` whose time is ``delay`` or more past the window's end.

    Readings of the window that arrive after it are too late. One row for each window with a
    reading, ``closed_by`` null while it is open.
    """
    past = F.col(time) - delay  # ends up to this time are passed
    # the latest window that a reading closes; it closes all before that too
    closes = past - F.pmod(past, F.lit(size))
    own = F.struct(epoch_window_end(time, size).alias("window_end"), F.lit(None).cast("bigint").alias("by"))
    marks = (readings.select(F.explode(F.array(F.struct(closes.alias("window_end"), F.col(order).alias("by")), own)).alias("m"))
             .groupBy("m.window_end").agg(F.min("m.by").alias("by")))
    # the smallest over all later windows: day by day, then within each day
    day = F.expr("floor(window_end / 86400)")
    days = marks.groupBy(day.alias("_day")).agg(F.min("by").alias("by"))
    later_days = F.min("by").over(Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1))
    within = F.min("by").over(Window.partitionBy("_day").orderBy(F.desc("window_end")))
    joined = marks.withColumn("_day", day).withColumn("_within", within).join(days.select("_day", later_days.alias("_later")), "_day")
    return joined.select("window_end", F.least("_within", "_later").alias("closed_by"))


def late_window_losses(readings: DataFrame, key: str = "field_1", time: str = "field_2", order: str = "seq",
                       value: str = "field_3", size: int = 10, delay: int = 1) -> DataFrame:
    """Windows of ``size`` seconds that miss late readings, with their counts and means without and with those.

    A reading is late if its window was closed before it, by a reading of any key
    ``delay`` seconds or more past the window's end. Readings repeated with the same
    ``order`` count once.
    """
    closings = window_closings(readings, time, order, size, delay)
    rows = unique_readings(readings, order).where(F.col(key).isNotNull()).select(key, order, value, epoch_window_end(time, size).alias("window_end"))
    on_time = F.coalesce(F.col(order) <= F.col("closed_by"), F.lit(True))
    counts = rows.join(closings, "window_end").groupBy(key, "window_end").agg(
        F.count(F.when(on_time, 1)).alias("cnt_on_time"), F.avg(F.when(on_time, F.col(value))).alias("mean_on_time"),
        F.count(F.lit(1)).alias("cnt_all"), F.avg(value).alias("mean_all"))
    return counts.where("cnt_on_time < cnt_all")

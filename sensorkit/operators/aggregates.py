"""Keyed aggregates over readings.

Every aggregate here is a built-in with a partial (map-side) step, so a hot
key is pre-aggregated in each task before the shuffle and never lands in one
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.functions.common import clean_number, epoch_window_end, utc_day

MIN_DOUBLE = -1.7976931348623157e308  # most negative double, the padding of top-n


def unique_readings(df: DataFrame, unique: str = "seq") -> DataFrame:
    """Drop redelivered copies: rows with the same ``unique`` value are one reading."""
    return df.dropDuplicates([unique])


def group_count(df: DataFrame, key: str = "field_1") -> DataFrame:
    """Number of non-null keys per key; the null key is a group with count 0."""
    return df.groupBy(key).agg(F.count(key).alias("count"))


def keyed_total(df: DataFrame, key: str = "field_1", value: str = "field_3") -> DataFrame:
    """Sum of non-null values per key (NaN makes it NaN, null when none)."""
    return df.groupBy(key).agg(F.sum(value).alias("total"))


def keyed_mean(df: DataFrame, key: str = "field_1", value: str = "field_3") -> DataFrame:
    """Mean of non-null values per key from a (sum, count) pair."""
    return df.groupBy(key).agg((F.sum(value) / F.count(value)).alias("mean"))


def latest_per_key(df: DataFrame, keys: list[str], order: str = "seq",
                   value: str = "field_3") -> DataFrame:
    """The value of the row with the largest ``order`` per key, null or NaN included.

    ``max`` over a struct led by the order column keeps a null value, and
    partial aggregation keeps the shuffle to one row per key per task.
    """
    latest = F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return (df.groupBy(*keys).agg(latest.alias("_l"))
            .select(*keys, F.col("_l.o").alias(order), F.col("_l.v").alias(value)))


def last_n_per_key(df: DataFrame, key: str = "field_1", order: str = "seq",
                   value: str = "field_3", n: int = 5, out: str = "last_values") -> DataFrame:
    """The values of each key's ``n`` rows with the largest order, oldest first.

    ``row_number() <= n`` is planned as a window group limit that also runs
    before the shuffle, so each task sends at most ``n`` rows per key.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return top.groupBy(key).agg(F.transform(pairs, lambda p: p["v"]).alias(out))


def top_n_per_key(df: DataFrame, key: str = "field_1", value: str = "field_3", n: int = 2,
                  pad: bool = False) -> DataFrame:
    """The ``n`` largest values per key, ranked from 1; equal values take separate ranks.

    Null and NaN values are not candidates. With ``pad`` every key that has
    rows gets all ``n`` ranks, a missing one holding the most negative double.
    """
    cand = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    ranked = (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
              .select(key, F.col("rank").cast("int").alias("rank"), F.col(value).alias("tmp")))
    if not pad:
        return ranked
    keys = df.select(key).distinct()
    ranks = keys.select(key, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank"))
    return (ranks.join(ranked, on=[key, "rank"], how="left")
            .select(key, "rank", F.coalesce(F.col("tmp"), F.lit(MIN_DOUBLE)).alias("tmp")))


def daily_range(df: DataFrame, key: str = "field_1", time: str = "field_2",
                value: str = "field_3") -> DataFrame:
    """Count, min, max and mean of numeric values per key and UTC day."""
    v = clean_number(value)
    return (df.withColumn("day", utc_day(time)).withColumn("_v", v)
            .groupBy(key, "day")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("_v").alias("min_field_3"),
                 F.max("_v").alias("max_field_3"), F.avg("_v").alias("mean_field_3")))


def latest_per_key_day(df: DataFrame, key: str = "field_1", time: str = "field_2",
                       order: str = "seq", value: str = "field_3") -> DataFrame:
    return latest_per_key(df.withColumn("day", utc_day(time)), [key, "day"], order, value)


def approx_quantiles(df: DataFrame, key: str = "field_1", value: str = "field_3",
                     quantiles: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10000,
                     names: tuple[str, ...] = ("p50", "p90")) -> DataFrame:
    """Approximate quantiles per key; the rank error is at most 1/accuracy of the count.

    The sketch merges across tasks, so a hot key is summarised where it is read.
    """
    v = clean_number(value)
    q = F.percentile_approx(v, list(quantiles), accuracy)
    out = df.groupBy(key).agg(q.alias("_q"))
    return out.select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def window_stats(df: DataFrame, size: int, key: str = "field_1", time: str = "field_2",
                 value: str = "field_3") -> DataFrame:
    """Count and mean per key and epoch-aligned window of ``size`` seconds.

    The window is integer arithmetic on epoch seconds, so batch jobs group on
    a plain column instead of expanding rows into window structs.
    """
    return (df.withColumn("window_end", epoch_window_end(time, size))
            .groupBy(key, "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("mean")))


def high_low_counts(df: DataFrame, size: int = 3600, key: str = "field_1",
                    time: str = "field_2", value: str = "field_3",
                    threshold: float = 100.0) -> DataFrame:
    from sensorkit.operators.routing import is_high
    high = is_high(value, threshold)
    return (df.withColumn("window_end", epoch_window_end(time, size))
            .groupBy(key, "window_end")
            .agg(F.count(F.when(high, 1)).alias("n_high"),
                 F.count(F.when(~high, 1)).alias("n_low")))


def distinct_timers(df: DataFrame, key: str = "field_1", time: str = "field_2",
                    delay: int = 10) -> DataFrame:
    """One row per distinct (key, time + delay): timers are never cancelled and
    equal timers fire once."""
    return (df.select(key, (F.col(time) + F.lit(int(delay))).alias("fire_time"))
            .dropDuplicates([key, "fire_time"]))

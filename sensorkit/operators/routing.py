"""Projections, filters and routing of readings.

A reading is high when its value is greater than a threshold; null, NaN and
the threshold itself are low. NaN needs its own check because Spark orders
NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.functions.common import col_of

HIGH = "high"
LOW = "low"


def is_high(value, threshold: float = 100.0) -> Column:
    v = col_of(value)
    return F.coalesce(v.isNotNull() & ~F.isnan(v) & (v > F.lit(float(threshold))), F.lit(False))


def route_of(value, threshold: float = 100.0) -> Column:
    """'high' or 'low'."""
    return F.when(is_high(value, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def filter_threshold(df: DataFrame, value: str = "field_3", threshold: float = 100.0) -> DataFrame:
    """Keep readings strictly above the threshold."""
    return df.where(is_high(value, threshold))


def filter_key(df: DataFrame, wanted: str, key: str = "field_1") -> DataFrame:
    """Keep one key, compared as an exact string (pushed down to the scan)."""
    return df.where(F.col(key) == F.lit(wanted))


def route_by_threshold(df: DataFrame, value: str = "field_3", threshold: float = 100.0,
                       tags: str = "tags") -> DataFrame:
    """Tag every row with a list of exactly one route."""
    return df.withColumn(tags, F.array(route_of(value, threshold)))


def select_routes(df: DataFrame, wanted: list[str], tags: str = "tags") -> DataFrame:
    """Keep rows that carry any of the wanted tags; an unknown tag matches nothing."""
    wanted_arr = F.array(*[F.lit(t) for t in wanted]).cast("array<string>")
    return df.where(F.arrays_overlap(F.col(tags), wanted_arr))


def route_branches(df: DataFrame, branches: dict[str, list[str]], tags: str = "tags",
                   branch: str = "branch") -> DataFrame:
    """All branches of one routed source as one frame with a ``branch`` column.

    Each source row is read once: the branch names that select a row are
    computed as an array and exploded, instead of scanning once per branch.
    """
    names = [F.when(F.arrays_overlap(F.col(tags), F.array(*[F.lit(t) for t in sel])
                                     .cast("array<string>")), F.lit(name))
             for name, sel in branches.items()]
    picked = F.filter(F.array(*names), lambda x: x.isNotNull())
    return df.select(F.explode(picked).alias(branch), "*")

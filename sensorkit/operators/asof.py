"""As-of join: for each row, the latest row of another table that is not after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.operators.periods import RANGE, RANGE_ROWS, with_time_range

SPREAD = 1024    # parts for rows that can't have a match


def as_of_join(rows: DataFrame, log: DataFrame, key: str, time: str, order: str, take: dict[str, str],
               range_rows: int = RANGE_ROWS) -> DataFrame:
    """``rows`` with columns from the row of ``log`` with the same ``key`` and the largest ``time`` that isn't later.

    ``take`` maps columns of ``log`` to their new names. Of equal times the largest
    ``order`` wins. Every row stays, repeated ones too; without a match, or with a null
    key or time, the new columns are null. Both tables are sorted together by key and time.
    A key with more than ``range_rows`` rows is cut into ranges of time, and each range gets the
    last row that earlier ranges have of ``log``, so a hot key is spread over many tasks.
    """
    found = F.struct(F.col(time).alias("time"), F.col(order).alias("order"), *(F.col(c).alias(n) for c, n in take.items()))

    def side(df: DataFrame, row: Column, match: Column, is_row: bool) -> DataFrame:
        return df.select(F.col(key).alias("_on"), F.col(time).alias("_time"), F.lit(is_row).alias("_is_row"),
                         row.alias("_row"), match.alias("_found"))

    given = F.struct(*(F.col(c) for c in rows.columns))
    no_match = F.lit(None).cast(log.select(found.alias("f")).schema["f"].dataType)
    no_row = F.lit(None).cast(rows.select(given.alias("r")).schema["r"].dataType)
    known = log.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    both = with_time_range(side(rows, given, no_match, True).unionByName(side(known, no_row, found, False)), "_on", "_time", range_rows)
    without_match = F.col("_on").isNull() | F.col("_time").isNull()
    both = both.withColumn(RANGE, F.when(without_match, -1 - F.pmod(F.xxhash64("_row"), F.lit(SPREAD))).otherwise(F.col(RANGE)))

    in_range = Window.partitionBy("_on", RANGE).orderBy("_time", "_is_row", "_found.order")
    latest = F.last("_found", ignorenulls=True).over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    earlier = F.last("_last", ignorenulls=True).over(
        Window.partitionBy("_on").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1))
    carried = (both.where(~without_match).groupBy("_on", RANGE).agg(F.max("_found").alias("_last"))
               .select("_on", RANGE, earlier.alias("_earlier")).where("_earlier is not null"))
    matched = both.withColumn("_latest", latest).where("_is_row").join(carried, ["_on", RANGE], "left")
    match = F.when(~without_match, F.coalesce("_latest", "_earlier"))
    return matched.select("_row.*", *(match[n].alias(n) for n in take.values()))

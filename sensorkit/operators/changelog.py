"""Retraction changelogs of keyed results.

Spark has no retract mode, so a changelog is an ordinary table: after each
reading, if its key's result changed, one ``is_add = false`` row per old
result row and one ``is_add = true`` row per new one, tagged with the
reading's ``seq``. Replaying the rows in ``seq`` order rebuilds the final
result. The running results come from the bucketed scans in ``ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.operators import ordered


def _emit(rows: list[tuple[Column, Column, dict[str, Column]]]) -> Column:
    """Array of the change rows whose condition holds, in the given order."""
    structs = [F.when(cond, F.struct(is_add.alias("is_add"), *[c.alias(n) for n, c in vals.items()]))
               for cond, is_add, vals in rows]
    return F.filter(F.array(*structs), lambda x: x.isNotNull())


def changes(runs: DataFrame, order: str, key: str, rows: list[tuple[Column, Column, dict[str, Column]]]) -> DataFrame:
    """The change rows of each row of ``runs``: condition, ``is_add`` and values of each."""
    return runs.select(order, key, F.inline(_emit(rows)))


def count_changelog(readings: DataFrame, key: str = "field_1", order: str = "seq",
                    width: int | Column = ordered.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Changelog of the count of non-null keys per key.

    The null key's count stays 0, so only its first reading adds a row.
    """
    runs = ordered.running_counts(readings, key, order, width)
    n = F.col("running")
    null_key = F.col(key).isNull()
    changes = _emit([
        (~null_key & (n > 1), F.lit(False), {"count": (n - 1).cast("long")}),
        (~null_key, F.lit(True), {"count": n.cast("long")}),
        (null_key & (n == 1), F.lit(True), {"count": F.lit(0).cast("long")}),
    ])
    return (runs.select(order, key, F.explode(changes).alias("c"))
            .select(order, "c.is_add", key, "c.count"))


def mean_changelog(readings: DataFrame, key: str = "field_1", order: str = "seq",
                   value: str = "field_3", width: int | Column = ordered.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Changelog of the mean of non-null values per key (null while none, NaN
    once a NaN was seen). Null equals null and NaN equals NaN.

    Changes are decided on exact sums of the values as decimals: a float round-off is not a change.
    """
    base = readings.where(F.col(key).isNotNull())
    adds = ordered.with_exact_sums(base, value).select(order, key, *ordered.SUMS)
    return mean_changes(adds, key, order, width)


def mean_changes(adds: DataFrame, key: str, order: str, width: int | Column = ordered.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The changelog of the mean from rows that say what they add to the exact sums."""
    runs = ordered.running_sums(adds, key, order, width)
    before = [F.col(f"{n}_before") for n in ordered.SUMS]
    after = [b + F.col(n) for b, n in zip(before, ordered.SUMS)]
    num, whole, part, nans = before
    first = F.col("rows_before") == 0
    same = ((nans > 0) | ((F.col("num") == 0) & (F.col("nans") == 0))
            | ((F.col("nans") == 0) & (num > 0) & ordered.keeps_mean(num, whole, part, F.col("whole"), F.col("part"))))
    changes = _emit([
        (~first & ~same, F.lit(False), {"mean": ordered.mean_of(*before)}),
        (first | ~same, F.lit(True), {"mean": ordered.mean_of(*after)}),
    ])
    return (runs.select(order, key, F.explode(changes).alias("c"))
            .select(order, "c.is_add", key, "c.mean"))


def top_two_changelog(readings: DataFrame, key: str = "field_1", order: str = "seq",
                      value: str = "field_3", width: int | Column = ordered.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Changelog of the (rank, tmp) rows of each key's two largest values.

    Old rows not in the new set are retracted, then new rows not in the old
    set are added. Readings that leave the set unchanged emit nothing.
    """
    runs = ordered.running_top2(readings, key, order, value, width)
    r1b, r2b, r1, r2 = (F.col(c) for c in ("r1_before", "r2_before", "r1", "r2"))
    ch1 = ~r1b.eqNullSafe(r1)
    ch2 = ~r2b.eqNullSafe(r2)
    changes = _emit([
        (ch1 & r1b.isNotNull(), F.lit(False), {"rank": F.lit(1), "tmp": r1b}),
        (ch2 & r2b.isNotNull(), F.lit(False), {"rank": F.lit(2), "tmp": r2b}),
        (ch1 & r1.isNotNull(), F.lit(True), {"rank": F.lit(1), "tmp": r1}),
        (ch2 & r2.isNotNull(), F.lit(True), {"rank": F.lit(2), "tmp": r2}),
    ])
    return (runs.select(order, key, F.explode(changes).alias("c"))
            .select(order, "c.is_add", key, F.col("c.rank").cast("int").alias("rank"), "c.tmp"))

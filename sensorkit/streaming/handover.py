"""Ordered results on streams: each micro-batch starts from what earlier ones left.

The batch operators that follow a key's rows in order spread a frequent key over many
tasks. Here they serve a stream: what a key's past leaves for the future is itself a few
rows (its lowest reading, its last one, its two highest, its sums), so it is put before
the key's new rows and the operator runs over both. These rows lie in a keyed table
under the number of the micro-batch that wrote them. A micro-batch that is repeated
after a failure reads the state before it and overwrites its own output, so the
result is the same however the input was split and how often the job stopped.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorkit.functions.udf import TableAggregate, merge_accumulators, ordered_reduce, partial_accumulators
from sensorkit.operators import changelog, ordered
from sensorkit.sinks.tables import KeyedTable

AT, RANGE, SLOT = "_at", "_range", "_slot"


class Handover(NamedTuple):
    """An ordered operator and what it needs from the past.

    ``columns`` are those of the input besides the key. ``scan(rows, key)`` gives a result
    with AT and ``hold(rows, key)`` the few rows that stand for all of ``rows``,
    numbered by SLOT. With ``holds_results`` the result, as it was written, is what ``hold`` takes.
    """

    columns: list[str]
    scan: Callable[[DataFrame, str], DataFrame]
    hold: Callable[[DataFrame, str], DataFrame]
    holds_results: bool = False


def _is_number(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(value)


def _best(rows: DataFrame, key: str, columns: list[str], by: Column) -> DataFrame:
    """One row per key: the one with the largest ``by``."""
    best = rows.groupBy(key).agg(F.max_by(F.struct(*columns), by).alias("r"))
    return best.select(key, F.lit(0).alias(SLOT), "r.*")


def lowest_reading(time: str = "field_2", value: str = "field_3") -> Handover:
    """The key's reading with the smallest value so far, after each reading."""
    def scan(rows: DataFrame, key: str) -> DataFrame:
        return ordered.rolling_min_record(rows, key, AT, time, value, F.col(RANGE))

    def hold(rows: DataFrame, key: str) -> DataFrame:
        lowest = rows.where(_is_number(value)).groupBy(key).agg(F.min(F.struct(value, AT, time)).alias("r"))
        return lowest.select(key, F.lit(0).alias(SLOT), f"r.{time}", f"r.{value}")

    return Handover([time, value], scan, hold)


def jump_alerts(value: str = "field_3", threshold: float = 10.0, initial: float | None = 0.0) -> Handover:
    """Readings that differ from the key's previous value by more than ``threshold``."""
    def scan(rows: DataFrame, key: str) -> DataFrame:
        return ordered.jump_alerts(rows, key, AT, value, threshold, initial, F.col(RANGE))

    def hold(rows: DataFrame, key: str) -> DataFrame:
        return _best(rows.where(F.col(value).isNotNull()), key, [value], F.col(AT))

    return Handover([value], scan, hold)


def top_two_changes(value: str = "field_3") -> Handover:
    """Retractions and additions of the key's two largest values."""
    def scan(rows: DataFrame, key: str) -> DataFrame:
        return changelog.top_two_changelog(rows, key, AT, value, F.col(RANGE))

    def hold(rows: DataFrame, key: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(value), AT))
        return rows.where(_is_number(value)).withColumn(SLOT, rank).where(F.col(SLOT) <= 2).select(key, SLOT, value)

    return Handover([value], scan, hold)


def mean_changes() -> Handover:
    """Retractions and additions of the key's mean, from rows with their ``ordered.SUMS``."""
    def hold(rows: DataFrame, key: str) -> DataFrame:
        sums = [F.sum(n).cast(ordered.WHOLE if n in ("whole", "part") else "bigint").alias(n) for n in ordered.SUMS]
        return rows.groupBy(key).agg(*sums).select(key, F.lit(0).alias(SLOT), *ordered.SUMS)

    return Handover(ordered.SUMS, lambda rows, key: changelog.mean_changes(rows, key, AT, F.col(RANGE)), hold)


def count_changes() -> Handover:
    """Retractions and additions of the key's count, from rows whose ``num`` is what each counts."""
    def scan(rows: DataFrame, key: str) -> DataFrame:
        runs = ordered.running_sums(rows, key, AT, F.col(RANGE))
        before, after = F.col("num_before"), F.col("num_before") + F.col("num")
        first = F.col("rows_before") == 0
        return changelog.changes(runs, AT, key, [(~first & (after > before), F.lit(False), {"count": before}),
                                                 (first | (after > before), F.lit(True), {"count": after})])

    return mean_changes()._replace(scan=scan)


def reduced_readings(reduce: Callable[[tuple, tuple], tuple], order: list[str], columns: list[str]) -> Handover:
    """The reading that a caller's function made of all readings of the key so far, after each reading.

    ``columns`` are the reading's fields; those of the result begin with ``reduced_``.
    """
    results = [f"reduced_{c}" for c in columns]

    def scan(rows: DataFrame, key: str) -> DataFrame:
        return ordered_reduce(rows, key, AT, columns, reduce, results)

    def hold(found: DataFrame, key: str) -> DataFrame:
        last = found.groupBy(key).agg(F.max_by(F.struct(*results), F.struct(*order)).alias("r"))
        return last.select(key, F.lit(0).alias(SLOT), *[F.col(f"r.{r}").alias(c) for r, c in zip(results, columns)])

    return Handover(columns, scan, hold, holds_results=True)


class Follower:
    """Runs a handover over micro-batches, with its state and output below ``base``.

    ``order`` names the columns that give the order of arrival; the last one is a number, and ranges of
    ``width`` of its values are scanned apart. Later micro-batches hold later rows.
    """

    def __init__(self, base: str, key: str, order: list[str], work: Handover, width: int = ordered.DEFAULT_BUCKET_WIDTH) -> None:
        self.key, self.order, self.work, self.width = key, order, work, width
        self.out = f"{base}/out"
        self.state = KeyedTable(f"{base}/state", [key, SLOT])

    def _placed(self, rows: DataFrame, is_new: bool, order: list[Column]) -> DataFrame:
        names = self.order
        at = F.struct(F.lit(is_new).alias("is_new"), *[c.alias(n) for n, c in zip(names, order)], F.col(SLOT).alias(SLOT))
        part = F.floor(order[-1] / self.width).cast("bigint")
        place = F.struct(F.lit(is_new).alias("is_new"), *[c.alias(n) for n, c in zip(names[:-1], order)], part.alias(names[-1]))
        return rows.select(self.key, *self.work.columns, at.alias(AT), place.alias(RANGE))

    def handle(self, rows: DataFrame, batch_id: int, shape: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Results of one micro-batch, with the columns of the order, to ``out``; then its state."""
        rows = rows.where(F.col(self.key).isNotNull())
        types = dict(rows.dtypes)
        self.state.schema = ", ".join(f"{c} {types.get(c, 'int')}" for c in (self.key, SLOT, *self.work.columns))
        every = self._placed(rows.withColumn(SLOT, F.lit(0)), True, [F.col(c) for c in self.order])
        if batch_id > 0:
            held = self.state.read(rows.sparkSession, before=batch_id).join(rows.select(self.key).distinct(), self.key, "left_semi")
            first = [F.lit("" if types[c] == "string" else -1).cast(types[c]) for c in self.order]
            every = every.unionByName(self._placed(held, False, first))
        found = self.work.scan(every, self.key).where(F.col(f"{AT}.is_new"))
        found = found.select(*[F.col(f"{AT}.{c}").alias(c) for c in self.order], *[c for c in found.columns if c != AT])
        out = f"{self.out}/batch_id={batch_id}"
        found = shape(found) if shape else found
        found.write.mode("overwrite").parquet(out)
        every = every.sparkSession.read.schema(found.schema).parquet(out) if self.work.holds_results else every
        self.state.upsert(self.work.hold(every, self.key), batch_id)


class LatestRows:
    """Keeps the last ``n`` rows of each key by ``order``, whatever order they come in; repeated rows count once."""

    def __init__(self, base: str, key: str, order: str, value: str, n: int) -> None:
        self.key, self.order, self.value, self.n = key, order, value, n
        self.table = KeyedTable(f"{base}/state", [key, SLOT], schema=f"{key} STRING, {SLOT} INT, {order} BIGINT, {value} DOUBLE")

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        new = rows.where(F.col(self.key).isNotNull()).select(self.key, self.order, self.value)
        held = self.table.read(rows.sparkSession, before=batch_id).join(new.select(self.key).distinct(), self.key, "left_semi")
        every = new.unionByName(held.drop(SLOT))
        # copies take places too, so they go first
        place = F.row_number().over(Window.partitionBy(self.key).orderBy(F.desc(self.order)))
        latest = every.dropDuplicates([self.key, self.order]).withColumn(SLOT, place).where(F.col(SLOT) <= self.n)
        self.table.upsert(latest.select(self.key, SLOT, self.order, self.value), batch_id)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Each key's values as an array, oldest first."""
        held = F.array_sort(F.collect_list(F.struct(self.order, self.value)))
        return self.table.read(spark).groupBy(self.key).agg(F.transform(held, lambda r: r[self.value]).alias(name))


class Accumulators:
    """Keeps a caller's table aggregate current; every task that reads a key's rows adds them up itself."""

    def __init__(self, base: str, keys: list[str], work: TableAggregate, types: str) -> None:
        self.keys, self.work = keys, work
        self.table = KeyedTable(f"{base}/state", keys, schema=f"{types}, _acc BINARY")

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        every = partial_accumulators(rows, self.keys, self.work)
        if batch_id > 0:
            held = self.table.read(rows.sparkSession, before=batch_id)
            every = every.unionByName(held.join(rows.select(*self.keys).distinct(), self.keys, "left_semi"))
        merged = merge_accumulators(every, self.keys, self.work,
                                    lambda acc: pd.DataFrame({"_acc": [pickle.dumps(acc)]}), "_acc BINARY")
        self.table.upsert(merged, batch_id)

    def read(self, spark: SparkSession, out_ddl: str) -> DataFrame:
        """The rows that the aggregate emits for each key now."""
        return merge_accumulators(self.table.read(spark), self.keys, self.work, self.work.emit, out_ddl)


class HighestOffsets:
    """Drops records that were delivered before, for a log whose partitions keep their order.

    What it remembers is the highest offset of each partition.
    """

    def __init__(self, base: str) -> None:
        self.table = KeyedTable(f"{base}/offsets", ["topic", "partition"], schema="topic STRING, partition INT, offset BIGINT")

    def new(self, records: DataFrame, batch_id: int) -> DataFrame:
        records = records.dropDuplicates(["topic", "partition", "offset"])
        if batch_id == 0:
            return records
        known = self.table.read(records.sparkSession, before=batch_id).withColumnRenamed("offset", "_highest")
        joined = records.join(known, ["topic", "partition"], "left")
        return joined.where(F.col("_highest").isNull() | (F.col("offset") > F.col("_highest"))).drop("_highest")

    def keep(self, records: DataFrame, batch_id: int) -> None:
        self.table.upsert(records.groupBy("topic", "partition").agg(F.max("offset").alias("offset")), batch_id)


def read_results(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All results that a follower wrote, in the columns of ``ddl``."""
    return spark.read.schema(ddl).parquet(path).drop("batch_id")

"""User-defined functions callable from SQL and from DataFrames.

- ``key_hash``: scalar function, a SQL-bodied function (stays in the JVM).
- ``split_words``: table function, SQL-bodied, used with a lateral join.
- ``register_table_function``: a caller's table function with its own columns.
- ``avg_temp``: aggregate function of (sum, count) as an Arrow aggregate for
  SQL; the DataFrame form ``mean_of`` is built-in and aggregates partially.
- ``table_aggregate``: caller-supplied aggregates that return several rows
  per group, with partial accumulators so that a hot key is split.
- ``ordered_reduce``: a caller function of two rows, folded over a key's rows in order.
- ``map_with_resource``: a caller map that opens a resource once per task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorkit.functions.common import col_of
from sensorkit.session import ship_package

# -- scalar: String.hashCode scaled -------------------------------------------------

_HASH_BODY = """
CASE WHEN s IS NULL THEN NULL ELSE (
  SELECT CAST(CASE WHEN x >= 2147483648 THEN x - 4294967296 ELSE x END AS INT)
  FROM (SELECT pmod(pmod(CAST(reflect('java.util.Objects', 'hashCode', s) AS BIGINT), 4294967296)
                    * {factor} + ({offset}), 4294967296) AS x)) END
"""


def register_key_hash(spark: SparkSession, name: str = "key_hash", factor: int = 23,
                      offset: int = -10000) -> None:
    """SQL function ``name(s)``: ``hashCode(s) * factor + offset`` in 32-bit arithmetic."""
    body = _HASH_BODY.format(factor=int(factor) % 4294967296, offset=int(offset))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {body}")


# -- table function: split a key into words ------------------------------------------

def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    """SQL table function ``name(s, sep)`` -> ``(position, word, length)``.

    JVM split rules on the regex ``sep``; ``length`` counts UTF-16 units.
    Use it with a lateral join: ``FROM t, LATERAL split_words(t.k, '_') w``.
    """
    stripped = "regexp_replace(s, concat('(?:', sep, ')+\\\\z'), '')"
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING)
RETURNS TABLE(position INT, word STRING, length INT)
RETURN SELECT pos + 1, w, CAST(octet_length(encode(w, 'UTF-16BE')) / 2 AS INT)
FROM (SELECT posexplode(CASE WHEN s <> '' AND {stripped} = '' THEN CAST(array() AS ARRAY<STRING>)
                             ELSE split({stripped}, sep, -1) END) AS (pos, w))
""")


def register_table_function(spark: SparkSession, name: str, rows_of: Callable[..., Iterable[tuple]], columns: str) -> None:
    """SQL table function ``name`` from a caller's function that turns its arguments into rows.

    ``columns`` declares the names and types of the rows. Call it in a lateral join:
    ``FROM t, LATERAL name(t.c)``.
    """
    class Rows:
        def eval(self, *arguments):
            yield from rows_of(*arguments)

    ship_package(spark)
    spark.udtf.register(name, F.udtf(Rows, returnType=columns))


# -- aggregate: mean from (sum, count) ------------------------------------------------

def mean_of(value) -> Column:
    """Mean of non-null values from a (sum, count) accumulator; NaN makes it NaN.
    Built-in aggregates, so the sum and count are combined across tasks."""
    v = col_of(value)
    return F.sum(v) / F.count(v)


def _mean_of_array(values: pa.Array) -> float | None:
    n = pc.count(values, mode="only_valid").as_py()
    if n == 0:
        return None
    return pc.sum(values, skip_nulls=True).as_py() / n


def avg_temp_udf():
    """The mean as an Arrow aggregate function (Arrow keeps null and NaN apart)."""
    return F.arrow_udf(_mean_of_array, T.DoubleType(), F.ArrowUDFType.GROUPED_AGG)


def register_avg_temp(spark: SparkSession, name: str = "avg_temp") -> None:
    """SQL aggregate ``name(value)``: mean of non-null values, NaN propagates.

    A Python aggregate sees each group whole, so for large groups prefer
    ``mean_of`` in the DataFrame API, which aggregates partially.
    """
    ship_package(spark)
    spark.udf.register(name, avg_temp_udf())


# -- table aggregates -----------------------------------------------------------------

class TableAggregate:
    """A caller-defined aggregate that emits several rows per group.

    ``create`` makes an empty accumulator, ``add`` folds a pandas frame of a
    group's rows into it, ``merge`` combines two accumulators and ``emit``
    returns the result rows as a pandas frame. Accumulators must pickle.
    """

    def create(self):
        raise NotImplementedError

    def add(self, acc, rows: pd.DataFrame):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def emit(self, acc) -> pd.DataFrame:
        raise NotImplementedError

    def add_groups(self, rows: pd.DataFrame, keys: list[str]) -> Iterator[tuple[tuple, object]]:
        """``(group, accumulator)`` for every group in a batch of rows.
        Override with a vectorised form when one exists."""
        for group, part in rows.groupby(keys, sort=False, dropna=False):
            yield (group if isinstance(group, tuple) else (group,)), self.add(self.create(), part)


class TopN(TableAggregate):
    """The n largest numeric values of a column, ranked from 1 (ties take
    separate ranks); null and NaN are not candidates."""

    def __init__(self, column: str, n: int = 2, value_name: str = "tmp"):
        self.column, self.n, self.value_name = column, n, value_name

    def create(self):
        return []

    def add(self, acc, rows):
        vals = rows[self.column].dropna()
        return sorted(list(acc) + vals.nlargest(self.n).tolist(), reverse=True)[: self.n]

    def merge(self, a, b):
        return sorted(list(a) + list(b), reverse=True)[: self.n]

    def emit(self, acc):
        return pd.DataFrame({"rank": list(range(1, len(acc) + 1)), self.value_name: acc},
                            columns=["rank", self.value_name])

    def add_groups(self, rows, keys):
        cand = rows[rows[self.column].notna()]
        top = (cand.sort_values(self.column, ascending=False, kind="stable")
               .groupby(keys, sort=False, dropna=False).head(self.n))
        for group, vals in top.groupby(keys, sort=False, dropna=False)[self.column]:
            yield (group if isinstance(group, tuple) else (group,)), vals.tolist()


def _key_ddl(df: DataFrame, keys: list[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{k} {types[k]}" for k in keys)


def partial_accumulators(df: DataFrame, keys: list[str], agg: TableAggregate) -> DataFrame:
    """The keys and ``_acc``: an accumulator for each group in each Arrow batch of each task."""
    def accumulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = {k: [] for k in keys}
            rows["_acc"] = []
            for group, acc in agg.add_groups(pdf, keys):
                for k, v in zip(keys, group):
                    rows[k].append(v)
                rows["_acc"].append(pickle.dumps(acc))
            yield pd.DataFrame(rows)

    ship_package(df.sparkSession)
    return df.mapInPandas(accumulate, f"{_key_ddl(df, keys)}, _acc BINARY")


def merge_accumulators(partials: DataFrame, keys: list[str], agg: TableAggregate,
                       finish: Callable[[object], pd.DataFrame], out_ddl: str) -> DataFrame:
    """Merge the accumulators of each group and give what ``finish`` makes of the result.

    They are shuffled and sorted by group; a task holds one merged accumulator at a time.
    """
    def finished(group: tuple, acc: object) -> pd.DataFrame:
        out = finish(acc)
        for i, k in enumerate(keys):
            out.insert(i, k, [group[i]] * len(out))
        return out

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # partials arrive sorted by key; the latest group may continue in the next batch
        latest, acc = None, None
        for pdf in batches:
            outs = []
            for group, rows in pdf.groupby(keys, sort=False, dropna=False):
                group = tuple(None if pd.isna(k) else k for k in (group if isinstance(group, tuple) else (group,)))
                if group != latest:
                    if latest is not None:
                        outs.append(finished(latest, acc))
                    latest, acc = group, agg.create()
                for blob in rows["_acc"]:
                    acc = agg.merge(acc, pickle.loads(blob))
            if outs:
                yield pd.concat(outs, ignore_index=True)
        if latest is not None:
            yield finished(latest, acc)

    return (partials.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(merge, f"{_key_ddl(partials, keys)}, {out_ddl}"))


def table_aggregate(df: DataFrame, keys: list[str], agg: TableAggregate, out_ddl: str) -> DataFrame:
    """Apply a table aggregate per group in two phases.

    Phase one folds, inside each Arrow batch of each task, the rows of every
    group into an accumulator (a map-side combine: a hot group is
    accumulated by every task that reads it). Phase two shuffles only those
    accumulators by group, merges them and emits the group's rows. Null keys form one group.
    ``out_ddl`` is the schema of the emitted rows, without the keys.
    """
    return merge_accumulators(partial_accumulators(df, keys, agg), keys, agg, agg.emit, out_ddl)


# -- ordered reduce ----------------------------------------------------------------------

def ordered_reduce(rows: DataFrame, key: str, order: str, columns: list[str],
                   reduce: Callable[[tuple, tuple], tuple], results: list[str]) -> DataFrame:
    """Each row's ``order`` and ``key``, and ``results``: what ``reduce`` made of the key's rows up to it.

    ``reduce`` takes the reduced fields (``columns``) so far and those of the next row; the first row
    is taken as it is. Since its result may depend on the order, a key's rows pass through one
    task, one after the other; only the reduced one is held.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    schema = T.StructType([T.StructField(c, types[c]) for c in (order, key)]
                          + [T.StructField(r, types[c]) for r, c in zip(results, columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, reduced = None, None
        for batch in batches:
            found = []
            for name, *fields in zip(batch[key].to_pylist(), *[batch[c].to_pylist() for c in columns]):
                reduced = reduce(reduced, tuple(fields)) if latest == (name,) else tuple(fields)
                latest = (name,)
                found.append(reduced)
            made = [pa.array(c, batch[of].type) for c, of in zip(zip(*found), columns)] if found else [batch[c] for c in columns]
            yield pa.RecordBatch.from_arrays([batch[order], batch[key], *made], [order, key, *results])

    ship_package(rows.sparkSession)
    needed = dict.fromkeys([order, key, *columns])
    # columns may hold the key itself
    return rows.select(*needed).repartition(key).sortWithinPartitions(key, order).mapInArrow(run, schema)


# -- map with a per-task resource ------------------------------------------------------

def map_with_resource(df: DataFrame, open_resource: Callable[[], object],
                      map_batch: Callable[[object, pd.DataFrame], pd.DataFrame],
                      out_ddl: str, close_resource: Callable[[object], None] | None = None) -> DataFrame:
    """Map rows in Arrow batches with a resource (a connection, a model, a
    client) opened once per task before the first batch and closed after the
    last one, even when the task fails."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for pdf in batches:
                yield map_batch(resource, pdf)
        finally:
            if close_resource is not None:
                close_resource(resource)
    ship_package(df.sparkSession)
    return df.mapInPandas(run, out_ddl)

"""File sinks: headerless CSV folders and inserts into declared CSV tables.

CSV lines are built with column expressions (JVM number forms, no quoting,
no trimming) and written as text part files, so what is written is exactly
the line that was computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorkit.functions.jvm import jvm_double_string


def csv_line(df: DataFrame, cols: list[str], sep: str = ",") -> Column:
    """The columns joined by ``sep``: doubles in JVM form, whole numbers plain,
    nulls as empty fields."""
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            v = jvm_double_string(c)
        else:
            v = F.col(c).cast("string")
        parts.append(F.coalesce(v, F.lit("")))
    return F.concat_ws(sep, *parts)


def write_csv_lines(df: DataFrame, path: str, cols: list[str] | None = None,
                    mode: str = "append") -> None:
    """Write rows as headerless CSV part files under ``path``."""
    cols = cols or df.columns
    df.select(csv_line(df, cols).alias("value")).write.mode(mode).text(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a CSV folder, one row each: ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


# Casts that keep every value: (from, to) type names.
_SAFE = {
    ("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "smallint"),
    ("tinyint", "int"), ("tinyint", "bigint"), ("float", "double"), ("int", "double"),
    ("smallint", "double"), ("tinyint", "double"), ("date", "timestamp"),
}


def declared_schema(spark: SparkSession, ddl: str) -> T.StructType:
    """The schema of a DDL column list such as ``"field_1 STRING, field_3 DOUBLE"``."""
    return spark.createDataFrame([], ddl).schema


def check_insert_types(df: DataFrame, target_ddl: str) -> list[tuple[str, str]]:
    """Match result columns to a declared target by position and reject lossy types.

    Returns ``(source column, target column)`` pairs; raises ``TypeError`` when
    a column would lose digits or the column counts differ.
    """
    target = declared_schema(df.sparkSession, target_ddl)
    if len(target.fields) != len(df.schema.fields):
        raise TypeError(f"result has {len(df.schema.fields)} columns, target has {len(target.fields)}")
    pairs = []
    for src, dst in zip(df.schema.fields, target.fields):
        a, b = src.dataType.simpleString(), dst.dataType.simpleString()
        if a != b and (a, b) not in _SAFE:
            raise TypeError(f"column {src.name} of type {a} cannot go into {dst.name} {b} without loss")
        pairs.append((src.name, dst.name))
    return pairs


def insert_into_csv(df: DataFrame, path: str, target_ddl: str) -> None:
    """Append ``df`` to a headerless CSV table declared by ``target_ddl``.

    Columns match by position, not name; types are checked before anything
    is written, so a rejected insert leaves the table as it was.
    """
    pairs = check_insert_types(df, target_ddl)
    target = declared_schema(df.sparkSession, target_ddl)
    renamed = df.select(*[F.col(s).cast(f.dataType).alias(d)
                          for (s, d), f in zip(pairs, target.fields)])
    write_csv_lines(renamed, path)


def read_csv_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a headerless CSV table with its declared schema, no quoting."""
    return (spark.read.schema(ddl).option("header", "false").option("quote", "")
            .option("mode", "FAILFAST").csv(path))

"""Key-value hash sink (Redis ``HSET``).

Every row sets ``hash[field] = value``; when several rows set one field the
last-arrived one wins. The rows are reduced to one per field in Spark first,
so each field is written once per run and a replay writes the same values.
Which columns become field and value are required arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorkit.functions.jvm import jvm_double_string


def _as_text(df: DataFrame, c: str):
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return jvm_double_string(c)
    return F.col(c).cast("string")


def hash_entries(df: DataFrame, hash_name: str, field: str, value: str,
                 order: list[str]) -> DataFrame:
    """The hash after the writes: ``hash, field, value`` as text, one row per
    field, from the row with the largest ``order``."""
    rows = df.select(_as_text(df, field).alias("field"), _as_text(df, value).alias("value"),
                     F.struct(*order).alias("_o"))
    last = F.max_by("value", "_o")
    return (rows.where(F.col("field").isNotNull()).groupBy("field").agg(last.alias("value"))
            .select(F.lit(hash_name).alias("hash"), "field", "value"))

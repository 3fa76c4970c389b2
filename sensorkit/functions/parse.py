"""Parsing of raw ``key,time,value`` reading lines into typed readings.

The rule: split the line on ',' with no quoting. A line is valid when it has
at least three fields, the second (trimmed of white space) is a whole number
and the third (trimmed) is a decimal or exponent number or ``NaN``. Extra
fields are ignored and the first field is kept exactly as written.

Every check is a built-in expression, so parsing runs inside whole-stage
code generation and is pushed as one projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.functions.common import col_of

READING_DDL = "field_1 STRING, field_2 BIGINT, field_3 DOUBLE"

# Java's String.trim(): every character up to U+0020 counts as white space.
_TRIM = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
_WHOLE = "^[+-]?[0-9]+$"
_DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

REASON_TOO_FEW = "too_few_fields"
REASON_BAD_TIME = "bad_time"
REASON_BAD_VALUE = "bad_value"


def java_trim(text) -> Column:
    return F.regexp_replace(col_of(text), _TRIM, "")


def reading_fields(line) -> dict[str, Column]:
    """Typed fields, validity and rejection reason of one reading line."""
    s = col_of(line)
    parts = F.split(s, ",", -1)
    n = F.size(parts)
    raw_time = java_trim(F.get(parts, 1))
    raw_value = java_trim(F.get(parts, 2))
    time = F.when(raw_time.rlike(_WHOLE), raw_time.try_cast("bigint"))
    value = F.when(raw_value.rlike(_DECIMAL) | (raw_value == "NaN"),
                   raw_value.try_cast("double"))
    reason = (F.when(s.isNull() | (n < 3), F.lit(REASON_TOO_FEW))
              .when(time.isNull(), F.lit(REASON_BAD_TIME))
              .when(value.isNull(), F.lit(REASON_BAD_VALUE)))
    return {
        "field_1": F.get(parts, 0),
        "field_2": time,
        "field_3": value,
        "reason": reason,
    }


def with_parsed_reading(df: DataFrame, line: str = "value") -> DataFrame:
    """Add ``field_1, field_2, field_3`` and ``reason`` (null when valid)."""
    f = reading_fields(line)
    return df.select("*", f["field_1"].alias("field_1"), f["field_2"].alias("field_2"),
                     f["field_3"].alias("field_3"), f["reason"].alias("reason"))


def fail_on_reason(df: DataFrame, where: list[str]) -> DataFrame:
    """Stop the job at the first malformed row, naming it by the ``where`` columns."""
    parts = [F.lit("malformed reading")]
    for c in where:
        parts += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    parts += [F.lit(": "), F.col("reason")]
    msg = F.concat(*parts)
    return df.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(msg)))

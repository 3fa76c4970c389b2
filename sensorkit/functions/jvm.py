"""Column expressions that reproduce JVM value rules inside Spark SQL.

The readings jobs format numbers, split strings and hash keys the way a JVM
program does. These helpers keep that work in built-in expressions, so it
runs in whole-stage code generation instead of a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorkit.functions.common import col_of

# Java's String.split drops trailing empty strings. \z anchors at the very end
# of the text; '$' would also match before a final '\r' or '\n'.
def _trailing(separator: str) -> str:
    return "(?:" + separator + ")+\\z"

INT32 = 4294967296  # 2**32
INT31 = 2147483648  # 2**31


def jvm_split(text, separator: str = " ") -> Column:
    """Split like ``String.split(regex)``: empty parts before or between
    separators stay, trailing empty parts are dropped, an empty string gives
    ``[""]`` and a string of only separators gives ``[]``.

    ``separator`` is a Java regular expression, as in the JVM call.
    """
    s = col_of(text)
    stripped = F.regexp_replace(s, _trailing(separator), "")
    parts = F.split(stripped, separator, -1)
    return (F.when(s.isNull(), F.lit(None))
            .when((s != "") & (stripped == ""), F.array().cast("array<string>"))
            .otherwise(parts))


def utf16_length(text) -> Column:
    """String length in UTF-16 code units, as ``String.length()`` counts it."""
    s = col_of(text)
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def java_string_hash(text) -> Column:
    """``String.hashCode()`` as an unsigned value in [0, 2**32), or null.

    The JVM's own method, called through Spark's ``reflect``:
    h = 31 * h + unit over UTF-16 code units, modulo 2**32.
    """
    s = col_of(text)
    signed = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), s)
    return F.when(s.isNotNull(), F.pmod(signed.cast("bigint"), F.lit(INT32)))


def wrap_int32(value) -> Column:
    """Wrap a BIGINT expression to a signed 32-bit integer, as JVM int arithmetic does."""
    v = F.pmod(col_of(value), F.lit(INT32))
    return F.when(v >= INT31, v - INT32).otherwise(v).cast("int")


def scaled_key_hash(text, factor: int = 23, offset: int = -10000) -> Column:
    """``hashCode(key) * factor + offset`` in wrapping 32-bit arithmetic."""
    h = java_string_hash(text)
    # pmod keeps h * factor inside BIGINT range before wrapping
    return wrap_int32(h * F.lit(int(factor) % INT32) + F.lit(int(offset)))


def jvm_double_string(value) -> Column:
    """A double as ``Double.toString`` prints it: ``100.0``, ``61.12``, ``1.0E7``, ``NaN``.

    Spark's cast of a double to text follows the JVM form.
    """
    return col_of(value).cast("string")


def jvm_long_string(value) -> Column:
    """A whole number as plain text."""
    return col_of(value).cast("bigint").cast("string")

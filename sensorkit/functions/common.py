"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True for a non-null value that is not NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def clean_number(c) -> Column:
    """The value, or null when it is null or NaN."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def epoch_window_end(seconds, size: int) -> Column:
    """End of the epoch-aligned window of ``size`` seconds that holds ``seconds``.

    Integer arithmetic only, so the result does not depend on the session time zone.
    """
    s = col_of(seconds).cast("bigint")
    return s - F.pmod(s, F.lit(int(size))) + F.lit(int(size))


def utc_day(seconds) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    s = col_of(seconds).cast("bigint")
    days = ((s - F.pmod(s, F.lit(86400))) / 86400).cast("int")
    return F.date_from_unix_date(days)

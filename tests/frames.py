"""Comparing a Spark result with rows from another engine, as multisets.

Doubles compare with a relative tolerance (sums depend on order), NaN
equals NaN, lists compare element by element.
"""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 6))
    if isinstance(v, (bool,)):
        return ("2num", int(v))
    if isinstance(v, (int, decimal.Decimal)):
        return ("2num", float(v))
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime.datetime):
        return ("4time", _utc(v).isoformat())
    if isinstance(v, datetime.date):
        return ("4time", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return ("5bytes", bytes(v))
    return ("6str", str(v))


def _utc(v: datetime.datetime) -> datetime.datetime:
    """Aware times as naive UTC; Spark returns naive times in the UTC session zone."""
    if v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return (isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)) and len(a) == len(b)
                and all(_close(x, y, rel) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return _utc(a) == _utc(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, decimal.Decimal)) and isinstance(b, (int, decimal.Decimal)):
        return int(a) == int(b)
    return a == b


def rows_of(spark_df) -> list[tuple]:
    return [tuple(r) for r in spark_df.collect()]


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, show: int = 5) -> str | None:
    """None when both are the same multiset of rows, else a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=lambda r: tuple(_norm(v) for v in r))
    rs = sorted(right, key=lambda r: tuple(_norm(v) for v in r))
    bad = []
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= show:
                break
    if bad:
        return "rows differ, e.g. " + "; ".join(f"{a} vs {b}" for a, b in bad)
    return None

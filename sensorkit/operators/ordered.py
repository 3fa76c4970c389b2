"""Per-key operators that depend on row order, planned to survive hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key that holds a third of the data would run on one core.
These operators split each key's history into ranges of the order
("buckets"): windows run per ``(key, bucket)``, and what a bucket needs from
earlier buckets (a running total, the last value, the two largest values,
the last rows of a frame) comes from a one-row-per-bucket summary that is
joined back. No task holds more than one bucket of one key, and the summary
has about ``rows / bucket_width`` rows per key.

Rows redelivered with the same order value are identical; after the window's
sort they sit next to each other, so they are dropped there without a
separate shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20  # arrival-order values per bucket
DEFAULT_TIME_BUCKET = 86400     # event-time seconds per bucket of an ordinary key
DEFAULT_HOT_ROWS = 1 << 20      # a key with more rows is hot
DEFAULT_HOT_BUCKET = 1          # event-time seconds per bucket of a hot key
B = "_bucket"

UNBOUNDED = Window.unboundedPreceding


def seq_bucket(order: str, width: int | Column) -> Column:
    """Buckets of ``width`` values of ``order``. An order of several columns, in a
    struct, brings its own bucket column, which must not fall along the order."""
    return width if isinstance(width, Column) else F.expr(f"`{order}` div {int(width)}")


def bucketed(df: DataFrame, keys: list[str], bucket: Column, order_cols: list[str],
             unique: str | None = None):
    """Add the bucket column; drop rows repeating the previous row's ``unique`` value.

    Returns the frame and the window spec of one bucket of one key.
    """
    out = df.withColumn(B, bucket)
    w = Window.partitionBy(*keys, B).orderBy(*order_cols)
    if unique:
        out = (out.withColumn("_prev_unique", F.lag(unique).over(w))
               .where(F.col("_prev_unique").isNull() | (F.col("_prev_unique") != F.col(unique)))
               .drop("_prev_unique"))
    return out, w


def carry_in(df: DataFrame, keys: list[str], summary: dict[str, Column],
             combine: dict[str, str]) -> DataFrame:
    """What each bucket inherits from the key's earlier buckets.

    ``summary`` maps a name to an aggregate over one bucket. ``combine`` says
    how earlier buckets fold into a carry: ``sum``, ``max``, ``min`` (over all
    earlier buckets) or ``last`` (the value of the nearest earlier bucket).
    The result has one row per ``(key, bucket)`` with ``carry_<name>`` columns.
    """
    per_bucket = df.groupBy(*keys, B).agg(*[agg.alias(n) for n, agg in summary.items()])
    wk = Window.partitionBy(*keys).orderBy(B)
    before = wk.rowsBetween(UNBOUNDED, -1)
    cols = [F.col(k) for k in keys] + [F.col(B)]
    for name, how in combine.items():
        if how == "sum":
            c = F.sum(name).over(before)
        elif how == "max":
            c = F.max(name).over(before)
        elif how == "min":
            c = F.min(name).over(before)
        elif how == "last":
            c = F.lag(name).over(wk)
        else:
            raise ValueError(f"unknown combine rule {how!r}")
        cols.append(c.alias(f"carry_{name}"))
    return per_bucket.select(*cols)


def join_carry(rows: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    # rows are already hash-partitioned and sorted by (keys, bucket) from the
    # window, so only the small carry side moves
    return rows.join(carry, on=[*keys, B], how="left")


def _least(a: Column, b: Column) -> Column:
    """min(a, b), null when either side is missing."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


# ---------------------------------------------------------------------------
# previous-value operators


def previous_value(df: DataFrame, key: str, order: str, value: str,
                   width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each row, once per ``order`` value, with ``previous`` = the key's
    ``value`` on the row before it (null on the key's first row)."""
    rows, w = bucketed(df, [key], seq_bucket(order, width), [order], unique=order)
    rows = rows.withColumn("_local_prev", F.lag(value).over(w))
    carry = carry_in(rows, [key], {"last": F.max_by(value, order)}, {"last": "last"})
    out = join_carry(rows, carry, [key])
    return (out.withColumn("previous", F.coalesce(F.col("_local_prev"), F.col("carry_last")))
            .drop("_local_prev", "carry_last", B))


def jump_alerts(readings: DataFrame, key: str = "field_1", order: str = "seq",
                value: str = "field_3", threshold: float = 10.0,
                initial: float | None = 0.0, width: int = DEFAULT_BUCKET_WIDTH,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings whose value differs from the key's previous value by more than ``threshold``.

    The previous value starts at ``initial`` (``None``: a key's first reading
    only sets it) and becomes each reading's value after the check, alert or
    not. Null values are skipped. Any comparison with NaN is false, so NaN
    neither alerts nor lets the next reading alert.
    """
    base = readings.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    with_prev = previous_value(base, key, order, value, width)
    prev = F.col("previous")
    if initial is not None:
        prev = F.coalesce(prev, F.lit(float(initial)))
    cur = F.col(value)
    alert = (prev.isNotNull() & ~F.isnan(prev) & ~F.isnan(cur)
             & (F.abs(cur - prev) > F.lit(float(threshold))))
    return (with_prev.withColumn("previous", prev.cast("double")).where(alert)
            .select(order, key, "previous", cur.alias("current"), *keep))


def route_changes(readings: DataFrame, key: str = "field_1", order: str = "seq",
                  value: str = "field_3", threshold: float = 100.0,
                  width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Readings whose high/low route differs from the key's previous reading."""
    from sensorkit.operators.routing import route_of
    base = (readings.where(F.col(key).isNotNull())
            .withColumn("route", route_of(value, threshold)))
    with_prev = previous_value(base, key, order, "route", width)
    return (with_prev.where(F.col("previous").isNotNull() & (F.col("previous") != F.col("route")))
            .select(order, key, value, "route"))


# ---------------------------------------------------------------------------
# running aggregates


def rolling_min_record(readings: DataFrame, key: str = "field_1", order: str = "seq",
                       time: str = "field_2", value: str = "field_3",
                       width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """For each reading, the key's reading with the smallest value so far.

    Null and NaN values never win; among equal values the earliest wins.
    """
    base = readings.where(F.col(key).isNotNull())
    rows, w = bucketed(base, [key], seq_bucket(order, width), [order], unique=order)
    candidate = F.when(F.col(value).isNotNull() & ~F.isnan(value),
                       F.struct(F.col(value).alias("v"), F.col(order).alias("s"),
                                F.col(time).alias("t")))
    rows = rows.withColumn("_cand", candidate)
    rows = rows.withColumn("_local_min", F.min("_cand").over(w.rowsBetween(UNBOUNDED, 0)))
    carry = carry_in(rows, [key], {"m": F.min("_cand")}, {"m": "min"})
    return (join_carry(rows, carry, [key])
            .withColumn("_best", F.least(F.col("_local_min"), F.col("carry_m")))
            .select(order, key, F.col("_best.s").alias("min_seq"),
                    F.col("_best.t").alias("min_field_2"), F.col("_best.v").alias("min_field_3")))


def rolling_reduce_max_min(readings: DataFrame, key: str = "field_1", order: str = "seq",
                           time: str = "field_2", value: str = "field_3",
                           width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Running largest time and smallest value per key (NaN and null ignored)."""
    base = readings.where(F.col(key).isNotNull())
    rows, w = bucketed(base, [key], seq_bucket(order, width), [order], unique=order)
    run = w.rowsBetween(UNBOUNDED, 0)
    rows = (rows.withColumn("_clean", F.when(~F.isnan(value), F.col(value)))
            .withColumn("_lmax", F.max(time).over(run))
            .withColumn("_lmin", F.min("_clean").over(run)))
    carry = carry_in(rows, [key], {"mx": F.max(time), "mn": F.min("_clean")},
                     {"mx": "max", "mn": "min"})
    return (join_carry(rows, carry, [key])
            .select(order, key,
                    F.greatest("_lmax", "carry_mx").alias("max_field_2"),
                    F.least("_lmin", "carry_mn").alias("min_field_3")))


def running_counts(readings: DataFrame, key: str, order: str = "seq",
                   width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each reading (once per ``order`` value) with ``running`` = the number of
    readings of its key so far. Null keys form one group of their own."""
    base = (readings.withColumn("_kv", F.coalesce(F.col(key), F.lit("")))
            .withColumn("_kn", F.col(key).isNull()))
    keys = ["_kv", "_kn"]
    rows, w = bucketed(base, keys, seq_bucket(order, width), [order], unique=order)
    rows = rows.withColumn("_local", F.row_number().over(w))
    carry = carry_in(rows, keys, {"n": F.count(F.lit(1))}, {"n": "sum"})
    out = join_carry(rows, carry, keys)
    return (out.withColumn("running", F.col("_local") + F.coalesce(F.col("carry_n"), F.lit(0)))
            .drop("_local", "carry_n", "_kv", "_kn", B))


# Exact sums of doubles as decimals: whole units and 10^-27 parts are summed
# apart, as whole numbers, so that no addition rounds. Sums hold 10^11 values.
PARTS = 27
WHOLE = "decimal(38,0)"
SUMS = ["num", "whole", "part", "nans"]


def with_exact_sums(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` with what each value adds to SUMS; null adds nothing.

    Digits are those of the shortest decimal that gives the double. Digits after the
    27th decimal place are rounded off; a value of 10^27 or more counts as NaN.
    """
    v, short = F.col(value), F.col(value).cast("string")
    text = F.when(short.contains("E"), F.format_string(f"%.{PARTS}f", v)).otherwise(short)
    rows = rows.withColumn("_text", text)  # each step is a projection of its own, so that no text is made twice
    rows = (rows.withColumn("whole", F.substring_index("_text", ".", 1).try_cast("decimal(27,0)").cast(WHOLE))
            .withColumn("part", F.rpad(F.substring_index("_text", ".", -1), PARTS, "0").try_cast("decimal(27,0)").cast(WHOLE)))
    is_number, none = F.col("whole").isNotNull(), F.lit(0).cast(WHOLE)
    return rows.withColumns({
        "num": is_number.cast("bigint"), "nans": (v.isNotNull() & ~is_number).cast("bigint"),
        "part": F.when(~is_number, none).when(v < 0, -F.col("part")).otherwise(F.col("part")).cast(WHOLE),
        "whole": F.coalesce("whole", none)}).drop("_text")


def running_sums(rows: DataFrame, key: str, order: str, width: int | Column = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each row (once per ``order`` value) with its key's sums before it, as ``<name>_before`` for
    each of SUMS, and ``rows_before``. ``rows`` hold what each row adds to SUMS."""
    rows, w = bucketed(rows, [key], seq_bucket(order, width), [order], unique=order)
    names = ["rows", *SUMS]
    rows = rows.withColumn("rows", F.lit(1).cast("bigint"))
    before = w.rowsBetween(UNBOUNDED, -1)
    carry = carry_in(rows, [key], {n: F.sum(n) for n in names}, dict.fromkeys(names, "sum"))
    out = rows.select("*", *[F.sum(n).over(before).alias(f"_local_{n}") for n in names])
    out = join_carry(out, carry, [key])
    for n in names:
        both = F.coalesce(F.col(f"_local_{n}"), F.lit(0)) + F.coalesce(F.col(f"carry_{n}"), F.lit(0))
        out = out.withColumn(f"{n}_before", both.cast(WHOLE if n in ("whole", "part") else "bigint"))
    return out.drop("rows", B, *[f"_local_{n}" for n in names], *[f"carry_{n}" for n in names])


def mean_of(num: Column, whole: Column, part: Column, nans: Column) -> Column:
    """Mean from exact sums: NaN once a NaN was seen, null while no value."""
    total = whole.cast("double") + part.cast("double") / F.lit(10.0 ** PARTS)
    return F.when(nans > 0, F.lit(float("nan"))).when(num > 0, total / num)


def keeps_mean(num: Column, whole: Column, part: Column, next_whole: Column, next_part: Column) -> Column:
    """Whether one more value leaves the exact mean of ``num`` values as it is: it does if the
    value, ``num`` times, is their sum."""
    wholes, parts = next_whole * num - whole, part - next_part * num
    unit = F.lit(f"1{'0' * PARTS}").cast("decimal(28,0)")
    # parts of num values make up no more than num whole units
    return F.when(F.abs(wholes) <= num + 1, wholes.cast("decimal(11,0)") * unit == parts).otherwise(False)


def running_top2(readings: DataFrame, key: str, order: str, value: str,
                 width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each candidate reading with its key's two largest values before and after it.

    Candidates are values that are neither null nor NaN. The second largest
    of a prefix is max over rows k of min(v_k, largest before k), so a running
    top two becomes running maxima, which split across buckets.
    Adds ``r1_before, r2_before, r1, r2`` (null where fewer values exist).
    """
    v = F.col(value)
    base = readings.where(F.col(key).isNotNull() & v.isNotNull() & ~F.isnan(value))
    rows, w = bucketed(base, [key], seq_bucket(order, width), [order], unique=order)
    before = w.rowsBetween(UNBOUNDED, -1)
    upto = w.rowsBetween(UNBOUNDED, 0)
    rows = rows.withColumn("_lmax_b", F.max(value).over(before))
    rows = (rows.withColumn("_pair", _least(v, F.col("_lmax_b")))
            .withColumn("_lmax_u", F.max(value).over(upto))
            .withColumn("_lsec_b", F.max("_pair").over(before))
            .withColumn("_lsec_u", F.max("_pair").over(upto)))

    per_bucket = rows.groupBy(key, B).agg(F.max(value).alias("top"), F.max("_pair").alias("sec"))
    wk = Window.partitionBy(key).orderBy(B)
    prior = wk.rowsBetween(UNBOUNDED, -1)
    per_bucket = per_bucket.withColumn("_top_b", F.max("top").over(prior))
    per_bucket = per_bucket.withColumn("_cross", _least(F.col("top"), F.col("_top_b")))
    carry = per_bucket.select(
        key, B, F.col("_top_b").alias("c1"),
        F.greatest(F.max("sec").over(prior), F.max("_cross").over(prior)).alias("c2"))

    out = join_carry(rows, carry, [key])
    c1, c2 = F.col("c1"), F.col("c2")
    return (out.withColumn("r1_before", F.greatest(c1, F.col("_lmax_b")))
            .withColumn("r2_before", F.greatest(c2, _least(F.col("_lmax_b"), c1), F.col("_lsec_b")))
            .withColumn("r1", F.greatest(c1, F.col("_lmax_u")))
            .withColumn("r2", F.greatest(c2, _least(F.col("_lmax_u"), c1), F.col("_lsec_u")))
            .drop("_lmax_b", "_pair", "_lmax_u", "_lsec_b", "_lsec_u", "c1", "c2", B))


# ---------------------------------------------------------------------------
# global order


def late_rows(readings: DataFrame, order: str = "seq", time: str = "field_2",
              delay: int = 1, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each reading (once per ``order`` value) with ``max_before`` = the largest
    time among readings earlier in ``order``, and ``late`` = time <= max_before - delay.

    The running maximum is global, not per key; buckets of the order carry
    their maxima forward through a summary of one row per bucket.
    """
    rows, w = bucketed(readings, [], seq_bucket(order, width), [order], unique=order)
    rows = rows.withColumn("_lmb", F.max(time).over(w.rowsBetween(UNBOUNDED, -1)))
    carry = carry_in(rows, [], {"mx": F.max(time)}, {"mx": "max"})
    out = join_carry(rows, carry, [])
    max_before = F.greatest(F.col("_lmb"), F.col("carry_mx"))
    return (out.withColumn("max_before", max_before)
            .withColumn("late", F.coalesce(F.col(time) <= max_before - F.lit(int(delay)), F.lit(False)))
            .drop("_lmb", "carry_mx", B))


# ---------------------------------------------------------------------------
# event-time row frames


def hot_keys(df: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows. There are at most rows / hot_rows
    of them, which bounds the size of this table whatever the input."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > int(hot_rows)).select(key, F.lit(True).alias("_hot")))


def moving_stats(readings: DataFrame, key: str = "field_1", time: str = "field_2",
                 order: str = "seq", value: str = "field_3",
                 bucket_seconds: int = DEFAULT_TIME_BUCKET, hot_rows: int = DEFAULT_HOT_ROWS,
                 hot_bucket_seconds: int = DEFAULT_HOT_BUCKET, frame_rows: int = 3) -> DataFrame:
    """Count and mean over each reading and the ``frame_rows - 1`` before it of its key, in
    ``(time, order)`` order. Null values are not averaged; NaN makes the mean NaN.

    Buckets are event-time ranges: ``bucket_seconds`` wide for ordinary keys
    and ``hot_bucket_seconds`` for keys with more than ``hot_rows`` rows,
    because event time covers a fixed span while a hot key's rows keep
    growing. The first rows of a bucket take the missing frame rows from
    the last rows of the key's earlier buckets.
    """
    base = readings.where(F.col(key).isNotNull())
    hot = hot_keys(base, key, hot_rows)
    base = base.join(F.broadcast(hot), on=key, how="left")
    width = F.when(F.col("_hot"), F.lit(int(hot_bucket_seconds))).otherwise(F.lit(int(bucket_seconds)))
    t = F.col(time).cast("bigint")
    bucket = ((t - F.pmod(t, width)) / width).cast("bigint")
    base = base.withColumn("_tb", bucket).drop("_hot")
    rows, w = bucketed(base, [key], F.col("_tb"), [time, order], unique=order)

    earlier = frame_rows - 1
    frame = w.rowsBetween(-earlier, 0)
    rows = (rows.withColumn("_p", F.row_number().over(w))
            .withColumn("_lcnt", F.count(F.lit(1)).over(frame))
            .withColumn("_lnn", F.count(value).over(frame))
            .withColumn("_lsum", F.sum(value).over(frame))
            .withColumn("_ends", F.lead(F.lit(1), earlier).over(w).isNull()))
    # the last rows of each bucket, oldest first
    per_bucket = rows.where("_ends").groupBy(key, B).agg(
        F.sort_array(F.collect_list(F.struct(F.col(time).alias("t"), F.col(order).alias("o"), F.col(value).alias("v")))).alias("ends"))
    before = Window.partitionBy(key).orderBy(B).rowsBetween(-max(earlier, 1), -1)
    carry = per_bucket.select(key, B, F.flatten(F.collect_list("ends").over(before)).alias("_past"))
    out = join_carry(rows, carry, [key])

    cnt, nn, total = F.col("_lcnt"), F.col("_lnn"), F.coalesce("_lsum", F.lit(0.0))
    for back in range(1, frame_rows):
        used = (F.col("_p") + back <= frame_rows) & (F.size("_past") >= back)
        held = F.when(used, F.try_element_at("_past", F.lit(-back))["v"])
        cnt, nn = cnt + used.cast("long"), nn + held.isNotNull().cast("long")
        total = total + F.coalesce(held, F.lit(0.0))
    return out.select(order, key, time, cnt.alias("cnt"),
                      F.when(nn > 0, total / nn).alias("mean"))


# ---------------------------------------------------------------------------
# running counts of a value in a composite order (words in text)


def running_value_counts(df: DataFrame, value: str, order_cols: list[str],
                         bucket: Column) -> DataFrame:
    """Each row with ``count`` = occurrences of its ``value`` at or before it in
    ``order_cols`` order. ``bucket`` must not decrease along that order."""
    rows, w = bucketed(df, [value], bucket, order_cols)
    rows = rows.withColumn("_local", F.row_number().over(w))
    carry = carry_in(rows, [value], {"n": F.count(F.lit(1))}, {"n": "sum"})
    out = join_carry(rows, carry, [value])
    return (out.withColumn("count", F.col("_local") + F.coalesce(F.col("carry_n"), F.lit(0)))
            .drop("_local", "carry_n", B))

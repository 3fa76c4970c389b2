"""Expected results of the readings jobs as DuckDB SQL, used as their tests.

Each statement runs over views named like the tables (``readings``,
``temp_current``) and states what the job returns in the most direct way:
whole-key windows, sorted lists. They are correct but not meant to scale.
"""

# readings once each: rows repeated with the same seq are one reading
_ONCE = "once AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)"

_HIGH = "(field_3 IS NOT NULL AND NOT isnan(field_3) AND field_3 > 100)"

JUMP_ALERTS_SQL = f"""
WITH {_ONCE},
k AS (SELECT seq, field_1, field_2, field_3,
             coalesce(lag(field_3) OVER (PARTITION BY field_1 ORDER BY seq), 0.0) AS prev
      FROM once WHERE field_1 IS NOT NULL AND field_3 IS NOT NULL)
SELECT seq, field_1, prev AS previous, field_3 AS current FROM k
WHERE NOT isnan(prev) AND NOT isnan(field_3) AND abs(field_3 - prev) > 10
"""

JUMP_ALERTS_SKIP_FIRST_SQL = f"""
WITH {_ONCE},
k AS (SELECT seq, field_1, field_3,
             lag(field_3) OVER (PARTITION BY field_1 ORDER BY seq) AS prev
      FROM once WHERE field_1 IS NOT NULL AND field_3 IS NOT NULL)
SELECT seq, field_1, prev AS previous, field_3 AS current FROM k
WHERE prev IS NOT NULL AND NOT isnan(prev) AND NOT isnan(field_3) AND abs(field_3 - prev) > 10
"""

ALERTS_PER_KEY_HOUR_SQL = f"""
WITH {_ONCE},
k AS (SELECT seq, field_1, field_2, field_3,
             coalesce(lag(field_3) OVER (PARTITION BY field_1 ORDER BY seq), 0.0) AS prev
      FROM once WHERE field_1 IS NOT NULL AND field_3 IS NOT NULL)
SELECT field_1, CAST(field_2 - field_2 % 3600 + 3600 AS BIGINT) AS window_end,
       CAST(count(*) AS BIGINT) AS alerts
FROM k WHERE NOT isnan(prev) AND NOT isnan(field_3) AND abs(field_3 - prev) > 10
GROUP BY 1, 2
"""

ROUTE_CHANGES_SQL = f"""
WITH {_ONCE},
k AS (SELECT seq, field_1, field_3, CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END AS route
      FROM once WHERE field_1 IS NOT NULL),
p AS (SELECT *, lag(route) OVER (PARTITION BY field_1 ORDER BY seq) AS prev FROM k)
SELECT seq, field_1, field_3, route FROM p WHERE prev IS NOT NULL AND prev <> route
"""

EVENT_TIMERS_SQL = """
SELECT DISTINCT field_1, field_2 + 10 AS fire_time FROM readings WHERE field_1 IS NOT NULL
"""

LATEST_VALUE_PER_KEY_SQL = """
SELECT field_1, seq, field_3 FROM readings WHERE field_1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY field_1 ORDER BY seq DESC) = 1
"""

LAST_VALUES_PER_KEY_SQL = f"""
WITH {_ONCE},
t AS (SELECT * FROM once WHERE field_1 IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY field_1 ORDER BY seq DESC) <= 5)
SELECT field_1, list(field_3 ORDER BY seq) AS last_values FROM t GROUP BY field_1
"""

_DAY = "(DATE '1970-01-01' + CAST(field_2 // 86400 AS INTEGER))"

LATEST_VALUE_PER_KEY_DAY_SQL = f"""
SELECT field_1, {_DAY} AS day, seq, field_3 FROM readings WHERE field_1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY field_1, {_DAY} ORDER BY seq DESC) = 1
"""

ROLLING_MIN_RECORD_SQL = f"""
WITH {_ONCE},
k AS (SELECT seq, field_1, field_2, field_3 FROM once WHERE field_1 IS NOT NULL),
m AS (SELECT k.seq, k.field_1,
             (SELECT c.seq FROM k c
              WHERE c.field_1 = k.field_1 AND c.seq <= k.seq
                AND c.field_3 IS NOT NULL AND NOT isnan(c.field_3)
              ORDER BY c.field_3, c.seq LIMIT 1) AS min_seq
      FROM k)
SELECT m.seq, m.field_1, m.min_seq, w.field_2 AS min_field_2, w.field_3 AS min_field_3
FROM m LEFT JOIN k w ON w.seq = m.min_seq
"""

ROLLING_REDUCE_MAX_MIN_SQL = f"""
WITH {_ONCE}
SELECT seq, field_1,
       max(field_2) OVER r AS max_field_2,
       min(CASE WHEN NOT isnan(field_3) THEN field_3 END) OVER r AS min_field_3
FROM once WHERE field_1 IS NOT NULL
WINDOW r AS (PARTITION BY field_1 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNT_PER_KEY_SQL = f"""
WITH {_ONCE}
SELECT field_1, CAST(count(field_1) AS BIGINT) AS count FROM once GROUP BY field_1
"""

TOTAL_PER_KEY_SQL = f"""
WITH {_ONCE}
SELECT field_1, sum(field_3) AS total FROM once WHERE field_1 IS NOT NULL GROUP BY field_1
"""

MEAN_PER_KEY_SQL = f"""
WITH {_ONCE}
SELECT field_1, avg(field_3) AS mean FROM once WHERE field_1 IS NOT NULL GROUP BY field_1
"""

COUNT_CHANGELOG_SQL = f"""
WITH {_ONCE},
k AS (SELECT seq, field_1, row_number() OVER (PARTITION BY field_1 ORDER BY seq) AS n FROM once)
SELECT seq, false AS is_add, field_1, CAST(n - 1 AS BIGINT) AS count
FROM k WHERE field_1 IS NOT NULL AND n > 1
UNION ALL
SELECT seq, true, field_1, CAST(n AS BIGINT) FROM k WHERE field_1 IS NOT NULL
UNION ALL
SELECT seq, true, field_1, CAST(0 AS BIGINT) FROM k WHERE field_1 IS NULL AND n = 1
"""

# exact: decimal sums, NaN counted apart, means compared by cross-multiplying
_DEC = "CASE WHEN NOT isnan(field_3) THEN CAST(field_3 AS DECIMAL(38,6)) END"
_NUM = "CASE WHEN NOT isnan(field_3) THEN 1 END"
_NAN = "CASE WHEN isnan(field_3) THEN 1 END"


def mean_changelog_sql(source: str, rows: str, order: str) -> str:
    """``source`` defines the table ``rows``, whose readings follow each other by ``order``."""
    return f"""
WITH {source},
k AS (SELECT {order}, field_1,
             row_number() OVER w AS r,
             sum({_DEC}) OVER w AS s_a, count({_NUM}) OVER w AS n_a, count({_NAN}) OVER w AS x_a,
             sum({_DEC}) OVER b AS s_b, count({_NUM}) OVER b AS n_b, count({_NAN}) OVER b AS x_b
      FROM {rows} WHERE field_1 IS NOT NULL
      WINDOW w AS (PARTITION BY field_1 ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             b AS (PARTITION BY field_1 ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT *,
             CASE WHEN x_b > 0 THEN 'NaN'::DOUBLE WHEN n_b > 0 THEN CAST(s_b AS DOUBLE) / n_b END AS before,
             CASE WHEN x_a > 0 THEN 'NaN'::DOUBLE WHEN n_a > 0 THEN CAST(s_a AS DOUBLE) / n_a END AS after,
             (x_b > 0 AND x_a > 0)
               OR (x_b = 0 AND x_a = 0 AND n_b = 0 AND n_a = 0)
               OR (x_b = 0 AND x_a = 0 AND n_b > 0 AND n_a > 0 AND s_b * n_a = s_a * n_b) AS same
      FROM k),
c AS (SELECT * FROM m WHERE r = 1 OR NOT same)
SELECT {order}, false AS is_add, field_1, before AS mean FROM c WHERE r > 1
UNION ALL
SELECT {order}, true, field_1, after FROM c
"""


MEAN_CHANGELOG_SQL = mean_changelog_sql(_ONCE, "once", "seq")


def top_two_changelog_sql(source: str, rows: str, order: str) -> str:
    """``source`` defines the table ``rows``, whose readings follow each other by ``order``."""
    return f"""
WITH {source},
k AS (SELECT {order}, field_1,
             list_sort(list(field_3) OVER (PARTITION BY field_1 ORDER BY {order}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'DESC') AS now_sorted
      FROM {rows}
      WHERE field_1 IS NOT NULL AND field_3 IS NOT NULL AND NOT isnan(field_3)),
s AS (SELECT {order}, field_1, now_sorted[1] AS r1, now_sorted[2] AS r2,
             lag(now_sorted[1]) OVER (PARTITION BY field_1 ORDER BY {order}) AS b1,
             lag(now_sorted[2]) OVER (PARTITION BY field_1 ORDER BY {order}) AS b2
      FROM k)
SELECT {order}, false AS is_add, field_1, 1 AS rank, b1 AS tmp FROM s
WHERE b1 IS NOT NULL AND b1 IS DISTINCT FROM r1
UNION ALL
SELECT {order}, false, field_1, 2, b2 FROM s WHERE b2 IS NOT NULL AND b2 IS DISTINCT FROM r2
UNION ALL
SELECT {order}, true, field_1, 1, r1 FROM s WHERE b1 IS DISTINCT FROM r1
UNION ALL
SELECT {order}, true, field_1, 2, r2 FROM s WHERE r2 IS NOT NULL AND b2 IS DISTINCT FROM r2
"""


TOP_TWO_CHANGELOG_SQL = top_two_changelog_sql(_ONCE, "once", "seq")


def _window_stats(size: int) -> str:
    return f"""
WITH {_ONCE}
SELECT field_1, CAST(field_2 - field_2 % {size} + {size} AS BIGINT) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt, avg(field_3) AS mean
FROM once WHERE field_1 IS NOT NULL GROUP BY 1, 2
"""


TUMBLING_STATS_10S_SQL = _window_stats(10)
HOURLY_STATS_PER_KEY_SQL = _window_stats(3600)

DAILY_RANGE_PER_KEY_SQL = f"""
WITH {_ONCE},
k AS (SELECT field_1, {_DAY} AS day,
             CASE WHEN NOT isnan(field_3) THEN field_3 END AS v
      FROM once WHERE field_1 IS NOT NULL)
SELECT field_1, day, CAST(count(*) AS BIGINT) AS cnt, min(v) AS min_field_3,
       max(v) AS max_field_3, avg(v) AS mean_field_3
FROM k GROUP BY 1, 2
"""

HIGH_LOW_COUNTS_PER_HOUR_SQL = f"""
WITH {_ONCE}
SELECT field_1, CAST(field_2 - field_2 % 3600 + 3600 AS BIGINT) AS window_end,
       CAST(count(*) FILTER (WHERE {_HIGH}) AS BIGINT) AS n_high,
       CAST(count(*) FILTER (WHERE NOT {_HIGH}) AS BIGINT) AS n_low
FROM once WHERE field_1 IS NOT NULL GROUP BY 1, 2
"""

MOVING_STATS_THREE_ROWS_SQL = f"""
WITH {_ONCE}
SELECT seq, field_1, field_2, CAST(count(*) OVER w AS BIGINT) AS cnt, avg(field_3) OVER w AS mean
FROM once WHERE field_1 IS NOT NULL
WINDOW w AS (PARTITION BY field_1 ORDER BY field_2, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

_LATE = f"""
WITH {_ONCE},
m AS (SELECT seq, field_1, field_2,
             max(field_2) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS max_before
      FROM once)
"""

LATE_ROW_AUDIT_SQL = _LATE + """
SELECT seq, field_1, field_2, max_before FROM m WHERE field_2 <= max_before - 1
"""

LATE_ROWS_PER_KEY_SQL = _LATE + """
SELECT field_1, CAST(count(*) FILTER (WHERE field_2 <= max_before - 1) AS BIGINT) AS late,
       CAST(count(*) AS BIGINT) AS total
FROM m WHERE field_1 IS NOT NULL GROUP BY field_1
"""

TOP_TWO_PER_KEY_SQL = f"""
WITH {_ONCE}
SELECT field_1, CAST(row_number() OVER (PARTITION BY field_1 ORDER BY field_3 DESC) AS INTEGER) AS rank,
       field_3 AS tmp
FROM once WHERE field_1 IS NOT NULL AND field_3 IS NOT NULL AND NOT isnan(field_3)
QUALIFY rank <= 2
"""

TOP_TWO_PER_KEY_PADDED_SQL = f"""
WITH {_ONCE},
t AS ({TOP_TWO_PER_KEY_SQL.replace("WITH " + _ONCE, "")}),
keys AS (SELECT DISTINCT field_1 FROM once WHERE field_1 IS NOT NULL),
ranks AS (SELECT field_1, r AS rank FROM keys, (VALUES (1), (2)) v(r))
SELECT ranks.field_1, CAST(ranks.rank AS INTEGER) AS rank,
       coalesce(t.tmp, -1.7976931348623157e308) AS tmp
FROM ranks LEFT JOIN t ON t.field_1 = ranks.field_1 AND t.rank = ranks.rank
"""

ROUTE_READINGS_SQL = f"""
WITH {_ONCE}
SELECT seq, field_1, field_3, [CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END] AS tags FROM once
"""

# String.hashCode over UTF-16 code units; code points above U+FFFF become a
# surrogate pair
KEY_HASH_SQL = f"""
WITH {_ONCE},
cp AS (SELECT seq, field_1,
              list_filter(list_transform(string_split(field_1, ''), lambda c: unicode(c)), lambda c: c >= 0) AS cps
       FROM once),
u AS (SELECT seq, field_1,
             flatten(list_transform(cps, lambda c: CASE WHEN c > 65535
                 THEN [55296 + ((c - 65536) >> 10), 56320 + ((c - 65536) & 1023)]
                 ELSE [c] END)) AS units
      FROM cp),
h AS (SELECT seq, field_1,
             CASE WHEN field_1 IS NULL THEN NULL
                  ELSE list_reduce(units, lambda acc, x: (acc * 31 + x) % 4294967296, CAST(0 AS BIGINT))
             END AS h
      FROM u),
s AS (SELECT seq, field_1, (((h * 23 - 10000) % 4294967296) + 4294967296) % 4294967296 AS x FROM h)
SELECT seq, field_1,
       CAST(CASE WHEN x >= 2147483648 THEN x - 4294967296 ELSE x END AS INTEGER) AS key_hash
FROM s
"""

KEY_WORD_SPLIT_SQL = f"""
WITH {_ONCE},
k AS (SELECT seq, field_1, regexp_replace(field_1, '_+$', '') AS stripped
      FROM once WHERE field_1 IS NOT NULL),
p AS (SELECT seq, field_1,
             CASE WHEN field_1 <> '' AND stripped = '' THEN []::VARCHAR[]
                  ELSE string_split(stripped, '_') END AS parts
      FROM k),
e AS (SELECT seq, field_1, unnest(parts) AS word, unnest(range(1, len(parts) + 1)) AS position FROM p)
SELECT seq, field_1, CAST(position AS INTEGER) AS position, word,
       CAST(length(word) + len(list_filter(string_split(word, ''), lambda c: unicode(c) > 65535))
            AS INTEGER) AS length
FROM e
"""

DEDUP_REPLAYED_READINGS_SQL = f"""
WITH {_ONCE} SELECT seq, field_1, field_2, field_3, batch_id FROM once
"""

MERGE_CURRENT_TEMPERATURES_SQL = """
WITH latest AS (SELECT field_1, field_3 FROM readings WHERE field_1 IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY field_1 ORDER BY seq DESC) = 1)
SELECT coalesce(l.field_1, t.field_1) AS field_1,
       CASE WHEN l.field_1 IS NOT NULL THEN l.field_3 ELSE t.field_3 END AS field_3
FROM temp_current t FULL OUTER JOIN latest l ON t.field_1 = l.field_1
"""

HIGH_EPISODES_SQL = f"""
WITH {_ONCE},
r AS (SELECT *, coalesce(field_3 > 100 AND NOT isnan(field_3), false) AS high FROM once WHERE field_1 IS NOT NULL),
e AS (SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY field_1 ORDER BY field_2, seq) AS breaks FROM r)
SELECT field_1, arg_min(seq, (field_2, seq)) AS first_seq, min(field_2) AS start_time, max(field_2) AS end_time,
       count(*) AS cnt, max(field_3) AS peak
FROM e WHERE high GROUP BY field_1, breaks
"""

SENSOR_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT field_1, field_2 FROM readings WHERE field_1 IS NOT NULL),
n AS (SELECT field_1, field_2 AS last_seen, lead(field_2) OVER (PARTITION BY field_1 ORDER BY field_2) AS next_seen FROM t),
s AS (SELECT *, coalesce(next_seen, (SELECT max(field_2) FROM readings)) - last_seen AS silent_seconds FROM n)
SELECT * FROM s WHERE silent_seconds > 86400
"""

LATE_WINDOW_LOSSES_SQL = f"""
WITH {_ONCE},
m AS (SELECT *, field_2 - field_2 % 10 + 10 AS window_end,
             max(field_2) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM once),
l AS (SELECT *, coalesce(window_end <= newest - 1, false) AS late FROM m WHERE field_1 IS NOT NULL)
SELECT field_1, window_end, count(*) FILTER (NOT late) AS cnt_on_time, avg(field_3) FILTER (NOT late) AS mean_on_time,
       count(*) AS cnt_all, avg(field_3) AS mean_all
FROM l GROUP BY field_1, window_end HAVING bool_or(late)
"""

"""Expected results of the streaming jobs as DuckDB SQL, used as their tests.

A stream read in one pass drops nothing as late; what the final watermark
(largest event time minus 1 s) has not passed is still pending.
"""

from sensorkit.plans.parse_sql import _parsed
from sensorkit.plans.readings_sql import top_two_changelog_sql

_ONCE = "once AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
_FINAL_WATERMARK = "(SELECT max(field_2) - 1 FROM readings)"

TUMBLING_STATS_STREAM_SQL = f"""
WITH {_ONCE},
w AS (SELECT field_1, CAST(field_2 - field_2 % 10 + 10 AS BIGINT) AS window_end,
             CAST(count(*) AS BIGINT) AS cnt, avg(field_3) AS mean
      FROM once WHERE field_1 IS NOT NULL GROUP BY 1, 2)
SELECT * FROM w WHERE window_end <= {_FINAL_WATERMARK}
"""

EVENT_TIMERS_STREAM_SQL = f"""
SELECT DISTINCT field_1, field_2 + 10 AS fire_time FROM readings
WHERE field_1 IS NOT NULL AND field_2 + 10 <= {_FINAL_WATERMARK}
"""

HIGH_READINGS_TABLE_SQL = f"""
WITH {_ONCE}
SELECT seq, field_1, field_3 FROM once WHERE field_3 > 100 AND NOT isnan(field_3)
"""

RESUMABLE_KEY_COUNTS_SQL = f"""
WITH {_ONCE}
SELECT field_1, CAST(count(*) AS BIGINT) AS count FROM once WHERE field_1 IS NOT NULL GROUP BY 1
"""

STREAMING_WORD_COUNT_SQL = """
WITH t AS (
  SELECT CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS parts
  FROM text_lines),
tok AS (SELECT unnest(parts) AS word FROM t)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tok WHERE word <> '' GROUP BY word
"""

MOVING_STATS_STREAM_SQL = f"""
WITH {_ONCE}
SELECT * FROM (
  SELECT seq, field_1, field_2, CAST(count(*) OVER w AS BIGINT) AS cnt, avg(field_3) OVER w AS mean
  FROM once WHERE field_1 IS NOT NULL
  WINDOW w AS (PARTITION BY field_1 ORDER BY field_2, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
WHERE field_2 <= {_FINAL_WATERMARK}
"""


def _resumable_jump_alerts() -> str:
    return f"""
WITH {_parsed("reading_lines", "value", "path, line_no")},
k AS (SELECT path, line_no, field_1, field_3,
             coalesce(lag(field_3) OVER (PARTITION BY field_1 ORDER BY path, line_no), 0.0) AS prev
      FROM parsed WHERE reason IS NULL AND field_3 IS NOT NULL)
SELECT path, line_no, field_1, prev AS previous, field_3 AS current FROM k
WHERE NOT isnan(prev) AND NOT isnan(field_3) AND abs(field_3 - prev) > 10
"""


RESUMABLE_JUMP_ALERTS_SQL = _resumable_jump_alerts()

RESUMABLE_TOP_TWO_CHANGELOG_SQL = top_two_changelog_sql(
    f"{_parsed('reading_lines', 'value', 'path, line_no', 'line_')}, valid AS (SELECT * FROM line_parsed WHERE reason IS NULL)",
    "valid", "path, line_no")

COUNT_PER_KEY_STREAM_SQL = f"""
WITH {_ONCE}
SELECT field_1, CAST(count(field_1) AS BIGINT) AS count FROM once GROUP BY field_1
"""

TOTAL_PER_KEY_STREAM_SQL = f"""
WITH {_ONCE}
SELECT field_1, sum(field_3) AS total FROM once WHERE field_1 IS NOT NULL GROUP BY field_1
"""

MEAN_PER_KEY_STREAM_SQL = f"""
WITH {_ONCE}
SELECT field_1, avg(field_3) AS mean FROM once WHERE field_1 IS NOT NULL GROUP BY field_1
"""

CALLER_TABLE_AGGREGATE_STREAM_SQL = f"""
WITH {_ONCE}
SELECT field_1, CAST(row_number() OVER (PARTITION BY field_1 ORDER BY field_3 DESC) AS INTEGER) AS rank,
       field_3 AS tmp
FROM once WHERE field_1 IS NOT NULL AND field_3 IS NOT NULL AND NOT isnan(field_3)
QUALIFY rank <= 2
"""

COUNT_CHANGELOG_STREAM_SQL = f"""
WITH {_ONCE},
k AS (SELECT seq, field_1, row_number() OVER (PARTITION BY field_1 ORDER BY seq) AS n FROM once)
SELECT seq, false AS is_add, field_1, CAST(n - 1 AS BIGINT) AS count
FROM k WHERE field_1 IS NOT NULL AND n > 1
UNION ALL
SELECT seq, true, field_1, CAST(n AS BIGINT) FROM k WHERE field_1 IS NOT NULL
UNION ALL
SELECT seq, true, field_1, CAST(0 AS BIGINT) FROM k WHERE field_1 IS NULL AND n = 1
"""

LATEST_VALUE_PER_KEY_STREAM_SQL = """
SELECT field_1, seq, field_3 FROM readings WHERE field_1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY field_1 ORDER BY seq DESC) = 1
"""

LAST_VALUES_PER_KEY_STREAM_SQL = f"""
WITH {_ONCE},
t AS (SELECT * FROM once WHERE field_1 IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY field_1 ORDER BY seq DESC) <= 5)
SELECT field_1, list(field_3 ORDER BY seq) AS last_values FROM t GROUP BY field_1
"""

CALLER_ROLLING_REDUCE_SQL = f"""
WITH {_parsed("reading_lines", "value", "path, line_no")}
SELECT path, line_no, field_1, max(field_2) OVER w AS field_2,
       CASE WHEN bool_or(isnan(field_3)) OVER w THEN 'NaN'::DOUBLE ELSE min(field_3) OVER w END AS field_3
FROM parsed WHERE reason IS NULL
WINDOW w AS (PARTITION BY field_1 ORDER BY path, line_no)
"""

STREAM_TABLE_AGGREGATE_CHANGES_SQL = f"""
WITH {_ONCE},
v AS (SELECT field_1, batch_id, list(field_3) AS l FROM once
      WHERE field_1 IS NOT NULL AND field_3 IS NOT NULL AND NOT isnan(field_3) GROUP BY 1, 2),
t AS (SELECT field_1, batch_id, list_sort(flatten(list(l) OVER (PARTITION BY field_1 ORDER BY batch_id)), 'DESC')[1:2] AS tops FROM v),
r AS (SELECT field_1, batch_id, unnest([1, 2]) AS rank, tops FROM t),
c AS (SELECT batch_id, field_1, rank, tops[rank] AS tmp,
             lag(tops[rank]) OVER (PARTITION BY field_1, rank ORDER BY batch_id) AS old FROM r)
SELECT batch_id, field_1, CAST(rank AS INTEGER) AS rank, tmp FROM c WHERE tmp IS NOT NULL AND tmp IS DISTINCT FROM old
"""

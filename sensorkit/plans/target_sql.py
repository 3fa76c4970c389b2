"""Expected results of the jobs that keep a table of latest values, as DuckDB SQL, used as their tests."""

from sensorkit.plans.kafka_sql import _DECODED, _RECORDS
from sensorkit.plans.parse_sql import _parsed

_LATEST = f"""{_parsed("reading_lines", "value", "path, line_no")},
latest AS (SELECT field_1, arg_max({{'v': field_3}}, (path, line_no)).v AS field_3 FROM parsed WHERE reason IS NULL GROUP BY 1)"""

_MERGED = """SELECT coalesce(l.field_1, t.field_1) AS field_1, CASE WHEN l.field_1 IS NULL THEN t.field_3 ELSE l.field_3 END AS field_3
FROM temp_current t FULL JOIN latest l ON t.field_1 = l.field_1"""

JDBC_LATEST_UPSERT_SQL = f"WITH {_LATEST} {_MERGED}"

KAFKA_LATEST_UPSERT_SQL = f"""
WITH {_RECORDS}, {_DECODED},
latest AS (SELECT field_1, arg_max({{'v': field_3}}, "offset").v AS field_3 FROM parsed WHERE reason IS NULL GROUP BY 1) {_MERGED}
"""

TARGET_DRIFT_REPORT_SQL = f"""
WITH {_LATEST},
b AS (SELECT coalesce(l.field_1, t.field_1) AS field_1,
             CASE WHEN t.field_1 IS NULL THEN 'missing' WHEN l.field_1 IS NULL THEN 'unseen'
                  WHEN t.field_3 IS DISTINCT FROM l.field_3 THEN 'outdated' END AS status,
             t.field_3 AS stored, l.field_3 AS latest
      FROM temp_current t FULL JOIN latest l ON t.field_1 = l.field_1)
SELECT * FROM b WHERE status IS NOT NULL
"""

LIVE_SENSOR_TARGETS_SQL = f"""
WITH {_RECORDS}, {_DECODED},
v AS (SELECT field_1, field_3, "offset",
             coalesce(lag(field_3) OVER (PARTITION BY field_1 ORDER BY "offset"), 0.0) AS previous FROM parsed WHERE reason IS NULL)
SELECT field_1, arg_max(field_3, "offset") AS field_3, count(*) AS count,
       count(*) FILTER (NOT isnan(field_3) AND NOT isnan(previous) AND abs(field_3 - previous) > 10) AS alerts
FROM v GROUP BY field_1
"""

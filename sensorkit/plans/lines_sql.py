"""Expected results of the reading-line jobs as DuckDB SQL, used as their tests."""

from sensorkit.plans.kafka_sql import _DECODED, _RECORDS
from sensorkit.plans.parse_sql import _parsed, jvm_double

_LINES = _parsed("reading_lines", "value", "path, line_no")

PARSE_READING_LINES_SQL = f"""
WITH {_LINES}
SELECT path, line_no, field_1, field_2, field_3 FROM parsed WHERE reason IS NULL
"""

READING_LINE_AUDIT_SQL = f"""
WITH {_LINES}
SELECT path, line_no, value, reason FROM parsed WHERE reason IS NOT NULL
"""

KEY_FILTER_CSV_INSERT_SQL = f"""
WITH {_LINES}
SELECT field_1, field_3 FROM parsed WHERE reason IS NULL AND field_1 = 'boiler_1'
"""

READING_ROUTES_SQL = f"""
WITH {_LINES},
v AS (SELECT *, CASE WHEN field_3 > 100 AND NOT isnan(field_3) THEN 'high' ELSE 'low' END AS tag
      FROM parsed WHERE reason IS NULL)
SELECT 'high' AS branch, path, line_no, field_1, field_2, field_3 FROM v WHERE tag = 'high'
UNION ALL SELECT 'low', path, line_no, field_1, field_2, field_3 FROM v WHERE tag = 'low'
UNION ALL SELECT 'all', path, line_no, field_1, field_2, field_3 FROM v WHERE tag IN ('all', 'low')
"""

READINGS_CSV_EXPORT_SQL = f"""
WITH {_LINES}
SELECT field_1 || ',' || CAST(field_2 AS VARCHAR) || ',' || ({jvm_double("field_3")}) AS line
FROM parsed WHERE reason IS NULL
"""

ES_READING_DOCUMENTS_SQL = f"""
WITH {_LINES}
SELECT path, line_no, 'test' AS "index",
       to_json(json_object('field_1', field_1, 'field_2', CAST(field_2 AS VARCHAR),
                           'field_3', {jvm_double("field_3")}))::VARCHAR AS doc
FROM parsed WHERE reason IS NULL
"""

REDIS_LATEST_HASH_SQL = f"""
WITH {_LINES}
SELECT 'sensor_temp' AS hash, {jvm_double("field_3")} AS field,
       arg_max(field_1, (path, line_no)) AS value
FROM parsed WHERE reason IS NULL GROUP BY 2
"""

ES_KEY_COUNT_UPSERT_SQL = f"""
WITH {_LINES}
SELECT field_1 AS id, json_object('field_1', field_1, 'count', count(*))::VARCHAR AS doc
FROM parsed WHERE reason IS NULL GROUP BY field_1
"""

REGISTER_READING_TABLES_SQL = f"""
WITH {_parsed("reading_lines", "value", "path, line_no", prefix="f")},
{_RECORDS}, {_DECODED}
SELECT 'file' AS source, field_1, field_2, field_3 FROM fparsed WHERE reason IS NULL
UNION ALL
SELECT 'kafka', field_1, field_2, field_3 FROM parsed WHERE reason IS NULL
"""

FILE_LOG_CROSS_CHECK_SQL = f"""
WITH {_parsed("reading_lines", "value", "path, line_no", prefix="f")},
{_RECORDS}, {_DECODED},
log AS (SELECT field_1, field_2, arg_max({{'v': field_3}}, "offset").v AS field_3
        FROM parsed WHERE reason IS NULL GROUP BY field_1, field_2)
SELECT f.path, f.line_no, f.field_1, f.field_2, f.field_3, log.field_2 AS log_time, log.field_3 AS log_value
FROM (FROM fparsed WHERE reason IS NULL) f
ASOF LEFT JOIN log ON f.field_1 = log.field_1 AND f.field_2 >= log.field_2
"""

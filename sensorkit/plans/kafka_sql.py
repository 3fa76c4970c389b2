"""Expected results of the message-log jobs as DuckDB SQL, used as their tests."""

from sensorkit.plans.parse_sql import _parsed, jvm_double
from sensorkit.plans.readings_sql import mean_changelog_sql

_RECORDS = """
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp",
               decode(value) AS text
        FROM kafka_messages WHERE topic = 'sensor-readings')
"""

KAFKA_MESSAGE_STRINGS_SQL = f"""
WITH {_RECORDS}
SELECT "partition", "offset", "timestamp", text AS value FROM rec
"""

_DECODED = _parsed("rec", "text", '"partition", "offset"')

KAFKA_READING_DECODE_SQL = f"""
WITH {_RECORDS}, {_DECODED}
SELECT "partition", "offset", field_1, field_2, field_3 FROM parsed WHERE reason IS NULL
"""


KAFKA_STRING_RELAY_SQL = f"""
WITH {_RECORDS}, {_DECODED}
SELECT "partition", "offset",
       'Test(' || field_1 || ',' || CAST(field_2 AS VARCHAR) || ',' || ({jvm_double("field_3")}) || ')'
         AS value
FROM parsed WHERE reason IS NULL
"""

KAFKA_CSV_RELAY_SQL = f"""
WITH {_RECORDS}, {_DECODED}
SELECT "partition", "offset", field_1 || ',' || ({jvm_double("field_3")}) AS value
FROM parsed WHERE reason IS NULL AND field_1 = 'boiler_1'
"""

KAFKA_LOWEST_READING_RELAY_SQL = f"""
WITH {_RECORDS}, {_DECODED},
low AS (SELECT "partition", "offset", min(CASE WHEN NOT isnan(field_3) THEN
                 {{'v': field_3, 'o': "offset", 'k': field_1, 't': field_2}} END)
               OVER (PARTITION BY field_1 ORDER BY "offset") AS m
        FROM parsed WHERE reason IS NULL)
SELECT "partition", "offset", 'Test(' || m.k || ',' || CAST(m.t AS VARCHAR) || ',' || ({jvm_double("m.v")}) || ')' AS value
FROM low WHERE m IS NOT NULL
"""

KAFKA_MEAN_CHANGELOG_SQL = mean_changelog_sql(
    f"{_RECORDS}, {_DECODED}, valid AS (SELECT * FROM parsed WHERE reason IS NULL)", "valid", '"partition", "offset"')

"""Expected results of the caller-function jobs as DuckDB SQL, used as their tests."""

from sensorkit.plans.readings_sql import TOP_TWO_PER_KEY_SQL

# the caller's table aggregate in these jobs is a top two per sensor
CALLER_TABLE_AGGREGATE_SQL = TOP_TWO_PER_KEY_SQL

PER_TASK_RESOURCE_MAP_SQL = """
WITH once AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, field_1,
       CASE WHEN contains(field_1, '_') THEN regexp_replace(field_1, '_[^_]*$', '') END AS site
FROM once
"""

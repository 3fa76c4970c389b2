"""The reading-line rule in DuckDB SQL, shared by the expected-result SQL of the
line and message-log jobs.

A line is valid when splitting on ',' gives at least three fields, the
second (trimmed) is a whole number and the third (trimmed) is a decimal or
exponent number or NaN.
"""

# trimming as the JVM does: every character up to U+0020
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _parsed(source: str, text: str, keep: str, prefix: str = "") -> str:
    t = _TRIM.format(x="parts[2]")
    v = _TRIM.format(x="parts[3]")
    return f"""
{prefix}s AS (SELECT {keep}, {text} AS value, string_split({text}, ',') AS parts FROM {source}),
{prefix}p AS (SELECT {keep}, value, parts, {t} AS t, {v} AS v FROM {prefix}s),
{prefix}parsed AS (
  SELECT {keep}, value, parts[1] AS field_1,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS field_2,
         CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR v = 'NaN' THEN TRY_CAST(v AS DOUBLE) END AS field_3,
         CASE WHEN value IS NULL OR len(parts) < 3 THEN 'too_few_fields'
              WHEN NOT coalesce(regexp_full_match(t, '[+-]?[0-9]+'), false)
                   OR TRY_CAST(t AS BIGINT) IS NULL THEN 'bad_time'
              WHEN NOT (coalesce(regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                        OR v = 'NaN') THEN 'bad_value'
         END AS reason
  FROM {prefix}p)
"""




def jvm_double(x: str) -> str:
    """A double as the JVM prints it (NaN, shortest digits, at least one
    decimal place, E notation from 1.0E7 and below 1.0E-3)."""
    e = f"CAST(floor(log10(abs({x}))) AS INTEGER)"
    sci = f"CAST({x} / pow(10, {e}) AS VARCHAR) || 'E' || CAST({e} AS VARCHAR)"
    return (f"CASE WHEN isnan({x}) THEN 'NaN' "
            f"WHEN isinf({x}) AND {x} > 0 THEN 'Infinity' WHEN isinf({x}) THEN '-Infinity' "
            f"WHEN abs({x}) >= 1e7 OR (abs({x}) < 1e-3 AND {x} <> 0) THEN {sci} "
            f"ELSE CAST({x} AS VARCHAR) END")

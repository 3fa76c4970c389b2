"""Expected results of the text jobs as DuckDB SQL, used as their tests.

Tokens follow the JVM split: strip trailing spaces, then split on ' ';
a line of only spaces gives no token and an empty line gives one empty token.
"""

_TOKENS = """
t AS (
  SELECT path, line_no,
         CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS parts
  FROM text_lines),
tok AS (SELECT path, line_no, unnest(parts) AS word, unnest(range(1, len(parts) + 1)) AS position
        FROM t)
"""

BATCH_WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tok GROUP BY word
"""

TOKENIZE_LINES_SQL = f"""
WITH {_TOKENS}
SELECT path, line_no, CAST(position AS INTEGER) AS position, word FROM tok
"""

WORD_COUNT_WITHOUT_STOPWORDS_SQL = f"""
WITH {_TOKENS}
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tok WHERE word <> '' AND word <> 'a'
GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS},
c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM tok WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM c QUALIFY rank <= 20
"""

RUNNING_WORD_COUNT_TRACE_SQL = f"""
WITH {_TOKENS}
SELECT path, line_no, CAST(position AS INTEGER) AS position, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY path, line_no, position
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM tok WHERE word <> ''
"""

# exact distinct counts; the job estimates them within the stated error
DISTINCT_WORDS_PER_FILE_SQL = f"""
WITH {_TOKENS}
SELECT f.path, CAST(count(DISTINCT tok.word) FILTER (WHERE tok.word <> '') AS BIGINT) AS distinct_words
FROM (SELECT DISTINCT path FROM text_lines) f LEFT JOIN tok ON tok.path = f.path
GROUP BY f.path
"""

WORD_PAIR_COUNT_SQL = """
WITH t AS (SELECT list_filter(string_split(value, ' '), lambda w: w <> '') AS w FROM text_lines),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM t WHERE len(w) > 1)
SELECT p[1] AS word, p[2] AS next_word, count(*) AS count FROM p GROUP BY ALL
"""

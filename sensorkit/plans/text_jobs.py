"""Jobs over lines of text files (the ``text_lines`` table: path, line_no, value).

Lines split on single spaces with JVM rules (see ``operators.text``). Word
counts aggregate partially in every task, so frequent words never pile up
in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.functions.jvm import jvm_split
from sensorkit.functions.udf import register_table_function
from sensorkit.operators import text
from sensorkit.sources.tables import read_table

STOPWORDS = ["a"]  # the default stop word list


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token, the empty token included."""
    return text.word_count(text.words(_lines(spark, folder), drop_empty=False))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its line and 1-based position."""
    return text.tokenize(_lines(spark, folder)).select("path", "line_no", "position", "word")


def word_count_without_stopwords(spark: SparkSession, folder: str,
                                 stopwords: list[str] | None = None) -> DataFrame:
    """Counts of non-empty tokens other than the stop words (no case folding)."""
    stop = STOPWORDS if stopwords is None else stopwords
    return text.word_count(text.words(_lines(spark, folder), stopwords=stop))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent non-empty tokens, ranked."""
    return text.top_words(text.word_count(text.words(_lines(spark, folder))), k)


def approx_distinct_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-empty tokens per file; files without tokens give 0."""
    lines = _lines(spark, folder)
    toks = lines.select("path", F.explode_outer(
        F.filter(jvm_split("value", " "), lambda w: w != "")).alias("word"))
    return text.approx_distinct_per_group(toks, "path", "word")


def running_word_count_trace(spark: SparkSession, folder: str) -> DataFrame:
    """For every non-empty token in file order, the running count of its word."""
    return text.running_word_counts(_lines(spark, folder))


def neighbouring_words(line: str | None) -> Iterator[tuple[str, str]]:
    """Each two tokens of a line that follow each other; tokens are separated by single spaces, empty ones don't count."""
    words = [w for w in (line or "").split(" ") if w]
    return zip(words, words[1:])


def word_pair_count(spark: SparkSession, folder: str, rows_of=neighbouring_words,
                    columns: str = "word STRING, next_word STRING") -> DataFrame:
    """How often each row of a caller's table function comes up over all lines; here, pairs of neighbouring words."""
    register_table_function(spark, "rows_of_line", rows_of, columns)
    read_table(spark, folder, "text_lines").createOrReplaceTempView("lines_of_text")
    found = spark.sql("SELECT r.* FROM lines_of_text t, LATERAL rows_of_line(t.value) r")
    return found.groupBy(*found.columns).agg(F.count(F.lit(1)).alias("count"))

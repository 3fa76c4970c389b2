"""Tokens and word counts over lines of text.

Lines split on single spaces with JVM rules: empty tokens before or between
spaces stay, trailing empty tokens are dropped, an empty line gives one empty
token and a line of only spaces gives none. Tokens are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.functions.jvm import jvm_split
from sensorkit.operators.ordered import running_value_counts


def tokenize(df: DataFrame, line: str = "value", keep: tuple[str, ...] = ("path", "line_no"),
             separator: str = " ") -> DataFrame:
    """One row per token with its 1-based ``position`` in the line."""
    keep_cols = [c for c in keep if c in df.columns]
    return df.select(*keep_cols, F.posexplode(jvm_split(line, separator)).alias("position", "word")) \
             .withColumn("position", (F.col("position") + 1).cast("int"))


def words(df: DataFrame, line: str = "value", drop_empty: bool = True,
          stopwords: list[str] | None = None) -> DataFrame:
    """The ``word`` column of all tokens, optionally without empty tokens and stop words."""
    out = df.select(F.explode(jvm_split(line, " ")).alias("word"))
    if drop_empty:
        out = out.where(F.col("word") != "")
    if stopwords:
        out = out.where(~F.col("word").isin(list(stopwords)))
    return out


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per word. Partial aggregation runs before the shuffle, so a
    frequent word costs one row per task, not one per occurrence."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word; a top-k report."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    # k rows only: the global order is over the already limited result
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def approx_distinct_per_group(tokens: DataFrame, group: str = "path", word: str = "word",
                              rsd: float = 0.02) -> DataFrame:
    """Estimated distinct words per group with HyperLogLog++ sketches that
    merge across tasks (relative standard deviation ``rsd``)."""
    return tokens.groupBy(group).agg(F.approx_count_distinct(word, rsd).alias("distinct_words"))


def running_word_counts(lines: DataFrame, line: str = "value", path: str = "path",
                        line_no: str = "line_no", lines_per_bucket: int = 4096) -> DataFrame:
    """For each non-empty token in (path, line_no, position) order, the number
    of occurrences of its word so far.

    Buckets are (path, block of lines), so a word found everywhere is counted
    in parallel and carried from block to block.
    """
    toks = tokenize(lines, line, (path, line_no)).where(F.col("word") != "")
    bucket = F.struct(F.col(path).alias("p"),
                      F.expr(f"`{line_no}` div {int(lines_per_bucket)}").alias("b"))
    return running_value_counts(toks, "word", [path, line_no, "position"], bucket) \
        .select(path, line_no, "position", "word", "count")

"""Printing rows, optionally under a label, in batch or on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    return df if label is None else df.select(F.lit(label).alias("label"), "*")


def print_rows(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Show the first ``n`` rows (a report, not a way to move data)."""
    labelled(df, label).show(n, truncate=False)


def console_stream(df: DataFrame, label: str | None = None, mode: str = "append",
                   checkpoint: str | None = None) -> StreamingQuery:
    """Print every micro-batch of a stream to the driver's console."""
    writer = labelled(df, label).writeStream.format("console").outputMode(mode).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()

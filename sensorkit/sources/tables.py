"""Reading the project's Parquet tables in batch or as a stream.

A table is ``<folder>/<name>.parquet``: a file or a folder of part files.
The folder is always an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS_DDL = "seq BIGINT, field_1 STRING, field_2 BIGINT, field_3 DOUBLE, batch_id BIGINT"
LINES_DDL = "path STRING, line_no BIGINT, value STRING"
KAFKA_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
             "timestamp TIMESTAMP, timestampType INT")
TARGET_DDL = "field_1 STRING, field_3 DOUBLE"

TABLE_DDL = {
    "readings": READINGS_DDL,
    "reading_lines": LINES_DDL,
    "text_lines": LINES_DDL,
    "kafka_messages": KAFKA_DDL,
    "temp_current": TARGET_DDL,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read with the table's fixed schema where one is declared."""
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(TABLE_DDL[name])
    return reader.parquet(table_path(folder, name))


def _stream_path(path: str) -> str:
    # a file stream source watches a folder or a glob; a single file is
    # turned into a glob that matches only itself
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream of its files, with the fixed schema."""
    reader = spark.readStream.schema(TABLE_DDL.get(name) or read_table(spark, folder, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(table_path(folder, name)))


def stream_parquet(spark: SparkSession, path: str, schema,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def from_rows(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    """Literal records or lines as a table with a declared schema."""
    return spark.createDataFrame(rows, ddl)

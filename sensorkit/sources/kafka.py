"""Message-log (Kafka) input: records as text and as typed readings.

The transport is Spark's ``kafka`` source; the decoding steps work on any
frame with the Kafka record schema (``key, value, topic, partition, offset,
timestamp, timestampType``), so they can be checked without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.functions.parse import fail_on_reason, with_parsed_reading

RECORD_ID = ["topic", "partition", "offset"]


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Subscribe to a topic. Offsets are tracked in the query's checkpoint, so a
    restart resumes where the last committed micro-batch ended."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                options: dict | None = None) -> DataFrame:
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def unique_records(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset).

    A consumer restart can deliver a record again, identical in every column.
    By default every record's position is remembered, which is exact on a
    stream however its files are split and ordered. If the source keeps the
    order of producer times, ``horizon`` bounds that state: copies within it of
    the newest record are dropped, and records that are later still are lost.
    """
    if records.isStreaming and horizon:
        return (records.withWatermark("timestamp", horizon)
                .dropDuplicatesWithinWatermark(RECORD_ID))
    return records.dropDuplicates(RECORD_ID)


def message_strings(records: DataFrame, topic: str | None = "sensor-readings") -> DataFrame:
    """Records of one topic with the payload as UTF-8 text (null stays null)."""
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return unique_records(records).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def decode_readings(records: DataFrame, topic: str | None = "sensor-readings",
                    mode: str = "fail", quarantine_path: str | None = None) -> DataFrame:
    """Typed readings from CSV payloads: ``partition, offset, field_1, field_2, field_3``.

    Null and empty payloads, JSON and fractional times are malformed. ``fail``
    stops at the first one, naming partition and offset; ``quarantine``
    appends them to ``quarantine_path`` and leaves them out. A stream can't write
    aside while it is read: with a path it is refused, and its jobs quarantine
    each micro-batch instead.
    """
    texts = message_strings(records, topic)
    parsed = with_parsed_reading(texts, "value")
    where = ["partition", "offset"]
    if mode == "fail":
        valid = fail_on_reason(parsed, where)
    elif mode == "quarantine":
        if quarantine_path and texts.isStreaming:
            raise ValueError("a stream quarantines in its micro-batches, not by quarantine_path")
        if quarantine_path:
            (parsed.where(F.col("reason").isNotNull())
             .select(*where, "value", "reason").write.mode("append").parquet(quarantine_path))
        valid = parsed.where(F.col("reason").isNull())
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return valid.select(*where, "field_1", "field_2", "field_3")

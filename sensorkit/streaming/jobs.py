"""Structured Streaming forms of the readings and text operators.

Every job here is a streaming DataFrame plus a sink; the caller chooses the
trigger. Checkpoints hold offsets and state, so a stopped job resumes where
its last committed micro-batch ended, and the keyed sinks are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorkit.functions.jvm import jvm_split
from sensorkit.sinks.tables import KeyedTable

ARRIVAL = "_arrival"


def unique_by_arrival(stream: DataFrame, order: str = "seq", horizon: int | None = None) -> DataFrame:
    """Drop redelivered readings on a stream (copies share their ``order`` value).

    By default the dedup state holds every ``order`` value seen, which is
    exact whatever order the source delivers in (state lives in the state
    store, on disk with RocksDB). When the source delivers in ``order`` (a
    new reading always has a larger value than all before it), ``horizon``
    bounds the state: a watermark on ``order`` lets copies older than the
    newest ``horizon`` values fall out as late rows, which are then always
    copies. Not for jobs that also need an event-time watermark (Spark keeps
    one global watermark per query).
    """
    if horizon is None:
        return stream.dropDuplicates([order])
    return (stream.withColumn(ARRIVAL, F.timestamp_seconds(F.col(order)))
            .withWatermark(ARRIVAL, f"{int(horizon)} seconds")
            .dropDuplicates([order, ARRIVAL])
            .drop(ARRIVAL))


def with_event_time(stream: DataFrame, time: str = "field_2", delay: str = "1 second",
                    ts: str = "ts") -> DataFrame:
    """Event time from epoch seconds, tolerating ``delay`` of disorder."""
    return stream.withColumn(ts, F.timestamp_seconds(F.col(time))).withWatermark(ts, delay)


def start_keyed_counts(stream: DataFrame, key: str, table: KeyedTable, checkpoint: str,
                       trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Running count per key in update mode, upserted into ``table`` per micro-batch."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return start_upserts(counts, table, checkpoint, trigger, name)


def start_upserts(updates: DataFrame, table: KeyedTable, checkpoint: str,
                  trigger: dict | None = None, name: str | None = None,
                  mode: str = "update") -> StreamingQuery:
    """Write the changed rows of a streaming aggregate into a keyed table,
    once per micro-batch under its batch id (a replay overwrites itself)."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    writer = (updates.writeStream.outputMode(mode).foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_words(lines: DataFrame, line: str = "value") -> DataFrame:
    """Non-empty tokens of a stream of lines."""
    return (lines.select(F.explode(jvm_split(line, " ")).alias("word"))
            .where(F.col("word") != ""))


def windowed_stats(stream: DataFrame, key: str = "field_1", value: str = "field_3",
                   ts: str = "ts", size: str = "10 seconds", order: str | None = None) -> DataFrame:
    """Count and mean per key and tumbling event-time window; in append mode a
    window is emitted once, when the watermark passes its end.

    With ``order``, redelivered readings of a micro-batch count once. Copies lie in the same
    window, so the rows are shuffled by key and window once for both steps.
    """
    rows = stream.select(key, value, ts, *([order] if order else []), F.window(ts, size).alias("w"))
    if order:
        rows = rows.repartition(key, "w").dropDuplicates([order, ts, key, "w"])
    return (rows.groupBy(key, "w")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("mean"))
            .select(key, F.unix_timestamp(F.col("w.end")).alias("window_end"), "cnt", "mean"))


def fired_timers(stream: DataFrame, key: str = "field_1", time: str = "field_2",
                 delay: int = 10, lateness: int = 1) -> DataFrame:
    """Event-time timers at ``time + delay`` per key, emitted (once per distinct
    timer) when the watermark passes them.

    The watermark is declared on the fire time: max(fire) - (delay + lateness)
    equals max(time) - lateness, the reading watermark. The pending timers
    are the aggregation state, kept in the checkpoint; redelivered readings
    set the same timer again, which the grouping already collapses.
    """
    fire = stream.withColumn("_fire", F.timestamp_seconds(F.col(time) + F.lit(int(delay))))
    fire = fire.withWatermark("_fire", f"{int(delay) + int(lateness)} seconds")
    return (fire.groupBy(key, "_fire").agg(F.count(F.lit(1)).alias("_n"))
            .select(key, F.unix_timestamp("_fire").alias("fire_time")))


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Append-mode file sink; its commit log makes each micro-batch land once."""
    writer = (df.writeStream.outputMode("append").format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def register_stream(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Expose a stream as a named table for SQL."""
    stream.createOrReplaceTempView(name)
    return spark.table(name)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the stateful operators dropped as late, over the recorded progress."""
    total = 0
    for p in query.recentProgress:
        ops = p["stateOperators"] if isinstance(p, dict) else getattr(p, "stateOperators", [])
        for op in ops or []:
            n = op["numRowsDroppedByWatermark"] if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(n or 0)
    return total

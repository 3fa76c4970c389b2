"""Streaming jobs over the tables read as streams of files.

Each job starts a checkpointed streaming query with an ``availableNow``
trigger (process what is there, then stop), writes into a fresh folder under
the shared checkpoint folder, and returns the sink read back as a batch
DataFrame. Run again with the same checkpoint, a job resumes instead of
starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.functions.common import epoch_window_end
from sensorkit.functions.parse import with_parsed_reading
from sensorkit.functions.udf import TopN
from sensorkit.operators.ordered import WHOLE
from sensorkit.session import work_path
from sensorkit.sinks.tables import KeyedTable
from sensorkit.sources.tables import stream_table
from sensorkit.streaming import handover
from sensorkit.streaming import jobs as S
from sensorkit.streaming.eventtime import MovingStats, Passed
from sensorkit.streaming.versions import TopTwoVersions

KEY, TIME, VALUE, ORDER = "field_1", "field_2", "field_3", "seq"
LATENESS = 1  # seconds that the watermark stays behind the newest event time


def _read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def run_append(spark: SparkSession, df: DataFrame, name: str, trigger: dict | None = None):
    """Run a stream into a Parquet sink until the input is consumed.

    Also records how many rows the watermark dropped as late, as a one-row
    table beside the output (``<output>-metrics``).
    """
    out, ckpt = work_path(spark, name), work_path(spark, f"{name}-checkpoint")
    q = S.start_append(df, out, ckpt, trigger)
    q.awaitTermination()
    spark.createDataFrame([(S.dropped_by_watermark(q),)], "rows_dropped_by_watermark BIGINT") \
        .write.mode("overwrite").parquet(f"{out}-metrics")
    return _read_back(spark, out, df.schema), q


def run_passed(spark: SparkSession, timed: DataFrame, passed: Passed, ddl: str, trigger: dict | None = None) -> DataFrame:
    """Run an event-time operator over a stream until the input is consumed; every result is appended once.

    Also records how many rows the watermark dropped as late, as ``run_append`` does.
    """
    (timed.writeStream.foreachBatch(passed.handle).option("checkpointLocation", f"{passed.base}/checkpoint")
     .trigger(**(trigger or {"availableNow": True})).start().awaitTermination())
    spark.createDataFrame([(passed.dropped(spark),)], "rows_dropped_by_watermark BIGINT") \
        .write.mode("overwrite").parquet(f"{passed.out}-metrics")
    return handover.read_results(spark, passed.out, ddl)


def tumbling_stats_stream(spark: SparkSession, folder: str, base: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Ten-second windows per sensor, each emitted once when the watermark
    (1 s behind the newest event time) closes it; resumes from ``base``."""
    readings = stream_table(spark, folder, "readings").where(F.col(KEY).isNotNull())
    timed = S.with_event_time(readings, TIME, f"{LATENESS} second")

    def closed_windows(rows: DataFrame, batch_id: int, watermark: int | None) -> DataFrame:
        return S.windowed_stats(rows, KEY, VALUE, "ts", "10 seconds", ORDER)

    passed = Passed(base or work_path(spark, "tumbling_stats_stream"), TIME, LATENESS, epoch_window_end(TIME, 10), closed_windows)
    return run_passed(spark, timed, passed, f"{KEY} STRING, window_end BIGINT, cnt BIGINT, mean DOUBLE", trigger)


def event_timers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Timers at event time + 10 s that the watermark has passed."""
    readings = stream_table(spark, folder, "readings").where(F.col(KEY).isNotNull())
    result, _ = run_append(spark, S.fired_timers(readings, KEY, TIME, 10, 1), "event_timers_stream")
    return result


def high_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The reading stream as a named table; readings above 100, append-only."""
    readings = S.unique_by_arrival(stream_table(spark, folder, "readings"), ORDER)
    S.register_stream(spark, readings, "reading_stream")
    high = spark.sql("SELECT seq, field_1, field_3 FROM reading_stream "
                     "WHERE field_3 > 100 AND NOT isnan(field_3)")
    result, _ = run_append(spark, high, "high_readings_table")
    return result


def resumable_key_counts(spark: SparkSession, folder: str, base: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Running count per sensor in update mode into an idempotent keyed table.

    ``base`` holds the table and its checkpoint; a run with the base of an
    earlier one goes on where that ended.
    """
    base = base or work_path(spark, "resumable_key_counts")
    readings = S.unique_by_arrival(stream_table(spark, folder, "readings"), ORDER)
    readings = readings.where(F.col(KEY).isNotNull())
    table = KeyedTable(f"{base}/table", [KEY], schema=f"{KEY} STRING, count BIGINT")
    q = S.start_keyed_counts(readings, KEY, table, f"{base}/checkpoint", trigger)
    q.awaitTermination()
    return table.read(spark)


def streaming_word_count(spark: SparkSession, folder: str, base: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Running counts of non-empty tokens over a stream of text lines; resumes from ``base``."""
    base = base or work_path(spark, "streaming_word_count")
    words = S.stream_words(stream_table(spark, folder, "text_lines"))
    table = KeyedTable(f"{base}/table", ["word"], schema="word STRING, count BIGINT")
    q = S.start_keyed_counts(words, "word", table, f"{base}/checkpoint", trigger)
    q.awaitTermination()
    return table.read(spark)


def moving_stats_stream(spark: SparkSession, folder: str, base: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Three-row moving count and mean per sensor on the reading stream, each row emitted
    once the watermark (1 s behind the newest event time) passes it; resumes from ``base``."""
    readings = stream_table(spark, folder, "readings").where(F.col(KEY).isNotNull())
    timed = S.with_event_time(readings, TIME, f"{LATENESS} second")
    base = base or work_path(spark, "moving_stats_stream")
    passed = Passed(base, TIME, LATENESS, F.col(TIME), MovingStats(base, KEY, TIME, ORDER, VALUE, rows=3).work)
    return run_passed(spark, timed, passed, f"{ORDER} BIGINT, {KEY} STRING, {TIME} BIGINT, cnt BIGINT, mean DOUBLE", trigger)


def follow_lines(spark: SparkSession, lines: DataFrame, base: str, work: handover.Handover,
                 trigger: dict | None = None, prepare=None) -> str:
    """Run an ordered operator over reading lines that arrive as files; malformed lines are set aside.

    Lines are ordered by path and line number, and later files have later paths. Output,
    quarantine, state and checkpoint lie below ``base``; a run with the base of an
    earlier one goes on where that ended. Returns the output folder.
    """
    follower = handover.Follower(base, KEY, ["path", "line_no"], work)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_reading(batch, "value").persist()
        try:
            (parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
             .write.mode("overwrite").parquet(f"{base}/rejected/batch_id={batch_id}"))
            valid = parsed.where(F.col("reason").isNull())
            follower.handle(prepare(valid) if prepare else valid, batch_id)
        finally:
            parsed.unpersist()

    q = (lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()
    return follower.out


def resumable_jump_alerts(spark: SparkSession, folder: str, base: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Jump alerts over reading lines read as a stream; resumes from ``base``."""
    return resumable_jump_alerts_at(spark, stream_table(spark, folder, "reading_lines"),
                                    base or work_path(spark, "resumable_jump_alerts"), trigger)


def resumable_jump_alerts_at(spark: SparkSession, lines: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    """The resumable jump-alert job over any stream of lines."""
    out = follow_lines(spark, lines, base, handover.jump_alerts(VALUE, 10.0, 0.0), trigger)
    return handover.read_results(spark, out, f"path STRING, line_no BIGINT, {KEY} STRING, previous DOUBLE, current DOUBLE")


def resumable_top_two_changelog(spark: SparkSession, folder: str, base: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Every change of a sensor's two highest values, as retractions and additions; resumes from ``base``."""
    out = follow_lines(spark, stream_table(spark, folder, "reading_lines"), base or work_path(spark, "resumable_top_two_changelog"),
                       handover.top_two_changes(VALUE), trigger)
    return handover.read_results(spark, out, f"path STRING, line_no BIGINT, is_add BOOLEAN, {KEY} STRING, rank INT, tmp DOUBLE")


def larger_time_smaller_value(reduced: tuple, reading: tuple) -> tuple:
    """The first key, the larger time and the smaller value of two readings; NaN if either value is NaN."""
    (key, time, value), (_, next_time, next_value) = reduced, reading
    lower = value if value != value or value < next_value else next_value
    return key, max(time, next_time), lower


def caller_rolling_reduce(spark: SparkSession, folder: str, reduce=larger_time_smaller_value, base: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Fold each sensor's readings with a caller's function of two readings, giving the reduced one after every line.

    A reading is ``(key, time, value)``. Resumes from ``base``.
    """
    fields = ["reading_key", TIME, VALUE]
    out = follow_lines(spark, stream_table(spark, folder, "reading_lines"), base or work_path(spark, "caller_rolling_reduce"),
                       handover.reduced_readings(reduce, ["path", "line_no"], fields), trigger,
                       prepare=lambda valid: valid.withColumn("reading_key", F.col(KEY)))
    ddl = "path STRING, line_no BIGINT, reduced_reading_key STRING, reduced_field_2 BIGINT, reduced_field_3 DOUBLE"
    return handover.read_results(spark, out, ddl).toDF("path", "line_no", KEY, TIME, VALUE)


def stream_table_aggregate_changes(spark: SparkSession, folder: str, base: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The ranks of each sensor's top two values that every delivery batch changed; resumes from ``base``."""
    base = base or work_path(spark, "stream_table_aggregate_changes")
    versions = TopTwoVersions(base, KEY, VALUE, ORDER, "batch_id")
    run_batches(stream_table(spark, folder, "readings"), versions.handle, base, trigger)
    return versions.read(spark)


def _keyed_stream_result(spark: SparkSession, updates: DataFrame, keys: list[str], job: str) -> DataFrame:
    table = KeyedTable(work_path(spark, job), keys)
    S.start_upserts(updates, table, work_path(spark, f"{job}-checkpoint")).awaitTermination()
    return table.read(spark)


def _stream_readings(spark: SparkSession, folder: str) -> DataFrame:
    return S.unique_by_arrival(stream_table(spark, folder, "readings"), ORDER)


def count_per_key_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per key (null key counting 0) kept current in update mode."""
    counts = _stream_readings(spark, folder).groupBy(KEY).agg(F.count(KEY).alias("count"))
    return _keyed_stream_result(spark, counts, [KEY], "count_per_key_stream")


def total_per_key_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of values per sensor kept current in update mode."""
    readings = _stream_readings(spark, folder).where(F.col(KEY).isNotNull())
    totals = readings.groupBy(KEY).agg(F.sum(VALUE).alias("total"))
    return _keyed_stream_result(spark, totals, [KEY], "total_per_key_stream")


def mean_per_key_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per sensor from a (sum, count) accumulator kept current in update mode."""
    from sensorkit.functions.udf import mean_of
    readings = _stream_readings(spark, folder).where(F.col(KEY).isNotNull())
    means = readings.groupBy(KEY).agg(mean_of(VALUE).alias("mean"))
    return _keyed_stream_result(spark, means, [KEY], "mean_per_key_stream")


def run_batches(stream: DataFrame, handle, base: str, trigger: dict | None = None) -> None:
    """Give each micro-batch to ``handle``, with its checkpoint below ``base``, until the input is consumed."""
    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # its rows are read several times, and come from stateful steps
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    (stream.writeStream.foreachBatch(once).option("checkpointLocation", f"{base}/checkpoint")
     .trigger(**(trigger or {"availableNow": True})).start().awaitTermination())


def caller_table_aggregate_stream(spark: SparkSession, folder: str, n: int = 2, base: str | None = None) -> DataFrame:
    """A caller's table aggregate (top n values per sensor) kept current on the reading stream; resumes from ``base``."""
    readings = _stream_readings(spark, folder).where(F.col(KEY).isNotNull())
    readings = readings.where(F.col(VALUE).isNotNull() & ~F.isnan(VALUE)).select(KEY, VALUE)
    base = base or work_path(spark, "caller_table_aggregate_stream")
    kept = handover.Accumulators(base, [KEY], TopN(VALUE, n), f"{KEY} STRING")
    run_batches(readings, kept.handle, base)
    return kept.read(spark, "rank INT, tmp DOUBLE")


def count_changelog_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Retract/add changelog of the per-key count on the reading stream, appended once per reading; replaying it
    gives the running counts. The null key counts 0. Resumes from ``base``."""
    base = base or work_path(spark, "count_changelog_stream")
    follower = handover.Follower(base, "_name", [ORDER], handover.count_changes())
    # keys with a mark before them, so that the null key has a name too
    name = F.when(F.col(KEY).isNull(), "").otherwise(F.concat(F.lit("="), F.col(KEY)))
    zero = F.lit(0).cast(WHOLE)
    adds = _stream_readings(spark, folder).select(
        ORDER, name.alias("_name"), F.col(KEY).isNotNull().cast("bigint").alias("num"), zero.alias("whole"), zero.alias("part"),
        F.lit(0).cast("bigint").alias("nans"))
    run_batches(adds, follower.handle, base)
    found = handover.read_results(spark, follower.out, f"{ORDER} BIGINT, _name STRING, is_add BOOLEAN, count BIGINT")
    return found.select(ORDER, "is_add", F.when(F.col("_name") != "", F.substr("_name", F.lit(2))).alias(KEY), "count")


def latest_value_per_key_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently arrived value per sensor, kept current in update mode.
    Redelivered copies cannot change a maximum, so no dedup state is kept."""
    readings = stream_table(spark, folder, "readings").where(F.col(KEY).isNotNull())
    latest = readings.groupBy(KEY).agg(F.max(F.struct(F.col(ORDER).alias("o"), F.col(VALUE).alias("v"))).alias("_l"))
    latest = latest.select(KEY, F.col("_l.o").alias(ORDER), F.col("_l.v").alias(VALUE))
    return _keyed_stream_result(spark, latest, [KEY], "latest_value_per_key_stream")


def last_values_per_key_stream(spark: SparkSession, folder: str, n: int = 5, base: str | None = None) -> DataFrame:
    """The last n arrived values per sensor on the reading stream, of which only those are kept; resumes from ``base``."""
    base = base or work_path(spark, "last_values_per_key_stream")
    latest = handover.LatestRows(base, KEY, ORDER, VALUE, n)
    run_batches(stream_table(spark, folder, "readings"), latest.handle, base)
    return latest.read(spark, "last_values")

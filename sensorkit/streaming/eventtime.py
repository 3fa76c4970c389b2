"""Event-time results on streams: each row is worked on once, when the watermark passes it.

The batch operators do the work. A state store would hold every reading of a micro-batch until its end;
here only those that the watermark has not passed yet wait for the next one, in a table under the
number of the micro-batch. A micro-batch that is repeated after a failure reads what the earlier ones
left and overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorkit.operators import ordered
from sensorkit.sinks.tables import KeyedTable

Work = Callable[[DataFrame, int, int | None], DataFrame]


class Passed:
    """Runs an event-time operator over micro-batches, with its state and output below ``base``.

    The watermark is ``lateness`` seconds behind the largest ``time`` (epoch seconds) so far. A row is due
    when the watermark reaches ``due``, which is its time or later and the same for its copies. Rows at or behind the
    watermark of earlier micro-batches are late: they are dropped and counted.
    ``work(rows, batch_id, watermark)`` gives the result of the due rows, which may still hold copies;
    ``watermark`` is that of the earlier micro-batches, None in the first.
    """

    def __init__(self, base: str, time: str, lateness: int, due: Column, work: Work) -> None:
        self.base, self.time, self.lateness, self.due, self.work = base, time, int(lateness), due, work
        self.out = f"{base}/out"
        self.clock = KeyedTable(f"{base}/clock", ["clock"], schema="clock STRING, watermark BIGINT, dropped BIGINT")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Results of one micro-batch to ``out``, and the rows that are not due to the next one."""
        spark, time = batch.sparkSession, F.col(self.time)
        held = self.clock.read(spark, before=batch_id).first() if batch_id > 0 else None
        before, dropped = (held.watermark, held.dropped) if held else (None, 0)
        late = F.lit(False) if before is None else time <= before
        seen = batch.agg(F.max(time).alias("newest"), F.count_if(late).alias("late")).first()
        marks = [m for m in (before, None if seen.newest is None else seen.newest - self.lateness) if m is not None]
        rows = batch.where(~late)
        if batch_id > 0:
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(self._waiting(batch_id - 1)))
        is_due = self.due <= max(marks) if marks else F.lit(False)
        self.work(rows.where(is_due), batch_id, before).write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")
        rows.where(~is_due).write.mode("overwrite").parquet(self._waiting(batch_id))
        now = [("watermark", max(marks, default=None), dropped + seen.late)]
        self.clock.upsert(spark.createDataFrame(now, self.clock.schema), batch_id)

    def _waiting(self, batch_id: int) -> str:
        return f"{self.base}/waiting/{batch_id}"

    def dropped(self, spark: SparkSession) -> int:
        """Rows dropped as late so far."""
        held = self.clock.read(spark).first()
        return held.dropped if held else 0


class MovingStats:
    """Count and mean over each reading and the ``rows - 1`` before it of its key, in event-time order.

    ``work`` is what ``Passed`` runs, with a reading due at its own time. The last ``rows - 1`` readings
    of each key lie below ``base`` and begin the frames of the next micro-batch.
    """

    def __init__(self, base: str, key: str, time: str, order: str, value: str, rows: int = 3) -> None:
        self.key, self.time, self.order, self.value, self.rows = key, time, order, value, rows
        self.table = KeyedTable(f"{base}/state", [key, "_slot"],
                                schema=f"{key} STRING, _slot INT, {time} BIGINT, {order} BIGINT, {value} DOUBLE")

    def work(self, due: DataFrame, batch_id: int, watermark: int | None) -> DataFrame:
        key, time, order, value = self.key, self.time, self.order, self.value
        every = due.select(key, time, order, value)
        if batch_id > 0:
            held = self.table.read(due.sparkSession, before=batch_id).drop("_slot")
            every = every.unionByName(held.join(due.select(key).distinct(), key, "left_semi"))
        found = ordered.moving_stats(every, key, time, order, value, frame_rows=self.rows)
        # copies share a rank
        rank = F.dense_rank().over(Window.partitionBy(key).orderBy(F.desc(time), F.desc(order)))
        last = every.withColumn("_slot", rank).where(F.col("_slot") < self.rows).dropDuplicates([key, "_slot"])
        self.table.upsert(last.select(key, "_slot", time, order, value), batch_id)
        return found if watermark is None else found.where(F.col(time) > watermark)

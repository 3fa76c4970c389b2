"""Results by delivery batch on a stream, whatever order the deliveries are read in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorkit.operators import ordered
from sensorkit.sinks.tables import KeyedTable

RANK, DELIVERY = "rank", "_delivery"


class TopTwoVersions:
    """The ranks of each key's two largest values that every delivery changed, kept current in update mode.

    The accumulators are the two largest readings of each key and delivery. They merge
    in any order and take a repeated reading once, so deliveries may be split over micro-batches,
    repeated, or read late: a micro-batch works out anew what changed from its oldest delivery on.
    """

    def __init__(self, base: str, key: str, value: str, order: str, delivery: str) -> None:
        self.key, self.value, self.order, self.delivery = key, value, order, delivery
        self.tops = KeyedTable(f"{base}/accumulators", [key, DELIVERY, RANK],
                               schema=f"{key} STRING, {DELIVERY} BIGINT, {RANK} INT, {value} DOUBLE, {order} BIGINT")
        self.changes = KeyedTable(f"{base}/changes", [key, DELIVERY, RANK],
                                  schema=f"{key} STRING, {DELIVERY} BIGINT, {RANK} INT, tmp DOUBLE")

    def _top_two(self, rows: DataFrame, groups: list[str]) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(self.value), self.order))
        return rows.withColumn(RANK, place).where(F.col(RANK) <= 2)

    def handle(self, readings: DataFrame, batch_id: int) -> None:
        """Take one micro-batch; the same one again gives the same tables."""
        key, value, order = self.key, self.value, self.order
        rows = readings.where(F.col(key).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
        rows = rows.select(key, F.col(self.delivery).alias(DELIVERY), value, order)
        new = self._top_two(rows.dropDuplicates([order]), [key, DELIVERY])
        if batch_id == 0:
            tops = new.withColumn("_oldest", F.col(DELIVERY))
        else:
            new = new.drop(RANK).persist()
            oldest = new.groupBy(key).agg(F.min(DELIVERY).alias("_oldest"))
            held = self.tops.read(readings.sparkSession, before=batch_id).join(oldest.select(key), key, "left_semi")
            every = new.unionByName(held.select(new.columns)).dropDuplicates([key, order])
            tops = self._top_two(every, [key, DELIVERY]).join(oldest, key)
        tops = tops.persist()
        try:
            self.tops.upsert(tops.where(F.col(DELIVERY) >= F.col("_oldest")).select(key, DELIVERY, RANK, value, order), batch_id)
            self.changes.upsert(self._changed(tops), batch_id)
        finally:
            tops.unpersist()
            new.unpersist()

    def _changed(self, tops: DataFrame) -> DataFrame:
        """Both ranks of every delivery from the oldest new one on; ``tmp`` is null where a rank stays as it was."""
        key = self.key
        at = F.struct(DELIVERY, RANK)
        runs = ordered.running_top2(tops.withColumn("_at", at), key, "_at", self.value, F.lit(0))
        ends = runs.where(F.col(DELIVERY) >= F.col("_oldest")).groupBy(key, DELIVERY).agg(
            F.min_by(F.struct("r1_before", "r2_before"), RANK).alias("old"), F.max_by(F.struct("r1", "r2"), RANK).alias("new"))
        ranks = F.array(*[F.struct(F.lit(k).alias(RANK), F.when(~F.col(f"new.r{k}").eqNullSafe(F.col(f"old.r{k}_before")),
                                                                F.col(f"new.r{k}")).alias("tmp")) for k in (1, 2)])
        return ends.select(key, DELIVERY, F.inline(ranks))

    def read(self, spark: SparkSession) -> DataFrame:
        """``delivery, key, rank, tmp`` of every change."""
        found = self.changes.read(spark).where(F.col("tmp").isNotNull())
        return found.select(F.col(DELIVERY).alias(self.delivery), self.key, RANK, "tmp")

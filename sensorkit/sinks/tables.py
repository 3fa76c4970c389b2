"""Keyed targets kept as tables.

``merge_latest`` upserts one row per key into a target DataFrame: matched
keys take the new value (even a null one), unmatched target rows stay.

``KeyedTable`` is an idempotent keyed sink for streams on plain Parquet: each
micro-batch writes its changed keys into its own ``batch_id`` partition
(overwritten on replay), and the current table is each key's row from its
latest batch. A replayed micro-batch therefore leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_latest(target: DataFrame, latest: DataFrame, key: str = "field_1",
                 value: str = "field_3") -> DataFrame:
    """The target after upserting ``latest`` (one row per key) into it."""
    new = latest.select(F.col(key).alias("_k"), F.col(value).alias("_v"), F.lit(True).alias("_hit"))
    old = target.select(F.col(key).alias("_k"), F.col(value).alias("_old"))
    merged = old.join(new, on="_k", how="full_outer")
    return merged.select(F.col("_k").alias(key),
                         F.when(F.col("_hit"), F.col("_v")).otherwise(F.col("_old")).alias(value))


def out_of_step(target: DataFrame, latest: DataFrame, key: str = "field_1", value: str = "field_3") -> DataFrame:
    """Keys whose row in ``target`` isn't what ``latest`` says: ``key, status, stored, latest``.

    ``missing`` keys are not in the target, ``unseen`` ones only there, and ``outdated`` ones have another
    value. NaN equals NaN, null only null. Both sides have one row per key.
    """
    old = target.select(key, F.col(value).alias("stored"), F.lit(True).alias("_old"))
    new = latest.select(key, F.col(value).alias("latest"), F.lit(True).alias("_new"))
    status = (F.when(F.col("_old").isNull(), "missing").when(F.col("_new").isNull(), "unseen")
              .when(~F.col("stored").eqNullSafe(F.col("latest")), "outdated"))
    return old.join(new, key, "full_outer").select(key, status.alias("status"), "stored", "latest").where(F.col("status").isNotNull())


class KeyedTable:
    """A table of one row per key, updated by numbered batches.

    Batches are written under ``<path>/batch_id=<n>`` (a replayed batch
    overwrites itself). Every ``snapshot_every`` batches the current table is
    appended under ``<path>-snapshots/batch_id=<n>``; a read takes the newest
    snapshot and only the batches after it, so reading stays bounded while a
    stream runs on. A replayed snapshot repeats identical rows, which the
    read collapses. With a ``schema`` (DDL of keys and values) a table that no
    row was written to yet reads as empty.
    """

    def __init__(self, path: str, keys: list[str], snapshot_every: int = 100, schema: str | None = None):
        self.path = path.rstrip("/")
        self.snapshots = self.path + "-snapshots"
        self.keys = list(keys)
        self.snapshot_every = int(snapshot_every)
        self.schema = schema

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch (at most one per key)."""
        (updates.withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))
        if self.snapshot_every > 0 and batch_id > 0 and batch_id % self.snapshot_every == 0:
            current = self.read(updates.sparkSession).withColumn("batch_id", F.lit(int(batch_id)))
            current.write.mode("append").partitionBy("batch_id").parquet(self.snapshots)

    def _latest_snapshot(self, spark: SparkSession, before: int | None):
        try:
            snaps = spark.read.parquet(self.snapshots)
        except Exception:
            return None, None
        if before is not None:
            snaps = snaps.where(F.col("batch_id") < before)
        last = snaps.agg(F.max("batch_id").alias("s")).collect()[0]["s"]
        return snaps, last

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Each key's row from its latest batch, of the batches ``before`` one if given."""
        try:
            log = spark.read.parquet(self.path)
        except AnalysisException as error:
            if self.schema and error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return spark.createDataFrame([], self.schema)
            raise
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        snaps, last = self._latest_snapshot(spark, before)
        if last is not None:
            log = snaps.where(F.col("batch_id") == last).unionByName(
                log.where(F.col("batch_id") > last))
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values]))
        return (log.groupBy(*self.keys).agg(latest.alias("_l"))
                .select(*self.keys, *[F.col(f"_l.{c}").alias(c) for c in values]))

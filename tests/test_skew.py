"""A key holding a third of the rows must not land in one task.

The readings are generated here: one hot key with a third of 120,000 rows
and 400 other keys.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorkit.operators import ordered


def skewed(spark):
    ids = spark.range(0, 120_000, numPartitions=8)
    key = F.when(F.col("id") % 3 == 0, F.lit("hot_1")).otherwise(F.concat(F.lit("k_"), F.col("id") % 400))
    return ids.select(F.col("id").alias("seq"), key.alias("field_1"),
                      (F.col("id") % 5000).alias("field_2"), ((F.col("id") * 7) % 113).cast("double").alias("field_3"))


def _largest_task_share(df) -> float:
    sizes = [r["n"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(sizes) / sum(sizes)


def test_ordered_scan_spreads_a_hot_key(spark):
    # small test data would be merged into one task by AQE; look at the plan's own split
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        readings = skewed(spark)
        prev = ordered.previous_value(readings, "field_1", "seq", "field_3", width=1 << 12)
        naive = readings.repartition(16, "field_1")
        assert _largest_task_share(naive) > 0.33
        assert _largest_task_share(prev) < 0.15
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_results_do_not_depend_on_width(spark):
    readings = skewed(spark)
    a = ordered.jump_alerts(readings, width=1 << 12).agg(F.count(F.lit(1)), F.sum("seq")).collect()
    b = ordered.jump_alerts(readings, width=1 << 30).agg(F.count(F.lit(1)), F.sum("seq")).collect()
    assert a == b

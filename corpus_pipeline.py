"""Prepares ``documents`` for training: quality, near copies, benchmark leaks, secrets, tokens.

Each stage takes (spark, documents, folder) and works on all that the stage
before it kept. ``run`` writes each stage's result below the shared work folder
and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.llm import decontaminate, near_copies, quality, secrets, tokens
from sensorkit.session import work_path
from sensorkit.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.with_verdict(docs, "_verdict").where("_verdict.kept").drop("_verdict")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; rows that repeat it go."""
    groups = near_copies.near_copy_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept_id"))
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    leaks = decontaminate.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leak_id"], "left_anti")


def secret_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets inside the texts; every document stays."""
    return secrets.without_secrets(docs)


def tokenizing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with hashes that show that they decode to its text."""
    return tokens.with_tokens(docs.select("doc_id", "text", "lang", "source")).select(
        "doc_id", "lang", "source", "tokens.*")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_removal", secret_removal),
    ("tokenizing", tokenizing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

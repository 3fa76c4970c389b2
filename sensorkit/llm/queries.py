"""The corpus operators over whole tables: each job takes (spark, folder), or the documents themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.llm import (decontaminate, manifest, near_copies, packing, page_text, periodic, privacy, quality, repeats, secrets,
                           sharding, tokens, toxicity)
from sensorkit.sources.tables import read_table


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies.near_copy_groups(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, by a hash and the first characters of each."""
    found = secrets.secret_findings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "path", F.left("value", F.lit(4)).alias("begins"), F.length("value").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "probability")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and hashes of its ids and of what they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokens.with_tokens(docs, keep_ids=False).select(
        "doc_id", "tokens.n_tokens", "tokens.ids_sha256", "tokens.decoded_sha256")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language's reference and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.with_verdict(docs).select("doc_id", "verdict.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the alignment's score."""
    return decontaminate.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    found = privacy.personal_spans(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = map(number, privacy.KINDS[:-1])
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of junk and toxicity of every document, learnt from the labelled ones."""
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.toxicity(read_table(spark, folder, "documents"), labels)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document; equal texts share a shard where counts allow it."""
    return sharding.balanced_shards(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.page_texts(read_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that an earlier document has too, and a hash of the rest."""
    kept = repeats.without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Passages that repeat periodically in every document, the one with the most repeats, and hashes of the rest."""
    found = periodic.with_periodic_runs(docs.select("doc_id", "text"))
    runs = F.col("periodic.runs")
    # exact for texts below some 100 million words: fractions that differ then differ as doubles
    ranked = F.transform(runs, lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run")))
    best = F.array_max(ranked)["run"]
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size(runs).cast("bigint").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.call_function("div", 1000 * best["length"], best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))


def row_proofs(docs: DataFrame, received: Column) -> DataFrame:
    """Hashes of every document up to the root of all, and whether the text ``received`` still leads to that root."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    rows = manifest.manifest(docs, [*columns, "text"], "lang", "doc_id",
                             keep={"received_leaf": manifest.leaf_hash(*columns, received)})
    rows = rows.withColumn("folded_root", manifest.fold(F.col("received_leaf"), F.col("path")))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.packed(docs, keep_ids=False).drop("ids")

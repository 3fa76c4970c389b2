"""Connected components of a link table, by contraction.

Every round maps each node to the smallest node among itself and its
neighbours and replaces both ends of each link by what they map to. The first
round goes by the nodes' own order, which collapses a star around its smallest
node at once; each later one by a fresh random order, which shrinks any graph
by a constant factor on average, so long chains take few rounds too. Links and mappings
stay in the cluster; each round is cut off with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a BIGINT, b BIGINT``).

    Two nodes get the same ``root`` if links connect them. Repeated links,
    links in both directions and links of a node to itself are fine; links
    with a null end are ignored. No links give an empty table.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    pairs = (ends.unionAll(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
             .distinct().checkpoint())
    roots = None
    turn = 0
    while roots is None or not pairs.isEmpty():
        order = (lambda c: c) if turn == 0 else (lambda c, t=turn: F.xxhash64(c, F.lit(t)))
        least = F.min(F.struct(order(F.col("b")).alias("o"), F.col("b").alias("n")))
        own = F.struct(order(F.col("a")).alias("o"), F.col("a").alias("n"))
        step = (pairs.groupBy("a").agg(least.alias("m"))
                .select(F.col("a").alias("node"), F.least("m", own)["n"].alias("root")).checkpoint())
        left = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        pairs = (pairs.join(left, "a").join(right, "b").where("ra <> rb")
                 .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct().checkpoint())
        if roots is None:
            roots = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")).checkpoint()
        turn += 1
    return roots

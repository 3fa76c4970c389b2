"""A Merkle manifest of a table: one hash for all of it, and a proof for each row.

Every row is a leaf. Each partition of the table (here a language) has a tree of
its own, in which every ``FANOUT`` neighbouring nodes have one parent; the
partitions' roots are the leaves of a last tree. A level is made by a slot pivot:
conditional aggregates spread a parent's children into ``FANOUT`` columns. All
columns together make the parent's hash, all but a child's own slot are its
siblings. A row's path, the siblings on its way up, suffices to recompute the root
from the row.

Rows are numbered by one range-partitioned sort, so that no task holds a whole
partition of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorkit.session import ensure_checkpoint_dir

FANOUT = 8
IN_PARTITION = 33  # bits of a place within its task in monotonically_increasing_id
TREE, PLACE = "tree", "place"
SLOTS = [f"c{k}" for k in range(FANOUT)]
PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts after each other, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*columns: Column | str) -> Column:
    """Hash of a row's values: each is ``-`` if null, else its UTF-8 size, a colon and itself."""
    def framed(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(framed, columns))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path give."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def siblings(path: Column) -> Column:
    """All siblings of a path after each other, from the leaf up."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with PLACE: their number from 0 in their tree, in ``order``. Ties keep the place that they fell on."""
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = (nodes.repartitionByRange(TREE, *order).sortWithinPartitions(TREE, *order)
             .withColumn("row", F.monotonically_increasing_id()).checkpoint()
             .withColumn("part", F.shiftright("row", IN_PARTITION)))
    # a part holds neighbours in order, so a tree's nodes in earlier parts go before
    held = nodes.groupBy(TREE, "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy(TREE).orderBy("part")) - F.col("n")
    shifts = held.select(TREE, "part", (before - F.col("first")).alias("shift"))
    return nodes.join(shifts, [TREE, "part"]).withColumn(PLACE, F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _pivot(nodes: DataFrame) -> DataFrame:
    """Runs of FANOUT neighbours (TREE, PLACE), one column for each slot, with their parent ``node``.

    A node that is alone in its tree is its root: it has no parent, ``node`` is null.
    """
    slot = F.col(PLACE) % FANOUT
    runs = nodes.groupBy(TREE, F.expr(f"{PLACE} div {FANOUT}").alias(PLACE)).agg(
        *[F.max(F.when(slot == k, F.col("node"))).alias(c) for k, c in enumerate(SLOTS)])
    alone = (F.col(PLACE) == 0) & F.col(SLOTS[1]).isNull()
    return runs.withColumn("node", F.when(~alone, F.sha2(F.concat_ws("", *SLOTS), 256)))


def _below(children: DataFrame, runs: DataFrame) -> DataFrame:
    """``children`` (TREE, PLACE and others) with ``path``, ``subroot`` and ``root`` from the runs that they are in."""
    up = runs.select(TREE, F.col(PLACE).alias("up"), F.col("node").isNull().alias("alone"), "path", "subroot", "root",
                     *[F.col(c).alias(f"up_{c}") for c in SLOTS])
    slot = F.col(PLACE) % FANOUT
    left = F.concat_ws("", *[F.when(slot > k, F.col(f"up_{c}")) for k, c in enumerate(SLOTS)])
    right = F.concat_ws("", *[F.when(slot < k, F.col(f"up_{c}")) for k, c in enumerate(SLOTS)])
    path = F.when(F.col("alone"), F.col("path")).otherwise(
        F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "path"))
    joined = children.withColumn("up", F.expr(f"{PLACE} div {FANOUT}")).join(up, [TREE, "up"])
    return joined.select(*[children[c] for c in children.columns], path.alias("path"), "subroot", "root")


def _with_paths(leaves: DataFrame, is_last: bool = False) -> DataFrame:
    """``leaves`` (TREE, PLACE, ``node`` and others) with ``path``, ``subroot`` and ``root``.

    The roots of all trees are the leaves of a last one.
    """
    levels, nodes = [], leaves
    highest = leaves.agg(F.max(PLACE)).first()[0] or 0
    while True:
        levels.append(_pivot(nodes).checkpoint())
        if highest == 0:
            break
        nodes = levels[-1].where("node IS NOT NULL")
        highest //= FANOUT
    roots = [runs.where("node IS NULL").select(F.col(TREE).alias("name"), F.col(SLOTS[0]).alias("node")) for runs in levels]
    if is_last:
        tops = reduce(DataFrame.union, roots).select(
            F.col("name").alias(TREE), F.array().cast(PATH).alias("path"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    else:
        subroots = _placed(reduce(DataFrame.union, roots).withColumn(TREE, F.lit("")), "name")
        tops = _with_paths(subroots, is_last=True).select(F.col("name").alias(TREE), "path", F.col("node").alias("subroot"), "root")
    tops = tops.checkpoint()
    known = None
    for runs in reversed(levels):
        here = runs.where("node IS NULL").join(tops, TREE)
        if known is not None:
            here = here.unionByName(_below(runs.where("node IS NOT NULL"), known))
        known = here
    return _below(leaves, known)


def manifest(table: DataFrame, columns: list[str], tree: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """Hashes of every row: ``order``, ``leaf``, ``subroot``, ``root``, ``path`` and the columns ``keep``.

    The leaf is the hash of ``columns``. Rows with the same ``tree`` value, null
    included, make one tree, in which they ascend by ``order`` and then by leaf,
    nulls first; trees follow each other by the value's UTF-8 bytes, null first.
    ``path`` holds the siblings to the left and to the right at each level, up to the
    root. Rows that are repeated are leaves like others. An empty table has no rows.
    """
    value = F.col(tree).cast("string")
    leaves = table.select(F.when(value.isNull(), "").otherwise(F.concat(F.lit("="), value)).alias(TREE),
                          F.col(order).alias("order"), leaf_hash(*columns).alias("node"),
                          F.struct(F.lit(True).alias("_"), *[c.alias(k) for k, c in (keep or {}).items()]).alias("kept"))
    rows = _with_paths(_placed(leaves, "order", "node"))
    return rows.select(F.col("order").alias(order), F.col("node").alias("leaf"), "subroot", "root", "path",
                       *[F.col("kept")[k].alias(k) for k in keep or {}])

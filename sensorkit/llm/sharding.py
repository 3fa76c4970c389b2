"""Shards of equal row counts that keep equal texts together, by balanced label propagation.

Documents with the same text are linked. Every document starts in a random
shard; in each turn linked documents move to the shard where most of their
neighbours are, as far as that shard has room, and look for the next best
shard once it is full. Documents without links then fill the shards up, so
that counts differ by one at most. All steps are DataFrame operations; what
the driver sees are counts per shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorkit.session import ensure_checkpoint_dir

SHARDS = 8
TURNS = 12
FULL = 0.02            # share of free room below which a shard takes no more
RANGE_ROWS = 50_000    # rows that are numbered in one sort
LINK = ["link", "link2"]


def _lookup(values: list, at: Column) -> Column:
    return F.array(*map(F.lit, values))[at]


def _per_shard(rows: DataFrame, shards: int, column: str = "shard") -> list[int]:
    counts = {r[0]: r[1] for r in rows.groupBy(column).count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def propagate(linked: DataFrame, room: list[int], turns: int = TURNS) -> DataFrame:
    """``row, shard`` of linked rows (``row``, ``link``, ``link2``, ``shard``) after they moved together.

    ``room`` holds the most rows that each shard can take. A turn fills a
    shard to its room at most, but for the chance in who moves; what goes
    beyond is left to the final balancing.
    """
    for turn in range(turns):
        held = _per_shard(linked, len(room))
        free = [max(0, r - h) for r, h in zip(room, held, strict=True)]
        is_open = [f > FULL * r for f, r in zip(free, room, strict=True)]
        there = linked.groupBy(*LINK, "shard").count()
        # the draw between shards with as many neighbours differs from link to link
        draw = F.xxhash64(*LINK, "shard").alias("draw")
        open_rank = F.when(_lookup(is_open, F.col("shard")), F.struct("count", draw, "shard"))
        best = there.groupBy(*LINK).agg(
            F.max(open_rank).alias("open"),
            F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias("held"))  # an entry for each shard
        aims = linked.join(best, LINK)
        own = F.struct(F.col("held")[F.col("shard")].alias("count"), draw, "shard")
        goal = F.when(F.col("open") > own, F.col("open.shard")).otherwise(F.col("shard"))
        aims = aims.select("row", *LINK, "shard", goal.alias("goal")).checkpoint()
        wanted = _per_shard(aims.where("goal <> shard"), len(room), "goal")
        if not sum(wanted):
            break
        quota = [min(1.0, f / w) if w else 0.0 for f, w in zip(free, wanted, strict=True)]
        chance = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(1 << 20)) / F.lit(1 << 20)
        linked = aims.select("row", *LINK, F.when(chance < _lookup(quota, F.col("goal")), F.col("goal"))
                             .otherwise(F.col("shard")).alias("shard"))
    return linked.select("row", "shard")


def numbered(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` with ``place``, gapless from 0 in each shard, rows with ``is_linked`` first.

    Each sort numbers about RANGE_ROWS rows; the counts of the ranges before
    are added to it.
    """
    ranges = max(1, total // RANGE_ROWS)
    rows = rows.withColumn("range", F.pmod(F.xxhash64("row"), F.lit(ranges)) + F.when(F.col("is_linked"), 0).otherwise(ranges))
    sizes = rows.groupBy("shard", "range").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col("count")
    starts = sizes.select("shard", "range", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("row"))
    return (rows.withColumn("within", within).join(starts, ["shard", "range"])
            .withColumn("place", F.col("start") + F.col("within") - 1).drop("range", "within", "start"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, turns: int = TURNS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty
    and is linked with empty ones. Row counts of shards differ by one at most,
    which ``law`` calls ``rows``; ``slot`` numbers a shard's rows from 0;
    ``grown_shard`` is null, since adding a shard deals all rows anew. Repeated
    rows and null ids are rows like others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("link"), F.xxhash64(F.lit(1), text).alias("link2")).checkpoint()
    total = rows.count()
    target = [total // shards + (s < total % shards) for s in range(shards)]
    several = rows.groupBy(*LINK).count().where("count > 1").drop("count")
    first = rows.select("row", *LINK, F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
    moved = propagate(first.join(several, LINK, "left_semi").select("row", *LINK, "shard").checkpoint(), target, turns)
    placed = (first.select("row", F.col("shard").alias("start")).join(moved, "row", "left")
              .select("row", F.coalesce("shard", "start").alias("shard"), F.col("shard").isNotNull().alias("is_linked"))
              .checkpoint())
    held = _per_shard(placed, shards)
    over = [max(0, h - t) for h, t in zip(held, target, strict=True)]
    lack = [max(0, t - h) for h, t in zip(held, target, strict=True)]
    over_before, lack_until = [0, *accumulate(over)][:-1], list(accumulate(lack))
    # rows beyond a shard's target go, in order, to the shards that lack some
    spare = F.col("place") - _lookup(target, F.col("shard")) + _lookup(over_before, F.col("shard"))
    taker = sum((F.when(spare >= u, 1).otherwise(0) for u in lack_until), F.lit(0))
    stays = F.col("place") < _lookup(target, F.col("shard"))
    first_slot = [h - (u - n) for h, u, n in zip(held, lack_until, lack, strict=True)]
    final = numbered(placed, total).select(
        "row", F.when(stays, F.col("shard")).otherwise(taker).cast("int").alias("shard"),
        F.when(stays, F.col("place")).otherwise(spare + _lookup(first_slot, taker)).cast("bigint").alias("slot"))
    return rows.join(final, "row").select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))

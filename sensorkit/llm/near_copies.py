"""Near copies by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint has a bit set if more than half of the hashes of its
word shingles have it set. Fingerprints that differ in few bits are linked;
documents that links connect form a group.

The index factors bit patterns that fingerprints share into upper nodes.
The uppermost nodes fix one of ``max_bits + 1`` parts of the bits: two
fingerprints within ``max_bits`` agree in at least one part, so they meet in
at least one node. Spark deals these nodes out to tasks and divides every node
with more than ``NODE_ROWS`` members by a part of its remaining bits, again
without losing a pair. Inside a task the members of a node are sorted by Gray
rank, so that neighbours differ in few bits, and runs of them form lower
nodes: the bits that all members share, as a mask and a value. Two nodes whose
shared bits already differ in more than ``max_bits`` places are dropped with
all pairs below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.components import connected_components
from sensorkit.session import ensure_checkpoint_dir, ship_package

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 3, 3, 42
NODE_ROWS = 4096  # members of an upper node before it is divided
FAN = 16          # members of a lower node
CHUNK = 1 << 16   # shingles, or pairs of nodes, in memory at once
PAIRS = 1 << 19   # close pairs held before they are thinned out to what connects the same members
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a UTF-8 text; zero for a text without a word."""
    words = text.translate(LOWER_CASE).split()  # bytes split at ASCII white space only
    if not words:
        return 0
    if len(words) < width:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)), strict=False))
    digest, total, ones = xxhash.xxh64_intdigest, 0, np.zeros(64, np.int64)
    while len(h := np.fromiter((digest(s, HASH_SEED) for s in islice(shingles, CHUNK)), np.uint64)):
        total += len(h)
        ones += np.unpackbits(h.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint as a BIGINT column; a null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        bits = np.fromiter((fingerprint(t.as_py() or b"", width) for t in texts), np.uint64, len(texts))
        return pa.array(bits.view(np.int64))

    return docs.withColumn(name, of(F.col(text).cast("binary")))


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def thinned(n: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` pairs that connect what the pairs ``i, j`` of numbers below ``n`` connect."""
    root = np.arange(n)
    while True:
        before, low = root.copy(), np.minimum(root[i], root[j])
        for ends in (i, j, before[i], before[j]):
            np.minimum.at(root, ends, low)
        root = root[root]
        if (root == before).all():
            moved = np.flatnonzero(root != np.arange(n))
            return moved, root[moved]


def close_pairs(node: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``i, j`` that connect all members of a node within ``max_bits`` of each other."""
    order = np.lexsort((gray_rank(bits), node))
    node, value, mask = node[order], bits[order], np.full(len(bits), ALL_BITS)
    levels = []  # from the members up: value, mask, first child, number of children
    first, size = np.arange(len(bits)), np.ones(len(bits), np.int64)
    while True:
        levels.append((value, mask, first, size))
        starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        place = np.arange(len(node)) - np.repeat(starts, np.diff(np.r_[starts, len(node)]))
        if place.max() < FAN:
            break
        first = np.flatnonzero(place % FAN == 0)
        size = np.diff(np.r_[first, len(node)])
        same = np.bitwise_and.reduceat(value & mask, first) | np.bitwise_and.reduceat(~value & mask, first)
        node, value, mask = node[first], value[first], same
    width = int(place.max()) + 1
    found = []

    def descend(i: np.ndarray, j: np.ndarray, level: int) -> None:
        value, mask, first, size = levels[level]
        near = np.bitwise_count((value[i] ^ value[j]) & mask[i] & mask[j]) <= max_bits
        i, j = i[near], j[near]
        if level == 0:
            found.append((i[i < j], j[i < j]))
            if sum(len(a) for a, _ in found) > PAIRS + len(bits):
                found[:] = [thinned(len(bits), *(np.concatenate(x) for x in zip(*found, strict=True)))]
            return
        for k in range(0, len(i), CHUNK // FAN):
            a, b = i[k:k + CHUNK // FAN], j[k:k + CHUNK // FAN]
            n = size[a] * size[b]
            pair = np.repeat(np.arange(len(a)), n)
            at = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
            x, y = first[a][pair] + at // size[b][pair], first[b][pair] + at % size[b][pair]
            descend(x[x <= y], y[x <= y], level - 1)

    here = np.arange(len(node))
    for shift in range(width):
        i = here[:len(here) - shift]
        i = i[node[i] == node[i + shift]]
        descend(i, i + shift, len(levels) - 1)
    return tuple(order[np.concatenate(x)] for x in zip(*found, strict=True))


def star_links(bits: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each value of ``bits`` that connect what the pairs ``i, j`` connect."""
    values, at = np.unique(bits, return_inverse=True)
    moved, root = thinned(len(values), at[i], at[j])
    return values[moved], values[root]


def _parts(free: list[int], n: int) -> list[int]:
    """``n`` masks that split the bit positions ``free``."""
    cut = [len(free) * k // n for k in range(n + 1)]
    return [sum(1 << b for b in free[a:z]) for a, z in zip(cut, cut[1:], strict=False)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect the distinct values ``bits`` of ``prints`` just
    as all pairs within ``max_bits`` would, without listing all those pairs."""
    masks = [_signed(m) for m in _parts(list(range(64)), max_bits + 1)]
    rows = prints.select("bits", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    done = []
    while True:
        rows = rows.withColumn("part", F.col("bits").bitwiseAND(F.col("mask")))
        large = rows.groupBy("mask", "part").count().where(F.col("count") > node_rows).drop("count").checkpoint()
        if large.isEmpty():
            done.append(rows)
            break
        done.append(rows.join(large, ["mask", "part"], "left_anti"))
        finer = {m: [_signed((m & (1 << 64) - 1) | p) for p in
                     _parts([b for b in range(64) if not m >> b & 1], max_bits + 1)] for m in masks}
        below = F.create_map(*(x for m, parts in finer.items()
                               for x in (F.lit(m), F.array(*map(F.lit, parts)))))
        rows = rows.join(large, ["mask", "part"], "left_semi").select(
            "bits", F.explode(below[F.col("mask")]).alias("mask"))
        masks = [m for parts in finer.values() for m in parts]
    nodes = done[0]
    for more in done[1:]:
        nodes = nodes.unionByName(more)
    ship_package(prints.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["node"].to_numpy(), b["bits"].to_numpy()) for b in batches if b.num_rows]
        if parts:
            node, bits = (np.concatenate(x) for x in zip(*parts, strict=True))
            a, b = star_links(bits, *close_pairs(node, bits.view(np.uint64), max_bits))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = nodes.select(F.xxhash64("mask", "part").alias("node"), "bits").repartition("node")
    return keyed.mapInArrow(search, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` is 16 hex digits, ``component_id`` the smallest ``doc_id``
    of the group. Null and empty texts have fingerprint zero and are linked
    like others. Repeated rows each give a row. A null ``doc_id`` stays null
    and is never a ``component_id`` unless the whole group has none. Other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprint(docs.select("doc_id", "text"), name="bits", width=width) \
        .select("doc_id", "bits").checkpoint()
    firsts = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(firsts, max_bits))
    grouped = (firsts.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
               .select("bits", "first", F.coalesce("root", "bits").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    of_bits = grouped.join(smallest, "root").select("bits", "component_id")
    return marked.join(of_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

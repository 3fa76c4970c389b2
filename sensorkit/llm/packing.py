"""Packs tokenised documents into few sequences of fixed size, by patterns fitted to their lengths.

All lengths are counted. Patterns are sets of up to three lengths that fill a
sequence exactly; how often each is used is fitted to the counts by non-negative
least squares and rounded. What is left, and what the fit took too often, is packed
by best fit. Both steps work on counts of lengths alone, so their size doesn't grow with the
number of documents. The resulting plan says which pieces of a length go where, and
each piece looks itself up by its number among those of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorkit.llm.tokens import PRE_TOKENS, VOCABULARY, read_ranks
from sensorkit.session import ship_package, work_path

SEQUENCE = 2048
END = 0               # id after each document
END_OF_TEXT = "<|endoftext|>"  # the vocabulary's only special token, with the id after all others
NUMBERED_ROWS = 2000  # pieces of one length that are numbered in one sort
FIT_TURNS = 40
SOLVER_TURNS = 200


def full_patterns(lengths: np.ndarray, size: int = SEQUENCE) -> np.ndarray:
    """Every set of one to three of the ``lengths`` that adds up to ``size``, largest first, filled up with 0."""
    known = np.zeros(size + 1, bool)
    known[lengths] = known[0] = True
    usable = np.flatnonzero(known)
    found = []
    for first in usable[3 * usable >= size]:
        second = usable[(usable <= min(first, size - first)) & (2 * usable >= size - first)]
        third = size - first - second
        second, third = second[known[third]], third[known[third]]
        found.append(np.stack([np.full(len(second), first), second, third], axis=1))
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def _least_squares(patterns: np.ndarray, weights: np.ndarray, target: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Repeats of ``patterns``, of any sign, whose weighted lengths come closest to ``target``: conjugate gradients."""
    def lengths(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (weights * repeats[:, None]).ravel(), len(target))

    repeats, error = start.copy(), target - lengths(start)
    slope = (error[patterns] * weights).sum(axis=1)
    step, size = slope, slope @ slope
    least = 1e-8 * max(size, 1.0)
    for _ in range(SOLVER_TURNS):
        if size <= least:
            break
        made = lengths(step)
        rate = size / (made @ made)
        repeats += rate * step
        error -= rate * made
        slope = (error[patterns] * weights).sum(axis=1)
        step, size = slope + (slope @ slope) / size * step, slope @ slope
    return repeats


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats of each pattern whose lengths come closest to ``counts`` in least squares.

    A length weighs as much as it is long, since short pieces that are left over fit
    in later. An active-set method: each turn admits patterns that would lessen the
    error, one for each length at most, solves for those in use, and drops what gets negative.
    """
    weight = np.arange(len(counts)) / len(counts)
    weights, target = weight[patterns], weight * counts
    norms = np.sqrt((weights ** 2).sum(axis=1))
    repeats, used = np.zeros(len(patterns)), np.zeros(0, np.int64)
    error, smallest, best = target, np.inf, repeats
    for _ in range(FIT_TURNS):
        gain = (error[patterns] * weights).sum(axis=1) / norms
        gain[used] = 0
        useful = np.flatnonzero(gain > 0.1)
        useful = useful[np.argsort(-gain[useful], kind="stable")[:20 * len(counts)]]
        taken = np.zeros(len(counts), bool)
        for row, parts in zip(useful.tolist(), patterns[useful].tolist(), strict=True):
            if not any(taken[p] for p in parts if p):
                taken[parts] = True
                used = np.append(used, row)
        while len(used):
            solved = _least_squares(patterns[used], weights[used], target, repeats[used])
            if (solved > 0).all():
                break
            used = used[solved > 0]
        repeats = np.zeros(len(patterns))
        repeats[used] = solved if len(used) else 0
        error = target - np.bincount(patterns[used].ravel(), (weights[used] * repeats[used, None]).ravel(), len(counts))
        if error @ error < smallest:
            smallest, best = error @ error, repeats
    return best


class Plan:
    """Where pieces go: ``times`` pieces of a length, from its piece ``number`` on, to as many sequences from
    ``sequence`` on, each at ``offset``."""

    def __init__(self, counts: np.ndarray, size: int = SEQUENCE) -> None:
        self.left, self.placed, self.sequences, self.size = counts.astype(np.int64), [], 0, size
        self.numbers = np.zeros(len(counts), np.int64)
        patterns = full_patterns(np.flatnonzero(counts), size)
        repeats = np.round(fitted_repeats(patterns, counts)).astype(np.int64)
        for row in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            self._use(patterns[row], repeats[row])
        self._fit_rest()

    def _place(self, length: int, times: int, sequence: int, offset: int) -> None:
        self.placed.append((length, self.numbers[length], times, sequence, offset))
        self.numbers[length] += times
        self.left[length] -= times

    def _use(self, pattern: np.ndarray, repeats: int) -> None:
        """Fills ``repeats`` sequences, or fewer if lengths run out."""
        parts = [int(p) for p in pattern if p]
        times = min(repeats, *(self.left[p] // parts.count(p) for p in parts))
        if times:
            for k, length in enumerate(parts):
                self._place(length, times, self.sequences, sum(parts[:k]))
            self.sequences += times

    def _fit_rest(self) -> None:
        """Best fit, longest first; sequences with equal room are filled together."""
        rooms: list[int] = []
        groups = defaultdict(list)

        def add(room: int, first: int, number: int) -> None:
            if room and number:
                if not groups[room]:
                    insort(rooms, room)
                groups[room].append((first, number))

        for length in np.flatnonzero(self.left)[::-1].tolist():
            while self.left[length]:
                at = bisect_left(rooms, length)
                if at == len(rooms):
                    number = -(-int(self.left[length]) // (self.size // length))
                    add(self.size, self.sequences, number)
                    self.sequences += number
                    continue
                room = rooms[at]
                first, number = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
                times = min(number, int(self.left[length]))
                self._place(length, times, first, self.size - room)
                add(room - length, first, times)
                add(room, first + times, number - times)


@cache
def encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary in ``folder``, read once in each process."""
    ranks = read_ranks(os.path.join(folder, VOCABULARY))
    return tiktoken.Encoding("documents", pat_str=PRE_TOKENS, mergeable_ranks={t: k for k, t in enumerate(ranks)},
                             special_tokens={END_OF_TEXT: len(ranks)})


def with_places(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` (``row``, ``length`` and others) with ``sequence_id`` and ``offset``.

    ``row`` differs from piece to piece and lengths are 1 to ``size``. Sequences are
    filled from 0 without gaps. What the driver sees are the counts of the lengths.
    """
    spark = pieces.sparkSession
    rows = pieces.groupBy("length").count().collect()  # at most ``size`` rows
    counts = np.zeros(size + 1, np.int64)
    for length, count in rows:
        counts[length] = count
    # for each length and number among its pieces, the entry of the plan that holds it
    plan = np.array(sorted(Plan(counts, size).placed), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(plan)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        held = shared.value
        number = numbers.to_numpy(zero_copy_only=False)
        at = np.searchsorted(held[:, 0] << 48 | held[:, 1], lengths.to_numpy(zero_copy_only=False) << 48 | number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(held[at, 3] + number - held[at, 1]), pa.array(held[at, 4])],
                                          ["sequence_id", "offset"])

    # pieces of a frequent length are numbered in several parts
    parts = spark.createDataFrame([(length, count // NUMBERED_ROWS + 1) for length, count in rows], "length bigint, parts bigint")
    pieces = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    held = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    starts = held.select("length", "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    numbered = pieces.withColumn("within", within).join(starts, ["length", "part"])
    placed = numbered.withColumn("place", place("length", F.col("before") + F.col("within")))
    return placed.select(*[c for c in pieces.columns if c not in ("parts", "part")], "place.*")


def packed(docs: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text",
           keep_ids: bool = True) -> DataFrame:
    """Pieces of all documents and their places: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset``.

    A document is its token ids and END. Only one longer than SEQUENCE is cut, into
    pieces of that size of which the first may be shorter; ``start`` counts the ids before
    a piece. ``ids`` is null without ``keep_ids``; ``ids_crc32`` takes them as little-endian
    unsigned 32-bit integers. A null text counts as empty; repeated rows and null ids are
    documents like others. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR and
    is read by every worker.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint, ids: array<int>>>")
    def cut(texts: pa.Array) -> pa.Array:
        use, rows, borders = encoding(folder), [], [0]
        for t in texts:
            ids = np.append(use.encode_to_numpy(t.as_py() or "", allowed_special="all").astype("<u4"), np.uint32(END))
            stops = range((len(ids) - 1) % SEQUENCE + 1, len(ids) + 1, SEQUENCE)
            for k, stop in enumerate(stops):
                part = ids[max(0, stop - SEQUENCE):stop]
                rows.append((k, stop - len(part), len(part), zlib.crc32(part), part.astype(np.int32) if keep_ids else None))
            borders.append(len(rows))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        types = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.list_(pa.int32())}
        found = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), found)

    pieces = docs.select(F.col(doc_id).alias("doc_id"), F.inline(cut(F.col(text)))).withColumn("row", F.monotonically_increasing_id())
    path = work_path(spark, "pieces")
    pieces.write.parquet(path)
    return with_places(spark.read.parquet(path)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")

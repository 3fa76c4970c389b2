"""Long passages that repeat across documents, by a logarithmic family of suffix tables.

Any two equal windows of MATCH_BYTES bytes hold the same smallest short string,
by hash. So it is enough to index the suffixes that begin there. A batch of
documents gives a table of these beginnings, sorted and packed by hash range.
Tables of a new batch are merged with an existing level of the same size, and
the result with the next, so that a corpus that grows batch by batch is
rewritten a logarithmic number of times.

Merging the levels shows which beginnings several documents share. The texts
are then read again, and each question below is answered for all documents at
once by comparing packed hashes, range by range:

1. A *run* is the windows around one beginning. Which document is the first to
   have it? In all others it is removed whole.
2. Where runs around one beginning differ, they may still share some windows.
   Which document is the first to have each window?

The first answer comes back as a bitmap of fixed size that holds every first
document. A document that it does not hold is certainly a later one; runs of
documents that it holds by chance are compared window by window too, so a
fuller bitmap adds work, never errors. The second answer is exact: the windows
that later documents must lose, in lists that meet the texts of the same
documents in one task. Matches go by hashes of at least 61 bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.session import ensure_checkpoint_dir, ship_package, work_path

MATCH_BYTES = 50
SEED_BYTES = 24                            # length of the short strings, a multiple of 8
SEEDS = MATCH_BYTES - SEED_BYTES + 1       # short strings in a window
RANGE_BITS = 13                            # hashes are compared in 2 ** 13 ranges
LISTS = 4                                  # parts of the documents for each shuffle partition; a part has its own lists
STRIDE = 1_000_003                         # a prime, so that ids in even steps reach all parts
PAGE_BITS = 15                             # bits that each range has in a bitmap, as a power of two
PIECE = 1 << 16                            # windows hashed at a time
PORTION = 1 << 24                          # bytes of text packed at a time, where texts are not longer
MIX = np.uint64(0x9E3779B97F4A7C15)
WINDOW = np.uint64((1 << 64) - 8)          # the part of a window's hash that packed tables keep: 61 bits
PACKED = "range int, data binary"


def _u(n: int) -> np.uint64:
    return np.uint64(n)


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * MIX
    h ^= h >> _u(29)
    return h


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the row before it."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


class Runs(NamedTuple):
    """Windows that share their smallest short string, of one stretch of joined texts."""

    words: np.ndarray   # the eight bytes from each position on
    offset: int         # of the stretch
    seed: np.ndarray    # hash of the short string
    around: np.ndarray  # hash of all bytes of the run
    start: np.ndarray   # first window, within the stretch
    count: np.ndarray   # windows
    row: np.ndarray     # number of the text

    def where(self, use: np.ndarray) -> Runs:
        return Runs(self.words, self.offset, *(c[use] for c in self[2:]))

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``hash, start, row`` of every single window."""
        n = self.count
        at = np.repeat(self.start - np.cumsum(n) + n, n) + np.arange(n.sum())
        return _mix(_window_hash(self.words, at)), at + self.offset, np.repeat(self.row, n)


def _window_hash(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    h = np.full(len(at), MIX)
    for offset in (*range(0, MATCH_BYTES - 8, 8), MATCH_BYTES - 8):
        h = _mix(h ^ words[at + offset])
    return h


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in portions of about ``size`` bytes of text, or of one longer text."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            at = np.flatnonzero(_changes(ends // size))
            for a, z in zip(at, [*at[1:], batch.num_rows], strict=True):
                yield batch.slice(a, z - a)


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each value begins and the last one ends."""
    column = column.cast(pa.large_binary())
    cuts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[cuts[0]:cuts[-1]], cuts - cuts[0]


def stretches(cuts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where to cut joined texts: at their borders, and every PIECE bytes from a long text's own start.

    So a text is cut alike whatever texts it is joined with, and gives the same runs.
    """
    long = np.flatnonzero(np.diff(cuts) > PIECE)
    borders = np.unique(np.concatenate([cuts, *[np.arange(cuts[k], cuts[k + 1], PIECE) for k in long]]))
    at = 0
    while at < len(borders) - 1:
        stop = int(np.searchsorted(borders, borders[at] + PIECE, "right")) - 1
        yield int(borders[at]), int(borders[stop])
        at = stop


def runs(raw: np.ndarray, cuts: np.ndarray) -> Iterator[Runs]:
    """The runs of joined texts, stretch by stretch; none crosses the end of a text."""
    ends = cuts[1:]
    for offset, stop in stretches(cuts):
        if offset + MATCH_BYTES > len(raw):
            break
        words = raw[offset:stop + MATCH_BYTES - 1].astype(np.uint64)
        for shift in (1, 2, 4):
            words = words[:-shift] | (words[shift:] << _u(8 * shift))
        n = len(words) - SEED_BYTES + 8
        least, width = np.full(n, MIX), 1
        for k in range(0, SEED_BYTES, 8):
            least = _mix(least ^ words[k:k + n])
        while 2 * width <= SEEDS:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = SEEDS - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        near = ends[np.searchsorted(ends, offset, "right"):np.searchsorted(ends, stop + MATCH_BYTES, "right")] - offset
        new = _changes(least)
        for cut in (near, near - MATCH_BYTES + 1):
            new[cut[(cut > 0) & (cut < len(new))]] = True
        start = np.flatnonzero(new)
        count = np.diff(np.r_[start, len(least)])
        if count.max() > MATCH_BYTES:  # a repeated short string; two windows must cover a run
            parts = -(-count // MATCH_BYTES)
            k = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * MATCH_BYTES
            start, count = np.repeat(start, parts) + k, np.minimum(MATCH_BYTES, np.repeat(count, parts) - k)
        row = np.searchsorted(ends, start + offset, "right")
        inside = start + offset + MATCH_BYTES <= ends[row]
        start, count, row = start[inside], count[inside], row[inside]
        around = _mix(_window_hash(words, start) ^ _mix(_window_hash(words, start + count - 1) + count.astype(np.uint64)))
        yield Runs(words, offset, _mix(least[start] ^ MIX), around, start, count, row)


def packed(widths: tuple[int, ...], *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each range of the first column, which is sorted; ``widths`` are the bytes to keep of each column."""
    first = columns[0]
    low = (first << _u(RANGE_BITS)) >> _u(64 - 8 * widths[0])
    planes = np.concatenate([np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8)[:, :w].T
                             for c, w in zip((low, *columns[1:]), widths, strict=True)])
    group = first >> _u(64 - RANGE_BITS)
    at = np.flatnonzero(_changes(group))
    data = [planes[:, a:z].tobytes() for a, z in zip(at, [*at[1:], len(first)], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(group[at].astype(np.int32)), pa.array(data, pa.binary())], ["range", "data"])


def unpacked(widths: tuple[int, ...], batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns that ``packed`` took, sorted by all of them."""
    group, parts = [], []
    for batch in batches:
        group += batch["range"].to_pylist()
        parts += [np.frombuffer(d.as_buffer(), np.uint8).reshape(sum(widths), -1) for d in batch["data"]]
    planes = np.concatenate(parts, axis=1) if parts else np.zeros((sum(widths), 0), np.uint8)
    columns, done = [], 0
    for w in widths:
        c = np.zeros((planes.shape[1], 8), np.uint8)
        c[:, :w] = planes[done:done + w].T
        columns.append(c.view(np.uint64).ravel())
        done += w
    ranges = np.repeat(np.array(group, np.uint64), [p.shape[1] for p in parts]) if parts else columns[0]
    columns[0] = ranges << _u(64 - RANGE_BITS) | columns[0] << _u(64 - RANGE_BITS - 8 * widths[0])
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    return [c[order] for c in columns]


def _slot(group: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Place in a bitmap: the page of the group's range, and a bit by ``within``."""
    return (group >> _u(64 - RANGE_BITS)) << _u(PAGE_BITS) | _mix(within) >> _u(64 - PAGE_BITS)


def _pair(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return _mix(key ^ _mix(doc.view(np.uint64) + MIX))


def _pages(name: str, slots: np.ndarray) -> pa.RecordBatch:
    page, at = np.unique(slots >> _u(PAGE_BITS), return_inverse=True)
    bits = np.zeros((len(page), (1 << PAGE_BITS) // 8), np.uint8)
    bit = (slots & _u((1 << PAGE_BITS) - 1)).astype(np.int64)
    np.bitwise_or.at(bits, (at, bit >> 3), np.uint8(1) << (bit & 7).astype(np.uint8))
    return pa.RecordBatch.from_arrays([pa.array([name] * len(page), pa.string()), pa.array(page.astype(np.int32)),
                                       pa.array([b.tobytes() for b in bits], pa.binary())], ["name", "page", "bits"])


class Bitmap:
    """A bitmap that travels compressed and is unpacked once in each Python process."""

    def __init__(self, bits: np.ndarray) -> None:
        self.data = zlib.compress(bits, 1)

    def __getstate__(self) -> dict:
        return {"data": self.data}

    @cached_property
    def bits(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self.data), np.uint8)

    def holds(self, slot: np.ndarray) -> np.ndarray:
        return (self.bits[slot >> _u(3)] >> (slot & _u(7)).astype(np.uint8) & 1).astype(bool)


def _bitmap(pages: pa.Table, name: str) -> Bitmap:
    bits = np.zeros((1 << RANGE_BITS, (1 << PAGE_BITS) // 8), np.uint8)
    for of, page, part in zip(*(pages[c].to_pylist() for c in ("name", "page", "bits")), strict=True):
        if of == name:
            bits[page] = np.frombuffer(part, np.uint8)
    return Bitmap(bits)


def _packed_table(docs: DataFrame, widths: tuple[int, ...],
                  columns: Callable[[Runs, np.ndarray], tuple[np.ndarray, ...]], copies: int = 1) -> DataFrame:
    """Distinct rows of what ``columns`` finds in the runs of ``docs``; its last column is the document.

    With ``copies=2`` the first column alone, twice if several documents of a batch have it.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, PORTION):
            doc = batch["doc_id"].to_numpy()
            found = [columns(r, doc) for r in runs(*joined(batch["text"]))]
            if found:
                rows = [np.concatenate(c) for c in zip(*found, strict=True)]
                order = np.lexsort(rows[::-1])
                rows = [c[order] for c in rows]
                new = _changes(*rows)
                rows = [c[new] for c in rows]
                if copies == 2:
                    rows = [_at_most_two(rows[0])]
                if len(rows[0]):
                    yield packed(widths, *rows)

    return docs.mapInArrow(pack, PACKED)


def _at_most_two(key: np.ndarray) -> np.ndarray:
    """Sorted keys without the third and later copies."""
    keep = np.ones(len(key), bool)
    keep[2:] = key[2:] != key[:-2]
    return key[keep]


class SuffixLevels:
    """Suffix tables of 1, 2, 4, ... batches; each size occurs at most once.

    A table lists a beginning once if one document has it, twice if several have.
    """

    WIDTHS = (4,)

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    @classmethod
    def merged(cls, tables: list[DataFrame]) -> DataFrame:
        widths = cls.WIDTHS

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, = unpacked(widths, batches)
            if len(key):
                yield packed(widths, _at_most_two(key))

        return _union(tables).repartition("range").mapInArrow(merge, PACKED)

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents (``doc_id``, ``text`` as bytes)."""
        if self.levels:  # the latest level is written once there is a batch to compare it with
            size, table = self.levels.pop()
            path = work_path(docs.sparkSession, f"suffixes-{size}")
            table.write.parquet(path)
            self.levels.append((size, docs.sparkSession.read.parquet(path)))
        size, tables = 1, [_packed_table(docs, self.WIDTHS, lambda r, doc: (r.seed, doc[r.row]), copies=2)]
        while self.levels and self.levels[-1][0] == size:
            tables.append(self.levels.pop()[1])
            size *= 2
        self.levels.append((size, self.merged(tables) if len(tables) > 1 else tables[0]))

    def shared(self) -> Bitmap:
        """Bitmap of the beginnings that several documents have."""
        widths = self.WIDTHS

        def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, = unpacked(widths, batches)
            again = key[1:][key[1:] == key[:-1]]
            yield _pages("shared", _slot(again, _short(again)))

        tables = _union([t for _, t in self.levels]).repartition("range")
        return _bitmap(tables.mapInArrow(several, "name string, page int, bits binary").toArrow(), "shared")


def _union(tables: list[DataFrame]) -> DataFrame:
    every = tables[0]
    for t in tables[1:]:
        every = every.unionByName(t)
    return every


def _short(seed: np.ndarray) -> np.ndarray:
    """The part of a beginning's hash that packed tables keep."""
    return seed >> _u(64 - RANGE_BITS - 32)


def without_repeats(docs: DataFrame, batches: int = 1) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the text's UTF-8 bytes without those that are covered by
    MATCH_BYTES bytes which also occur in a document with a smaller
    ``doc_id``. A null text counts as empty. Rows with a null ``doc_id`` keep
    all their bytes and take none from others; rows with the same ``doc_id`` take
    none from each other. ``batches`` sets in how many parts the documents are
    indexed; the result is the same.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    named = texts.where("doc_id is not null")
    index = SuffixLevels()
    for k in range(batches):
        index.add(named.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k) if batches > 1 else named)
    shared = spark.sparkContext.broadcast(index.shared())

    def in_several(r: Runs) -> Runs:
        return r.where(shared.value.holds(_slot(r.seed, _short(r.seed))))

    def run_columns(r: Runs, doc: np.ndarray) -> tuple[np.ndarray, ...]:
        r = in_several(r)
        return r.seed, r.around, doc[r.row]

    run_widths, window_widths = (4, 8, 8), (6, 8)
    parts = LISTS * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def first_runs(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed, around, doc = unpacked(run_widths, found)
        doc = doc.view(np.int64)
        new = _changes(seed, around)
        at = np.flatnonzero(new)
        low = np.minimum.reduceat(doc, at) if len(at) else doc
        slots = _slot(seed[at], _pair(around[at], low))
        yield _pages("first", slots)
        later = doc != np.repeat(low, np.diff(np.r_[at, len(doc)]))
        chance = later & np.isin(_slot(seed, _pair(around, doc)), slots)
        differs = new & ~_changes(seed)
        part = np.r_[seed[chance], seed[differs]]
        yield _pages("part", _slot(part, _short(part)))

    pages = (_packed_table(named, run_widths, run_columns).repartition("range")
             .mapInArrow(first_runs, "name string, page int, bits binary").toArrow())
    of_runs = spark.sparkContext.broadcast((_bitmap(pages, "first"), _bitmap(pages, "part")))

    def whole_and_parts(r: Runs, doc: np.ndarray) -> tuple[Runs, Runs]:
        """Runs that an earlier document has, and those to compare window by window."""
        first, part = of_runs.value
        r = in_several(r)
        may_be_first = first.holds(_slot(r.seed, _pair(r.around, doc[r.row])))
        return r.where(~may_be_first), r.where(may_be_first & part.holds(_slot(r.seed, _short(r.seed))))

    def window_columns(r: Runs, doc: np.ndarray) -> tuple[np.ndarray, ...]:
        key, _, row = whole_and_parts(r, doc)[1].windows()
        return key & WINDOW, doc[row]

    def later_windows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc = unpacked(window_widths, found)
        doc = doc.view(np.int64)
        at = np.flatnonzero(_changes(key))
        low = np.minimum.reduceat(doc, at) if len(at) else doc
        later = doc != np.repeat(low, np.diff(np.r_[at, len(doc)]))
        pair, part = _pair(key, doc)[later], doc[later] % STRIDE % parts
        order = np.argsort(part, kind="stable")
        pair, part = pair[order], part[order]
        at = np.flatnonzero(_changes(part))
        if len(at):
            lists = [pair[a:z].tobytes() for a, z in zip(at, [*at[1:], len(pair)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(part[at]), pa.array(lists, pa.binary())], ["part", "text"])

    lists = (_packed_table(named, window_widths, window_columns).repartition("range")
             .mapInArrow(later_windows, "part bigint, text binary")
             .select("part", F.lit(False).alias("is_text"), F.lit(None).cast("bigint").alias("doc_id"), "text"))
    part = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(STRIDE)).cast("bigint") % parts
    dealt = (texts.select(part.alias("part"), F.lit(True).alias("is_text"), "doc_id", "text").unionByName(lists)
             .repartition("part").sortWithinPartitions("part", "is_text"))

    def remove(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, listed_part = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in portions(found, PORTION // 4):
            needed = listed_part >= batch["part"][0].as_py()  # parts come in order, each with its lists first
            listed, listed_part = listed[needed], listed_part[needed]
            lists, batch = batch.filter(pc.invert(batch["is_text"])), batch.filter(batch["is_text"])
            if lists.num_rows:
                raw, cuts = joined(lists["text"])
                listed = np.r_[listed, raw.view(np.uint64)]
                listed_part = np.r_[listed_part, np.repeat(lists["part"].to_numpy(), np.diff(cuts) // 8)]
                order = np.argsort(listed)
                listed, listed_part = listed[order], listed_part[order]
            if not batch.num_rows:
                continue
            raw, cuts = joined(batch["text"])
            known = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            doc = batch["doc_id"].fill_null(0).to_numpy()
            edge = np.zeros(len(raw) + 1, np.int32)
            for r in runs(raw, cuts):
                whole, parts = whole_and_parts(r.where(known[r.row]), doc)
                np.add.at(edge, whole.start + r.offset, 1)
                np.add.at(edge, whole.start + r.offset + whole.count - 1 + MATCH_BYTES, -1)
                key, start, row = parts.windows()
                key &= WINDOW
                pair = _pair(key, doc[row])
                later = np.searchsorted(listed, pair, "right") > np.searchsorted(listed, pair)
                np.add.at(edge, start[later], 1)
                np.add.at(edge, start[later] + MATCH_BYTES, -1)
            gone = np.cumsum(edge[:-1], dtype=np.int32) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = cuts[:-1][cuts[:-1] < cuts[1:]]
            begins[inner] = gone[inner]
            removed, spans = (np.r_[0, np.cumsum(x)][cuts] for x in (gone, begins))
            left = cuts - removed
            kept = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(left.astype(np.int64)),
                                                                      pa.py_buffer(raw[~gone])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(np.diff(c).astype(np.int64)) for c in (cuts, removed, spans)), kept],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return dealt.mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

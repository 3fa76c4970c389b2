"""Benchmark passages inside documents: rare word seeds, then Smith-Waterman alignment.

A seed is four words in order, which may have others between them: one in the
benchmark item, three in the document. Where a copy's alignment reaches the
score, its edits are few enough that more than a sixth of the item's words,
less four, begin a seed that the copy holds. So that many of an item's places, the
ones whose seeds the corpus uses most, can go without losing a copy, and the
rarer seeds join passages to items. Equal passages are looked at once. Pairs
with too few words in common to reach the score are left out, the others are
aligned, which finds copies with words changed, added or left out. The score is
the share of the best possible alignment that was reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.words import hashed_words, mixed
from sensorkit.session import ensure_checkpoint_dir, ship_package

SEED_WORDS = 4
SKIPPED_IN_ITEM, SKIPPED_IN_TEXT = 1, 3    # words that a seed may leave out
MIN_SCORE = 0.5      # below it copies may hold none of the seeds that are kept
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS = 24     # the seed filter has 2 ** 24 bits, 2 MB, whatever the benchmark's size
BLOCK_WORDS = 1 << 18    # words that are searched at once, but for longer texts
LETTERS = mixed(np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint64))
BEYOND_ASCII = "utf-8", "replace"


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word; case and ASCII punctuation don't matter."""
    if not text.isascii():
        text = text.decode(*BEYOND_ASCII).lower().encode(*BEYOND_ASCII)
    return hashed_words(np.frombuffer(text, np.uint8), LETTERS)[2]


def _weighted(words: np.ndarray) -> list[np.ndarray]:
    """The hashes of ``words`` as the first, second and later words of a seed."""
    return [words * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(SEED_WORDS)]


def seed_hashes(words: np.ndarray, skipped: int, length: int = SEED_WORDS) -> Iterator[np.ndarray]:
    """Hashes of SEED_WORDS words in order with up to ``skipped`` others between them, or of the first ``length`` of these.

    There is an array for each way to skip, with the hash of the seed that begins at each word.
    The hash doesn't tell how many words were skipped.
    """
    weighted = _weighted(words)
    for places in combinations(range(1, length + skipped), length - 1):
        n = max(0, len(words) - max(places, default=0))
        h = weighted[0][:n].copy()
        for w, place in zip(weighted[1:], places, strict=False):
            h += w[place:place + n]
        yield h


def wanted_seeds(words: np.ndarray, skipped: int, passes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the seeds that the filter ``passes`` lets through, as it does the first words of each.

    A seed is given up at the first word that no item's seed goes on with, so few are looked at in full.
    The last SEED_WORDS + ``skipped`` - 1 words begin none.
    """
    weighted = _weighted(words)
    n = max(0, len(words) - SEED_WORDS - skipped + 1)
    begun = [(np.arange(n), weighted[0][:n], 0)]    # where they begin, hash, distance of the last word
    for length in range(1, SEED_WORDS + 1):
        kept = []
        for at, h, last in begun:
            hit = np.flatnonzero(passes[h >> np.uint64(64 - FILTER_BITS)])
            hit = hit[passes[h[hit] & np.uint64((1 << FILTER_BITS) - 1)]]
            kept.append((at[hit], h[hit], last))
        if length < SEED_WORDS:
            begun = [(at, h + weighted[length][at + place], place)
                     for at, h, last in kept for place in range(last + 1, length + skipped + 1)]
    at, found, _ = zip(*kept, strict=True)
    return np.concatenate(at), np.concatenate(found)


def alignment(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Score of the best local alignment, and where it begins and ends in ``passage``."""
    steps = np.arange(len(passage) + 1)
    above, begins = np.zeros(len(passage) + 1, np.int64), steps.copy()
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, MATCH, MISMATCH)
        row, begin = np.zeros_like(above), steps.copy()
        down, across = above + GAP, above[:-1] + step
        take = down > row
        row[take], begin[take] = down[take], begins[take]
        take = across >= np.maximum(row[1:], 1)
        row[1:][take], begin[1:][take] = across[take], begins[:-1][take]
        # gaps in the item: the best cell to the left, less its distance
        far = row - GAP * steps
        source = np.maximum.accumulate(far)
        at = np.maximum.accumulate(np.where(far == source, steps, 0))
        left = source + GAP * steps
        take = left > row
        row[take], begin[take] = left[take], begin[at[take]]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), int(begin[end]), end)
        above, begins = row, begin
    return best


def _items(benchmark: DataFrame) -> DataFrame:
    """``item_id, item, words, seeds, starts``: ``item`` numbers different texts, ``seeds`` holds place and hash of each.

    ``starts`` has the hashes of each seed's first words, of one up to all but the last.
    """
    @F.arrow_udf("words array<bigint>, seeds array<struct<place: int, seed: bigint>>, starts array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        words = [word_hashes(t.as_py() or b"") for t in texts]
        seeds = [[(k, h) for way in seed_hashes(w, SKIPPED_IN_ITEM) for k, h in enumerate(way.view(np.int64).tolist())]
                 for w in words]
        starts = [np.unique(np.concatenate([h for k in range(1, SEED_WORDS) for h in seed_hashes(w, SKIPPED_IN_ITEM, k)])).view(np.int64)
                  for w in words]
        return pa.StructArray.from_arrays(
            [pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())),
             pa.array(seeds, pa.list_(pa.struct([("place", pa.int32()), ("seed", pa.int64())]))),
             pa.array(starts, pa.list_(pa.int64()))], ["words", "seeds", "starts"])

    made = benchmark.select("item_id", of(F.col("text").cast("binary")).alias("w")).where(F.size("w.seeds") > 0)
    return made.select("item_id", F.xxhash64("item_id", "w.words").alias("item"), "w.*").dropDuplicates(["item_id", "item"])


def rare_seeds(items: DataFrame, used: DataFrame) -> DataFrame:
    """``item, seed`` without the places of each item whose seeds are in most passages.

    ``used`` has a row ``seed`` for each passage that holds it. An item of n words loses n / 6 - 4 places, rounded up.
    """
    counts = used.groupBy("seed").count()
    seeds = items.select("item", F.size("words").alias("n"), F.explode("seeds").alias("s")).select("item", "n", "s.*")
    common = F.max("count").over(Window.partitionBy("item", "place"))
    by_use = Window.partitionBy("item").orderBy(F.desc("common"), "place")
    return (seeds.join(counts, "seed").withColumn("common", common).withColumn("rank", F.dense_rank().over(by_use))
            .where(F.col("rank") > F.ceil(F.col("n") / 6) - 4).select("item", "seed").distinct())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score, start_word, end_word`` for each passage of an item in a document.

    The best passage counts if an item occurs in a document several times.
    ``score`` is from ``min_score`` to 1. Items of fewer than SEED_WORDS words,
    null texts and null ids on either side have no leaks. Repeated rows count
    once; an ``item_id`` with several texts stands for each of them. Of items below 19 words,
    copies that only just reach the score can be missed.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    items = _items(benchmark.select("item_id", "text").where("item_id is not null")).checkpoint()
    # with a word added after each of its own, a copy is twice as long as the item
    reach = 2 * (items.agg(F.max(F.size("words"))).first()[0] or 0)
    # a seed sets two bits, at its upper and at its lower digits, of a fixed 2 MB, and so do its first words
    seeds = items.select(F.explode(F.concat("seeds.seed", "starts")).alias("seed"))
    slots = seeds.select(F.explode(F.array(F.shiftrightunsigned("seed", 64 - FILTER_BITS),
                                           F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1))).alias("slot"))
    pages = slots.groupBy(F.expr("slot div 32768").alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).collect()
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for p in pages:
        bitmap[p.page * 4096:(p.page + 1) * 4096] = np.frombuffer(p.bits, np.uint8)
    passes = spark.sparkContext.broadcast(np.unpackbits(bitmap, bitorder="little").view(bool))
    apart = np.zeros(SEED_WORDS + SKIPPED_IN_TEXT, np.uint64)    # no seed reaches from one text into the next

    def passages_of(block: list[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        words = np.concatenate([part for _, w in block for part in (w, apart)])
        ends = np.cumsum([len(w) + len(apart) for _, w in block])
        at, found = wanted_seeds(words, SKIPPED_IN_TEXT, passes.value)
        order = np.argsort(at, kind="stable")
        at, found = at[order], found[order]
        which = np.searchsorted(ends, at, "right")
        # seeds closer than a copy's length share a passage
        cuts = np.flatnonzero((np.diff(at) > 2 * reach) | (np.diff(which) > 0)) + 1
        for run in np.split(np.arange(len(at)), cuts) if len(at) else ():
            doc, own = block[which[run[0]]]
            start = ends[which[run[0]]] - len(own) - len(apart)
            low, high = max(0, int(at[run[0]] - start) - reach), int(at[run[-1]] - start) + reach
            yield doc, low, own[low:high].view(np.int64), np.unique(found[run]).view(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[list[tuple[int, np.ndarray]]]:
            block, size = [], 0
            for batch in batches:
                for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    block.append((doc, word_hashes(text.as_py())))
                    size += len(block[-1][1])
                    if size >= BLOCK_WORDS:
                        yield block
                        block, size = [], 0
            if block:
                yield block

        for block in blocks():
            doc, low, words, found = zip(*rows, strict=True) if (rows := list(passages_of(block))) else ((), (), (), ())
            many = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(low, pa.int64()), pa.array(words, many), pa.array(found, many)],
                ["doc_id", "first_word", "passage", "seeds"])

    passages = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                .where("doc_id is not null and text is not null")
                .mapInArrow(search, "doc_id bigint, first_word bigint, passage array<bigint>, seeds array<bigint>")
                .withColumn("key", F.xxhash64("passage")).checkpoint())
    texts = passages.select("key", "passage", "seeds").distinct()
    used = texts.select("key", F.explode("seeds").alias("seed"))
    pairs = used.join(rare_seeds(items, used), "seed").groupBy("key").agg(F.collect_set("item").alias("items"))

    @F.arrow_udf("score double, begin bigint, end bigint")
    def align(passage: pa.Array, item: pa.Array) -> pa.Array:
        rows = []
        for p, i in zip(passage, item, strict=True):
            p, i = p.values.to_numpy(), i.values.to_numpy()
            # each match takes a word that both hold, so their number bounds the score
            within = np.isin(i, p).sum() >= min_score * len(i)
            score, begin, end = alignment(p, i) if within else (0, 0, 0)
            rows.append((score / (MATCH * len(i)), begin, end))
        score, begin, end = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(score, pa.float64()), pa.array(begin, pa.int64()),
                                           pa.array(end, pa.int64())], ["score", "begin", "end"])

    scored = (texts.select("key", "passage").join(pairs, "key").select("key", "passage", F.explode("items").alias("item"))
              .join(items.select("item", "item_id", "words"), "item")
              .select("key", "item_id", align("passage", "words").alias("a")).where(F.col("a.score") >= min_score))
    scored = passages.select("doc_id", "first_word", "key").join(scored, "key")
    best = F.max(F.struct("a.score", -(F.col("first_word") + F.col("a.begin")), F.col("first_word") + F.col("a.end")))
    return (scored.groupBy("doc_id", "item_id").agg(best.alias("b"))
            .select("doc_id", "item_id", "b.score", (-F.col("b.col2")).alias("start_word"), F.col("b.col3").alias("end_word")))

"""Quality rules by distribution divergence.

Documents of one language spend their characters and common words alike. Two
reference histograms per language, taken from all documents, hold the shares
of character classes and of common words. A document fails if either of its
own histograms is further from its language's reference, in Jensen-Shannon
distance, than a threshold. Short documents have noisy histograms, so each
distance has a minimum length below which it doesn't count. Nor does it count
where the language is unknown or has too few words for a reference: another
language's says nothing about it. A few plain rules on length and repetition
come first.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.session import ship_package

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Characters and words below which a distance doesn't count.
MIN_CHARS_FOR_CLASSES, MIN_WORDS_FOR_COMMON = 300, 50
#: Largest distances from the language's reference, from 0 (alike) to 1 (disjoint),
#: for an endless text, and what is added to them over the root of the length:
#: a histogram of few characters or words is noisy.
MAX_CLASS_DISTANCE, CLASS_NOISE = 0.22, 3.0
MAX_WORD_DISTANCE, WORD_NOISE = 0.6, 1.4
COMMON_SHARE = 0.002     # share of a language's words that makes a word common: at most 500 are
LANGUAGE_WORDS = 5_000    # words that give a language a reference
SENT_LANGUAGES = 1_000    # references sent to every task; those of smaller languages are joined
DISTINCT_WORDS = 200_000  # words counted in a task before it hands on its counts

SYMBOLS = b"#*$%&|<>"
CLASSES = ["space", "line end", "lower", "upper", "digit", "stop", "other mark", "symbol", "beyond ascii", "continued"]


def _class_of(b: int) -> int:
    if b in b"\n\r":
        return 1
    if b <= 32 or b == 127:
        return 0
    if b >= 128:
        return 8 if b >= 192 else 9
    c = chr(b)
    return 2 if c.islower() else 3 if c.isupper() else 4 if c.isdigit() else 5 if c in ".,;:?'\"-()" else \
        7 if b in SYMBOLS else 6


CLASS_OF = np.array([_class_of(b) for b in range(256)])
WHITE = [9, 10, 11, 12, 13, 32]


def class_histogram(byte_counts: np.ndarray) -> np.ndarray:
    """Characters in each class but the last, which holds the later bytes of a character."""
    return np.bincount(CLASS_OF, byte_counts, len(CLASSES))[:-1]


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance, with base 2, of two histograms that aren't empty."""
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    parts = [(x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def repeated_words(codes: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice; ``codes`` numbers the words."""
    if len(codes) < 3:
        return 0
    n = int(codes.max()) + 1
    pairs = np.unique(codes[:-1] * n + codes[1:], return_inverse=True)[1]
    _, at, count = np.unique(pairs[:-1] * n + codes[2:], return_inverse=True, return_counts=True)
    start = np.flatnonzero(count[at] > 1)
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[start + k] = True
    return int(covered.sum())


def language_references(docs: DataFrame) -> DataFrame:
    """``lang, total, classes, common`` for each language of at least LANGUAGE_WORDS words.

    ``total`` counts its words, ``classes`` its characters by class, and
    ``common`` holds its common words with their counts. A task hands on counts
    of words that make up at least a tenth of the common share in what it has
    counted, so a count is short by that much at most.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(256))

        def hand_on() -> pa.RecordBatch:
            rows = [(lang, None, k, int(n)) for lang, c in classes.items() for k, n in enumerate(class_histogram(c))]
            for lang, found in words.items():
                total = found.total()
                rows.append((lang, None, -1, total))
                rows += [(lang, w, None, n) for w, n in found.items() if n >= COMMON_SHARE / 10 * total]
            words.clear()
            classes.clear()
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.string(), pa.binary(), pa.int32(), pa.int64()), strict=True)], ["lang", "word", "class", "n"])

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                raw = text.as_py() or b""
                words[lang].update(raw.split())
                classes[lang] += np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
            if sum(map(len, words.values())) > DISTINCT_WORDS:
                yield hand_on()
        yield hand_on()

    counted = (docs.where("lang is not null").select(F.col("text").cast("binary").alias("text"), "lang")
               .mapInArrow(count, "lang string, word binary, class int, n bigint")
               .groupBy("lang", "word", "class").agg(F.sum("n").alias("n")).checkpoint())
    large = counted.where("class = -1").where(F.col("n") >= LANGUAGE_WORDS).select("lang", F.col("n").alias("total"))
    kept = counted.join(large, "lang").where(F.col("class").isNotNull() | (F.col("n") >= COMMON_SHARE * F.col("total")))

    def listed(key: str, condition: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.expr(condition), F.struct(key, "n"))))

    return kept.groupBy("lang", "total").agg(listed("class", "class >= 0")["n"].alias("classes"),
                                             listed("word", "word is not null").alias("common")).checkpoint()


def reference(classes: list[int], common: list) -> tuple[np.ndarray, dict[bytes, int]]:
    """A language's characters by class, and its common words with their counts."""
    return np.array(classes, float), {bytes(c["word"]): c["n"] for c in common}


VERDICT = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "base_failed boolean, kept boolean, class_distance double, word_distance double")


def judge(text: bytes, known: tuple[np.ndarray, dict[bytes, int]] | None) -> tuple:
    """The fields of VERDICT for one text, given its language's reference if there is one."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    lines = [x for x in text.split(b"\n") if x.strip()]
    chars = int(counts.sum() - counts[128:192].sum())
    word_chars, n_symbols = chars - int(counts[WHITE].sum()), int(counts[list(SYMBOLS)].sum())
    n_repeat = repeated_words(codes)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * len(words)
    class_distance = word_distance = None
    own = class_histogram(counts)
    times = np.bincount(codes, minlength=len(number)) if words else codes
    if known:
        classes, common = known
        if chars >= MIN_CHARS_FOR_CLASSES:
            class_distance = distance(own, classes)
        if len(words) >= MIN_WORDS_FOR_COMMON and common:
            mine = np.array([times[number[w]] if w in number else 0 for w in common], float)
            word_distance = distance(mine, np.fromiter(common.values(), float)) if mine.any() else 1.0
    kept = (not base_failed and (class_distance or 0) <= MAX_CLASS_DISTANCE + CLASS_NOISE / max(chars, 1) ** 0.5
            and (word_distance or 0) <= MAX_WORD_DISTANCE + WORD_NOISE / len(words) ** 0.5)
    return (len(words), word_chars, n_symbols, len(lines) - len(set(lines)), n_repeat, base_failed, kept,
            class_distance, word_distance)


def with_verdict(docs: DataFrame, name: str = "verdict") -> DataFrame:
    """``docs`` (``text``, ``lang``) with a struct column of the VERDICT fields.

    A null text counts as empty and fails. A distance is null where the text
    is too short for it or its language has no reference. Every input row gives
    one row; other columns stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    references = language_references(docs)
    first = references.orderBy(F.desc("total"), "lang").limit(SENT_LANGUAGES).collect()  # of 500 words each at most
    sent = spark.sparkContext.broadcast({r.lang: reference(r.classes, r.common) for r in first})

    def columns(rows: list[tuple]) -> pa.Array:
        names = [x.split()[0] for x in VERDICT.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        found = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(found, kinds, strict=True)], names)

    @F.arrow_udf(VERDICT)
    def verdict(texts: pa.Array, langs: pa.Array) -> pa.Array:
        return columns([judge(t.as_py() or b"", sent.value.get(lang))
                        for t, lang in zip(texts, langs.to_pylist(), strict=True)])

    @F.arrow_udf(VERDICT)
    def verdict_of_joined(texts: pa.Array, classes: pa.Array, common: pa.Array) -> pa.Array:
        return columns([judge(t.as_py() or b"", reference(k.as_py(), w.as_py()) if k.is_valid else None)
                        for t, k, w in zip(texts, classes, common, strict=True)])

    text = F.col("text").cast("binary")
    if len(first) < SENT_LANGUAGES:
        return docs.withColumn(name, verdict(text, "lang"))
    # documents of the large languages aren't shuffled
    large = F.coalesce(F.col("lang").isin([r.lang for r in first]), F.lit(True))
    others = references.select(F.col("lang").alias("_lang"), "classes", "common")
    joined = docs.where(~large).join(others, F.col("lang") == F.col("_lang"), "left")
    return docs.where(large).withColumn(name, verdict(text, "lang")).unionByName(
        joined.withColumn(name, verdict_of_joined(text, "classes", "common")).select(*docs.columns, name))

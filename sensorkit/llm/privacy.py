"""Personal data: fixed patterns, and terms that give the found entities away.

Mail addresses, network addresses, card and phone numbers are found by
pattern. A term in the same text can reveal such an entity even when the entity is
masked: if the corpus hardly ever uses the term elsewhere, reading it tells
nearly as much as reading the entity. That is measured by the share of the
entity's information that the term carries, from how often documents of the
whole corpus hold the one, the other and both together. Terms above a
threshold are masked too, wherever they occur.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.words import hashed_words, mixed
from sensorkit.session import ensure_checkpoint_dir, ship_package

KINDS = ("email", "ip", "card", "phone", "term")
NEAR_WORDS = 8        # words on each side of an entity that make up its surroundings
MIN_CONTEXTS = 3      # different surroundings in which a term and an entity must meet
MIN_DISCLOSURE = 0.7  # share of the entity's information that a term may carry
FILTER_BITS = 24

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# an attempt inside a run of digits would only repeat the one at its start; a pattern that begins with a digit is found faster
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of each entity, by kind and start."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _hash(s: str) -> int:
    return xxhash.xxh64_intdigest(s.encode("utf-8", "replace")) - (1 << 63)


def blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with spaces in place of its entities."""
    parts, at = [], 0
    for start, end in sorted(s[1:] for s in spans):
        if end > at:
            parts += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join(parts) + text[at:]


@cache
def _letters() -> np.ndarray:
    """A number for each letter or digit, the same for upper and lower case, and 0 for other characters."""
    lower = np.zeros(0x110000, np.uint64)
    for code in range(len(lower)):
        c = chr(code)
        if c.isalnum():
            # both forms of the small sigma count as one
            lower[code] = ord({"\u0130": c, "\u03c2": "\u03c3"}.get(c, c.lower()))
    return mixed(lower)


def words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, hash`` of each run of letters and digits; case doesn't matter."""
    return hashed_words(np.frombuffer(text.encode("utf-32-le"), np.uint32), _letters())


def terms(text: str) -> Iterator[tuple[str, int, int, int]]:
    """``term, start, end, hash`` for each word that can reveal an entity."""
    starts, ends, hashes = words(text)
    for start, end, h in zip(starts.tolist(), ends.tolist(), hashes.view(np.int64).tolist(), strict=True):
        # a word beyond 40 characters isn't a term
        if 2 < end - start <= 40 and not (word := text[start:end]).isdigit():
            yield word.lower(), start, end, h


def surroundings(text: str, spans: list[tuple[str, int, int]],
                 near: list[tuple[str, int, int, int]]) -> list[tuple[int, int, int]]:
    """``entity, context, first`` for each entity and its different surroundings; ``first`` is 1 once per entity."""
    found: dict[tuple[int, int], int] = {}
    seen, starts = set(), [t[1] for t in near]
    for kind, start, end in spans:
        k = bisect_left(starts, start)
        entity = _hash(f"{kind}:{text[start:end].lower()}")
        context = _hash(" ".join(t[0] for t in near[max(0, k - NEAR_WORDS):k + NEAR_WORDS]))
        found.setdefault((entity, context), int(entity not in seen))
        seen.add(entity)
    return [(*key, first) for key, first in found.items()]


SPAN = "struct<kind: string, begin: bigint, end: bigint>"
NEAR = "struct<entity: bigint, context: bigint, first: bigint>"


def _term_filter(wanted: DataFrame) -> np.ndarray:
    """A bit for each value of the upper bits of ``term``, packed."""
    # one bit for each value of a term's upper bits: a fixed 2 MB, whatever the number of terms
    slot = f"shiftrightunsigned(term, {64 - FILTER_BITS})"
    pages = wanted.groupBy(F.expr(f"{slot} div 32768").alias("page")) \
        .agg(F.bitmap_construct_agg(F.expr(f"{slot} % 32768")).alias("bits")).collect()
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for p in pages:
        bitmap[p.page * 4096:(p.page + 1) * 4096] = np.frombuffer(p.bits, np.uint8)
    return bitmap


def _found(text: str, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, hash`` of the words outside of entities that the filter lets through."""
    starts, ends, hashes = words(blanked(text, entity_spans(text)))
    at = np.flatnonzero(bits[hashes >> np.uint64(64 - FILTER_BITS)])
    return starts[at], ends[at], hashes[at].view(np.int64)


def _term_counts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``term, n_docs``: documents of the corpus that hold each ``term`` of ``wanted`` outside of entities."""
    can = docs.sparkSession.sparkContext.broadcast(_term_filter(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(can.value, bitorder="little").view(bool)
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(set(_found(text.as_py(), bits)[2].tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                             ["term", "n"])

    partial = docs.where("text is not null").select("text").mapInArrow(count, "term bigint, n bigint")
    return partial.groupBy("term").agg(F.sum("n").alias("n_docs")).join(wanted, "term", "left_semi")


def _term_spans(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_hash, added``: where each text holds a ``term`` of ``wanted`` outside of entities."""
    can = docs.sparkSession.sparkContext.broadcast(_term_filter(wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(can.value, bitorder="little").view(bool)
        for batch in batches:
            rows = []
            for key, text in zip(batch["text_hash"].to_pylist(), batch["text"], strict=True):
                starts, ends, hashes = _found(text.as_py(), bits)
                rows += zip([key] * len(hashes), hashes.tolist(), starts.tolist(), ends.tolist(), strict=True)
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_hash", "term", "begin", "end"])

    spots = (docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text")
             .mapInArrow(search, "text_hash bigint, term bigint, begin bigint, end bigint").join(wanted, "term", "left_semi"))
    return spots.groupBy("text_hash").agg(
        F.array_sort(F.collect_set(F.struct(F.lit("term").alias("kind"), "begin", "end"))).alias("added"))


def personal_spans(docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """``doc_id, text_hash, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is an array of kind, begin and end (code points, end exclusive),
    by kind in the order of KINDS, then begin. A null text counts as empty. Repeated rows
    each give a row, and count as documents of their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)

    @F.arrow_udf(f"spans array<{SPAN}>, near array<{NEAR}>, terms array<bigint>")
    def find(texts: pa.Array) -> pa.Array:
        spans = [entity_spans(t.as_py() or "") for t in texts]
        held = [list(terms(blanked(t.as_py(), s))) if s else [] for t, s in zip(texts, spans, strict=True)]
        near = [surroundings(t.as_py(), s, h) if s else [] for t, s, h in zip(texts, spans, held, strict=True)]
        whole = pa.int64()
        span = pa.struct([("kind", pa.string()), ("begin", whole), ("end", whole)])
        word = pa.struct([(n, whole) for n in ("entity", "context", "first")])
        named = lambda rows, kind: [[dict(zip(kind.names, r, strict=True)) for r in row] for row in rows]
        return pa.StructArray.from_arrays([pa.array(named(spans, span), pa.list_(span)),
                                           pa.array(named(near, word), pa.list_(word)),
                                           pa.array([sorted({t[3] for t in h}) for h in held], pa.list_(whole))], ["spans", "near", "terms"])

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), find("text").alias("f")) \
        .select("doc_id", "text_hash", "f.*").checkpoint()
    total = max(1, found.count())
    # equal texts are counted once, with their number
    texts = found.where(F.size("near") > 0).groupBy("text_hash", "near", "terms").agg(F.count("*").alias("n"))
    near = texts.select("terms", "n", F.explode("near").alias("e")).select(
        "terms", "e.entity", "e.context", (F.col("n") * F.col("e.first")).alias("n")).checkpoint()
    holders = near.groupBy("entity", "context").agg(F.sum("n").alias("n")).groupBy("entity") \
        .agg(F.sum("n").alias("n_entity"), F.count("*").alias("contexts")) \
        .where(F.col("contexts") >= MIN_CONTEXTS).drop("contexts").checkpoint()
    pairs = near.join(holders, "entity", "left_semi").select("entity", "context", "n", F.explode("terms").alias("term")) \
        .groupBy("entity", "term", "context").agg(F.sum("n").alias("n")) \
        .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts")) \
        .where(F.col("contexts") >= MIN_CONTEXTS).checkpoint()
    counts = _term_counts(docs, pairs.select("term").distinct())
    told = F.log(F.col("together") * total / (F.col("n_docs") * F.col("n_entity")))
    revealing = (pairs.join(counts, "term").join(holders, "entity").where(F.col("n_entity") < total)
                 .where(told >= min_disclosure * F.log(total / F.col("n_entity"))).select("term").distinct().checkpoint())
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(_term_spans(docs, revealing), "text_hash", "left").select(
        "doc_id", "text_hash", F.concat("spans", F.coalesce("added", none)).alias("spans"))


def without_personal_data(docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """``docs`` with entities generalised to their kind and revealing terms removed from ``text``."""
    spans = (personal_spans(docs, min_disclosure).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
             .select(F.col("doc_id").alias("_private_id"), F.col("text_hash").alias("_private_hash"),
                     F.col("spans").alias("_private_spans")))

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            parts, end = [], 0
            for s in sorted(spans or (), key=lambda s: (s["begin"], -s["end"])):
                if s["begin"] >= end:
                    parts += [text[end:s["begin"]], "" if s["kind"] == "term" else f"[{s['kind'].upper()}]"]
                end = max(end, s["end"])
            out.append(text if text is None else "".join(parts) + text[end:])
        return pa.array(out, pa.string())

    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans["_private_id"])
                       & (F.xxhash64(docs["text"]) == spans["_private_hash"]), "left")
    return joined.select(*((mask(docs["text"], "_private_spans") if c == "text" else docs[c]).alias(c) for c in docs.columns))

"""Toxicity by a classifier chain.

One linear model per category, in a fixed order: each sees which telling words
and marks a text has and the probabilities that the models before it gave. So
that a later model learns from predictions as uncertain as those it will meet,
the earlier probabilities of its training rows are out-of-fold: each comes from
a model that hasn't seen the row. Training takes a bounded sample of labelled
documents; scoring covers all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.session import ensure_checkpoint_dir, ship_package

CATEGORIES = ("junk", "toxic")
SAMPLE_ROWS = 10_000    # labelled documents that the chain is trained on at most
FOLDS = 5
MIN_PROBABILITY = 0.5
MIN_EVIDENCE, MOST_TERMS = 4.5, 400  # standard errors that make a term telling; terms in a model
RIDGE, STEPS = 1.0, 12
TERMS = re.compile(rb"[a-z\x80-\xff]+|[^a-z0-9\x80-\xff\s]+").findall


def terms(text: bytes) -> set[bytes]:
    """The different words and runs of marks in a text, in lower case."""
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().encode()
    return set(TERMS(text.lower()))


@dataclass
class LinearModel:
    """Weights of telling terms, by hash, then of the probabilities before it, then a constant."""

    chosen: np.ndarray
    weights: np.ndarray

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(matrix @ self.weights, -30, 30)))


class Sample:
    """Labelled documents as the terms of all of them in one array."""

    def __init__(self, documents: list[np.ndarray]) -> None:
        self.size = len(documents)
        self.term, self.at = np.unique(np.concatenate(documents), return_inverse=True)
        self.row = np.repeat(np.arange(self.size), [len(d) for d in documents])

    def matrix(self, chosen: np.ndarray, before: np.ndarray) -> np.ndarray:
        """A column for each chosen term, each earlier probability, and ones."""
        column = np.full(len(self.term), -1)
        column[np.searchsorted(self.term, chosen)] = np.arange(len(chosen))
        cells = column[self.at]
        out = np.zeros((self.size, len(chosen)))
        out[self.row[cells >= 0], cells[cells >= 0]] = 1
        return np.hstack([out, before, np.ones((self.size, 1))])

    def telling(self, label: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Terms whose share differs between the two kinds of ``rows`` beyond chance."""
        yes, no = rows & (label == 1), rows & (label == 0)
        a = np.bincount(self.at[yes[self.row]], minlength=len(self.term))
        b = np.bincount(self.at[no[self.row]], minlength=len(self.term))
        n, m = max(1, yes.sum()), max(1, no.sum())
        share = (a + b + 1) / (n + m + 2)
        evidence = np.abs(a / n - b / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
        best = np.argsort(-evidence, kind="stable")[:MOST_TERMS]
        return np.sort(self.term[best[(evidence[best] >= MIN_EVIDENCE) & (a + b >= 5)[best]]])

    def fit(self, label: np.ndarray, before: np.ndarray, rows: np.ndarray) -> LinearModel:
        """Logistic regression by Newton steps with a ridge penalty."""
        chosen = self.telling(label, rows)
        x, y = self.matrix(chosen, before)[rows], label[rows]
        model = LinearModel(chosen, np.zeros(x.shape[1]))
        for _ in range(STEPS):
            p = model.probability(x)
            slope = x.T @ (y - p) - RIDGE * model.weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(x.shape[1])
            model.weights = model.weights + np.linalg.solve(curve, slope)
        return model


def train_chain(documents: list[np.ndarray], labels: np.ndarray) -> list[LinearModel]:
    """A model for each column of ``labels``; ``documents`` are the term hashes of each row."""
    sample, models = Sample(documents), []
    # copies of a text share a fold
    fold = np.array([int(np.bitwise_xor.reduce(d)) % FOLDS if len(d) else 0 for d in documents])
    before = np.zeros((sample.size, 0))
    everything = np.ones(sample.size, bool)
    for label in labels.T:
        models.append(sample.fit(label, before, everything))
        unseen = np.zeros(sample.size)
        for f in np.unique(fold):
            part = sample.fit(label, before, fold != f)
            unseen[fold == f] = part.probability(sample.matrix(part.chosen, before)[fold == f])
        before = np.hstack([before, unseen[:, None]])
    return models


def _hashes(found: set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
             sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``p_<category>`` for each category and ``is_toxic`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and the categories as 0 or 1; rows with a null in
    any of them are ignored, and of repeated ids the highest labels count. At
    most ``sample_rows`` labelled documents, in hash order, train the chain.
    ``is_toxic`` goes by the last category. A null text counts as empty.
    Without any labelled document the probabilities are null and nothing is
    toxic.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    known = labels.select("doc_id", *categories).dropna().groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
    chosen = known.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(sample_rows)

    @F.arrow_udf("array<bigint>")
    def term_hashes(column: pa.Array) -> pa.Array:
        return pa.array([_hashes(terms(t.as_py())).view(np.int64) for t in column], pa.list_(pa.int64()))

    sample = (texts.join(F.broadcast(chosen), "doc_id")  # at most sample_rows rows
              .dropDuplicates(["doc_id"]).select(term_hashes("text").alias("terms"), *categories).toArrow())
    if not len(sample):
        return texts.select("doc_id", *(F.lit(None).cast("double").alias(f"p_{c}") for c in categories),
                            F.lit(False).alias("is_toxic"))
    documents = [t.values.to_numpy().view(np.uint64) for t in sample["terms"]]
    models = train_chain(documents, np.column_stack([sample[c].to_numpy() for c in categories]).astype(float))
    every = np.unique(np.concatenate([m.chosen for m in models]))
    place = {int(h): k for k, h in enumerate(every)}
    columns = [np.searchsorted(every, m.chosen) for m in models]

    @F.arrow_udf(", ".join(f"p_{c} double" for c in categories))
    def score(column: pa.Array) -> pa.Array:
        has = np.zeros((len(column), len(every)))
        known_terms: dict[bytes, int] = {}
        for row, text in enumerate(column):
            for t in terms(text.as_py()):
                k = known_terms.get(t)
                if k is None:
                    if len(known_terms) > 300_000:
                        known_terms.clear()
                    k = known_terms[t] = place.get(xxhash.xxh64_intdigest(t), -1)
                if k >= 0:
                    has[row, k] = 1
        before = np.zeros((len(column), 0))
        for model, own in zip(models, columns, strict=True):
            p = model.probability(np.hstack([has[:, own], before, np.ones((len(column), 1))]))
            before = np.hstack([before, p[:, None]])
        return pa.StructArray.from_arrays([pa.array(p) for p in before.T], [f"p_{c}" for c in categories])

    return texts.select("doc_id", score("text").alias("p")).select(
        "doc_id", "p.*", (F.col(f"p.p_{categories[-1]}") >= MIN_PROBABILITY).alias("is_toxic"))

"""Stretches of a text that repeat with a fixed period, by a dictionary of basic factors.

Every stretch of 1, 2, 4, 8... words of a text gets a number, equal numbers for
equal stretches; the numbers of one length are made from pairs of the length
before. Where a stretch of ``length`` words comes again after ``length`` words or
fewer, that distance is a period. Places next to each other with the same
distance form one run, which is as long as the period holds on both sides. A
period is looked for at the smallest power of two that isn't below it, so each
run is found once, with its smallest period.

Texts are handled many at a time: a word's number holds its text's, so stretches
of different texts never match, and stretches that don't repeat within their text
drop out at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.session import ship_package

MIN_WORDS = 24     # shortest run
MIN_REPEATS = 3    # fewest repeats of the period in a run
WORDS_AT_ONCE = 1 << 20
RUN = "struct<start: bigint, length: bigint, period: bigint>"
RESULT = f"struct<n_words: bigint, runs: array<{RUN}>, collapsed: string>"


def _numbered(keys: np.ndarray) -> np.ndarray:
    """A number for each key, equal for equal ones, and -1 for a key that comes once."""
    _, numbers, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(counts[numbers] > 1, numbers, -1)


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """``start, length, period`` of every run in an array of word numbers, by start and period.

    A run can't be extended without breaking its period, which is the smallest
    it has. ``min_repeats`` is 3 or more: below that a run could be shorter
    than the stretch that proposes it.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats is 3 or more")
    found = [np.empty((0, 3), np.int64)]
    factors = _numbered(words)
    places = np.flatnonzero(factors >= 0)
    size = 1
    while len(places):
        numbers = factors[places]
        order = np.argsort(numbers, kind="stable")  # by number, then place
        here, there = places[order[:-1]], places[order[1:]]
        distance = there - here
        near = (numbers[order[:-1]] == numbers[order[1:]]) & (distance <= size) & (2 * distance > size)
        at = np.argsort(here[near])
        here, distance = here[near][at], distance[near][at]
        if len(here):
            breaks = np.flatnonzero((np.diff(here) != 1) | (np.diff(distance) != 0))
            first, last = np.r_[0, breaks + 1], np.r_[breaks, len(here) - 1]
            period = distance[first]
            length = here[last] - here[first] + period + size
            enough = length >= np.maximum(min_words, min_repeats * period)
            found.append(np.stack([here[first], length, period], axis=1)[enough])
        # two neighbouring stretches make one of twice the size
        places = places[places + size < len(factors)]
        second = factors[places + size]
        places, second = places[second >= 0], second[second >= 0]
        numbers = _numbered(factors[places] * len(words) + second)
        factors = np.full(len(words), -1)
        factors[places] = numbers
        places = places[numbers >= 0]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _portions(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in portions of about WORDS_AT_ONCE words."""
    portion, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()  # splits at ASCII white space only
        if portion and size + len(words) > WORDS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(words)
        size += len(words)
    if portion:
        yield portion


def _of_portion(texts: list[list[bytes]], min_words: int, min_repeats: int) -> pa.Array:
    known: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    starts = np.r_[0, np.cumsum(sizes)]
    numbers = np.array([known.setdefault(w, len(known)) for words in texts for w in words], np.int64)
    numbers += np.repeat(np.arange(len(texts)), sizes) * len(known)
    runs = periodic_runs(numbers, min_words, min_repeats)
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    collapsed = []
    borders = np.searchsorted(text, np.arange(len(texts) + 1))
    for k, words in enumerate(texts):
        own = runs[borders[k]:borders[k + 1]]
        if len(own):
            keep = np.ones(len(words), bool)
            for start, length, period in own - [starts[k], 0, 0]:
                keep[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        collapsed.append(b" ".join(words))
    columns = [runs[:, 0] - starts[text], runs[:, 1], runs[:, 2]]
    found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(borders, pa.int32()), found),
         pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])


def with_periodic_runs(docs: DataFrame, text: str = "text", name: str = "periodic", min_words: int = MIN_WORDS,
                       min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with a struct column: ``n_words``, ``runs`` and the ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0. A run of
    ``start, length, period`` words has ``min_words`` words and ``min_repeats``
    periods at least. The collapsed text keeps a run's first period only, and
    joins the words that stay by one space. A null text counts as empty and has
    no run; rows with equal ids or texts are handled one by one.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        parts = [_of_portion(portion, min_words, min_repeats) for portion in _portions(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
             ("collapsed", pa.string())]))

    return docs.withColumn(name, find(F.col(text)))

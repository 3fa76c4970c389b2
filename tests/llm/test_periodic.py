"""Periodic runs against a plain search of all starts and periods."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorkit.llm import periodic as P


def plain_runs(words, min_words, min_repeats):
    """All maximal runs, trying every period at every place."""
    n, found = len(words), {}
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)), max_size=6),
       st.integers(1, 24), st.integers(3, 4))
def test_runs_equal_a_plain_search(parts, min_words, min_repeats):
    words = [w for part, times in parts for w in part * times]
    got = P.periodic_runs(np.array(words, np.int64), min_words, min_repeats)
    assert [tuple(r) for r in got.tolist()] == plain_runs(words, min_words, min_repeats)


def test_fewer_repeats_are_refused():
    with pytest.raises(ValueError):
        P.periodic_runs(np.zeros(9, np.int64), 1, 2)


def test_column(make_docs):
    texts = ["", None, " \n\t ", "one two three", "a b c " * 10 + "tail", "x " + "ü\xa0b " * 24, "w " * 100_000,
             "a b c " * 10 + "tail", "in " + " ".join(f"w{k} w{k}" for k in range(40)), "k " * 12 + "l " * 12]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, "z " * 30)]
    docs = make_docs([(k, t, "periodic", None, None) for k, t in rows])
    got = P.with_periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for (k, text), r in zip(rows, sorted(got, key=lambda r: (r.doc_id is None, r.doc_id)), strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        found = [tuple(x) for x in r.periodic.runs]
        expected = plain_runs(words, 24, 3) if len(words) < 1000 else [(0, 100_000, 1)]
        assert (k, r.periodic.n_words, found) == (r.doc_id, len(words), expected)
        gone = {i for s, n, p in found for i in range(s + p, s + n)}
        assert r.periodic.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert P.with_periodic_runs(make_docs([])).collect() == []


def test_portions_hold_whole_texts(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(P, "WORDS_AT_ONCE", 5)
    texts = ["a a a", "a a a", "b " * 9, "", "c"]
    portions = list(P._portions(pa.array(texts)))
    assert [len(p) for p in portions] == [1, 1, 1, 2]
    assert [len(w) for p in portions for w in p] == [3, 3, 9, 0, 1]

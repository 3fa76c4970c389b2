"""Repeated passages against a brute-force version over all windows."""

from __future__ import annotations

import random

import pytest

from sensorkit.llm import repeats as R


def plain(rows):
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        if doc is not None:
            for k in range(len(raw) - 49):
                w = raw[k:k + 50]
                first[w] = min(doc, first.get(w, doc))
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - 49):
            if doc is not None and first[raw[k:k + 50]] < doc:
                gone[k:k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches", [1, 3])
def test_equals_brute_force(make_docs, batches):
    rng = random.Random(8)
    words = ["the", "of", "ü", "stone", "aaaaaaaa", "river bank", "1"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(rng.randint(6, 40)) for _ in range(12)]
    rows = [(k * 37 % 101, text(rng.randint(0, 30)) + rng.choice(shared) + text(rng.randint(0, 9)) + rng.choice(shared))
            for k in range(80)]
    rows += [(200 + k, rows[k][1]) for k in range(5)] + [(300, "a" * 400), (301, "a" * 130), (302, "b" * 49), (303, "b" * 49)]
    rows += [(400, None), (401, ""), (None, rows[0][1]), (5, rows[3][1]), (5, rows[3][1])]
    got = sorted((tuple(r[:4]) + (bytes(r[4]),) for r in R.without_repeats(make_docs(rows), batches).collect()), key=str)
    assert got == plain(rows)


@pytest.mark.parametrize("batches", [1, 3])
def test_texts_longer_than_a_stretch(make_docs, batches):
    """Texts give the same runs wherever they lie among others, so that none loses bytes of its own."""
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz    "
    texts = ["".join(rng.choices(letters, k=n)) for n in (150_000, 700, 150_000, 40_000, 65_536, 90, 30_000, 66_000)]
    rows = list(enumerate(texts)) + [(10, texts[2][70_000:70_300] + texts[1]), (11, texts[0][60_000:80_000]), (12, texts[4][1:])]
    docs = make_docs(rows[::-1]).coalesce(1)
    got = sorted((tuple(r[:4]) + (bytes(r[4]),) for r in R.without_repeats(docs, batches).collect()), key=str)
    assert got == plain(rows)


def test_empty_table(make_docs):
    assert R.without_repeats(make_docs([])).collect() == []

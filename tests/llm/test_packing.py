"""Packing against the tokenizer's own library and the least number of sequences possible."""

from __future__ import annotations

import os
import sys
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from sensorkit.llm import packing as P

TEXTS = ["", None, "Hello  world's  end\n\n\tI'll go ", "über 東京 🙂🙂 a\x00b\x1c\x85 c", "a <|endoftext|> b<|endoftext|>", "x" * 50_000,
         " " * 20_000, "== -- " * 3000, "word " * 2047, "word " * 2048, "word " * 4095, "word " * 4096]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_library(library):
    own = P.encoding(os.environ["TOKENIZER_DIR"])
    known = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cn", "Cs", "Co")]
    texts = [t or "" for t in TEXTS] + ["a".join(known[k:k + 500]) for k in range(0, len(known), 500)]
    for text in texts:
        assert own.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids, repr(text[:40])


def check(rows, size):
    """Every sequence is filled from 0 without gaps, up to ``size`` at most."""
    held = defaultdict(list)
    for sequence, offset, length in rows:
        held[sequence].append((offset, length))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(held)


@pytest.mark.parametrize("low, high, number, spare", [(1, 2048, 5000, 80), (100, 900, 5000, 12), (1, 60, 9000, 0), (1100, 2048, 900, None), (700, 700, 99, None)])
def test_plan_wastes_little(low, high, number, spare):
    lengths = np.random.default_rng(7).integers(low, high + 1, number)
    plan = P.Plan(np.bincount(lengths, minlength=2049))
    rows = [(s + k, offset, length) for length, _, times, s, offset in plan.placed for k in range(times)]
    assert Counter(length for _, _, length in rows) == Counter(lengths.tolist())
    used = check(rows, 2048)
    assert used == plan.sequences
    least = -(-lengths.sum() // 2048) if spare is not None else {1100: number, 700: -(-number // 2)}[low]
    assert used <= least + (spare or 0)


def test_fit_is_the_nearest_to_the_counts():
    patterns = P.full_patterns(np.arange(1, 13), 12)
    assert (patterns.sum(axis=1) == 12).all() and len(patterns) == 1 + 6 + 12
    counts = np.zeros(13)
    counts[[6, 4, 12]] = 20, 30, 5
    repeats = P.fitted_repeats(patterns, counts)
    made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), 13)[1:]
    assert (repeats >= 0).all() and np.allclose(made, counts[1:], atol=0.2)


def test_pieces_hold_every_token_once(make_docs, library, monkeypatch):
    monkeypatch.setattr(P, "NUMBERED_ROWS", 7)
    rows = list(enumerate(TEXTS)) + [(100 + k, f"copy of a text {k % 3}") for k in range(60)] + [(None, "a b"), (0, "")]
    got = P.packed(make_docs(rows)).collect()
    check([(r.sequence_id, r.offset, r.length) for r in got], 2048)
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    docs = Counter()
    for k, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        first = (len(ids) - 1) % 2048 + 1
        for n, stop in enumerate(range(first, len(ids) + 1, 2048)):
            part = ids[max(0, stop - 2048):stop]
            docs[k, n, stop - len(part), len(part), zlib.crc32(np.array(part, "<u4")), tuple(part)] += 1
    assert docs == Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in got)
    assert P.packed(make_docs([])).collect() == []

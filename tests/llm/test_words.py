"""Words and their hashes against a plain pattern."""

from __future__ import annotations

import random
import re
import time

from sensorkit.llm import privacy as P


def test_words_equal_a_plain_pattern():
    rng = random.Random(3)
    parts = ["a", "B", "ab", "É", "é", "ß", "_", " ", "-", "7", "ΟΔΟΣ", "οδος", "İs", "is", "中文", "😀", "\n", "x" * 70_000]
    known = {}
    for _ in range(400):
        text = "".join(rng.choices(parts, [9] * 17 + [1], k=rng.randint(0, 30)))
        starts, ends, hashes = P.words(text)
        assert list(zip(starts, ends)) == [m.span() for m in re.finditer(r"[^\W_]+", text)]
        for a, b, h in zip(starts, ends, hashes.tolist()):
            assert known.setdefault(text[a:b].lower().replace("ς", "σ"), h) == h
    assert len(set(known.values())) == len(known) > 500


def test_many_entities_take_time_in_proportion():
    text = "Quillon has 10.0.0.1 and "  # made up for the test
    start = time.process_time()
    found = list(P.terms(P.blanked(text * 100_000, P.entity_spans(text * 100_000))))
    assert len(found) == 300_000 and found[-3][:3] == ("quillon", 2_499_975, 2_499_982)
    assert time.process_time() - start < 20

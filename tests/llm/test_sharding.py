"""Shards: equal counts, gapless slots, equal texts together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from sensorkit.llm import sharding as S


@pytest.mark.parametrize("hot", [0, 1000])
def test_counts_slots_and_groups(make_docs, hot):
    rows = [(k, f"text {k % 500}" if k < 1000 else f"single {k}") for k in range(2203)]
    rows += [(5000 + k, "the same") for k in range(hot)] + [(7, None), (7, None), (None, ""), (8, "ü")]
    got = S.balanced_shards(make_docs(rows)).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in rows)
    assert texts == Counter((r.doc_id, r.size, r.text_crc32) for r in got)
    where = defaultdict(Counter)
    for r in got:
        where[r.text_crc32][r.shard] += 1
    pairs = [len(where[zlib.crc32(f"text {k}".encode())]) for k in range(500)]
    assert sum(n == 1 for n in pairs) > 450  # by chance an eighth would be together
    if hot:  # needs two and a half shards
        assert sum(n for _, n in where[zlib.crc32(b"the same")].most_common(4)) > 0.9 * hot


def test_empty_and_few(make_docs):
    assert S.balanced_shards(make_docs([])).collect() == []
    assert sorted(r.shard for r in S.balanced_shards(make_docs([(1, "a"), (2, "a"), (3, "b")])).collect()) == [0, 1, 2]

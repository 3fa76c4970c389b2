"""Near-copy groups against a brute-force version over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from sensorkit.llm import near_copies as N


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                root[find(i)] = find(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[find(i)] = min(doc, ids.get(find(i), doc))
    return sorted(((doc, f"{prints[i]:016x}", ids.get(find(i))) for i, (doc, _) in enumerate(rows)), key=str)


def test_groups_equal_brute_force(make_docs):
    rng = random.Random(5)
    words = ["a", "Of", "the", "tree", "Éa", "walk", "stone", "　", "x y", "river", "blue"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    near = [t.replace("tree", "trees", 1) for t in base] + [t + " end" for t in base]
    rows = [(k * 7 % 1009, t) for k, t in enumerate(base + near)]
    rows += [(2000, None), (2001, ""), (2002, " \t\n"), (5, base[0]), (5, base[0]), (None, base[1]), (2003, "one two")]
    got = sorted((tuple(r) for r in N.near_copy_groups(make_docs(rows)).collect()), key=str)
    assert got == plain_groups(rows)


@pytest.mark.parametrize("node_rows", [8, 4096])
def test_index_finds_what_all_pairs_connect(spark, node_rows):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 20, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (600, 3), np.uint64), axis=1)
    bits = np.unique(np.r_[centres, rng.choice(centres, 600) ^ flips, rng.integers(0, 2**63, 300, np.uint64)])
    frame = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits BIGINT")
    got = N.connected_components(N.fingerprint_links(frame, 3, node_rows)).collect()
    i, j = np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3, 1))
    a, b = N.star_links(bits, i, j)
    expected = dict(zip(a.view(np.int64).tolist(), b.view(np.int64).tolist(), strict=True))
    groups = {}
    for r in got:
        groups.setdefault(r.root, set()).add(r.node)
    wanted = {}
    for node, root in expected.items():
        wanted.setdefault(root, {root}).add(node)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_empty_table_and_clashing_columns(spark, make_docs):
    assert N.near_copy_groups(make_docs([])).collect() == []
    odd = spark.createDataFrame([(1, "a b c", "x", 3), (2, "a b c", None, None)],
                                "doc_id BIGINT, text STRING, bits STRING, component_id INT")
    assert {r.component_id for r in N.near_copy_groups(odd).collect()} == {1}


def test_long_chain_is_one_component(spark):
    links = spark.range(60).selectExpr("id a", "id + 1 b")
    assert N.connected_components(links).select("root").distinct().count() == 1

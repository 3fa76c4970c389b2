"""The manifest against a plain tree built row by row."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sensorkit.llm import manifest as M

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves):
    """The root, and each leaf's siblings (left, right) level by level."""
    paths, under = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        for k, ids in enumerate(under):
            first = k - k % 8
            level = ("".join(leaves[first:k]), "".join(leaves[k + 1:first + 8]))
            for leaf in ids:
                paths[leaf].append(level)
        under = [sum(under[k:k + 8], []) for k in range(0, len(under), 8)]
        leaves = [sha(*leaves[k:k + 8]) for k in range(0, len(leaves), 8)]
    return leaves[0], paths


def plain_manifest(rows):
    def by_lang(r):
        return (r[2] is not None, (r[2] or "").encode())
    rows = sorted(rows, key=lambda r: (by_lang(r), r[0] is not None, r[0] or 0, plain_leaf(r)))
    trees = [(list(g)) for _, g in groupby(rows, by_lang)]
    built = [plain_tree([plain_leaf(r) for r in tree]) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in built])
    return sorted((str(r[0]), plain_leaf(r), subroot, root, path + up)
                  for tree, (subroot, paths), up in zip(trees, built, above, strict=True)
                  for r, path in zip(tree, paths, strict=True))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 600, "de": 65, "": 9, None: 17, "ü": 1, "z": 64},
                                   {f"l{k}": k % 11 + 1 for k in range(70)}])
def test_equals_a_plain_tree(spark, sizes):
    rows, k = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            k += 7
            rows.append((k % 1009, "web" if k % 3 else None, lang, k if k % 5 else None, f"Täxt {k}" if k % 4 else None))
    if k > 100:
        rows += rows[:20] + [(None, None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING")
    docs = docs.withColumn("node", F.lit("clash")).withColumn("place", F.lit(1)).repartition(5)
    got = M.manifest(docs, COLUMNS, "lang", "doc_id", {"folded": M.leaf_hash(*COLUMNS)})
    got = got.withColumn("folded", M.fold(F.col("folded"), F.col("path"))).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got) == plain_manifest(rows)


def test_changed_row_and_empty_table(make_docs):
    docs = make_docs([(k, f"Text {k}", "en", "web", 6) for k in range(20)])
    changed = M.leaf_hash("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") != 3, F.col("text")).otherwise("text 3"))
    rows = M.manifest(docs, COLUMNS, "lang", "doc_id", {"now": changed})
    wrong = rows.where(M.fold(F.col("now"), F.col("path")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [3]
    assert M.manifest(make_docs([]), COLUMNS, "lang", "doc_id").collect() == []

"""Line numbers of text files that many tasks read in parts, and a caller's table function."""

from __future__ import annotations

import os

import pytest

from sensorkit.functions.udf import register_table_function


@pytest.fixture()
def small_parts(spark):
    """Files are cut into parts of 500 bytes."""
    conf = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": "10"}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k in conf:
        spark.conf.unset(k)


@pytest.fixture()
def files(tmp_folder):
    """Made-up reading files: odd names, empty and malformed lines, carriage returns, no last line feed."""
    lines = {"b/x 1+1%.csv": [f"k{n},{n},{n}.5\r" if n % 7 else "" for n in range(300)], "a.csv": ["head,time,value", "k,1,2", "a\rb,3,4"],
             "b/empty.csv": [], "ü.csv": ["k,5,NaN"]}
    for name, held in lines.items():
        os.makedirs(os.path.dirname(f"{tmp_folder}/in/{name}"), exist_ok=True)
        with open(f"{tmp_folder}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(held) + ("\n" if len(held) > 3 else ""))
    return f"{tmp_folder}/in", {(name, n): text for name, held in lines.items() for n, text in enumerate(held, 1)}


def test_table_function_of_the_caller(spark):
    def halves(text, times):
        for k in range(times):
            yield text[:len(text) // 2], k, None
    register_table_function(spark, "halves", halves, "half STRING, k INT, nothing DOUBLE")
    got = spark.sql("SELECT t.s, h.* FROM VALUES ('abcd', 2), ('x', 0), ('yz', 1) t(s, n), LATERAL halves(t.s, t.n) h")
    assert got.columns == ["s", "half", "k", "nothing"]
    assert sorted(map(tuple, got.collect())) == [("abcd", "ab", 0, None), ("abcd", "ab", 1, None), ("yz", "y", 0, None)]

"""Small documents and a local session for the corpus operators."""

from __future__ import annotations

import pytest

from sensorkit.session import build_session

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="sensorkit-llm-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` or longer rows."""
    def make(rows, ddl=DOCUMENTS):
        full = [tuple(r) + (None,) * (5 - len(r)) if ddl == DOCUMENTS else tuple(r) for r in rows]
        return spark.createDataFrame(full, ddl)
    return make

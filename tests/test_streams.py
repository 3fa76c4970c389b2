"""Streams: a job stopped part-way and restarted from its checkpoint must end
with the same result as one run over all input, and as the batch job.

The input is split into files in arrival order; the first run sees only the
first files, then the rest arrive and the job resumes.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorkit.plans.stream_jobs import resumable_jump_alerts_at
from sensorkit.plans.stream_sql import RESUMABLE_JUMP_ALERTS_SQL
from sensorkit.sinks.tables import KeyedTable
from sensorkit.sources.tables import LINES_DDL, READINGS_DDL, stream_parquet
from sensorkit.streaming import jobs as S
from tests.conftest import duck
from tests.frames import diff_rows, rows_of


def _split_into(folder_in: str, table: str, out: str, parts: int, by_path: bool = False) -> list[str]:
    """Write the table as ``parts`` files in arrival order, with rising times."""
    t = pq.read_table(os.path.join(folder_in, f"{table}.parquet"))
    os.makedirs(out, exist_ok=True)
    files = []
    if by_path:
        paths = sorted(set(t.column("path").to_pylist()))
        chunks = [[p for i, p in enumerate(paths) if i % parts == k] for k in range(parts)]
        import pyarrow.compute as pc
        pieces = [t.filter(pc.is_in(t.column("path"), value_set=__import__("pyarrow").array(c)))
                  for c in chunks if c]
        pieces.sort(key=lambda p: min(p.column("path").to_pylist()))
    else:
        n = t.num_rows
        step = (n + parts - 1) // parts
        pieces = [t.slice(i, step) for i in range(0, n, step)]
    for i, piece in enumerate(pieces):
        f = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(piece, f)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(f)
    return files


def _stage(files: list[str], watched: str, upto: int) -> None:
    os.makedirs(watched, exist_ok=True)
    for f in files[:upto]:
        dst = os.path.join(watched, os.path.basename(f))
        if not os.path.exists(dst):
            with open(f, "rb") as a, open(dst, "wb") as b:
                b.write(a.read())
            st = os.stat(f)
            os.utime(dst, (st.st_atime, st.st_mtime))


def test_key_counts_resume_from_checkpoint(spark, odd_dir, tmp_folder):
    files = _split_into(odd_dir, "readings", f"{tmp_folder}/src", 4)
    watched, table = f"{tmp_folder}/in", KeyedTable(f"{tmp_folder}/counts", ["field_1"])
    for upto in (2, 4):
        _stage(files, watched, upto)
        stream = S.unique_by_arrival(stream_parquet(spark, watched, READINGS_DDL, 1))
        stream = stream.where(F.col("field_1").isNotNull())
        S.start_keyed_counts(stream, "field_1", table, f"{tmp_folder}/ckpt").awaitTermination()
    expected = duck(odd_dir).execute(
        "SELECT field_1, count(DISTINCT seq) FROM readings WHERE field_1 IS NOT NULL GROUP BY 1").fetchall()
    problem = diff_rows(rows_of(table.read(spark)), [tuple(r) for r in expected])
    assert problem is None, problem


def test_word_counts_resume_from_checkpoint(spark, small_dir, tmp_folder):
    files = _split_into(small_dir, "text_lines", f"{tmp_folder}/src", 3, by_path=True)
    watched, table = f"{tmp_folder}/in", KeyedTable(f"{tmp_folder}/words", ["word"])
    for upto in (1, 3):
        _stage(files, watched, upto)
        words = S.stream_words(stream_parquet(spark, watched, LINES_DDL, 1))
        S.start_keyed_counts(words, "word", table, f"{tmp_folder}/ckpt").awaitTermination()
    from sensorkit.plans.stream_sql import STREAMING_WORD_COUNT_SQL
    expected = duck(small_dir).execute(STREAMING_WORD_COUNT_SQL).fetchall()
    problem = diff_rows(rows_of(table.read(spark)), [tuple(r) for r in expected])
    assert problem is None, problem


@pytest.mark.parametrize("first", [1, 2])
def test_jump_alerts_resume_from_checkpoint(spark, odd_dir, tmp_folder, first):
    files = _split_into(odd_dir, "reading_lines", f"{tmp_folder}/src", 3, by_path=True)
    watched, base = f"{tmp_folder}/in", f"{tmp_folder}/job"
    for upto in (first, len(files)):
        _stage(files, watched, upto)
        result = resumable_jump_alerts_at(spark, stream_parquet(spark, watched, LINES_DDL), base)
    expected = duck(odd_dir).execute(RESUMABLE_JUMP_ALERTS_SQL).fetchall()
    problem = diff_rows(rows_of(result), [tuple(r) for r in expected])
    assert problem is None, problem

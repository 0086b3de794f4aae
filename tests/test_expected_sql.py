"""Every job that has expected-result SQL beside its code returns what that
SQL returns in DuckDB, on the regular tables and on the odd copy (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

import forgepulse
from forgepulse.plans import activity, maintenance, messages, questions, stored
from forgepulse.streaming import jobs
from tests.compare import duck, spark_rows, sql_rows

MODULES = (questions, stored, activity, messages, maintenance, jobs)
SQL_FILES = sorted(Path(forgepulse.__file__).parent.rglob("*.sql"))


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_expected_sql(spark, data_dir, folder, sql_file):
    root = f"{data_dir}/{folder}"
    got = spark_rows(job(sql_file.stem)(spark, root))
    want = sql_rows(duck(root), sql_file.read_text())
    assert len(got) == len(want)
    assert got == want

"""Every job that has reference SQL returns the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables; results are compared as
multisets of rows with a relative tolerance on floating point values.  The
small scale and the odd-row tables (nulls, repeated rows, repeated keys)
both run.
"""

from __future__ import annotations

import importlib

import pytest

from compare import compare_rows, duckdb_rows
from tessera.plans.sql import load_sql

JOB_MODULES = [importlib.import_module(f"tessera.jobs.{m}")
               for m in ("rental", "reports", "houses", "churn", "loads", "streams")]
REFERENCE_SQL = load_sql()


def job_for(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_sql_has_a_job():
    for name in REFERENCE_SQL:
        assert callable(job_for(name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    from conftest import data_root
    base = f"{data_root()}/{folder}"
    df = job_for(name)(spark, base)
    rows = df.collect()
    ref_cols, ref_rows = duckdb_rows(base, REFERENCE_SQL[name])
    problems = compare_rows(df.columns, rows, ref_cols, ref_rows)
    assert not problems, "\n".join(problems)
    if folder == "odd":
        # Two empty results would agree; the odd tables give every query rows.
        assert rows, f"{name} returned no rows"

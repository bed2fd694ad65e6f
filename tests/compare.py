"""Row-set comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["actor", "address", "category", "customer", "film", "film_actor", "film_category",
          "houses", "inventory", "payment", "rental", "renter", "store",
          "subscribers"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table of ``base_dir`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dt.timedelta):
        return value.total_seconds()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), v if isinstance(v, (int, float)) else str(v))
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _rounded(row, digits: int = 6):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(float(f"{v:.{digits}g}"))
        else:
            out.append(v)
    return tuple(out)


def compare_rows(spark_cols: list[str], spark_rows: list, ref_cols: list[str], ref_rows: list,
                 rel: float = 1e-6) -> list[str]:
    """Differences between two results taken as multisets of rows; empty when they agree."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}")
    got = sorted((_norm(tuple(r)) for r in spark_rows), key=lambda r: _sort_key(_rounded(r)))
    want = sorted((_norm(tuple(r)) for r in ref_rows), key=lambda r: _sort_key(_rounded(r)))
    bad = 0
    for g, w in zip(got, want):
        if not _close(g, w, rel):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {g} vs {w}")
    if bad > 3:
        problems.append(f"... {bad} rows differ in all")
    return problems

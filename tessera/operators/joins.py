"""Join helpers: null-safe key joins and attaching one-row results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; one copy of each key is kept."""
    keys = list(keys)
    if not keys:
        return attach_row(left, right)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_rk_{k}" for k in keys])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row result (a global aggregate) to every row.

    ``one_row`` must be a global aggregate or otherwise hold exactly one row,
    so broadcasting it is bounded whatever the data size.
    """
    return df.crossJoin(F.broadcast(one_row))


def exclude_not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is NOT IN ``other.other_col``, with SQL's NULL rules.

    Against an empty ``other`` every row is kept, NULLs included.  Otherwise a
    NULL ``col`` is dropped, and one NULL among the excluded values empties
    the result (``x NOT IN (.., NULL)`` is never true).  The exclusion is an
    anti join on distinct values; the counts that decide the NULL cases are
    a one-row aggregate attached by broadcast.
    """
    values = other.select(F.col(other_col).alias("_v"))
    counts = values.agg(F.count(F.lit(1)).alias("_n"),
                        F.count_if(F.col("_v").isNull()).alias("_nulls"))
    unmatched = df.where(F.col(col).isNotNull()).join(
        values.where(F.col("_v").isNotNull()).distinct(), F.col(col) == F.col("_v"), "left_anti")
    candidates = unmatched.unionByName(df.where(F.col(col).isNull()))
    keep = (F.col("_n") == 0) | ((F.col("_nulls") == 0) & F.col(col).isNotNull())
    return attach_row(candidates, counts).where(keep).drop("_n", "_nulls")

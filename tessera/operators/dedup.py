"""Version merging and duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | Sequence[str], order_col: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Each carried column is ``max_by(column, order_col)`` per key, so the
    shuffle on the key is preceded by a map-side partial aggregate, and a
    column that later steps do not use is dropped from the aggregate and from
    the Parquet scan.  Rows that tie on ``(key, order_col)`` must be
    identical copies, so the columns of one result row come from one version.
    ``columns`` limits the carried columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys and c != order_col]
    latest = [F.max_by(F.col(c), F.col(order_col)).alias(c) for c in cols]
    return df.groupBy(*keys).agg(F.max(order_col).alias(order_col), *latest)


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are identical copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def first_by_key(df: DataFrame, key: str, order_cols: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Per key, the fields of the row that sorts first by ``order_cols``.

    The distributed form of a first-row lookup: a partial min aggregate per
    key instead of scanning the table once per key.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order_cols],
                            *[F.col(c).alias(f"_v_{c}") for c in columns])).alias("_first")
    out = df.groupBy(key).agg(packed)
    return out.select(key, *[F.col(f"_first._v_{c}").alias(c) for c in columns])

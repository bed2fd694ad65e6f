"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Columns of ``df`` picked by 0-based position, in the order given."""
    return df.select(*[df.columns[i] for i in positions])


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str],
            variable: str = "column_name", value: str = "value",
            value_type: str | None = None) -> DataFrame:
    """Melt ``values`` into ``(variable, value)`` rows, one per input cell.

    ``value_type`` casts every melted column to one type first (unpivot needs
    a common type).
    """
    src = df
    if value_type is not None:
        src = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in values])
    return src.unpivot(list(ids), list(values), variable, value)


def pivot_ranked(df: DataFrame, key_cols: Sequence[str], rank_col: str, value_col: str,
                 ranks: Sequence[int], prefix: str, require_all: bool = True) -> DataFrame:
    """Spread the values of ranks 1..n into columns ``<prefix>_1`` .. ``<prefix>_n``.

    With ``require_all`` keys lacking any of the ranks are dropped; otherwise
    the missing columns are NULL.
    """
    cols = [F.max(F.when(F.col(rank_col) == r, F.col(value_col))).alias(f"{prefix}_{r}")
            for r in ranks]
    out = df.groupBy(*key_cols).agg(*cols)
    if require_all:
        out = out.where(F.greatest(*[F.col(f"{prefix}_{r}").isNull().cast("int")
                                     for r in ranks]) == 0)
    return out

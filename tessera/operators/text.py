"""Character statistics over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import characters


def char_frequency(df: DataFrame, text_col: str, group_cols: tuple[str, ...] = (),
                   symbol: str = "symbol", count_name: str = "occurrences") -> DataFrame:
    """Case-sensitive counts of every Unicode code point in a text column.

    Whole texts are split into characters (spaces included, no normalisation);
    NULL texts are skipped.  The count is a partial aggregate, so frequent
    characters collapse before the shuffle.
    """
    chars = (df.where(F.col(text_col).isNotNull())
             .select(*group_cols, F.explode(characters(F.col(text_col))).alias(symbol)))
    return chars.groupBy(*group_cols, symbol).agg(F.count(F.lit(1)).alias(count_name))

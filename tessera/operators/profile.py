"""Profiling and cleaning: table profiles, key checks, missing-value repair."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import attach_row
from tessera.operators.reshape import unpivot


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type, non-NULL count, and the table's row count.

    One aggregate pass counts every column; types come from the schema.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn_{i}").alias("non_null"), F.col("_rows").alias("rows"))
               for i, c in enumerate(df.columns)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def key_uniqueness(df: DataFrame, key: str, count_name: str = "row_count",
                   distinct_name: str = "distinct_rows") -> DataFrame:
    """Keys occurring in more than one row, with row and distinct-row counts.

    Rows are first counted per full row (exact copies collapse map-side), then
    per key, so a key repeated a huge number of times is still two partial
    aggregates.  Ordered by row count descending, then key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(F.sum("_copies").alias(count_name),
                                       F.count(F.lit(1)).alias(distinct_name))
    return per_key.where(F.col(count_name) > 1).orderBy(F.desc(count_name), F.asc(key))


def null_where(df: DataFrame, col: str, condition: Column) -> DataFrame:
    """Blank ``col`` where ``condition`` holds."""
    return df.withColumn(col, F.when(condition, F.lit(None)).otherwise(F.col(col)))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column, or in any of ``subset``."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs from a column-to-value map."""
    return df.fillna(dict(values))


def missing_counts(df: DataFrame, subset_name: str, subset: Sequence[str]) -> DataFrame:
    """Rows, complete rows (no NULL anywhere) and rows with ``subset`` present, in one pass."""
    complete = F.greatest(*[F.col(c).isNull().cast("int") for c in df.columns]) == 0
    present = F.greatest(*[F.col(c).isNull().cast("int") for c in subset]) == 0 \
        if len(subset) > 1 else F.col(subset[0]).isNotNull()
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows"),
                  F.count_if(present).alias(subset_name))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs of each column with its smallest mode, computed before filling.

    All columns are counted in one melted pass (numbers as doubles); the modes
    form one row, attached to every row by broadcast.
    """
    types = dict(df.dtypes)
    common = "string" if "string" in {types[c] for c in cols} else "double"
    melted = unpivot(df, [], cols, "_column", "_value", value_type=common).where(F.col("_value").isNotNull())
    counts = melted.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    ranked = F.struct((-F.col("_n")).alias("n"), F.col("_value").alias("v"))
    modes = counts.agg(*[F.min(F.when(F.col("_column") == c, ranked))["v"].cast(types[c]).alias(f"_mode_{c}") for c in cols])
    filled = attach_row(df, modes)
    return filled.select(*[F.coalesce(F.col(c), F.col(f"_mode_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])

"""Readers for Parquet exports, headed CSV files and small inline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    read stays a plain file source.
    """
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read a headed CSV; with no schema the types are inferred (one extra pass)."""
    reader = spark.read.option("header", header)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def inline_table(spark: SparkSession, columns: dict[str, list],
                 schema: T.StructType | str | None = None) -> DataFrame:
    """Build a small lookup table from column lists (all of equal length)."""
    names = list(columns)
    rows = list(zip(*[columns[n] for n in names]))
    return spark.createDataFrame(rows, schema=schema or names)


class TableSet:
    """Lazy accessor for the exports in one folder: ``tables.rental`` etc."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

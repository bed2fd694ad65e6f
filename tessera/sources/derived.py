"""Stored results that later jobs read while the files they were made from are unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_MADE_FROM = "tessera.made_from"


def source_state(spark: SparkSession, paths: Sequence[str], *parameters: str) -> str:
    """The files under ``paths`` in short (number, bytes, latest change) and the parameters of a result."""
    parts = list(parameters)
    for name in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        parts.append(f"{name} {len(files)} {sum(f.getLen() for f in files)} {max((f.getModificationTime() for f in files), default=0)}")
    return "; ".join(parts).replace("'", "")


def forget_source(spark: SparkSession, table: str) -> None:
    """Mark a stored result as not to be reused, before it is overwritten."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{_MADE_FROM}')")


def remember_source(spark: SparkSession, table: str, state: str) -> None:
    """Mark a stored result as made from files in this state, once it is written whole."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_MADE_FROM}' = '{state}')")


def stored_result(spark: SparkSession, table: str, state: str) -> DataFrame | None:
    """The stored result if it was made from files in this state, else None."""
    if not spark.catalog.tableExists(table):
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(f"key = '{_MADE_FROM}'").collect()
    return spark.table(table) if found and found[0].value == state else None

"""Catalog sinks: reporting databases, typed tables, overwrite and append writes.

Tables are registered as external Parquet tables at the database's own
location (``<database location>/<table>``).  A later run, in this or
another session, then overwrites or adopts the same folder instead of
failing because a managed table's folder already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` in the catalog if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of ``table`` (``db.name`` or ``name``) under its database's location."""
    database, name = table.split(".", 1) if "." in table else (
        spark.catalog.currentDatabase(), table)
    root = spark.catalog.getDatabase(database).locationUri
    return f"{root.rstrip('/')}/{name}"


def create_table_if_absent(spark: SparkSession, table: str, schema: T.StructType,
                           partition_by: list[str] | None = None) -> None:
    """Register a Parquet table with the declared columns if the catalog lacks it."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    location = table_location(spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{parts} "
              f"LOCATION '{location}'")


def write_table(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Write ``df`` into an existing table by column position.

    ``overwrite`` replaces the contents, so a rerun leaves the same rows;
    ``append`` adds them.
    """
    target = df.sparkSession.table(table)
    ordered = df.select(*[df[c].cast(target.schema[c].dataType).alias(c)
                          for c in target.columns])
    ordered.write.insertInto(table, overwrite=(mode == "overwrite"))


def save_table(df: DataFrame, table: str, mode: str = "overwrite",
               partition_by: list[str] | None = None) -> None:
    """Create or replace a Parquet catalog table from ``df`` at the table's folder."""
    writer = df.write.mode(mode).format("parquet").option(
        "path", table_location(df.sparkSession, table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def register_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Name a result for reuse in later SQL; ``cache`` keeps it in memory."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df

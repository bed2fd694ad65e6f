"""Loading raw exports, Parquet and CSV, into catalog tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import churn, houses
from tessera.sources.csv_export import read_csv_export
from tessera.sources.readers import read_table
from tessera.sources.schemas import RENTAL_TABLES, SCHEMAS
from tessera.sources.sinks import ensure_database, save_table

DATABASE = "rental_raw"


def _load_one(spark: SparkSession, base_dir: str, database: str, name: str) -> DataFrame:
    """Write one export with exact repeats once; return its one-row load report."""
    raw = read_table(spark, base_dir, name)
    save_table(raw.distinct(), f"{database}.{name}")
    written = spark.table(f"{database}.{name}")
    key = written.columns[0]
    read_n = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    per_key = written.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    written_stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_written"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    # Both sides are one-row aggregates.
    return (read_n.crossJoin(written_stats)
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "repeated_keys"))


def rental_tables_load(spark: SparkSession, base_dir: str, database: str = DATABASE,
                       tables: list[str] | None = None, parallel_writes: int = 4) -> DataFrame:
    """Write each export, exact repeated rows once, to ``<database>.<table>``.

    Returns one row per table: rows read, rows written, and how many values
    of the table's first column still occur on more than one written row
    (the rental feed keeps all its versions, so its ids repeat).
    """
    ensure_database(spark, database)
    names = list(tables or RENTAL_TABLES)
    # The tables are independent; writing a few at once keeps the cluster busy
    # while one small table's job would leave most cores idle.
    with ThreadPoolExecutor(max_workers=min(parallel_writes, len(names))) as pool:
        reports = list(pool.map(lambda name: _load_one(spark, base_dir, database, name), names))
    return reduce(DataFrame.unionByName, reports)


def houses_csv_ingest(spark: SparkSession, csv_path: str, database: str = "property") -> DataFrame:
    """Load a headed CSV of house sales: write the typed sales and the quarantined records; return the sales."""
    typed, quarantine = houses.houses_csv_ingest(
        read_csv_export(spark, csv_path, SCHEMAS["houses"]))
    ensure_database(spark, database)
    save_table(typed, f"{database}.house_sales_from_csv")
    save_table(quarantine, f"{database}.house_csv_quarantine")
    return spark.table(f"{database}.house_sales_from_csv")


def subscribers_csv_ingest(spark: SparkSession, csv_path: str, database: str = "subscriber"
                           ) -> DataFrame:
    """Load a headed CSV of subscribers, line breaks in text included: write the typed accounts and
    the quarantined records; return the accounts."""
    typed, quarantine = churn.subscribers_csv_ingest(
        read_csv_export(spark, csv_path, SCHEMAS["subscribers"], multi_line=True))
    ensure_database(spark, database)
    save_table(typed, f"{database}.accounts_from_csv")
    save_table(quarantine, f"{database}.csv_quarantine")
    return spark.table(f"{database}.accounts_from_csv")

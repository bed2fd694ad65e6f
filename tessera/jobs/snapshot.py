"""Current rentals for all jobs: from the stored snapshot where it is that of the feed at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.rental_facts import RENTAL_COLUMNS, current_rentals
from tessera.sources.derived import forget_source, remember_source, source_state, stored_result
from tessera.sources.readers import TableSet
from tessera.sources.sinks import ensure_database, save_table

DATABASE = "rental_reports"


def _state(t: TableSet) -> str:
    return source_state(t.spark, [f"{t.base_dir.rstrip('/')}/rental.parquet"])


def store_snapshot(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Merge the rental feed once into ``<database>.current_rentals``, replacing the old table."""
    t = TableSet(spark, base_dir)
    table, state = f"{database}.current_rentals", _state(t)
    ensure_database(spark, database)
    forget_source(spark, table)
    save_table(current_rentals(t.rental).select(*RENTAL_COLUMNS), table)
    remember_source(spark, table, state)
    return spark.table(table)


def current(t: TableSet, database: str = DATABASE) -> DataFrame:
    """One row per rental, its latest version.

    Read from the stored snapshot while the feed's files are those it was made
    from; otherwise, or without a snapshot, the feed is merged anew.
    """
    stored = stored_result(t.spark, f"{database}.current_rentals", _state(t))
    return current_rentals(t.rental) if stored is None else stored

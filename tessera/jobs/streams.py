"""Streaming jobs run to completion over the exports in one folder.

Each run keeps its stream progress and state tables in a fresh folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``). Pass the same
``work_dir`` again to go on where an earlier run stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_dir
from tessera.sources.readers import read_table
from tessera.streaming import feeds, rankings


def _workdir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _export(base_dir: str, table: str) -> str:
    """A pattern that matches only the table's export, be it one file or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{table}.parque[t]"


def rental_current_state(spark: SparkSession, base_dir: str, work_dir: str | None = None
                         ) -> DataFrame:
    """Stream the rental feed into the current rental table and return that table."""
    work = work_dir or _workdir(spark, "rental_current_state")
    feeds.rental_state_stream(spark, _export(base_dir, "rental"), f"{work}/state", f"{work}/progress")
    return feeds.current_rental_table(spark, f"{work}/state")


def rental_stream_open_by_store(spark: SparkSession, base_dir: str, work_dir: str | None = None
                                ) -> DataFrame:
    """Stream the rental feed into per-rental state, then count open and returned per store."""
    work = work_dir or _workdir(spark, "rental_stream_open_by_store")
    feeds.rental_state_stream(spark, _export(base_dir, "rental"), f"{work}/state", f"{work}/progress")
    current = feeds.current_rental_table(spark, f"{work}/state")
    return feeds.open_rentals_by_store(current, read_table(spark, base_dir, "inventory"))


def payment_stream_daily_revenue(spark: SparkSession, base_dir: str,
                                 work_dir: str | None = None) -> DataFrame:
    """Stream payments into per-day totals and return the daily revenue table."""
    work = work_dir or _workdir(spark, "payment_stream_daily_revenue")
    feeds.payment_revenue_stream(spark, _export(base_dir, "payment"), f"{work}/state", f"{work}/progress")
    return feeds.daily_revenue_table(spark, f"{work}/state")


def live_title_ranking(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the rental feed into a ranking of titles per 90-day window and return that ranking."""
    work = work_dir or _workdir(spark, "live_title_ranking")
    rankings.title_ranking_stream(spark, _export(base_dir, "rental"), read_table(spark, base_dir, "inventory"),
                                  read_table(spark, base_dir, "film"), f"{work}/state", f"{work}/progress")
    return rankings.title_ranking(spark, f"{work}/state")

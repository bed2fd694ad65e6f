"""KPI report jobs: compute the daily table, store it, and roll it up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs.snapshot import current
from tessera.plans import reports as plan
from tessera.sources.derived import forget_source, remember_source, source_state, stored_result
from tessera.sources.readers import TableSet

DATABASE = "kpi_reports"


def report_daily(spark: SparkSession, base_dir: str, focus_country: str = "India",
                 database: str = DATABASE) -> DataFrame:
    """Build the daily KPI table and overwrite ``<database>.daily_report`` with it."""
    t = TableSet(spark, base_dir)
    table, state = f"{database}.daily_report", _daily_state(spark, base_dir, focus_country)
    forget_source(spark, table)
    daily = plan.daily_report(current(t), t.payment, t.renter, t.address, focus_country)
    stored = plan.store_report(spark, daily, table, plan.DAILY_SCHEMA)
    remember_source(spark, table, state)
    return stored


def _daily_state(spark: SparkSession, base_dir: str, focus_country: str) -> str:
    tables = ("rental", "payment", "renter", "address")
    return source_state(spark, [f"{base_dir.rstrip('/')}/{name}.parquet" for name in tables], focus_country)


def _daily(spark: SparkSession, base_dir: str, focus_country: str, database: str) -> DataFrame:
    """The stored daily table while its sources are unchanged, else a new one."""
    stored = stored_result(spark, f"{database}.daily_report", _daily_state(spark, base_dir, focus_country))
    return report_daily(spark, base_dir, focus_country, database) if stored is None else stored


def report_monthly(spark: SparkSession, base_dir: str, focus_country: str = "India",
                   database: str = DATABASE) -> DataFrame:
    """Roll the stored daily table up to months; it is built anew only if its sources changed."""
    daily = _daily(spark, base_dir, focus_country, database)
    return plan.store_report(spark, plan.monthly_report(daily), f"{database}.monthly_report",
                             plan.MONTHLY_SCHEMA)


def report_yearly(spark: SparkSession, base_dir: str, focus_country: str = "India",
                  database: str = DATABASE) -> DataFrame:
    """Roll the stored daily table up to years; it is built anew only if its sources changed."""
    daily = _daily(spark, base_dir, focus_country, database)
    return plan.store_report(spark, plan.yearly_report(daily), f"{database}.yearly_report",
                             plan.YEARLY_SCHEMA)


def activity_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar dates with any rental start or payment, flagged by source."""
    t = TableSet(spark, base_dir)
    return plan.activity_dates(current(t), t.payment)


def monthly_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct renters and payers per calendar month."""
    t = TableSet(spark, base_dir)
    return plan.monthly_distinct_customers(current(t), t.payment)


def daily_distinct_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct renters per rental day from mergeable HLL sketches."""
    return plan.daily_distinct_customers_approx(current(TableSet(spark, base_dir)))


def monthly_distinct_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distinct renters from per-day HLL sketches (no id re-read per month)."""
    sketches = plan.daily_customer_sketches(current(TableSet(spark, base_dir)))
    return plan.monthly_distinct_customers_approx(sketches)


def late_rental_rows(spark: SparkSession, base_dir: str, late_days: int = 5) -> DataFrame:
    """Late-arriving rental feed rows per event month."""
    return plan.late_rental_rows(TableSet(spark, base_dir).rental, late_days)

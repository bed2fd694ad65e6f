"""Subscriber churn jobs over the ``subscribers`` export in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import churn as plan
from tessera.plans import churn_risk
from tessera.sources.readers import read_table
from tessera.sources.sinks import ensure_database, save_table

DATABASE = "subscriber"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscribers")


def _acc(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.accounts(_raw(spark, base_dir))


def subscribers_ingest(spark: SparkSession, base_dir: str, database: str = DATABASE
                       ) -> DataFrame:
    """Write the repeated-key report and the typed account table; return the accounts."""
    raw = _raw(spark, base_dir)
    ensure_database(spark, database)
    save_table(plan.subscriber_key_uniqueness(raw), f"{database}.repeated_customer_ids")
    save_table(plan.typed_accounts(raw), f"{database}.accounts")
    return spark.table(f"{database}.accounts")


def total_charges_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text total charges parsed to numbers, blanks and zeros repaired from tenure x monthly."""
    return plan.total_charges_repair(_raw(spark, base_dir))


def subscriber_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids that occur on more than one subscriber row."""
    return plan.subscriber_key_uniqueness(_raw(spark, base_dir))


def churn_cohort_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn and stay percentages for six service cohorts."""
    return plan.churn_cohort_rates(_acc(spark, base_dir))


def churn_by_attribute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts per customer attribute value and churn outcome, as percent of all accounts."""
    return plan.churn_by_attribute(_acc(spark, base_dir))


def churn_modal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common value of twelve service columns among churned and staying accounts."""
    return plan.churn_modal_profile(_acc(spark, base_dir))


def churn_service_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts for every value of every service column, per churn outcome."""
    return plan.churn_service_counts(_acc(spark, base_dir))


def churn_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned fibre accounts and how many pay by electronic check or use paperless billing."""
    return plan.churn_overlap(_acc(spark, base_dir))


def churn_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median, maximum and minimum of tenure, monthly and total charge per outcome."""
    return plan.churn_numeric_summary(_acc(spark, base_dir))


def monthly_charge_by_internet_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly charge per internet service type."""
    return plan.monthly_charge_by_internet_service(_acc(spark, base_dir))


def churn_service_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned month-to-month fibre accounts per combination of four support services."""
    return plan.churn_service_bundles(_acc(spark, base_dir))


def frequent_service_bundles(spark: SparkSession, base_dir: str, min_share: float = 0.05
                             ) -> DataFrame:
    """Combinations of services that at least 5% of accounts take together, with their churn rate."""
    return plan.frequent_service_bundles(_acc(spark, base_dir), min_share)


def churn_risk_scores(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Estimated probability of churning per account, from models fitted without the account."""
    return churn_risk.churn_risk_scores(_acc(spark, base_dir), folds)

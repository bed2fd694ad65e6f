"""Subscriber churn analytics: account repair, segment shares, modes and cohorts.

"Accounts" are the subscriber rows with exact repeats once and, for a
customerID that still has several rows (a re-export), the row with the
greatest tenure, then the greatest TotalCharges text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import parse_decimal_text
from tessera.operators.joins import attach_row
from tessera.operators.profile import fill_missing, key_uniqueness
from tessera.operators.reshape import unpivot
from tessera.operators.stats import exact_median, modes, with_share
from tessera.operators.udf import apply_groups, apply_rows

# The twelve service columns profiled per churn outcome.
SERVICE_COLUMNS = ["PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
                   "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
                   "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod"]
# Customer attributes whose churn split is reported.
ATTRIBUTE_COLUMNS = ["gender", "SeniorCitizen", "Partner", "Dependents"]
# Cohort definitions over (InternetService, Contract, OnlineBackup, OnlineSecurity,
# DeviceProtection, TechSupport).
COHORT_COLUMNS = ["InternetService", "Contract", "OnlineBackup", "OnlineSecurity",
                  "DeviceProtection", "TechSupport"]
COHORTS = {
    1: ("Fiber optic", "Month-to-month", "No", "No", "No", "No"),
    2: ("Fiber optic", "Month-to-month", "No", "Yes", "Yes", "No"),
    3: ("Fiber optic", "One year", "Yes", "Yes", "Yes", "Yes"),
    4: ("DSL", "Month-to-month", "No", "No", "No", "No"),
    5: ("DSL", "Month-to-month", "No", "Yes", "Yes", "No"),
    6: ("DSL", "One year", "Yes", "Yes", "Yes", "Yes"),
}
# Services that an account takes when the column says 'Yes'.
BUNDLE_COLUMNS = ["PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
                  "TechSupport", "StreamingTV", "StreamingMovies"]
SUPPORT_COLUMNS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport"]


def accounts(subscribers: DataFrame) -> DataFrame:
    """One row per customerID: greatest tenure, then greatest TotalCharges text.

    Every column is its own ``max_by`` over the same order, so the scan reads
    only the columns that a query goes on to use.
    """
    order = F.struct("tenure", "TotalCharges")
    return subscribers.groupBy("customerID").agg(
        *[F.max_by(c, order).alias(c) for c in subscribers.columns if c != "customerID"]
    ).select(*subscribers.columns)


def repaired_total(total_text, tenure, monthly):
    """Repaired total charges and whether the tenure x monthly formula was used."""
    parsed = parse_decimal_text(total_text, blank_value=0.0)
    use_formula = parsed.isNotNull() & (parsed == 0)
    return F.when(use_formula, tenure * monthly).otherwise(parsed), use_formula


def typed_accounts(subscribers: DataFrame) -> DataFrame:
    """Accounts with TotalCharges as the repaired double."""
    return typed_accounts_from(accounts(subscribers))


def subscribers_csv_ingest(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed accounts and quarantined records of a CSV export.

    ``records`` has the subscriber columns plus ``record`` and ``reason``, as
    :func:`tessera.sources.csv_export.read_csv_export` gives them.  The export has no missing
    text: an empty field is empty text, which counts as a total of 0, unlike
    text that does not parse.
    """
    fits = records.where(F.col("reason").isNull()).drop("record", "reason")
    text = [name for name, dtype in fits.dtypes if dtype == "string"]
    quarantine = records.where(F.col("reason").isNotNull()).select("record", "reason")
    return typed_accounts(fill_missing(fits, dict.fromkeys(text, ""))), quarantine


def total_charges_repair(subscribers: DataFrame) -> DataFrame:
    """Parsed and repaired total charges with a flag for the formula repair."""
    acc = accounts(subscribers)
    total, used = repaired_total(F.col("TotalCharges"), F.col("tenure"), F.col("MonthlyCharges"))
    return acc.select("customerID", "TotalCharges", total.alias("total_charges"),
                      used.alias("repaired"))


def subscriber_key_uniqueness(subscribers: DataFrame) -> DataFrame:
    """Customer ids with more than one row, and their row counts."""
    return key_uniqueness(subscribers, "customerID")


def churn_cohort_rates(acc: DataFrame, cohorts: dict[int, Sequence[str]] = COHORTS
                       ) -> DataFrame:
    """Churn and stay percentages per cohort, all cohorts labelled in one scan."""
    label = None
    for cid, values in cohorts.items():
        cond = None
        for col, val in zip(COHORT_COLUMNS, values):
            c = F.col(col) == val
            cond = c if cond is None else cond & c
        label = F.when(cond, F.lit(cid)) if label is None else label.when(cond, F.lit(cid))
    tagged = acc.select(label.alias("cohort"), F.col("Churn").alias("churn")) \
        .where(F.col("cohort").isNotNull())
    counts = tagged.groupBy("cohort", "churn").agg(F.count(F.lit(1)).alias("accounts"))
    return with_share(counts, "accounts", "pct", within=["cohort"]).select(
        F.col("cohort").cast("int"), "churn", "accounts", "pct")


def churn_by_attribute(acc: DataFrame, attributes: Sequence[str] = ATTRIBUTE_COLUMNS
                       ) -> DataFrame:
    """Accounts per attribute value and churn outcome as a percent of all accounts."""
    melted = unpivot(acc.select(F.col("Churn").alias("churn"), *attributes), ["churn"],
                     list(attributes), "attribute", "value", value_type="string")
    counts = melted.groupBy("attribute", "value", "churn").agg(
        F.count(F.lit(1)).alias("accounts"))
    total = acc.agg(F.count(F.lit(1)).alias("_all"))
    return attach_row(counts, total).select(
        "attribute", "value", "churn", "accounts",
        (F.col("accounts") * 100.0 / F.col("_all")).alias("pct"))


def churn_modal_profile(acc: DataFrame, cols: Sequence[str] = SERVICE_COLUMNS) -> DataFrame:
    """All tied modes of each service column per churn outcome."""
    m = modes(acc.withColumn("churn", F.col("Churn")), list(cols), ["churn"],
              value_type="string", count_name="accounts")
    return m.select("churn", "column_name", "mode_value", "accounts")


def churn_service_counts(acc: DataFrame, cols: Sequence[str] = SERVICE_COLUMNS) -> DataFrame:
    """Accounts per (service column, value, churn outcome)."""
    melted = unpivot(acc.select(F.col("Churn").alias("churn"), *cols), ["churn"], list(cols),
                     "column_name", "value", value_type="string")
    return melted.groupBy("churn", "column_name", "value").agg(
        F.count(F.lit(1)).alias("accounts"))


def churn_overlap(acc: DataFrame) -> DataFrame:
    """Churned fibre accounts and how many of them also have each second attribute."""
    fiber = (F.col("Churn") == "Yes") & (F.col("InternetService") == "Fiber optic")
    return acc.agg(
        F.count_if(fiber).alias("churned_fiber"),
        F.count_if(fiber & (F.col("PaymentMethod") == "Electronic check"))
        .alias("with_electronic_check"),
        F.count_if(fiber & (F.col("PaperlessBilling") == "Yes")).alias("with_paperless"))


def churn_numeric_summary(acc: DataFrame) -> DataFrame:
    """Mean, exact median, max and min of tenure and charges per churn outcome."""
    typed = typed_accounts_from(acc)
    melted = unpivot(typed.select(F.col("Churn").alias("churn"), "tenure", "MonthlyCharges",
                                  "TotalCharges"), ["churn"],
                     ["tenure", "MonthlyCharges", "TotalCharges"], "column_name", "v",
                     value_type="double")
    base = melted.groupBy("churn", "column_name").agg(
        F.avg("v").alias("mean"), F.max("v").alias("max"), F.min("v").alias("min"))
    med = exact_median(melted, "v", ["churn", "column_name"])
    return base.join(med, ["churn", "column_name"], "left").select(
        "churn", "column_name", "mean", "median", "max", "min")


def typed_accounts_from(acc: DataFrame) -> DataFrame:
    """Accounts with the text TotalCharges replaced by the repaired numeric total."""
    total, _ = repaired_total(F.col("TotalCharges"), F.col("tenure"), F.col("MonthlyCharges"))
    return acc.withColumn("TotalCharges", total)


def monthly_charge_by_internet_service(acc: DataFrame) -> DataFrame:
    """Mean monthly charge per internet service type."""
    return acc.groupBy("InternetService").agg(
        F.avg("MonthlyCharges").alias("mean_monthly_charges"),
        F.count(F.lit(1)).alias("accounts"))


def churn_service_bundles(acc: DataFrame) -> DataFrame:
    """Churned month-to-month fibre accounts per mix of the four support services."""
    churned = acc.where((F.col("Churn") == "Yes") & (F.col("InternetService") == "Fiber optic")
                        & (F.col("Contract") == "Month-to-month"))
    return churned.groupBy(*SUPPORT_COLUMNS).agg(F.count(F.lit(1)).alias("number_who_churned"))


def frequent_service_bundles(acc: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every set of two or more services that at least ``min_share`` of all accounts take together.

    Accounts are counted per exact set of services first.  There are at most
    2^9 such sets, however many accounts, so listing the subsets of each set
    costs nothing.
    """
    taken = [F.when(F.col(c) == "Yes", F.lit(c)) for c in BUNDLE_COLUMNS]
    line = F.when(F.col("InternetService").isin("DSL", "Fiber optic"), F.col("InternetService"))
    sets = acc.groupBy(F.array_sort(F.array_compact(F.array(*taken, line))).alias("services")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("Churn") == "Yes").alias("churned"))
    # The bits of a number tell which services are in a subset.
    numbers = F.sequence(F.lit(0), F.shiftleft(F.lit(1), len(BUNDLE_COLUMNS) + 1) - 1)
    within = F.filter(numbers, lambda n: n < F.pow(F.lit(2), F.size("services")))
    subsets = F.transform(within, lambda n: F.filter(
        "services", lambda _, i: F.call_function("getbit", n, i) == 1))
    bundles = (sets.withColumn("bundle", F.explode(subsets)).where(F.size("bundle") >= 2)
               .groupBy(F.array_join("bundle", ", ").alias("bundle"))
               .agg(F.sum("accounts").alias("accounts"), F.sum("churned").alias("churned")))
    total = sets.agg(F.sum("accounts").alias("_all"))
    return attach_row(bundles, total).where(F.col("accounts") >= min_share * F.col("_all")).select(
        "bundle", "accounts", "churned", (F.col("churned") * 100.0 / F.col("accounts")).alias("churn_percent"))


def charge_per_tenure_month(total: pd.Series, tenure: pd.Series) -> pd.Series:
    """Example user row function: repaired total charge per month of tenure."""
    return total / tenure.where(tenure > 0)


def apply_rows_to_accounts(typed_acc: DataFrame,
                           fn: Callable[..., pd.Series] = charge_per_tenure_month,
                           inputs: Sequence[str] = ("TotalCharges", "tenure"),
                           output: str = "derived") -> DataFrame:
    """Derive ``output`` from ``inputs`` of each account with a user pandas function."""
    out = apply_rows(typed_acc, fn, list(inputs), output, T.DoubleType())
    return out.select("customerID", *inputs, output)


CONTRACT_PARTIAL_SCHEMA = "Contract string, n bigint, s double, ss double"
CONTRACT_SUMMARY_SCHEMA = ("Contract string, accounts bigint, mean_monthly double, "
                           "std_monthly double")


def contract_charge_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example user group function: count, sum and sum of squares of monthly charge."""
    m = pdf["MonthlyCharges"].astype(float)
    return pd.DataFrame({"Contract": [pdf["Contract"].iloc[0]], "n": [len(m)], "s": [m.sum()],
                         "ss": [(m * m).sum()]})


def contract_charge_combine(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge partial sums into accounts, mean and sample standard deviation."""
    n, s, ss = pdf["n"].sum(), pdf["s"].sum(), pdf["ss"].sum()
    mean = s / n
    var = (ss - n * mean * mean) / (n - 1) if n > 1 else float("nan")
    return pd.DataFrame({"Contract": [pdf["Contract"].iloc[0]], "accounts": [n],
                         "mean_monthly": [mean], "std_monthly": [math.sqrt(max(var, 0.0))
                                                                 if n > 1 else float("nan")]})


def apply_groups_to_accounts(acc: DataFrame, chunk_rows: int = 10_000) -> DataFrame:
    """Per-contract monthly charge summary through user group functions over bounded chunks."""
    return apply_groups(acc.select("Contract", "MonthlyCharges", "customerID"), ["Contract"],
                        contract_charge_partial, CONTRACT_PARTIAL_SCHEMA,
                        combine=contract_charge_combine, combine_schema=CONTRACT_SUMMARY_SCHEMA,
                        chunk_rows=chunk_rows)

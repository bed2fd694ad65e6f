"""Daily, monthly and yearly KPI reports of the rental business.

The daily report aggregates each fact table to (day, customer) first and to
the day after that, so the customer-geography join meets at most one row
per customer and day however skewed the customers are.  Everything after
the per-day aggregates holds one row per active date (bounded by the
calendar), which is why the running totals and previous-period values use
ordered windows without a partition.

``current`` is one row per rental, its latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import duration_seconds, month_label
from tessera.functions.numeric import cents, percent_change, rounded_ratio
from tessera.plans.rental_facts import unique_payments
from tessera.sources.sinks import create_table_if_absent, ensure_database, write_table

MONEY = T.DecimalType(18, 2)

_MEASURES = [
    ("rentals", T.LongType()), ("customers_served", T.LongType()),
    ("avg_rentals_per_customer", T.DoubleType()), ("running_rentals", T.LongType()),
    ("payment_revenue", MONEY), ("prev_payment_revenue", MONEY),
    ("percentage_change", T.DoubleType()), ("running_payment_revenue", MONEY),
    ("paying_customers", T.LongType()), ("avg_payment_per_customer", T.DoubleType()),
    ("number_of_payments", T.LongType()), ("payments_by_focus_customers", T.LongType()),
    ("perc_payments_focus", T.DoubleType()),
]


_PREV = {"daily": "prev_day", "monthly": "prev_month", "yearly": "prev_year"}


def _report_schema(grain: str, id_col: str, period_col: str, period_type: T.DataType
                   ) -> T.StructType:
    names = {"rentals": f"{grain}_rentals", "payment_revenue": f"{grain}_payment_revenue",
             "prev_payment_revenue": f"{_PREV[grain]}_payment_revenue"}
    fields = [T.StructField(id_col, T.LongType()), T.StructField(period_col, period_type)]
    fields += [T.StructField(names.get(n, n), t) for n, t in _MEASURES]
    return T.StructType(fields)


DAILY_SCHEMA = _report_schema("daily", "day_id", "daily_date", T.DateType())
MONTHLY_SCHEMA = _report_schema("monthly", "month_id", "month", T.StringType())
YEARLY_SCHEMA = _report_schema("yearly", "year_id", "year", T.LongType())


def _finish(base: DataFrame, order: Column, grain: str, id_col: str, period: Column,
            period_name: str, payment_divisor: str) -> DataFrame:
    """Ratios, running totals and previous-period change over one row per period."""
    prev_name = _PREV[grain]
    # One row per period: the ordered window is bounded by the calendar.
    w = Window.orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revenue = F.col("revenue").cast(MONEY)
    prev = F.coalesce(F.lag(revenue).over(w), F.lit(0).cast(MONEY))
    return base.select(
        F.row_number().over(w).cast("long").alias(id_col),
        period.alias(period_name),
        F.col("rentals").cast("long").alias(f"{grain}_rentals"),
        F.col("customers_served").cast("long").alias("customers_served"),
        rounded_ratio(F.col("rentals"), F.col("customers_served"), 1)
        .alias("avg_rentals_per_customer"),
        F.sum("rentals").over(running).cast("long").alias("running_rentals"),
        revenue.alias(f"{grain}_payment_revenue"),
        prev.cast(MONEY).alias(f"{prev_name}_payment_revenue"),
        percent_change(revenue, prev).alias("percentage_change"),
        F.sum(revenue).over(running).cast(MONEY).alias("running_payment_revenue"),
        F.col("paying_customers").cast("long").alias("paying_customers"),
        rounded_ratio(cents(revenue), F.col(payment_divisor) * 100, 2)
        .alias("avg_payment_per_customer"),
        F.col("number_of_payments").cast("long").alias("number_of_payments"),
        F.col("focus_payments").cast("long").alias("payments_by_focus_customers"),
        rounded_ratio(F.col("focus_payments"), F.col("number_of_payments"), 1, 100)
        .alias("perc_payments_focus"),
    )


def daily_measures(current: DataFrame, payment: DataFrame, renter: DataFrame,
                   address: DataFrame, focus_country: str = "India") -> DataFrame:
    """Per active date: rentals, customers served, payments, payers, revenue, focus payments."""
    per_cust_day = (current.groupBy(F.to_date("rental_date").alias("day"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("k")))
    rentals = per_cust_day.groupBy("day").agg(F.sum("k").alias("rentals"),
                                              F.count(F.lit(1)).alias("customers_served"))
    pays = unique_payments(payment)
    pay_cust_day = (pays.groupBy(F.to_date("payment_date").alias("day"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")))
    focus = (renter.select("customer_id", "address_id")
             .join(address.select("address_id", "country"), "address_id", "left")
             .select("customer_id", (F.col("country") == focus_country).alias("_focus")))
    payments = (pay_cust_day.join(focus, "customer_id", "left").groupBy("day").agg(
        F.sum("n").alias("number_of_payments"), F.count(F.lit(1)).alias("paying_customers"),
        F.sum("amt").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("_focus"), F.col("n"))), F.lit(0)).alias("focus_payments")))
    days = rentals.join(payments, "day", "full")
    zero = {c: 0 for c in ["rentals", "customers_served", "number_of_payments",
                           "paying_customers", "focus_payments"]}
    return days.fillna(zero).withColumn("revenue", F.coalesce(F.col("revenue").cast(MONEY),
                                                              F.lit(0).cast(MONEY)))


def daily_report(current: DataFrame, payment: DataFrame, renter: DataFrame, address: DataFrame,
                 focus_country: str = "India") -> DataFrame:
    """The daily KPI table, one row per active date (the calendar is not filled)."""
    base = daily_measures(current, payment, renter, address, focus_country)
    return _finish(base, F.col("day"), "daily", "day_id", F.col("day"), "daily_date",
                   "number_of_payments")


def _rollup(daily: DataFrame, period: Column, order_name: str) -> DataFrame:
    return daily.groupBy(period.alias(order_name)).agg(
        F.sum("daily_rentals").alias("rentals"), F.sum("customers_served").alias("customers_served"),
        F.sum("daily_payment_revenue").alias("revenue"),
        F.sum("paying_customers").alias("paying_customers"),
        F.sum("number_of_payments").alias("number_of_payments"),
        F.sum("payments_by_focus_customers").alias("focus_payments"))


def monthly_report(daily: DataFrame) -> DataFrame:
    """Months rolled up from the daily table; customers are summed customer-days."""
    base = _rollup(daily, F.trunc("daily_date", "month"), "_month")
    return _finish(base, F.col("_month"), "monthly", "month_id", month_label(F.col("_month")),
                   "month", "paying_customers")


def yearly_report(daily: DataFrame) -> DataFrame:
    """Years rolled up from the daily table; customers are summed customer-days."""
    base = _rollup(daily, F.year("daily_date").cast("long"), "_year")
    return _finish(base, F.col("_year"), "yearly", "year_id", F.col("_year"), "year",
                   "paying_customers")


def store_report(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType
                 ) -> DataFrame:
    """Create ``table`` if absent and overwrite it with ``df``; returns the stored table."""
    database = table.split(".")[0] if "." in table else None
    if database:
        ensure_database(spark, database)
    create_table_if_absent(spark, table, schema)
    write_table(df, table, mode="overwrite")
    return spark.table(table)


def monthly_distinct_customers(current: DataFrame, payment: DataFrame) -> DataFrame:
    """True distinct renters and payers per 'yyyy-MM' month with any activity."""
    renters = (current.select(month_label(F.col("rental_date")).alias("month"), "customer_id")
               .distinct().groupBy("month").agg(F.count(F.lit(1)).alias("renters")))
    payers = (unique_payments(payment)
              .select(month_label(F.col("payment_date")).alias("month"), "customer_id")
              .distinct().groupBy("month").agg(F.count(F.lit(1)).alias("payers")))
    both = renters.join(payers, "month", "full")
    return both.select("month", F.coalesce("renters", F.lit(0)).cast("long").alias("renters"),
                       F.coalesce("payers", F.lit(0)).cast("long").alias("payers"))


def activity_dates(current: DataFrame, payment: DataFrame) -> DataFrame:
    """Calendar dates with a rental start or a payment, flagged by source."""
    r = current.select(F.to_date("rental_date").alias("activity_date")).distinct() \
        .withColumn("has_rental", F.lit(True))
    p = payment.select(F.to_date("payment_date").alias("activity_date")).distinct() \
        .withColumn("has_payment", F.lit(True))
    both = r.join(p, "activity_date", "full")
    return both.select("activity_date", F.coalesce("has_rental", F.lit(False)).alias("has_rental"),
                       F.coalesce("has_payment", F.lit(False)).alias("has_payment"))


def daily_distinct_customers_approx(current: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct renters per rental day.

    Uses the mergeable DataSketches HLL aggregate: a day's sketch starts as
    an exact list of hashed ids and only turns into a register array (at
    most ``2**lg_config_k`` entries, relative error about
    ``1.04 / sqrt(2**lg_config_k)``, 0.8% at 14) when the day grows, so
    small days stay exact and a partial sketch per task is merged after the
    shuffle instead of moving ids.
    """
    return current.where(F.col("rental_date").isNotNull()).groupBy(
        F.to_date("rental_date").alias("rental_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
        .cast("double").alias("customers_estimate"))


def daily_customer_sketches(current: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of renter ids per rental day (binary column ``sketch``).

    Stored sketches let any coarser period be counted later by merging the
    days' sketches, without reading the rental feed again.
    """
    return current.where(F.col("rental_date").isNotNull()).groupBy(
        F.to_date("rental_date").alias("rental_day")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))


def monthly_distinct_customers_approx(daily_sketches: DataFrame) -> DataFrame:
    """Distinct renters per 'yyyy-MM' month, merged from the days' sketches.

    The union of sketches counts a customer who rented on several days of the
    month once, unlike summed daily counts.
    """
    return daily_sketches.groupBy(month_label(F.col("rental_day")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double")
        .alias("renters_estimate"))


def late_rental_rows(rental: DataFrame, late_days: int = 5) -> DataFrame:
    """How late the rental feed's rows arrive, per 'yyyy-MM' month of their event.

    A row's event is its return when it carries a return date, else the rental
    start; its lag is the whole days from the event to ``last_update``.  A row
    is late when the lag is at least ``late_days``.  Exact repeated rows count
    once.  ``max_lag_days`` tells how far back a daily report of that month
    must be recomputed to take in every late row.
    """
    rows = rental.select("rental_id", "rental_date", "return_date", "last_update").distinct()
    event = F.coalesce(F.col("return_date"), F.col("rental_date"))
    lag = F.floor(duration_seconds(event, F.col("last_update")) / 86400).cast("long")
    tagged = rows.select(month_label(event).alias("event_month"), lag.alias("_lag"))
    return tagged.groupBy("event_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") >= late_days).alias("late_rows"),
        F.round(F.count_if(F.col("_lag") >= late_days) * 100.0 / F.count(F.lit(1)), 2)
        .alias("late_pct"),
        F.max("_lag").alias("max_lag_days"))

"""Rentals held against their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rental_payment_exceptions(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Rentals that are unpaid, were paid by someone else or were paid before they began.

    Payments are summed up per rental before they meet the rentals. A rental
    has another payer exactly if the smallest or the largest id among its
    payers isn't the renter's.
    """
    paid = payments.where("rental_id is not null").groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"), F.min("payment_date").alias("first_paid"),
        F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
    renter = F.col("customer_id")
    judged = current.select("rental_id", "customer_id", "rental_date").join(paid, "rental_id", "left").select(
        "rental_id", "customer_id", "rental_date", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("paid"),
        (F.coalesce("paid", F.lit(0)) <= 0).alias("unpaid"),
        F.coalesce((F.col("low") != renter) | (F.col("high") != renter), F.lit(False)).alias("other_payer"),
        F.coalesce(F.col("first_paid") < F.col("rental_date"), F.lit(False)).alias("paid_early"))
    return judged.where("unpaid or other_payer or paid_early")

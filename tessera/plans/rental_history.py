"""The history of every rental's versions, and which one was on record at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rental_history(rental: DataFrame) -> DataFrame:
    """Every version of every rental with the time from which and until which it was on record.

    ``valid_to`` is the start of the next version and no longer part of the interval; the latest
    version has none.  Repeated rows count once, and the order of the feed does not matter.
    """
    versions = rental.dropDuplicates(["rental_id", "last_update"])
    later = F.lead("last_update").over(Window.partitionBy("rental_id").orderBy("last_update"))
    return versions.select(*rental.columns, F.col("last_update").alias("valid_from"), later.alias("valid_to"))


def payment_rental_state(payments: DataFrame, history: DataFrame) -> DataFrame:
    """For each payment, the state of its rental that was on record when it was made.

    An as-of join on intervals: besides its versions, every rental has the time before its first one, so
    each payment of a known rental meets exactly one row.
    """
    first = history.groupBy("rental_id").agg(F.min("valid_from").alias("valid_to"))
    before = first.select("rental_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to", F.lit("not recorded").alias("state"))
    versions = history.select("rental_id", "valid_from", "valid_to",
                              F.when(F.col("return_date").isNull(), "open").otherwise("returned").alias("state"))
    periods = versions.unionByName(before).withColumnRenamed("rental_id", "_rental_id")
    at = F.col("payment_date")
    on_record = ((F.col("rental_id") == F.col("_rental_id"))
                 & (F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                 & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    return payments.join(periods, on_record, "left").select(
        "payment_id", "rental_id", "payment_date", "amount",
        F.coalesce("state", F.lit("no rental")).alias("state"), F.col("valid_from").alias("recorded_at"))

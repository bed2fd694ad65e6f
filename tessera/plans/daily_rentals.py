"""Daily rental counts that are kept in a table and corrected when late feed rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.state import has_state, read_state, upsert_latest


def counts_then_and_now(rental: DataFrame, last_run: dt.datetime) -> DataFrame:
    """Rentals and distinct customers per day, as known at the last run and as known now.

    A rental belongs to the day of its latest version; the last run knew the
    versions written before it.  Both states come from one pass over the feed:
    a rental's two versions are two aggregates of the same group.
    """
    known_then = F.col("last_update") < F.lit(last_run.isoformat(" ")).cast("timestamp_ntz")
    version = F.struct(F.to_date("rental_date").alias("rental_day"), "customer_id")
    states = rental.groupBy("rental_id").agg(
        F.max_by(version, "last_update").alias("now"),
        F.max_by(version, F.when(known_then, F.col("last_update"))).alias("then"))
    sides = states.select(F.inline(F.array(
        F.struct("then.*", F.lit(1).alias("before"), F.lit(0).alias("after")),
        F.struct("now.*", F.lit(0).alias("before"), F.lit(1).alias("after")))))
    # Per customer first: one with a tenth of all rentals is then one row a day.
    per_customer = sides.where(F.col("rental_day").isNotNull()).groupBy("rental_day", "customer_id").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    known = F.col("customer_id").isNotNull()
    return per_customer.groupBy("rental_day").agg(
        F.sum("before").alias("rentals_before"), F.sum("after").alias("rentals_after"),
        F.count_if((F.col("before") > 0) & known).alias("customers_before"),
        F.count_if((F.col("after") > 0) & known).alias("customers_after"))


def changed_days(counts: DataFrame) -> DataFrame:
    """The days on which either value differs between the two states."""
    return counts.where((F.col("rentals_before") != F.col("rentals_after"))
                        | (F.col("customers_before") != F.col("customers_after")))


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily counts; a day without rentals has no row."""
    return read_state(spark, path).where(F.col("rentals") > 0).select(
        "rental_day", "rentals", "customers")


def bring_up_to_date(counts: DataFrame, path: str) -> None:
    """Make the table at ``path`` hold ``counts`` (rental_day, rentals, customers), writing only what differs.

    Days that ``counts`` lacks are set to 0.  A repeated call finds no
    difference and writes nothing.
    """
    spark = counts.sparkSession
    changes, revision = counts.withColumn("revision", F.lit(0).cast("long")), 0
    if has_state(spark, path):
        stored = read_state(spark, path)
        revision = stored.agg(F.max("revision")).first()[0] + 1
        old = stored.select("rental_day", F.col("rentals").alias("_rentals"), F.col("customers").alias("_customers"))
        none = F.lit(0).cast("long")
        both = counts.join(old, "rental_day", "full").select(
            "rental_day", *[F.coalesce(c, none).alias(c) for c in ("rentals", "customers", "_rentals", "_customers")])
        changes = both.where("rentals != _rentals or customers != _customers").select(
            "rental_day", "rentals", "customers", F.lit(revision).cast("long").alias("revision"))
    upsert_latest(changes, path, ["rental_day"], "revision",
                  bucket_of=lambda: F.year("rental_day") * 100 + F.month("rental_day"))

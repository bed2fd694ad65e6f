"""Streaming jobs: rental current state, open rentals per store, daily payment revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.rental_facts import RENTAL_COLUMNS
from tessera.sources.schemas import SCHEMAS
from tessera.streaming.state import BUCKET, read_state, upsert_latest, write_version


def read_stream(spark: SparkSession, path: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows arriving in folder ``path``, with the declared schema.

    ``file_glob`` restricts which file names in the folder belong to the feed.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_stream(query_builder, checkpoint_location: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def rental_state_stream(spark: SparkSession, source: str, state_path: str,
                        checkpoint_location: str, available_now: bool = True,
                        ids_per_bucket: int = 1_000_000,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Upsert the rental change feed into a current-state table keyed by rental_id.

    Each micro-batch is merged with :func:`upsert_latest`; the stream's
    checkpoint records which files are done.  With ``available_now`` the job
    processes what has arrived and stops; otherwise it keeps running.  The
    state is bucketed by ranges of ``ids_per_bucket`` rental ids: new rentals
    and returns concern recent ids, so a batch rewrites the few newest
    buckets plus those its late rows touch.
    """
    stream = read_stream(spark, source, "rental", file_glob,
                         max_files_per_trigger).select(*RENTAL_COLUMNS)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(batch, state_path, ["rental_id"], "last_update",
                      bucket_of=lambda: F.floor(F.col("rental_id") / ids_per_bucket))

    return run_stream(stream.writeStream.foreachBatch(apply), checkpoint_location, available_now)


def current_rental_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The current rental table kept by the rental stream."""
    return read_state(spark, state_path).select(*RENTAL_COLUMNS)


def open_rentals_by_store(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Open and returned current rentals per store of the rented copy."""
    per_copy = current.groupBy("inventory_id").agg(
        F.count_if(F.col("return_date").isNull()).alias("_open"),
        F.count_if(F.col("return_date").isNotNull()).alias("_returned"))
    located = per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
    return located.groupBy("store_id").agg(
        F.sum("_open").cast("long").alias("open_rentals"),
        F.sum("_returned").cast("long").alias("returned_rentals"))


def _payment_month() -> Column:
    return F.year("payment_date") * 100 + F.month("payment_date")


def payment_revenue_stream(spark: SparkSession, source: str, state_path: str,
                           checkpoint_location: str, available_now: bool = True,
                           file_glob: str | None = None,
                           max_files_per_trigger: int | None = None):
    """Stream payments into a per-day revenue table kept under ``state_path``.

    Each micro-batch upserts its payments by payment_id into a payment table
    bucketed by payment month (repeated rows of one payment_id are identical
    copies, so they share a month and collapse to one row), then recomputes
    the daily totals of just the months it touched and publishes those
    months of the daily table.  Both steps are idempotent, so a batch
    replayed after a failure changes nothing; late payments of any age land
    in their own month and day.  No streaming state store is needed: the
    stream's checkpoint only records which files are done.
    """
    stream = read_stream(spark, source, "payment", file_glob, max_files_per_trigger)
    payments_path, daily_path = f"{state_path}/payments", f"{state_path}/daily"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        touched = upsert_latest(batch, payments_path, ["payment_id"], "payment_date",
                                bucket_of=_payment_month)
        refresh_daily_revenue(spark, payments_path, daily_path, touched)

    return run_stream(stream.writeStream.foreachBatch(apply), checkpoint_location, available_now)


def refresh_daily_revenue(spark: SparkSession, payments_path: str, daily_path: str,
                          touched: DataFrame) -> None:
    """Recompute the daily totals of the touched month buckets and publish them."""
    pays = read_state(spark, payments_path, keep_bucket=True).join(touched, BUCKET, "left_semi")
    daily = pays.groupBy(BUCKET, F.to_date("payment_date").alias("payment_date")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("payers"))
    # One row per day: a month bucket is at most 31 rows, written by one task.
    write_version(daily.repartition(BUCKET), daily_path)


def daily_revenue_table(spark: SparkSession, state_path: str) -> DataFrame:
    """Daily payments, revenue and distinct payers, as kept by the payment stream."""
    return read_state(spark, f"{state_path}/daily").select(
        "payment_date", F.col("payments").cast("long").alias("payments"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        F.col("payers").cast("long").alias("payers"))

"""A ranking of titles over rolling windows that keeps itself up to date as rentals arrive.

A window ends at each Monday 00:00 and reaches back a fixed number of days;
its end belongs to it, its start doesn't.  Rankings are stored in blocks of
neighbouring windows.  A batch of feed rows merges into the table of current
rentals, and only the blocks that the old or the new version of a changed
rental reaches are ranked anew, from the merged table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import top_n_per_group
from tessera.plans.rental_facts import RENTAL_COLUMNS
from tessera.streaming.feeds import read_stream, run_stream
from tessera.streaming.state import BUCKET, has_state, read_state, upsert_latest, write_version

WINDOWS_PER_BLOCK = 13


def _last_day() -> Column:
    """The first midnight that isn't before the rental, as a date."""
    return F.date_add(F.to_date(F.col("rental_date") - F.expr("interval 1 microsecond")), 1)


def _window_ends(day: str, days: int) -> Column:
    """All Mondays whose window holds ``day``."""
    first = F.next_day(F.date_sub(day, 1), "Mon")
    return F.sequence(first, F.greatest(first, F.date_add(day, days - 1)), F.expr("interval 7 days"))


def _block(window_end: str) -> Column:
    return F.floor(F.datediff(window_end, F.lit("1970-01-05").cast("date")) / (7 * WINDOWS_PER_BLOCK)).cast("long")


def _blocks(rentals: DataFrame, days: int) -> DataFrame:
    reached = rentals.select(_last_day().alias("day")).distinct().select(F.explode(_window_ends("day", days)).alias("end"))
    return reached.select(_block("end").alias(BUCKET)).distinct()


def rank_titles(current: DataFrame, inventory: DataFrame, film: DataFrame, blocks: DataFrame, days: int, top: int) -> DataFrame:
    """The ``top`` titles of every window in ``blocks``, with one row without window for each block.

    Rentals are counted per film and day before they are dealt to the windows.
    The extra row replaces the stored block also when no rental is left in it.
    """
    width = 7 * WINDOWS_PER_BLOCK
    reach = blocks.agg(F.min(BUCKET).alias("low"), F.max(BUCKET).alias("high")).first()
    origin = F.lit("1970-01-05").cast("date")
    # ends of the scan as plain values, so that they reach the stored files
    rented = current if reach.low is None else current.where(
        (F.col("rental_date") >= F.date_add(origin, reach.low * width - days).cast("timestamp_ntz"))
        & (F.col("rental_date") <= F.date_add(origin, (reach.high + 1) * width).cast("timestamp_ntz")))
    daily = rented.groupBy("inventory_id", _last_day().alias("day")).agg(F.count(F.lit(1)).alias("rentals"))
    daily = daily.join(inventory.select("inventory_id", "film_id"), "inventory_id").join(film.select("film_id", "title"), "film_id")
    daily = daily.groupBy("title", "day").agg(F.sum("rentals").alias("rentals"))
    windows = daily.select("title", "rentals", F.explode(_window_ends("day", days)).alias("end")).withColumn(BUCKET, _block("end"))
    counts = windows.join(blocks, BUCKET, "left_semi").groupBy(BUCKET, "end", "title").agg(F.sum("rentals").alias("rentals"))
    ranked = top_n_per_group(counts, [BUCKET, "end"], [F.desc("rentals"), F.col("title")], top).select(
        F.col("end").cast("timestamp_ntz").alias("window_end"), "rank", "title", "rentals", BUCKET)
    return ranked.unionByName(blocks, allowMissingColumns=True)


def title_ranking_stream(spark: SparkSession, source: str, inventory: DataFrame, film: DataFrame, state_path: str,
                         checkpoint_location: str, days: int = 90, top: int = 10, available_now: bool = True,
                         ids_per_bucket: int = 1_000_000, max_files_per_trigger: int | None = None):
    """Stream the rental feed into current rentals and the ranking of titles per window.

    Which blocks a batch reaches is written down before the rentals are
    merged, under the batch's number.  A batch that is repeated after a stop
    finds this note and ranks the same blocks again, although the old
    versions are gone by then.
    """
    rentals_path, ranking_path, notes_path = (f"{state_path}/{name}" for name in ("rentals", "ranking", "reached"))
    stream = read_stream(spark, source, "rental", max_files_per_trigger=max_files_per_trigger).select(*RENTAL_COLUMNS)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        if batch.isEmpty():
            return
        note = f"{notes_path}/{epoch_id}"
        if not has_state(session, note):
            changed = batch.select("rental_id", "rental_date")
            if has_state(session, rentals_path):
                ids = changed.select("rental_id", F.floor(F.col("rental_id") / ids_per_bucket).alias(BUCKET)).distinct()
                old = read_state(session, rentals_path, keep_bucket=True).join(ids, [BUCKET, "rental_id"], "left_semi")
                changed = changed.unionByName(old.select("rental_id", "rental_date"))
            write_version(_blocks(changed, days).withColumn("block", F.col(BUCKET)).coalesce(1), note)
        blocks = read_state(session, note).select(F.col("block").alias(BUCKET))
        upsert_latest(batch, rentals_path, ["rental_id"], "last_update",
                      bucket_of=lambda: F.floor(F.col("rental_id") / ids_per_bucket))
        ranking = rank_titles(read_state(session, rentals_path), inventory, film, blocks, days, top)
        write_version(ranking.repartition(BUCKET), ranking_path)

    return run_stream(stream.writeStream.foreachBatch(apply), checkpoint_location, available_now)


def title_ranking(spark: SparkSession, state_path: str) -> DataFrame:
    """The ranking kept by the stream: one row per window and rank."""
    return read_state(spark, f"{state_path}/ranking").where("window_end is not null").select("window_end", "rank", "title", "rentals")

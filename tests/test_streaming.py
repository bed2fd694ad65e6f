"""Streaming jobs: order-free, replay-safe upserts and resumable progress.

The feeds are small made-up rental and payment rows written by the test as
several Parquet files, including exact repeated rows, versions that arrive
out of order and a rental with no known copy.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tessera.sources.schemas import SCHEMAS
from tessera.streaming import feeds
from tessera.streaming.state import read_state, upsert_latest

RENTAL_ARROW = pa.schema([("rental_id", pa.int64()), ("rental_date", pa.timestamp("us")),
                          ("inventory_id", pa.int64()), ("customer_id", pa.int64()),
                          ("return_date", pa.timestamp("us")), ("staff_id", pa.int64()),
                          ("last_update", pa.timestamp("us"))])
PAYMENT_ARROW = pa.schema([("payment_id", pa.int64()), ("customer_id", pa.int64()),
                           ("staff_id", pa.int64()), ("rental_id", pa.int64()),
                           ("amount", pa.decimal128(5, 2)), ("payment_date", pa.timestamp("us"))])


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up feed: (rental_id, rental_date, inventory_id, customer_id, return_date,
# staff_id, last_update), one list per arriving file.
FEED = [
    [(1, ts(1), 10, 100, None, 1, ts(1)), (2, ts(1), 11, 101, None, 1, ts(1)),
     (2, ts(1), 11, 101, None, 1, ts(1))],
    [(1, ts(1), 10, 100, ts(3), 1, ts(3)), (3, ts(2), None, 102, None, 2, ts(2))],
    [(1, ts(1), 10, 100, None, 1, ts(2)), (4, ts(4), 12, 100, None, 2, ts(4))],
]

# Made-up payments: (payment_id, customer_id, staff_id, rental_id, amount, payment_date).
PAYMENTS = [
    [(1, 100, 1, 5, Decimal("2.99"), ts(1, 9)), (2, 101, 1, 6, Decimal("0.99"), ts(1, 10))],
    [(1, 100, 1, 5, Decimal("2.99"), ts(1, 9)), (3, 100, 2, 7, Decimal("4.99"), ts(2, 8))],
    [(4, 100, 2, 8, Decimal("1.00"), ts(1, 23))],
]


def _expected(batches):
    latest = {}
    for batch in batches:
        for row in batch:
            if row[0] not in latest or row[6] > latest[row[0]][6]:
                latest[row[0]] = row
    return sorted(latest.values())


def _drop_files(folder, prefix, batches, schema, start=0):
    """Write each batch as one new Parquet file in the stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches, start):
        rows = [dict(zip(schema.names, r)) for r in batch]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{prefix}-{i}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_free_and_replay_safe(spark):
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp") + "/t"
    schema = SCHEMAS["rental"]
    for batch in [FEED[2], FEED[0], FEED[1], FEED[1], FEED[0]]:
        upsert_latest(spark.createDataFrame(batch, schema), state, ["rental_id"], "last_update",
                      buckets=4)
    assert _rows(read_state(spark, state).select(*schema.names)) == _expected(FEED)


def test_upsert_with_range_buckets_rewrites_only_touched_ranges(spark):
    from pyspark.sql import functions as F

    state = tempfile.mkdtemp(prefix="state-", dir="/tmp") + "/t"
    schema = SCHEMAS["rental"]

    def by_range():
        return F.floor(F.col("rental_id") / 2)

    for batch in [FEED[0], FEED[1], FEED[2], FEED[0]]:
        upsert_latest(spark.createDataFrame(batch, schema), state, ["rental_id"], "last_update",
                      bucket_of=by_range)
    assert _rows(read_state(spark, state).select(*schema.names)) == _expected(FEED)
    buckets = {r._bucket for r in spark.read.parquet(state).select("_bucket").distinct().collect()}
    assert buckets == {0, 1, 2}


def test_rental_stream_resumes_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = f"{work}/feed"
    _drop_files(source, "rental", FEED[:2], RENTAL_ARROW)
    feeds.rental_state_stream(spark, source, f"{work}/state", f"{work}/progress",
                              max_files_per_trigger=1, ids_per_bucket=2)
    assert _rows(feeds.current_rental_table(spark, f"{work}/state")) == _expected(FEED[:2])

    _drop_files(source, "rental", FEED[2:], RENTAL_ARROW, start=2)
    feeds.rental_state_stream(spark, source, f"{work}/state", f"{work}/progress",
                              max_files_per_trigger=1, ids_per_bucket=2)
    current = feeds.current_rental_table(spark, f"{work}/state")
    assert _rows(current) == _expected(FEED)

    inventory = spark.createDataFrame([(10, 1), (11, 2), (12, 2)],
                                      "inventory_id bigint, store_id bigint")
    by_store = {r.store_id: (r.open_rentals, r.returned_rentals)
                for r in feeds.open_rentals_by_store(current, inventory).collect()}
    assert by_store == {1: (0, 1), 2: (2, 0)}


def test_payment_stream_counts_each_payment_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = f"{work}/feed"

    def run():
        feeds.payment_revenue_stream(spark, source, f"{work}/state", f"{work}/progress",
                                     max_files_per_trigger=1)
        return {r.payment_date: (r.payments, r.revenue, r.payers)
                for r in feeds.daily_revenue_table(spark, f"{work}/state").collect()}

    _drop_files(source, "payment", PAYMENTS[:2], PAYMENT_ARROW)
    assert run() == {dt.date(2024, 1, 1): (2, Decimal("3.98"), 2),
                     dt.date(2024, 1, 2): (1, Decimal("4.99"), 1)}
    _drop_files(source, "payment", PAYMENTS[2:], PAYMENT_ARROW, start=2)
    assert run() == {dt.date(2024, 1, 1): (3, Decimal("4.98"), 2),
                     dt.date(2024, 1, 2): (1, Decimal("4.99"), 1)}


def test_a_write_that_was_stopped_changes_nothing(spark):
    """Leaves a version folder without its completion mark, as a killed job would, first and later."""
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp") + "/t"
    schema = SCHEMAS["rental"]
    os.makedirs(f"{state}/_version=1/_bucket=0")
    for number, batch in enumerate(FEED):
        upsert_latest(spark.createDataFrame(batch, schema), state, ["rental_id"], "last_update", buckets=4)
        os.makedirs(f"{state}/_version={2 * number + 3}/_bucket=0")
    assert _rows(read_state(spark, state).select(*schema.names)) == _expected(FEED)


def test_stream_reads_a_folder_export_and_resumes_with_new_part_files(spark):
    from tessera.jobs import streams

    base = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    _drop_files(f"{base}/rental.parquet", "part", FEED[:1], RENTAL_ARROW)
    assert _rows(streams.rental_current_state(spark, base, f"{base}/work")) == _expected(FEED[:1])
    _drop_files(f"{base}/rental.parquet", "part", FEED[1:], RENTAL_ARROW, start=1)
    assert _rows(streams.rental_current_state(spark, base, f"{base}/work")) == _expected(FEED)

"""Readers and catalog sinks: CSV round trip and repeatable table loads."""

from __future__ import annotations

import shutil
import tempfile

from tessera.jobs import rental, reports
from tessera.sources.readers import inline_table, read_csv, read_table
from tessera.sources.schemas import SCHEMAS
from tessera.sources.sinks import (create_table_if_absent, ensure_database, register_view,
                                   save_table, write_table)


def test_csv_round_trip_with_declared_and_inferred_schema(spark, odd_dir):
    houses = read_table(spark, odd_dir, "houses")
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/houses"
    houses.write.option("header", True).csv(folder)
    typed = read_csv(spark, folder, SCHEMAS["houses"])
    assert typed.schema == SCHEMAS["houses"]
    assert sorted(typed.collect()) == sorted(houses.collect())
    inferred = read_csv(spark, folder)
    assert inferred.columns == houses.columns
    assert inferred.count() == houses.count()


def test_table_overwrite_is_repeatable_and_append_adds(spark):
    ensure_database(spark, "sink_test")
    schema = SCHEMAS["category"]
    create_table_if_absent(spark, "sink_test.category", schema)
    create_table_if_absent(spark, "sink_test.category", schema)
    rows = inline_table(spark, {"category_id": [1, 2], "name": ["Horror", "Drama"],
                                "last_update": [None, None]}, schema)
    write_table(rows, "sink_test.category")
    write_table(rows, "sink_test.category")
    assert spark.table("sink_test.category").count() == 2
    write_table(rows.select("name", "category_id", "last_update"), "sink_test.category",
                mode="append")
    assert spark.table("sink_test.category").count() == 4
    save_table(rows, "sink_test.category_copy")
    save_table(rows, "sink_test.category_copy")
    assert spark.table("sink_test.category_copy").count() == 2
    view = register_view(rows, "category_view")
    assert spark.sql("SELECT count(*) FROM category_view").first()[0] == view.count()


def test_tables_survive_a_catalog_that_forgot_them(spark):
    """A new session sees the folders but no catalog entries; writes must still work."""
    ensure_database(spark, "sink_rerun")
    schema = SCHEMAS["category"]
    rows = inline_table(spark, {"category_id": [1], "name": ["Horror"], "last_update": [None]},
                        schema)
    save_table(rows, "sink_rerun.saved")
    create_table_if_absent(spark, "sink_rerun.created", schema)
    write_table(rows, "sink_rerun.created")
    spark.sql("DROP TABLE sink_rerun.saved")
    spark.sql("DROP TABLE sink_rerun.created")
    save_table(rows, "sink_rerun.saved")
    create_table_if_absent(spark, "sink_rerun.created", schema)
    assert spark.table("sink_rerun.created").count() == 1
    write_table(rows, "sink_rerun.created")
    assert spark.table("sink_rerun.saved").count() == 1
    assert spark.table("sink_rerun.created").count() == 1


def test_jobs_read_the_snapshot_until_the_feed_changes(spark, small_dir, odd_dir):
    """A copy of the exports, so that the feed can change under the stored snapshot."""
    base = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    for name in ("rental", "payment", "renter", "address", "inventory"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{base}/{name}.parquet")

    def scans(job) -> bool:
        return "current_rentals" in job(spark, base)._jdf.queryExecution().optimizedPlan().toString()

    jobs = (rental.top_customers, rental.customer_rental_duration, reports.activity_dates)
    before = [sorted(map(tuple, job(spark, base).collect())) for job in jobs]
    assert not any(map(scans, jobs))
    rental.current_rental_snapshot(spark, base)
    assert all(map(scans, jobs))
    assert [sorted(map(tuple, job(spark, base).collect())) for job in jobs] == before
    months = reports.report_monthly(spark, base).collect()
    assert reports.report_monthly(spark, base).collect() == months
    shutil.copyfile(f"{odd_dir}/rental.parquet", f"{base}/rental.parquet")
    assert not any(map(scans, jobs))
    assert reports.report_monthly(spark, base).collect() != months

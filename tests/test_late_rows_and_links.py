"""Backfills, version history, link audit, neighbours, price summaries and churn risk on hand-made or whole tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tessera.functions.geo import EARTH_RADIUS_KM
from tessera.jobs import churn, houses, rental
from tessera.operators.proximity import sums_within
from tessera.plans import daily_rentals, rental_history
from tessera.plans import houses as house_plans
from tessera.plans.churn import accounts
from tessera.plans.churn_risk import churn_risk_scores
from tessera.plans.links import link_audit
from tessera.plans.rental_facts import current_rentals
from tessera.sources.readers import read_table
from tessera.sources.schemas import SCHEMAS
from tessera.sources.sinks import table_location

FEED = "rental_id long, rental_date timestamp_ntz, customer_id long, return_date timestamp_ntz, last_update timestamp_ntz"


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour)


# Made-up feed; the last run was on the 10th.
ROWS = [
    (1, day(1), 7, None, day(1)),
    (1, day(1), 7, day(4), day(12)),    # only adds the return
    (2, day(2), 7, None, day(2)),
    (2, day(3), 7, None, day(11)),      # moves to another day
    (3, day(3), 8, None, day(20)),      # arrived late
    (4, day(3), 8, None, day(3)),
    (4, day(3), 8, None, day(3)),       # exact repeat
    (5, day(15), 9, None, day(15)),     # after the last run
]


def test_backfill_rewrites_only_days_that_changed(spark):
    feed = spark.createDataFrame(ROWS, FEED)
    counts = daily_rentals.counts_then_and_now(feed, day(10))
    changed = {tuple(r) for r in daily_rentals.changed_days(counts).collect()}
    assert changed == {(day(2).date(), 1, 0, 1, 0), (day(3).date(), 1, 3, 1, 2), (day(15).date(), 0, 1, 0, 1)}

    path = tempfile.mkdtemp(prefix="daily-", dir="/tmp") + "/counts"

    def known(state: str):
        return counts.select("rental_day", F.col(f"rentals_{state}").alias("rentals"),
                             F.col(f"customers_{state}").alias("customers")).where("rentals > 0")

    def written() -> dict:
        return {r.rental_day.day: r.revision for r in daily_rentals.read_state(spark, path).collect()}

    daily_rentals.bring_up_to_date(known("before"), path)
    assert written() == {1: 0, 2: 0, 3: 0}
    for _ in range(2):  # a rerun writes nothing
        daily_rentals.bring_up_to_date(known("after"), path)
        assert written() == {1: 0, 2: 1, 3: 1, 15: 1}
        stored = {tuple(r) for r in daily_rentals.stored_counts(spark, path).collect()}
        assert stored == {(day(1).date(), 1, 1), (day(3).date(), 3, 2), (day(15).date(), 1, 1)}


def test_backfill_leaves_a_full_rebuild(spark, small_dir, odd_dir):
    database = f"backfill_{uuid.uuid4().hex}"
    for base in (small_dir, small_dir, odd_dir):  # another feed replaces what was stored
        rental.daily_rentals_backfill(spark, base, database=database)
        path = table_location(spark, f"{database}.daily_rentals")
        rebuilt = current_rentals(read_table(spark, base, "rental")).groupBy(F.to_date("rental_date").alias("rental_day")).agg(
            F.count("*").alias("rentals"), F.count_distinct("customer_id").alias("customers"))
        assert sorted(map(tuple, daily_rentals.stored_counts(spark, path).collect())) == sorted(map(tuple, rebuilt.collect()))


def test_history_tells_the_state_at_each_payment(spark):
    history = rental_history.rental_history(spark.createDataFrame(ROWS, FEED))
    ends = {(r.rental_id, r.valid_from): r.valid_to for r in history.collect()}
    assert len(ends) == history.count() == 7
    assert ends[1, day(1)] == day(12) and ends[1, day(12)] is None
    # Made-up payments with the expected state.
    pays = [(1, 1, day(11, 23), "open", day(1)), (2, 1, day(12), "returned", day(12)), (3, 3, day(5), "not recorded", None),
            (4, 99, day(5), "no rental", None), (5, None, day(5), "no rental", None)]
    frame = spark.createDataFrame([(i, r, at, None) for i, r, at, *_ in pays],
                                  "payment_id long, rental_id long, payment_date timestamp_ntz, amount decimal(5,2)")
    got = {r.payment_id: (r.state, r.recorded_at) for r in rental_history.payment_rental_state(frame, history).collect()}
    assert got == {i: (state, at) for i, _, _, state, at in pays}


def test_links_are_audited_in_one_pass(spark):
    tables = {
        "child": spark.createDataFrame([(1, 5), (1, 6), (2, None), (None, 6), (9, 5), (9, 5)], "a long, b long"),
        "first": spark.createDataFrame([(1,), (2,), (2,), (None,)], "a long"),
        "second": spark.createDataFrame([], "b long"),
        "empty": spark.createDataFrame([], "a long"),
    }
    links = [("child", "a", "first"), ("child", "b", "second"), ("empty", "a", "first")]
    got = {tuple(r) for r in link_audit(tables, links).collect()}
    assert got == {("child", "a", "first", 6, 1, 2, 1), ("child", "b", "second", 6, 1, 5, 2), ("empty", "a", "first", 0, 0, 0, 0)}


def test_each_table_is_scanned_once_for_the_audit(spark, small_dir):
    plan = rental.rental_link_audit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 11


@pytest.mark.parametrize("radius", [1.0, 400.0])
def test_sums_within_a_radius_match_brute_force_all_over_the_globe(spark, radius):
    draw = random.Random(4)
    centres = [(0.0, 0.0), (89.999, 10.0), (-90.0, 0.0), (47.5, 180.0), (47.5, -179.999), (-33.0, 151.0)]
    spots = list({(max(-90.0, min(90.0, lat + draw.uniform(-1, 1) * radius / 80)), long + draw.uniform(-1, 1) * radius / 80)
                  for lat, long in centres for _ in range(25)})
    got = {(r.lat, r.long): r.n for r in sums_within(spark.createDataFrame(spots, "lat double, long double").withColumn("n", F.lit(1)), radius, ["n"]).collect()}
    lat, long = np.radians(np.array(spots)).T
    cosine = np.sin(lat)[:, None] * np.sin(lat) + np.cos(lat)[:, None] * np.cos(lat) * np.cos(long[:, None] - long)
    want = (EARTH_RADIUS_KM * np.arccos(np.clip(cosine, -1, 1)) < radius).sum(0)
    assert [got[s] for s in spots] == want.tolist()


def test_a_crowded_place_is_summed_exactly_without_a_broadcast(spark):
    draw = random.Random(8)
    sales = [(n, "20240101T000000", float(draw.randrange(1, 900)), 47.5 + draw.randrange(400) / 1e4, -122.3 + draw.randrange(400) / 1e4) for n in range(3000)]
    sales += [(3000, "20240101T000000", 5.0, None, -122.3), (3001, "20240101T000000", 5.0, 47.5, float("nan"))]
    result = house_plans.nearby_sale_prices(spark.createDataFrame(sales, "id long, date string, price double, lat double, long double"))
    got = {r.id: r for r in result.collect()}
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
    assert len(got) == 3002 and got[3000].neighbours == got[3001].neighbours == 0
    price = np.array([s[2] for s in sales[:3000]])
    lat, long = np.radians(np.array([s[3:] for s in sales[:3000]])).T
    cosine = np.sin(lat)[:, None] * np.sin(lat) + np.cos(lat)[:, None] * np.cos(lat) * np.cos(long[:, None] - long)
    near = (EARTH_RADIUS_KM * np.arccos(np.clip(cosine, -1, 1)) < 1) & ~np.eye(3000, dtype=bool)
    assert [got[n].neighbours for n in range(3000)] == near.sum(1).tolist()
    assert [got[n].mean_price_near for n in range(3000)] == pytest.approx((near @ price / near.sum(1)).tolist())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_price_quantiles_from_stored_summaries_are_close(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = houses.monthly_price_quantiles(spark, base, database="quantile_test").collect()
    sales = read_table(spark, base, "houses").dropDuplicates(["id", "date"]).select("date", "price").toPandas()
    sales = sales[sales["date"].str.fullmatch(r"\d{8}T000000", na=False)]
    periods = {**dict(iter(sales.groupby(sales["date"].str[:4] + "-" + sales["date"].str[4:6])["price"])),
               **dict(iter(sales.groupby(sales["date"].str[:4])["price"])), "all": sales["price"]}
    assert len(got) == 5 * len(periods)
    for r in got:
        prices, q = periods[r.period], r.quantile
        assert r.sales == len(prices) and r.price_estimate in set(prices)
        assert (prices < r.price_estimate).sum() <= (q + 0.02) * len(prices)
        assert (prices <= r.price_estimate).sum() >= (q - 0.02) * len(prices)
    assert all(a.price_estimate <= b.price_estimate for a in got for b in got if a.period == b.period and a.quantile < b.quantile)


def test_churn_risk_ranks_and_is_calibrated(spark):
    rows = churn.churn_risk_scores(spark, f"{data_root()}/sf0.01").toPandas()
    assert rows["customerID"].is_unique and rows["churn_probability"].between(0, 1).all()
    ranks, churned = rows["churn_probability"].rank(), rows["churned"]
    n, m = churned.sum(), (~churned).sum()
    assert (ranks[churned].sum() - n * (n + 1) / 2) / (n * m) >= 0.75
    assert math.isclose(rows["churn_probability"].mean(), churned.mean(), abs_tol=0.03)


def test_an_account_has_no_say_in_its_own_risk(spark, small_dir):
    acc = accounts(read_table(spark, small_dir, "subscribers")).cache()
    one = acc.orderBy("customerID").first().customerID
    flipped = acc.withColumn("Churn", F.when(F.col("customerID") == one, F.when(F.col("Churn") == "Yes", "No").otherwise("Yes")).otherwise(F.col("Churn")))
    before, after = (churn_risk_scores(frame).where(F.col("customerID") == one).first() for frame in (acc, flipped))
    assert before.churned != after.churned and math.isclose(before.churn_probability, after.churn_probability, rel_tol=1e-6)
    few = acc.where(F.col("Churn") == "No").limit(3)
    assert [r.churn_probability < 0.5 for r in churn_risk_scores(few).collect()] == [True] * 3
    assert churn_risk_scores(spark.createDataFrame([], SCHEMAS["subscribers"])).collect() == []

"""Stock, companions, returning customers, payment checks, house estimates and the live ranking on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from test_streaming import RENTAL_ARROW, _drop_files
from tessera.jobs import houses
from tessera.plans import demand
from tessera.plans.house_estimates import house_price_estimates
from tessera.plans.payment_checks import rental_payment_exceptions
from tessera.sources.readers import read_table
from tessera.sources.schemas import SCHEMAS
from tessera.streaming import rankings

INVENTORY = "inventory_id long, store_id long, film_id long"
RENTALS = "rental_id long, inventory_id long, customer_id long, rental_date timestamp_ntz, return_date timestamp_ntz"


def day(n: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, n)


def test_peak_demand_counts_what_is_out_at_one_moment(spark):
    inventory = spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 2, 7), (4, 2, 8)], INVENTORY)
    rentals = spark.createDataFrame([
        (1, 1, 1, day(1), day(5)),
        (2, 2, 1, day(5), day(9)),          # begins when the first one ends
        (3, 1, 2, day(30), None),           # never returned, so still out in later months
        (4, 2, 2, day(3, month=3), day(4, month=3)),
        (5, 1, 2, day(5, month=3), day(6, month=3)),  # reaches the same height later
        (6, 3, 2, day(2), day(2)),          # never out
        (7, 99, 2, day(2), day(3)),         # unknown copy
    ], RENTALS)
    got = {tuple(r) for r in demand.stock_peak_demand(rentals, inventory).collect()}
    assert got == {(1, 7, 2, 2, day(3, month=3)), (2, 7, 1, 0, None), (2, 8, 1, 0, None)}


@pytest.mark.parametrize("busy_from", [1, 6, 12, 500])
def test_companions_are_the_same_however_busy_customers_are_told_apart(spark, busy_from):
    pick = random.Random(5)
    films = {c: set(pick.sample(range(30), pick.choice([2, 5, 8, 14, 25]))) for c in range(25)}
    rows = [(0, f, c, day(1), None) for c, rented in films.items() for f in rented]
    inventory = spark.createDataFrame([(f, 1, f) for f in range(30)], INVENTORY)
    shared = Counter(pair for rented in films.values() for pair in permutations(rented, 2))
    want = set()
    for film in range(30):
        best = sorted((-n, b) for (a, b), n in shared.items() if a == film and n >= 3)[:5]
        want |= {(film, rank, b, -n) for rank, (n, b) in enumerate(best, 1)}
    got = demand.film_companions(spark.createDataFrame(rows, RENTALS), inventory, busy_from=busy_from)
    assert {tuple(r) for r in got.collect()} == want


def _shuffled_rows(node) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    name, metrics = node.getClass().getSimpleName(), node.metrics()
    own = metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") else 0
    if name.startswith("AdaptiveSparkPlan"):
        inner = [node.executedPlan()]
    elif name.endswith("QueryStageExec"):
        inner = [node.plan()]
    else:
        inner = [node.children().apply(i) for i in range(node.children().size())]
    return own + sum(map(_shuffled_rows, inner))


def test_pairs_of_films_are_shuffled_once(spark):
    pick = random.Random(6)
    films = {c: pick.sample(range(3000), 30) for c in range(200)} | {200: range(3000)}
    rows = [(0, f, c, day(1), None) for c, rented in films.items() for f in rented]
    inventory = spark.createDataFrame([(f, 1, f) for f in range(3000)], INVENTORY)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for tables that are too large to broadcast
    try:
        result = demand.film_companions(spark.createDataFrame(rows, RENTALS), inventory, busy_from=100)
        result.collect()
        shuffled = _shuffled_rows(result._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set(setting, before)
    pairs = 200 * 30 * 29 // 2
    assert pairs < shuffled < 2 * pairs


def test_retention_counts_customers_once_a_month(spark):
    rentals = [(1, 1, 1, day(1), None), (2, 1, 1, day(9), None), (3, 1, 1, day(1, month=3), None), (4, 1, 2, day(31), None),
               (5, 1, 3, dt.datetime(2023, 12, 31, 23), None), (6, 1, 3, day(1), None)]
    got = demand.customer_retention(spark.createDataFrame(rentals, RENTALS)).collect()
    assert {tuple(r) for r in got} == {("2024-01", 0, 2, 2, 100.0), ("2024-01", 2, 2, 1, 50.0), ("2023-12", 0, 1, 1, 100.0), ("2023-12", 1, 1, 1, 100.0)}


def test_payment_exceptions(spark):
    rentals = spark.createDataFrame([(n, 1, 5, day(10), None) for n in range(1, 6)], RENTALS)
    payments = spark.createDataFrame([
        (1, 5, 1, Decimal("2.99"), day(10)),                                        # in order
        (2, 5, 2, Decimal("2.99"), day(11)), (3, 5, 2, Decimal("-2.99"), day(12)),  # paid back
        (4, 5, 3, Decimal("1.00"), day(11)), (5, 6, 3, Decimal("1.00"), day(12)),   # shared with someone else
        (6, 5, 4, Decimal("4.99"), day(9)),                                         # too early
        (7, 5, None, Decimal("4.99"), day(9)), (8, 5, 99, Decimal("4.99"), day(9)),
    ], "payment_id long, customer_id long, rental_id long, amount decimal(5,2), payment_date timestamp_ntz")
    got = rental_payment_exceptions(rentals, payments).drop("customer_id", "rental_date").collect()
    assert {tuple(r) for r in got} == {
        (2, 2, Decimal("0.00"), True, False, False), (3, 2, Decimal("2.00"), False, True, False),
        (4, 1, Decimal("4.99"), False, False, True), (5, 0, Decimal("0.00"), True, False, False)}


def test_ranking_follows_late_and_moved_rentals_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inventory = spark.createDataFrame([(10, 1, 1), (11, 1, 2), (12, 1, 3)], INVENTORY)
    film = spark.createDataFrame([(1, "ONE"), (2, "TWO"), (3, "ONE")], "film_id long, title string")
    monday = dt.datetime(2024, 1, 8)

    def row(rental_id, at, copy, written):
        return (rental_id, at, copy, 100, None, 1, written)

    files = [
        [row(1, monday, 10, day(8)), row(2, monday, 11, day(8)), row(3, monday, 12, day(9))],
        [row(2, monday - dt.timedelta(days=900), 11, day(10))],                                   # moves far back
        [row(4, monday + dt.timedelta(microseconds=1), 11, day(11)), row(2, monday, 11, day(8))],  # an old version comes late
    ]
    latest = {}
    for number, rows in enumerate(files):
        _drop_files(f"{work}/feed", "rental", [rows], RENTAL_ARROW, start=number)
        rankings.title_ranking_stream(spark, f"{work}/feed", inventory, film, f"{work}/state", f"{work}/progress")
        for r in rows:
            latest[r[0]] = max(r, latest.get(r[0], r), key=lambda v: v[6])
        want, end = set(), dt.datetime(2021, 1, 4)
        while end.year < 2025:
            inside = Counter({10: "ONE", 11: "TWO", 12: "ONE"}[r[2]] for r in latest.values() if end - dt.timedelta(days=90) < r[1] <= end)
            want |= {(end, rank, title, n) for rank, (title, n) in enumerate(sorted(inside.items(), key=lambda x: (-x[1], x[0])), 1)}
            end += dt.timedelta(days=7)
        assert {tuple(r) for r in rankings.title_ranking(spark, f"{work}/state").collect()} == want


def test_a_repeated_batch_still_ranks_the_windows_that_a_rental_left(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inventory = spark.createDataFrame([(10, 1, 1)], INVENTORY)
    film = spark.createDataFrame([(1, "ONE")], "film_id long, title string")

    def run(rows, number):
        if rows:
            _drop_files(f"{work}/feed", "rental", [rows], RENTAL_ARROW, start=number)
        rankings.title_ranking_stream(spark, f"{work}/feed", inventory, film, f"{work}/state", f"{work}/progress")
        return {r.window_end.year for r in rankings.title_ranking(spark, f"{work}/state").collect()}

    assert run([(1, dt.datetime(2020, 6, 1), 10, 1, None, 1, day(1))], 0) == {2020}

    def stopped(*_):
        raise RuntimeError("stopped between merging and ranking")

    with monkeypatch.context() as m:
        m.setattr(rankings, "rank_titles", stopped)
        with pytest.raises(Exception, match="stopped between"):
            run([(1, dt.datetime(2023, 6, 1), 10, 1, None, 1, day(2))], 1)
    assert run(None, 1) == {2023}


def test_house_estimates_are_close_and_balanced(spark):
    rows = houses.house_price_estimates(spark, f"{data_root()}/sf0.01").toPandas()
    sales = read_table(spark, f"{data_root()}/sf0.01", "houses").dropDuplicates(["id", "date"]).count()
    assert len(rows) == sales and (rows["estimated_price"] > 0).all()
    assert ((rows["estimated_price"] / rows["price"] - 1).abs()).median() <= 0.27
    assert 0.4 <= (rows["estimated_price"] > rows["price"]).mean() <= 0.6


def test_a_house_has_no_say_in_its_own_estimate(spark, small_dir):
    sales = read_table(spark, small_dir, "houses").dropDuplicates(["id", "date"]).cache()
    one = sales.agg(F.min("id")).first()[0]
    dearer = sales.withColumn("price", F.when(F.col("id") == one, F.col("price") * 50).otherwise(F.col("price")))
    before, after = (house_price_estimates(s).where(F.col("id") == one).first().estimated_price for s in (sales, dearer))
    assert after == pytest.approx(before, rel=1e-4)
    assert [r.estimated_price for r in house_price_estimates(sales.where(F.col("id") == one)).collect()][0] == 1.0
    assert house_price_estimates(spark.createDataFrame([], SCHEMAS["houses"])).collect() == []

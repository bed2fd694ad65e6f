"""Queries without an exact SQL statement, checked by brute force.

Approximate answers are held to their stated error bounds against exact
results computed in DuckDB; user-function queries are compared with the
same function applied by pandas over the whole table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_rows
from tessera.jobs import houses, reports

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_distinct_customers_within_five_percent(spark, folder):
    from conftest import data_root
    base = f"{data_root()}/{folder}"
    got = {r.rental_day: r.customers_estimate
           for r in reports.daily_distinct_customers_approx(spark, base).collect()}
    _, exact = duckdb_rows(base, """
        WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (
                       PARTITION BY rental_id ORDER BY last_update DESC) = 1)
        SELECT CAST(rental_date AS DATE), count(DISTINCT customer_id) FROM cur
        WHERE rental_date IS NOT NULL GROUP BY 1""")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_rank_tolerance(spark, folder):
    from conftest import data_root
    base = f"{data_root()}/{folder}"
    got = sorted((r.quantile, r.price_estimate)
                 for r in houses.price_quantiles_approx(spark, base).collect())
    _, rows = duckdb_rows(base, "SELECT price FROM (SELECT DISTINCT * FROM houses) "
                                "WHERE price IS NOT NULL ORDER BY price")
    prices = [p for (p,) in rows]
    n = len(prices)
    assert [q for q, _ in got] == [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]
    estimates = [e for _, e in got]
    assert estimates == sorted(estimates)
    for q, est in got:
        ranks = [i + 1 for i, p in enumerate(prices) if p == est]
        assert ranks, f"{est} is not a sale price"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_function_matches_pandas(spark, folder):
    from conftest import data_root
    base = f"{data_root()}/{folder}"
    out = houses.apply_rows_user_function(spark, base).toPandas()
    _, rows = duckdb_rows(base, "SELECT count(*) FROM (SELECT DISTINCT * FROM houses)")
    assert len(out) == rows[0][0]
    expected = houses.plan.price_per_sqft(out["price"].astype(float),
                                          out["sqft_living"].astype(float))
    assert np.isclose(out["derived"].astype(float), expected.astype(float),
                      equal_nan=True).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_group_function_matches_grouped_sql(spark, folder):
    from conftest import data_root
    base = f"{data_root()}/{folder}"
    got = {r.zipcode: r for r in houses.apply_groups_user_function(spark, base).collect()}
    _, exact = duckdb_rows(base, """
        SELECT zipcode, count(*), avg(price), stddev_samp(price)
        FROM (SELECT DISTINCT * FROM houses) GROUP BY zipcode""")
    assert set(got) == {z for z, *_ in exact}
    for z, n, mean, std in exact:
        r = got[z]
        assert r.sales == n
        if mean is None:
            continue
        assert math.isclose(r.mean_price, mean, rel_tol=1e-9)
        if std is not None and not math.isnan(r.std_price):
            assert math.isclose(r.std_price, std, rel_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_renters_from_daily_sketches_within_five_percent(spark, folder):
    from conftest import data_root
    base = f"{data_root()}/{folder}"
    got = {r.month: r.renters_estimate
           for r in reports.monthly_distinct_customers_approx(spark, base).collect()}
    _, exact = duckdb_rows(base, """
        WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (
                       PARTITION BY rental_id ORDER BY last_update DESC) = 1)
        SELECT strftime(rental_date, '%Y-%m'), count(DISTINCT customer_id) FROM cur
        WHERE rental_date IS NOT NULL GROUP BY 1""")
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_subscriber_user_functions_match_pandas(spark, folder):
    from conftest import data_root
    from tessera.plans import churn as churn_plan
    from tessera.sources.readers import read_table

    base = f"{data_root()}/{folder}"
    rows = houses.apply_rows_user_function(spark, base, table="subscribers").toPandas()
    expected = churn_plan.charge_per_tenure_month(rows["TotalCharges"].astype(float),
                                                  rows["tenure"].astype(float))
    assert np.isclose(rows["derived"].astype(float), expected.astype(float),
                      equal_nan=True).all()

    accounts = churn_plan.accounts(read_table(spark, base, "subscribers")).toPandas()
    got = {r.Contract: r for r in
           houses.apply_groups_user_function(spark, base, table="subscribers").collect()}
    want = accounts.groupby("Contract", dropna=False)["MonthlyCharges"].agg(["count", "mean", "std"])
    assert len(got) == len(want) and len(rows) == len(accounts)
    for contract, (n, mean, std) in want.iterrows():
        r = got[None if pd.isna(contract) else contract]
        assert r.accounts == n and math.isclose(r.mean_monthly, mean, rel_tol=1e-9)
        if n > 1:
            assert math.isclose(r.std_monthly, std, rel_tol=1e-6)

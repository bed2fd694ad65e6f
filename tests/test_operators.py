"""Operators on small hand-built rows, checked against brute-force Python.

The rows include NULLs, repeated rows and a hot key that holds most rows,
so the range-partitioned paths split one group over several tasks.
"""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F

from tessera.functions.geo import great_circle_km
from tessera.operators.dedup import first_by_key, latest_by_key
from tessera.operators.ranking import (argmax_per_group, cumulative_weight, ordered_position,
                                       split_halves, top_k, top_n_per_group)
from tessera.operators.stats import exact_median, modes, smallest_mode, threshold_shares


def _skewed_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        value = None if i % 17 == 0 else rnd.randint(0, 40)
        rows.append((i, group, value))
    return rows


def test_ordered_position_is_gap_free_and_follows_order(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(5)
    out = ordered_position(df, [F.desc_nulls_last("v"), F.asc("id")], "pos", num_partitions=4)
    got = {r.id: r.pos for r in out.collect()}
    want_order = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want_order)}


def test_split_halves_gives_extra_row_to_second_half(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(7)], "id int, d double")
    out = split_halves(df, [F.desc("d"), F.asc("id")], "far", "near")
    got = {r.id: r.half for r in out.collect()}
    assert sorted(got.values()).count("far") == 3
    ranked = sorted(range(7), key=lambda i: (-(i % 4), i))
    assert {i for i in ranked[:3]} == {i for i, h in got.items() if h == "far"}


def test_cumulative_weight_over_a_hot_group(spark):
    rows = [(g, v, w) for g, v, w in [("hot", i, 1 + i % 3) for i in range(300)]
            + [("cold", i, 2) for i in range(5)] + [(None, 1, 4), (None, 2, 1)]]
    df = spark.createDataFrame(rows, "g string, v int, w int")
    out = cumulative_weight(df, ["g"], ["v"], "w", num_partitions=6).collect()
    for r in out:
        earlier = sum(w for g, v, w in rows if g == r.g and v < r.v)
        assert r._before == earlier and r._through == earlier + r.w


def test_exact_median_matches_statistics_module(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id int, g string, v int")
    got = {r.g: (r.median, r.upper) for r in
           exact_median(df, "v", ["g"], "median", "upper").collect()}
    for g in {r[1] for r in rows}:
        vals = sorted(r[2] for r in rows if r[1] == g and r[2] is not None)
        assert math.isclose(got[g][0], statistics.median(vals))
        assert got[g][1] == vals[len(vals) // 2]


def test_modes_keep_all_ties_and_skip_nulls(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 2.0), (2, None), (2, None), (2, 3.0), (3, 3.0)],
                               "a int, b double")
    got = {(r.column_name, r.mode_value, r.occurrences) for r in modes(df, ["a", "b"]).collect()}
    assert got == {("a", 2.0, 3), ("b", 2.0, 2), ("b", 3.0, 2)}
    assert smallest_mode(df, "b").collect()[0].b == 2.0


def test_threshold_shares_ignore_nulls(spark):
    df = spark.createDataFrame([(1,), (3,), (3,), (5,), (None,)], "x int")
    r = threshold_shares(df, "x", 3).collect()[0]
    assert (r.below_pct, r.above_pct, r.rows) == (25.0, 25.0, 4)


def test_latest_by_key_and_first_by_key(spark):
    df = spark.createDataFrame([(1, 10, "old"), (1, 20, "new"), (1, 20, "new"), (2, 5, "only"),
                                (3, None, "x"), (3, 1, "y")], "k int, t int, s string")
    got = {r.k: (r.t, r.s) for r in latest_by_key(df, "k", "t").collect()}
    assert got == {1: (20, "new"), 2: (5, "only"), 3: (1, "y")}
    first = {r.k: r.s for r in first_by_key(df.where(F.col("t").isNotNull()), "k", ["t"],
                                            ["s"]).collect()}
    assert first == {1: "old", 2: "only", 3: "y"}


def test_argmax_per_group_ties_to_smallest_tie_column(spark):
    df = spark.createDataFrame([("a", 5, 2, "x"), ("a", 5, 1, "y"), ("a", None, 0, "z"),
                                ("b", 1, 9, "w")], "g string, v int, id int, s string")
    got = {r.g: (r.v, r.s) for r in argmax_per_group(df, ["g"], "v", ["id"], ["s"]).collect()}
    assert got == {"a": (5, "y"), "b": (1, "w")}


def test_top_k_and_top_n_per_group(spark):
    df = spark.createDataFrame([(i, i % 3, (i * 7) % 10) for i in range(30)], "id int, g int, v int")
    best = [r.id for r in top_k(df, 4, [F.desc("v"), F.asc("id")]).orderBy("rank").collect()]
    assert best == sorted(range(30), key=lambda i: (-((i * 7) % 10), i))[:4]
    per = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 2).collect()
    assert len(per) == 6 and {r.rank for r in per} == {1, 2}


def test_great_circle_distance_matches_python_formula(spark):
    pts = [(47.5, -122.2, 47.7, -122.0), (47.5, -122.2, 47.5, -122.2), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r.km for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"),
                                                   F.col("d")).alias("km")).collect()]
    for (a, b, c, d), km in zip(pts, got):
        if a is None:
            assert km is None
            continue
        a, b, c, d = map(math.radians, (a, b, c, d))
        arg = math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(d - b)
        assert math.isclose(km, 6371 * math.acos(max(-1.0, min(1.0, arg))), abs_tol=1e-9)


def test_apply_groups_gives_equal_results_for_any_chunk_size(spark):
    import pandas as pd

    from tessera.operators.udf import apply_groups

    rows = [("hot" if i % 10 else f"g{i % 7}", float(i)) for i in range(2000)] + [(None, 1.5)]
    df = spark.createDataFrame(rows, "k string, v double")
    seen = spark.sparkContext.accumulator(0)

    def merge(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [pdf["n"].sum()], "s": [pdf["s"].sum()]})

    want = {}
    for k, v in rows:
        n, total = want.get(k, (0, 0.0))
        want[k] = (n + 1, total + v)
    for chunk_rows in (7, 100, 10_000):
        def partial(pdf, most=chunk_rows):
            if len(pdf) > most:
                seen.add(1)
            return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "s": [pdf["v"].sum()]})

        out = apply_groups(df, ["k"], partial, "k string, n long, s double", combine=merge, chunk_rows=chunk_rows)
        assert {r.k: (r.n, r.s) for r in out.collect()} == want
    assert seen.value == 0


def test_duration_is_wall_clock_time_in_any_session_zone_and_its_sum_cannot_overflow(spark):
    from pyspark.sql import functions as F

    from tessera.functions.dates import duration_seconds

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        span = spark.sql("SELECT TIMESTAMP_NTZ'2022-03-13 02:30:00' a, TIMESTAMP_NTZ'2022-03-13 05:00:00' b")
        assert float(span.select(duration_seconds(F.col("a"), F.col("b"))).first()[0]) == 9000.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    long = spark.sql("SELECT TIMESTAMP_NTZ'0001-01-01 00:00:00' a, TIMESTAMP_NTZ'9999-01-01 00:00:00' b FROM range(100)")
    total = long.agg(F.sum(duration_seconds(F.col("a"), F.col("b")))).first()[0]
    assert total * 1_000_000 > 2**63


def test_compact_day_accepts_midnight_only(spark):
    from pyspark.sql import functions as F

    from tessera.functions.dates import parse_compact_day

    rows = spark.createDataFrame([("20220101T000000",), ("20220101T123456",), ("20221301T000000",), (None,)], "d string")
    assert [str(r[0]) for r in rows.select(parse_compact_day(F.col("d"))).collect()] == ["2022-01-01", "None", "None", "None"]


def test_correlation_is_null_for_a_column_constant_over_the_complete_pairs(spark):
    from tessera.operators.stats import correlation_pairs, threshold_shares

    rows = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.3, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert correlation_pairs(df, ["a", "b"], [("a", "b")]).collect()[0].r is None
    assert threshold_shares(df.where("false"), "a", 3).collect()[0].asDict() == {"below_pct": None, "above_pct": None, "rows": 0}


def test_exclude_not_in_follows_sql_null_rules(spark):
    from tessera.operators.joins import exclude_not_in

    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k int")
    right = spark.createDataFrame([(2,), (2,)], "v int")
    assert sorted(r.k for r in exclude_not_in(left, "k", right, "v").collect()) == [1, 3]
    with_null = spark.createDataFrame([(2,), (None,)], "v int")
    assert exclude_not_in(left, "k", with_null, "v").count() == 0
    empty = spark.createDataFrame([], "v int")
    kept = [r.k for r in exclude_not_in(left, "k", empty, "v").collect()]
    assert sorted(k for k in kept if k is not None) == [1, 2, 3] and kept.count(None) == 1


def test_select_by_position(spark):
    from tessera.operators.reshape import select_by_position

    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert select_by_position(df, [2, 0]).columns == ["z", "x"]

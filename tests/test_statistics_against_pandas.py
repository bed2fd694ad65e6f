"""Medians, modes, correlation and unpivot against pandas on generated frames.

Hypothesis generates small frames with NULLs, repeated values and one value
that may dominate a column; each operator result is compared with pandas
computing the same statistic directly.
"""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from tessera.operators.reshape import unpivot
from tessera.operators.stats import correlation_matrix, exact_median, modes

# Each example runs Spark jobs, so examples are few and failures are not shrunk.
SETTINGS = settings(max_examples=12, deadline=None,
                    phases=[Phase.explicit, Phase.reuse, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(-5, 5), st.just(3))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), values, values),
                min_size=1, max_size=60)


def _frame(spark, data):
    return spark.createDataFrame(data, "g string, x int, y int")


@SETTINGS
@given(data=rows)
def test_grouped_median_matches_pandas(spark, data):
    pdf = pd.DataFrame(data, columns=["g", "x", "y"])
    got = {r.g: (r.median, r.upper) for r in
           exact_median(_frame(spark, data), "x", ["g"], "median", "upper").collect()}
    want = {}
    for g, part in pdf.groupby("g"):
        vals = sorted(part["x"].dropna())
        if vals:
            want[g] = (float(pd.Series(vals).median()), float(vals[len(vals) // 2]))
    assert got == want


@SETTINGS
@given(data=rows)
def test_modes_match_pandas(spark, data):
    pdf = pd.DataFrame(data, columns=["g", "x", "y"])
    got = {(r.column_name, r.mode_value) for r in modes(_frame(spark, data), ["x", "y"]).collect()}
    want = set()
    for c in ("x", "y"):
        for v in pdf[c].dropna().mode():
            want.add((c, float(v)))
    assert got == want


@SETTINGS
@example(data=[("a", None, None)])
@example(data=[("a", 3, None), ("a", 3, None)])
@given(data=rows)
def test_correlation_matches_pandas_pairwise_complete(spark, data):
    pdf = pd.DataFrame(data, columns=["g", "x", "y"]).astype({"x": "float", "y": "float"})
    got = {(r.left_column, r.right_column): r.r
           for r in correlation_matrix(_frame(spark, data), ["x", "y"]).collect()}
    for a in ("x", "y"):
        for b in ("x", "y"):
            present = pdf[a].notna() & pdf[b].notna()
            sa, sb = pdf[a][present], pdf[b][present]
            if len(sa) < 2 or sa.std() == 0 or sb.std() == 0:
                assert got[(a, b)] is None
            else:
                assert math.isclose(got[(a, b)], sa.corr(sb), rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(data=rows)
def test_unpivot_matches_pandas_melt(spark, data):
    pdf = pd.DataFrame(data, columns=["g", "x", "y"])
    def key(row):
        return row[0], row[1], row[2] is None, row[2] or 0

    got = sorted(((r.g, r.column_name, r.value) for r in
                  unpivot(_frame(spark, data), ["g"], ["x", "y"]).collect()), key=key)
    melted = pdf.melt(id_vars=["g"], value_vars=["x", "y"])
    want = sorted(((g, v, None if pd.isna(val) else int(val))
                   for g, v, val in melted.itertuples(index=False)), key=key)
    assert got == want

"""The minimum-determinant estimate against a search over all subsets of made-up rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from tessera.llm import quality_outliers as q


@pytest.mark.parametrize("broadcast_bytes", [q.MOST_BROADCAST, 0])
def test_the_estimate_is_that_of_the_tightest_three_quarters(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(q, "MOST_BROADCAST", broadcast_bytes)
    pick = random.Random(3)
    usual = [[pick.gauss(5, 0.3), pick.gauss(0.5, 0.1), pick.gauss(1, 0.2), pick.gauss(2, 0.2)] for _ in range(9)]
    apart = [[v + 8 + pick.random() for v in row] for row in usual[:3]]
    rows = [(group, *row) for group in ("a b", "") for row in usual + apart]
    frame = spark.createDataFrame(rows, "group string, x0 double, x1 double, x2 double, x3 double")
    estimate, small = q.smallest_determinant(frame)
    assert small == (broadcast_bytes > 0)

    least, n = np.diag([v**2 for v in q.FEATURES.values()]), len(q.FEATURES)
    widen = q.CORE / q.chi_square_cdf(q.chi_square_quantile(q.CORE, n), n + 2)
    cores = (np.array(core) for core in itertools.combinations(usual + apart, 9))
    best = min(cores, key=lambda core: np.linalg.det(np.cov(core.T, bias=True) * widen + least))
    got = estimate.collect()
    assert {r.group for r in got} == {"a b", ""}
    for r in got:
        assert [r[f"m{i}"] for i in range(n)] == pytest.approx(best.mean(0).tolist())
        want = np.linalg.det(np.cov(best.T, bias=True) * widen + least)
        assert math.prod(r[f"l{i}{i}"] ** 2 for i in range(n)) == pytest.approx(want)

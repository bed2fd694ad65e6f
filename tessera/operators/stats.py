"""Statistics: exact medians, modes, shares, correlation and approximate quantiles.

Exact medians and modes count rows per value first (a partial aggregate,
so a hot value collapses map-side) and then work on the much smaller
value-count table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import attach_row, join_null_safe
from tessera.operators.ranking import cumulative_weight
from tessera.operators.udf import ensure_importable


def exact_median(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                 median_name: str = "median", upper_name: str | None = None) -> DataFrame:
    """Exact median of ``value_col`` per group, NULLs skipped.

    ``median_name`` is the middle value, or the mean of the two middle values
    for an even count; ``upper_name`` (optional) is element ``floor(n / 2)``
    of the ascending values.  Groups with no value give no row.
    """
    groups = list(group_cols)
    counted = (df.where(F.col(value_col).isNotNull())
               .groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_w")))
    cum = cumulative_weight(counted, groups, [value_col], "_w")
    sizes = counted.groupBy(*groups).agg(F.sum("_w").alias("_n"))
    joined = join_null_safe(cum, sizes, groups)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    at_lo = (F.col("_before") <= lo) & (lo < F.col("_through"))
    at_hi = (F.col("_before") <= hi) & (hi < F.col("_through"))
    picked = joined.where(at_lo | at_hi).groupBy(*groups).agg(
        F.max(F.when(at_lo, F.col(value_col))).cast("double").alias("_lo"),
        F.max(F.when(at_hi, F.col(value_col))).cast("double").alias("_hi"))
    out = picked.withColumn(median_name, (F.col("_lo") + F.col("_hi")) / 2)
    if upper_name:
        out = out.withColumn(upper_name, F.col("_hi"))
    return out.drop("_lo", "_hi")


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "count",
                 drop_nulls: bool = True) -> DataFrame:
    """Rows per combination of ``cols``; combinations with a NULL are dropped by default."""
    src = df
    if drop_nulls:
        src = df.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0) \
            if len(cols) > 1 else df.where(F.col(cols[0]).isNotNull())
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def with_share(counts: DataFrame, count_col: str, share_name: str,
               within: Sequence[str] = ()) -> DataFrame:
    """Add ``count / total * 100`` where the total is over all rows or per ``within`` group."""
    if within:
        totals = counts.groupBy(*within).agg(F.sum(count_col).alias("_total"))
        out = join_null_safe(counts, totals, within)
    else:
        out = attach_row(counts, counts.agg(F.sum(count_col).alias("_total")))
    return out.withColumn(share_name, F.col(count_col) * 100.0 / F.col("_total")).drop("_total")


def modes(df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = (),
          value_type: str = "double", column_name: str = "column_name",
          value_name: str = "mode_value", count_name: str = "occurrences") -> DataFrame:
    """All tied most frequent non-NULL values of each column, per group.

    One row per group, column and mode.  Counting is one grouped pass over
    the melted columns; the maximum per column is a second small aggregate
    joined back, so no group is gathered into one task.
    """
    groups = list(group_cols)
    melted = df.select(*groups, *[F.col(c).cast(value_type).alias(c) for c in value_cols]) \
        .unpivot(groups, list(value_cols), column_name, value_name)
    counts = (melted.where(F.col(value_name).isNotNull())
              .groupBy(*groups, column_name, value_name)
              .agg(F.count(F.lit(1)).alias(count_name)))
    best = counts.groupBy(*groups, column_name).agg(F.max(count_name).alias("_best"))
    out = join_null_safe(counts, best, [*groups, column_name])
    return out.where(F.col(count_name) == F.col("_best")).drop("_best")


def smallest_mode(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                  name: str | None = None) -> DataFrame:
    """The smallest of the tied modes of ``value_col`` per group."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("n"), F.col(value_col).alias("v")))
    return counts.groupBy(*group_cols).agg(best["v"].alias(name or value_col))


def threshold_shares(df: DataFrame, col: str, value, below: str = "below_pct",
                     above: str = "above_pct", count_name: str = "rows") -> DataFrame:
    """Percent of non-NULL values strictly below and strictly above ``value``."""
    kept = df.where(F.col(col).isNotNull())
    n = F.count(F.lit(1))
    return kept.agg(
        F.try_divide(F.count_if(F.col(col) < value) * 100.0, n).alias(below),
        F.try_divide(F.count_if(F.col(col) > value) * 100.0, n).alias(above),
        n.alias(count_name))


_MOMENT_SCHEMA = ("p int, n double, sx double, sy double, sxx double, syy double, "
                  "sxy double, lx double, hx double, ly double, hy double")


def _pair_moments(pairs_idx: list[tuple[int, int]], names: list[str]):
    """Per-partition pairwise-complete sums for each pair, from Arrow batches."""
    a_idx = np.array([a for a, _ in pairs_idx])
    b_idx = np.array([b for _, b in pairs_idx])

    def run(batches):
        k = len(names)
        acc = {key: np.zeros((k, k)) for key in ("n", "sx", "sxx", "sxy")}
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[names].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            acc["n"] += m.T @ m
            acc["sx"] += x0.T @ m
            acc["sxx"] += (x0 * x0).T @ m
            acc["sxy"] += x0.T @ x0
            for b in range(k):  # extremes of every column over the rows that have column b
                rows = x[m[:, b] > 0]
                low[:, b] = np.fmin(low[:, b], np.fmin.reduce(rows, axis=0, initial=np.inf))
                high[:, b] = np.fmax(high[:, b], np.fmax.reduce(rows, axis=0, initial=-np.inf))
        yield pd.DataFrame({
            "p": np.arange(len(pairs_idx), dtype="int32"),
            "n": acc["n"][a_idx, b_idx], "sx": acc["sx"][a_idx, b_idx],
            "sy": acc["sx"][b_idx, a_idx], "sxx": acc["sxx"][a_idx, b_idx],
            "syy": acc["sxx"][b_idx, a_idx], "sxy": acc["sxy"][a_idx, b_idx],
            "lx": low[a_idx, b_idx], "hx": high[a_idx, b_idx],
            "ly": low[b_idx, a_idx], "hy": high[b_idx, a_idx]})
    return run


def correlation_pairs(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[str, str]]
                      ) -> DataFrame:
    """Pairwise-complete Pearson r for the listed column pairs.

    Each pair uses only rows where both columns are non-NULL; r is NULL when
    fewer than two such rows exist or a column is constant there.  The
    co-moments of all pairs are masked matrix products, so each task computes
    them with numpy over its Arrow batches and emits one row of partial sums
    per pair; a sum per pair combines the tasks.  Values are first centred
    on the column means (a one-row aggregate), which keeps the plain sums
    free of cancellation.  Result columns: ``left_column``, ``right_column``, ``r``.
    """
    names = list(dict.fromkeys([c for pair in pairs for c in pair]))
    pos = {c: i for i, c in enumerate(names)}
    pairs_idx = [(pos[a], pos[b]) for a, b in pairs]
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(names)])
    centred = attach_row(df.select(*names), means).select(
        *[(F.col(c).cast("double") - F.col(f"_m{i}")).alias(c) for i, c in enumerate(names)])
    ensure_importable(df.sparkSession)
    partial = centred.mapInPandas(_pair_moments(pairs_idx, names), _MOMENT_SCHEMA)
    sums = partial.groupBy("p").agg(*[F.sum(c).alias(c) for c in
                                      ("n", "sx", "sy", "sxx", "syy", "sxy")],
                                    *[F.min(c).alias(c) for c in ("lx", "ly")],
                                    *[F.max(c).alias(c) for c in ("hx", "hy")])
    n = F.col("n")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    # Clamp inside the when: greatest() skips NULLs, so clamping a NULL r
    # would turn it into -1.
    varies = (F.col("lx") < F.col("hx")) & (F.col("ly") < F.col("hy"))
    r = F.when((n >= 2) & varies & (cxx > 0) & (cyy > 0),
               F.least(F.greatest(cxy / F.sqrt(cxx * cyy), F.lit(-1.0)), F.lit(1.0)))
    labels = F.array(*[F.struct(F.lit(a).alias("left_column"), F.lit(b).alias("right_column"))
                       for a, b in pairs])
    labelled = sums.select(F.element_at(labels, F.col("p") + 1).alias("k"),
                           r.alias("r"))
    return labelled.select("k.left_column", "k.right_column", "r")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The full symmetric matrix as ``(left_column, right_column, r)`` rows.

    Only one triangle (and the diagonal) is computed; the other is mirrored
    from the aggregated rows.
    """
    cols = list(cols)
    tri = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))]
    half = correlation_pairs(df, cols, tri)
    both = F.array(
        F.struct(F.col("left_column"), F.col("right_column"), F.col("r")),
        F.struct(F.col("right_column").alias("left_column"),
                 F.col("left_column").alias("right_column"), F.col("r")))
    once = F.when(F.col("left_column") == F.col("right_column"), F.slice(both, 1, 1))
    return half.select(F.inline(once.otherwise(both)))


def correlation_with(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Correlation of ``target`` with each other column: ``(column_name, r)``."""
    others = [c for c in cols if c != target]
    out = correlation_pairs(df, [target, *others], [(target, c) for c in others])
    return out.select(F.col("right_column").alias("column_name"), "r")


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float], name: str = "estimate",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles ``(quantile, estimate)`` from one sketch pass.

    The rank error is at most ``n / accuracy`` and estimates are
    non-decreasing in the quantile.
    """
    qs = [float(q) for q in quantiles]
    est = df.agg(F.percentile_approx(col, qs, accuracy).alias("_est"))
    return est.select(F.posexplode("_est").alias("_i", name)).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"),
        name)

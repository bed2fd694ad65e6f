"""Global positions, cumulative sums, top-k and per-group ranking.

Global order never goes through an unpartitioned window: rows are range
partitioned on the full sort key (so one hot value is split over several
tasks by the tie-breakers), numbered inside each partition, and shifted by a
small table of per-partition offsets whose size is the number of partitions.
The range assignment is pinned by a reliable checkpoint, so the counting
branch and the numbering branch agree even when a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import pinned, shuffle_partitions


def _sort_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def ordered_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add a gap-free 1-based position in ``order``.

    ``order`` must be a total order (unique keys); that makes the numbering
    deterministic, so a recomputed partition gets the same positions.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    cols = _sort_cols(order)
    ranged = pinned(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_row", F.monotonically_increasing_id()
                                - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # offsets holds one row per partition: a proven bound for the broadcast.
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_row") + 1).drop("_pid", "_row", "_offset")


def cumulative_weight(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      weight_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``_before`` and ``_through``: running sums of ``weight_col`` within each group.

    ``_before`` sums the weights of rows strictly earlier in ``order_cols``;
    ``_through`` adds the row's own weight.  Keys ``group_cols + order_cols``
    must be unique.  Work per task is bounded by a range partition, not by a
    group, so a group holding most rows is still split across tasks.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    groups = list(group_cols)
    keys = groups + list(order_cols)
    ranged = pinned(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *groups).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(weight_col).over(local_w))
    totals = ranged.groupBy("_pid", *groups).agg(F.sum(weight_col).alias("_part"))
    prior = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *groups,
                            F.coalesce(F.sum("_part").over(prior), F.lit(0)).alias("_offset"))
    cond = [local["_pid"] == offsets["_pid"]] + [local[g].eqNullSafe(offsets[g]) for g in groups]
    joined = local.join(offsets, cond).select(local["*"], offsets["_offset"])
    return (joined.withColumn("_through", F.col("_offset") + F.col("_local"))
            .withColumn("_before", F.col("_through") - F.col(weight_col))
            .drop("_pid", "_local", "_offset"))


def top_k(df: DataFrame, k: int, order: Sequence[str | Column], rank_name: str | None = "rank"
          ) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps
    its best ``k`` rows, so only ``k`` rows per task reach the final merge.
    """
    cols = _sort_cols(order)
    best = df.orderBy(*cols).limit(k)
    if rank_name is None:
        return best
    # At most k rows remain, so one ordered window over them is cheap.
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*cols)))


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column],
                    n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group with their rank.

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_sort_cols(order))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def argmax_per_group(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     tie_cols: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Per group, the row with the largest non-NULL ``value_col``.

    Ties go to the smallest ``tie_cols``.  One partial ``min`` over a struct
    whose first field is the negated value, so the group's rows are never
    gathered in one place.
    """
    packed = F.min(F.struct((-F.col(value_col)).alias("_neg"), *[F.col(c) for c in tie_cols],
                            *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_best")
    out = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(packed)
    return out.select(*group_cols, (-F.col("_best._neg")).alias(value_col),
                      *[F.col(f"_best._c_{c}").alias(c) for c in carry])


def split_halves(df: DataFrame, order: Sequence[str | Column], first_label: str,
                 second_label: str, name: str = "half") -> DataFrame:
    """Label the first ``floor(n / 2)`` rows in ``order`` and the rest.

    With an odd count the extra row goes to the second half.
    """
    positioned = ordered_position(df, order, "_pos")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return (positioned.crossJoin(F.broadcast(total))
            .withColumn(name, F.when(F.col("_pos") <= F.floor(F.col("_n") / 2), first_label)
                        .otherwise(second_label))
            .drop("_pos", "_n"))

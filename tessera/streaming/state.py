"""A latest-version table kept up to date batch by batch (upsert by key).

The table is Parquet, cut into buckets by key.  Applying a batch reads the
current rows of the buckets it touches, keeps the greatest version per key
among old and new rows, and writes those buckets to a new version folder.
The folder counts only once Spark has marked it complete, and readers take
each bucket from its newest complete version.  So a write that is stopped at
any point changes nothing, and the replayed batch starts over.  Keeping the
greatest version is commutative and idempotent, so batch order, batch splits
and repeated batches all give the same table.

The bucket is a hash of the key by default.  For feeds whose changes
concern recent keys (increasing ids, recent days), a range bucket such as
``id div width`` keeps a batch to a few recent buckets, so the rewrite per
batch tracks the batch rather than the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_by_key

BUCKET = "_bucket"
VERSION = "_version"


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The version numbers under ``path`` and whether each was written completely."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = {}
    for status in fs.listStatus(folder):
        name, _, number = status.getPath().getName().partition("=")
        if name == VERSION:
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(number)] = fs.exists(done)
    return found


def write_version(df: DataFrame, path: str) -> str:
    """Write whole buckets (rows with a bucket column) as the newest version; returns its folder."""
    folder = f"{path}/{VERSION}={max(_versions(df.sparkSession, path), default=0) + 1}"
    df.write.partitionBy(BUCKET).parquet(folder)
    return folder


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int,
                bucket_of: Callable[[], Column] | None = None) -> DataFrame:
    """Add the bucket column: ``bucket_of()`` if given, else a hash of the keys."""
    if bucket_of is not None:
        return df.withColumn(BUCKET, bucket_of().cast("long"))
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)))


def upsert_latest(batch: DataFrame, state_path: str, keys: Sequence[str], order_col: str,
                  buckets: int = 64, bucket_of: Callable[[], Column] | None = None
                  ) -> DataFrame:
    """Merge ``batch`` into the latest-version table at ``state_path``.

    ``bucket_of`` must give every version of a key the same bucket (a
    function of the key columns, or of columns that never change for a key).
    Returns the buckets the batch rewrote, one row each.
    """
    spark = batch.sparkSession
    keys = list(keys)
    cols = [c for c in batch.columns if c != BUCKET]
    fresh = with_bucket(latest_by_key(batch.select(*cols), keys, order_col, cols), keys, buckets,
                        bucket_of)
    if batch.isEmpty():
        return fresh.select(BUCKET)
    if has_state(spark, state_path):
        # The touched buckets are partition values, so the scan of the old
        # rows is pruned to those folders.
        touched = fresh.select(BUCKET).distinct()
        old = read_state(spark, state_path, keep_bucket=True).join(touched, BUCKET, "left_semi")
        merged = latest_by_key(old.select(*cols).unionByName(fresh.select(*cols)), keys,
                               order_col, cols)
        fresh = with_bucket(merged, keys, buckets, bucket_of)
    # Range partitioning on (bucket, key) lets each task write one or two
    # buckets (a large bucket spans several tasks), so a batch writes about
    # one file per task instead of one per task and bucket.
    folder = write_version(fresh.select(*cols, BUCKET).repartitionByRange(
        F.col(BUCKET), *[F.col(k) for k in keys]), state_path)
    return spark.read.parquet(folder).select(F.col(BUCKET).cast("long")).distinct()


def has_state(spark: SparkSession, state_path: str) -> bool:
    """Whether a complete version of the table exists at ``state_path``."""
    return any(_versions(spark, state_path).values())


def read_state(spark: SparkSession, state_path: str, keep_bucket: bool = False) -> DataFrame:
    """The table at ``state_path``; the bucket column is dropped unless asked for."""
    folders = [f"{state_path}/{VERSION}={n}" for n, done in sorted(_versions(spark, state_path).items()) if done]
    rows = spark.read.option("basePath", state_path).parquet(*folders)
    newest = rows.groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION))
    current = rows.join(newest, [BUCKET, VERSION], "left_semi").drop(VERSION)
    return current if keep_bucket else current.drop(BUCKET)

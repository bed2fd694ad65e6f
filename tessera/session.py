"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with adaptive execution and UTC session time.

    ``master`` is left to the launcher (spark-submit) when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` when set.

    Reliable checkpoints and streaming progress live here, so on a cluster it
    must be a shared file system (HDFS, object store).  When the setting is
    absent, a ``_checkpoints`` folder under ``spark.sql.warehouse.dir`` (the
    catalog's own shared location) is used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def pinned(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Used where two branches of one plan must see the same partition
    assignment: a range partitioner samples its bounds from rows whose
    order after a shuffle is not fixed, so recomputing it (in a second
    branch, or after a lost executor) may cut the ranges elsewhere.  A
    reliable checkpoint fixes the assignment and survives executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

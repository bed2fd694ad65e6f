"""Extension points for user functions, on the Arrow-batched paths.

``apply_rows`` runs a pandas function over column batches (a Pandas UDF);
``apply_groups`` runs a pandas function per group (``applyInPandas``), or, given
a second function that merges partial results, on bounded chunks of each group,
so no task has to hold a whole group.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_importable(spark: SparkSession) -> None:
    """Let local Python workers import this package (clusters ship it with --py-files)."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def apply_rows(df: DataFrame, fn: Callable[..., pd.Series], inputs: Sequence[str],
               output: str, return_type: T.DataType | str) -> DataFrame:
    """Add ``output = fn(*input_series)`` computed batch-wise through Arrow."""
    ensure_importable(df.sparkSession)
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(output, udf(*[F.col(c) for c in inputs]))


def apply_groups(df: DataFrame, keys: Sequence[str],
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str,
                 combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                 combine_schema: T.StructType | str | None = None,
                 chunk_rows: int = 10_000) -> DataFrame:
    """Map each group of rows with ``fn`` (pandas DataFrame in, DataFrame out).

    Without ``combine`` each group goes whole to one task, so it must fit in
    memory.  With ``combine``, ``fn`` never sees a whole group: it gets the
    group's rows within each chunk of at most ``chunk_rows`` rows, where they
    lie, and ``combine`` merges these partial results per group.  ``fn``'s
    output must then carry the key columns.
    """
    ensure_importable(df.sparkSession)
    keys = list(keys)
    if combine is None:
        return df.groupBy(*keys).applyInPandas(fn, schema=schema)

    def partial(batches):
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = batch.iloc[start:start + chunk_rows]
                for _, rows in chunk.groupby(keys, dropna=False, sort=False):
                    yield fn(rows.reset_index(drop=True))

    return df.mapInPandas(partial, schema=schema).groupBy(*keys).applyInPandas(
        combine, schema=combine_schema or schema)

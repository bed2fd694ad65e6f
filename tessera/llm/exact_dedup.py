"""Exact duplicates by an index of text digests that outlives a run.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one candidate per digest, joined against the index by a sort-merge anti join,
and what is new is appended, so the next batch is compared with everything
seen so far without reading old texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What does not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 (of the text without white space) and n_chars of each row; a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"),
        F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256"),
        F.length(text).cast("long").alias("n_chars"),
    )


def bucket_count(rows: int, bucket_rows: int = 2_000_000) -> int:
    """Buckets for an index that is to hold ``rows`` digests: each is the work of one task, and Spark allows 100,000."""
    return min(100_000, max(64, -(-rows // bucket_rows)))


def create_index(spark: SparkSession, table: str, path: str, buckets: int = 64) -> None:
    """Register the digest index kept in ``path``, new or from an earlier session, as ``table``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT, keep_chars BIGINT, group_size BIGINT) "
        f"USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )


def append_new(digests: DataFrame, table: str) -> None:
    """Add the digests that the index lacks, each with the row that stays.

    Of equal texts the row with the most characters stays, then the smallest
    doc_id; a null doc_id comes last. The first aggregate runs before the
    shuffle, so a text that fills a third of the batch arrives as one row per
    task. The batch is joined by sort-merge: the index may have any size.
    """
    candidates = digests.groupBy("text_sha256").agg(
        F.max(F.struct(F.col("n_chars"), F.bitwise_not("doc_id").alias("before"))).alias("best"),
        F.count("*").alias("group_size"),
    )
    spark = digests.sparkSession
    new = candidates.join(spark.table(table).select("text_sha256").hint("merge"), "text_sha256", "left_anti")
    new.select(
        "text_sha256", F.bitwise_not("best.before").alias("keep_id"), F.col("best.n_chars").alias("keep_chars"), "group_size"
    ).write.insertInto(table)


def resolve(digests: DataFrame, table: str) -> DataFrame:
    """One row per document of a batch: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows that repeat both doc_id and text, one is kept. Rows are counted
    before the join, and the index has one row per digest, so the planner can
    split a digest that many documents share.
    """
    rows = digests.groupBy("doc_id", "text_sha256", "n_chars").agg(F.count("*").alias("copies"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return (
        rows.join(digests.sparkSession.table(table).hint("merge"), "text_sha256")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("doc_id", "keep_id", "group_size", (stays & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )


def keep_new_documents(docs: DataFrame, table: str) -> DataFrame:
    """The documents, all columns as given, whose text no other document and no earlier batch brought.

    Call it after ``append_new``; empty input gives an empty result.
    """
    names = docs.columns
    marked = docs.select(F.struct(*[docs[c] for c in names]).alias("row")).select(
        "row", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text")
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = marked.select(
        "row",
        F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256"),
        F.length(text).cast("long").alias("keep_chars"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key"),
        F.col("doc_id").isNull().alias("no_id"),
    )
    index = docs.sparkSession.table(table).select(
        "text_sha256", "keep_chars", F.coalesce("keep_id", F.lit(-1)).alias("key"), F.col("keep_id").isNull().alias("no_id")
    )
    on = ["text_sha256", "keep_chars", "key", "no_id"]
    return keyed.join(index, on, "left_semi").dropDuplicates(on).select("row.*")

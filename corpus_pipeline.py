"""A training corpus from raw documents, in stages that each write what they keep."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, language_id, near_dedup, packing, repeated_passages, tokens
from tessera.llm.queries import new_digest_index, read
from tessera.session import checkpoint_dir


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or have no letter, and label those without a language if any language can be learned."""
    model = language_id.fit(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language_id.identify(docs, model, carry=True).where("lang_pred != 'und'")
    return labelled.select(*[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = new_digest_index(spark, docs.count())
    exact_dedup.append_new(exact_dedup.text_digests(docs), index)
    return exact_dedup.keep_new_documents(docs, index)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles, and those without doc_id."""
    dropped = near_dedup.near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has; a document of which nothing is left goes."""
    cut = repeated_passages.remove_repeats(docs, as_text=True)
    left = cut.where("kept != ''").select("doc_id", F.col("kept").alias("text"), "rest.*")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences of power-of-two length."""
    return packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", with_language),
    ("exact dedup", without_exact_duplicates),
    ("near dedup", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each result is written as Parquet to shared storage and read again."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)

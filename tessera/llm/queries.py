"""The operators of this package bound to a folder of Parquet tables.

Each function takes the session and the folder and returns one result per
document, page or conversation, with digests where the operator returns whole
texts or ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    exact_dedup, language_id, license_scan, main_text, near_dedup, packing, quality_outliers, repeated_passages,
    source_divergence, tokens, tool_calls, url_filter,
)
from tessera.session import checkpoint_dir, pinned

#: Domains and folders that are known to be wanted or not; the longest rule that fits a URL decides.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def power_of_two_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut into sequences of power-of-two length, at most 1024 tokens."""
    pieces = packing.pack_documents(read(spark, base_dir, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = tokens.encode_documents(read(spark, base_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def new_digest_index(spark: SparkSession, rows: int = 0) -> str:
    """An empty digest index for about ``rows`` documents in the shared checkpoint folder, for one run."""
    name = f"text_digests_{uuid.uuid4().hex}"
    exact_dedup.create_index(spark, name, f"{checkpoint_dir(spark)}/{name}", exact_dedup.bucket_count(rows))
    return name


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text apart from white space."""
    digests = pinned(exact_dedup.text_digests(read(spark, base_dir, "documents")))
    index = new_digest_index(spark, digests.count())
    exact_dedup.append_new(digests, index)
    return exact_dedup.resolve(digests, index)


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of them, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, base_dir, "documents")
    model = language_id.fit(docs, ~held_out())
    labels = language_id.identify(docs, model)
    return labels.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").cast("long").alias("n_spans"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    places, notices = F.col("base"), F.col("found")
    base = F.array_distinct(places["label"])
    return license_scan.scan_licenses(read(spark, base_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["first_word"]).alias("first_word"),
        F.array_max(places["first_word"]).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, notices["label"])), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["confidence"]), F.lit(0.0))).alias("score"),
    )


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is usual for its language and source."""
    return quality_outliers.judge(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return near_dedup.near_duplicates(read(spark, base_dir, "documents"), words=2)


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that occurred earlier."""
    cut = repeated_passages.remove_repeats(read(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every web page is to be kept, by its URL alone."""
    return url_filter.judge_urls(read(spark, base_dir, "pages"), URL_RULES)


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of a language differ in their words, and the words that stand out in each."""
    return source_divergence.compare_sources(read(spark, base_dir, "documents"))


def tool_call_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every chat with the service desk as ordered messages of canonical JSON, with what is wrong with its tool calls."""
    return tool_calls.format_chats(read(spark, base_dir, "tool_chats"))

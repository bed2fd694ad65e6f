"""Near-duplicate documents by MinHash with tensored banding.

Instead of separate hashes for each table, two small collections of hash tuples
are computed, and every pair of one tuple from either is the key of a table: 20
tuples give 100 tables. Documents that share a key are candidates; each link is
then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.components import connected_components
from tessera.llm.tokens import text_blocks

#: Tuples in each collection and hashes in a tuple. Of the pairs with a similarity of exactly 0.8, 1 in 700 shares no key; at 0.85, 1 in 7,000.
TUPLES, HASHES = 10, 3
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes kept of each shingle's hash: two of some hundred shingles agree by chance once in a billion pairs of documents.
SET_BYTES = 6


@lru_cache(maxsize=1)
def hash_parameters() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20240229).integers(0, 2**63, (2, 2 * TUPLES * HASHES), np.uint64)
    return draw[0] | np.uint64(1), draw[1]


class Shingles:
    """Hashed sets of neighbouring words; keeps the hashes of known words."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def sets(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Per text the sorted distinct hashes of its shingles; of a text with fewer words, of all of them together."""
        split = [t.encode("utf-8", "replace").translate(LOWER).split() for t in texts]
        known = self.known
        if len(known) > 400_000:
            known.clear()
        for word in set().union(*split) - known.keys():
            known[word] = xxhash.xxh3_64_intdigest(word)
        for own in split:
            if not own:
                yield np.empty(0, np.uint64)
                continue
            h = np.fromiter(map(known.__getitem__, own), np.uint64, len(own))
            n = min(self.words, len(h))
            mixed = np.full(len(h) - n + 1, n, np.uint64)
            for k in range(n):
                mixed = (mixed ^ h[k : len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            yield np.unique(mixed & np.uint64(2 ** (8 * SET_BYTES) - 1))


def least_hashes(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature: the least value of each hash function."""
    factor, shift = hash_parameters()
    least = np.full(len(factor), 2**64 - 1, np.uint64)
    for block in range(0, len(shingles), 4096):
        x = shingles[block : block + 4096, None] * factor + shift
        least = np.minimum(least, (x ^ (x >> np.uint64(32))).min(0))
    return least


def table_keys(least: np.ndarray) -> np.ndarray:
    """One key per table: the hash of a tuple of either collection and of the table's number."""
    tuples = least.reshape(2, TUPLES, HASHES)
    mixed = np.zeros((2, TUPLES), np.uint64)
    for k in range(HASHES):
        mixed = (mixed ^ tuples[:, :, k]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(31)
    numbered = mixed + np.arange(2 * TUPLES, dtype=np.uint64).reshape(2, TUPLES)
    keys = (numbered[0][:, None] * np.uint64(0x9E3779B97F4A7C15)) ^ numbered[1][None, :]
    return keys.ravel().view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set and its table keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for ids, texts in text_blocks(batches):
            sets = list(shingles.sets(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([table_keys(least_hashes(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def packed_sets(docs: DataFrame, words: int) -> DataFrame:
    """node and its shingle set, ``SET_BYTES`` bytes per shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for ids, texts in text_blocks(batches):
            packed = [s.view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes() for s in shingles.sets(texts)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles binary")


def unpack(packed: bytes) -> np.ndarray:
    full = np.zeros((len(packed) // SET_BYTES, 8), np.uint8)
    full[:, :SET_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SET_BYTES)
    return full.view(np.uint64).ravel()


def confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The edges (a, b) whose sets have an intersection of at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = unpack(left.as_py()), unpack(right.as_py())
                shared = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return edges.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def bucket_members(keyed: DataFrame) -> DataFrame:
    """key, node and centrality for every bucket of two nodes or more.

    The centrality of a node is the size of all its buckets together: the text
    that most others resemble shares most buckets with them.
    """
    size = F.count("*").over(Window.partitionBy("key"))
    shared = keyed.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key")).withColumn("size", size).where("size > 1").checkpoint()
    central = shared.groupBy("node").agg(F.sum("size").alias("centrality"))
    return shared.select("key", "node").join(central, "node").checkpoint()


def with_leads(members: DataFrame) -> DataFrame:
    """An edge from every member of a bucket to the most central one, of equals to the smallest."""
    leads = members.groupBy("key").agg(F.min(F.struct(-F.col("centrality"), "node"))["node"].alias("lead"))
    return ordered_edges(members.join(leads, "key"), "lead")


def open_nodes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """node and component of all nodes of the groups that share a bucket with another group."""
    grouped = members.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = grouped.join(mixed.select("key"), "key", "left_semi").select("component").distinct()
    return grouped.select("node", "component").distinct().join(apart, "component", "left_semi").select("node", "component")


def between_groups(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every edge (a, b) between groups of ``nodes`` that may reach ``percent``, found by shingles that few nodes have.

    All sets are sorted alike: first the shingles that only one group has, then
    rare before common ones. If the first shingle that two sets share has
    ``rest`` shingles from it to the end of either, they share no more than
    that, which rules out most pairs by position and size. A row meets only
    sets of the sizes it can still reach, and none of its own group if that is
    the largest with this shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = unpack(batch.column(2)[row].as_py())
                same = [pa.array(np.full(len(own), batch.column(k)[row].as_py(), np.int64)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(np.full(len(own), len(own), np.int64)), pa.array(own.view(np.int64))], ["node", "component", "size", "shingle"]
                )

    single = nodes.join(sets, "node").select("node", "component", "shingles").mapInArrow(run, "node long, component long, size long, shingle long")
    single = single.checkpoint()
    of_group = single.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    shared = of_group.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_groups"), F.max(F.struct("n", "component"))["component"].alias("largest")
    ).where("n_groups > 1").drop("n_groups")
    own = Window.partitionBy("node")
    rest = F.row_number().over(own.orderBy(F.desc("n"), F.desc("shingle")))
    placed = single.join(shared, "shingle").withColumn("rest", rest.cast("long")).where(100 * F.col("rest") >= percent * F.col("size")).checkpoint()

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size.cast("double")) * 50)

    reached = F.floor((100 + percent) * F.col("rest") / percent) - F.col("size") + 1
    least = F.greatest(F.floor(percent * F.col("size") / 100), F.lit(1))
    left = placed.where(F.col("component") != F.col("largest")).where(reached >= least).select(
        "shingle", F.explode(F.sequence(size_class(least), size_class(reached))).alias("class"),
        F.col("node").alias("a"), F.col("component").alias("of_a"), F.col("size").alias("size_a"), F.col("rest").alias("rest_a"),
    )
    right = placed.select(
        "shingle", size_class(F.col("size")).alias("class"),
        F.col("node").alias("b"), F.col("component").alias("of_b"), F.col("size").alias("size_b"), F.col("rest").alias("rest_b"),
    )
    may_reach = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("size_a") + F.col("size_b"))
    met = left.join(right, ["shingle", "class"]).where((F.col("of_a") != F.col("of_b")) & may_reach)
    return ordered_edges(met.withColumnRenamed("a", "node"), "b")


def ordered_edges(pairs: DataFrame, other: str) -> DataFrame:
    """Distinct edges (a, b) with a < b between ``node`` and ``other``."""
    return pairs.select(F.least("node", other).alias("a"), F.greatest("node", other).alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by at least ``percent``.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to) and kept (whether
    that is the document itself). A text without words links to nothing. Rows
    that repeat a doc_id count as one document. A row without doc_id joins the
    group of an equal set and is not kept.

    Documents with equal sets are one node, so a text that fills a third of
    the corpus is compared once. In each bucket of a table, every node is
    first compared with the most central one, which joins most variants to
    their original. What then still shares a bucket with another group is
    joined exactly, by rare shingles: every pair of different groups that can
    reach ``percent`` is compared, however large the bucket.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = signatures(texts, words).checkpoint()
    nodes = (
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    keyed = signed.join(nodes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    members = bucket_members(keyed)
    ends = members.select("node").distinct()
    sets = packed_sets(texts.join(ends.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi"), words).distinct().checkpoint()

    compared = with_leads(members).checkpoint()
    links = confirmed(compared, sets, percent).checkpoint()
    apart = open_nodes(members, connected_components(links)).checkpoint()
    further = between_groups(apart, sets, percent).join(compared, ["a", "b"], "left_anti").checkpoint()
    groups = connected_components(links.union(confirmed(further, sets, percent)))

    roots = nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("root"))
    return signed.join(roots, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("root", "doc_id"), F.lit(False)).alias("kept"),
    )

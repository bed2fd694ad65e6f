"""How far the sources of each language differ in their words.

Every document becomes a count vector over its words, and the vectors are
summed per source. Vectors are cut into buckets of words, so no task holds a
whole vocabulary. Over all words that enough documents of the language have,
the sums give the smoothed share of every word, and chi-square terms between
two shares, all in whole numbers, tell how far two sources are apart and which
words stand out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import text_blocks
from tessera.operators.udf import ensure_importable
from tessera.session import pinned, shuffle_partitions

#: A word is a run of letters A to Z and of characters beyond ASCII: all other bytes become spaces, and A to Z lower case.
LETTERS = bytes(byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)).lower()
#: Shares are counted in parts of a billion.
WHOLE = 1_000_000_000
#: A task compares so many (word, source) shares at a time.
CELLS = 2_000_000

KEY = ["lang", "bucket"]


def _dealt(vectors: dict[tuple[str, str], tuple[Counter, Counter]], buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each language and bucket of words, with one entry per source and word."""
    by_lang = defaultdict(list)
    for (lang, source), counts in vectors.items():
        by_lang[lang].append((source, *counts))
    for lang, sources in by_lang.items():
        words = [word for _, n, _ in sources for word in n]
        bucket = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
        order = np.argsort(bucket, kind="stable")
        numbers, starts = np.unique(bucket[order], return_index=True)
        ends = pa.array([*starts, len(words)], pa.int32())
        entries = [
            pa.array([source for source, _, _ in sources], pa.string()).take(pa.array(np.repeat(np.arange(len(sources)), [len(n) for _, n, _ in sources]))),
            pa.array(words, pa.binary()).cast(pa.string()),
            pa.array([count for _, n, _ in sources for count in n.values()], pa.int64()),
            pa.array([docs[word] for _, n, docs in sources for word in n], pa.int64()),
        ]
        lists = [pa.ListArray.from_arrays(ends, column.take(pa.array(order))) for column in entries]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(numbers)), pa.array(numbers, pa.int32()), *lists], [*KEY, "source", "word", "n", "docs"])


def _count_vectors(docs: DataFrame, buckets: int, words_per_model: int) -> DataFrame:
    """How often each word occurs in the documents of a task, and in how many of them, by language and bucket.

    Every source also has the empty word, which occurs nowhere.
    """
    ensure_importable(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, held = defaultdict(lambda: (Counter({b"": 0}), Counter({b"": 0}))), 0
        for keys, texts in text_blocks(batches):
            for lang, source, text in zip(keys.field(0).to_pylist(), keys.field(1).to_pylist(), texts):
                n, n_docs = vectors[lang, source]
                before = len(n)
                words = text.encode().translate(LETTERS).split()
                n.update(words)
                n_docs.update(set(words))
                held += len(n) - before
            if held >= words_per_model:
                yield from _dealt(vectors, buckets)
                vectors.clear()
                held = 0
        yield from _dealt(vectors, buckets)

    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "lang", "source"))
    entries = "source array<string>, word array<string>, n array<long>, docs array<long>"
    return docs.select(F.struct(lang, source), text).mapInArrow(run, f"lang string, bucket int, {entries}")


def _flat(table: pa.Table, column: str) -> pa.Array:
    return pa.chunked_array([chunk.flatten() for chunk in table[column].chunks], table.schema.field(column).type.value_type).combine_chunks()


def _summed(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    np.add.at(out, at, values)
    return out


def _source_vectors(vectors: DataFrame, min_docs: int) -> DataFrame:
    """The summed vector of every source in each bucket, without words that under ``min_docs`` documents of the language have.

    ``total`` sums a source's counts and ``kept`` is the number of words kept in the bucket.
    """

    def run(table: pa.Table) -> pa.Table:
        words, sources = (_flat(table, c).dictionary_encode() for c in ("word", "source"))
        size = len(sources.dictionary)
        # by source, then by word
        cells, at = np.unique(sources.indices.to_numpy().astype(np.int64) * len(words.dictionary) + words.indices.to_numpy(), return_inverse=True)
        source, word = np.divmod(cells, len(words.dictionary))
        n = _summed(at, _flat(table, "n").to_numpy(), len(cells))
        docs = _summed(words.indices.to_numpy(), _flat(table, "docs").to_numpy(), len(words.dictionary))
        keep = (docs >= min_docs) & pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)
        source, word, n = (column[keep[word]] for column in (source, word, n))
        ends = pa.array(np.searchsorted(source, np.arange(size + 1)), pa.int32())
        return pa.table({
            "lang": pa.repeat(table["lang"][0], size), "bucket": pa.repeat(table["bucket"][0], size), "source": sources.dictionary,
            "total": _summed(source, n, size), "kept": np.full(size, keep.sum(), np.int64),
            "word": pa.ListArray.from_arrays(ends, words.dictionary.take(pa.array(word))), "n": pa.ListArray.from_arrays(ends, pa.array(n)),
        })

    return vectors.groupBy(*KEY).applyInArrow(run, "lang string, bucket int, source string, total long, kept long, word array<string>, n array<long>")


def _share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """A word's smoothed share in parts of a billion, never 0; ``total`` includes one for each word."""
    # a billion in two steps, so that no product leaves 64 bits
    first, rest = np.divmod((n + 1) * 31_250, total)
    return 1 + first * (WHOLE // 31_250) + rest * (WHOLE // 31_250) // total


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _pair_sums(word: np.ndarray, source: np.ndarray, share: np.ndarray, n_words: int, base: np.ndarray) -> np.ndarray:
    """For every two sources, the sum over all words of how far the first one's share is from the second one's.

    ``share`` belongs to ``word`` (ascending) and ``source``; other words of a
    source have its ``base`` share. Each source is compared with the others at
    its own words only; words that both lack count all the same, so they are
    numbered and multiplied.
    """
    total = np.zeros((len(base), len(base)), np.int64)
    step = max(1, CELLS // len(base))
    for start in range(0, n_words, step):
        size = min(step, n_words - start)
        here = slice(*np.searchsorted(word, (start, start + size)))
        shares, has = np.tile(base, (size, 1)), np.zeros((size, len(base)), bool)
        shares[word[here] - start, source[here]], has[word[here] - start, source[here]] = share[here], True
        for at in range(len(base)):
            mine = has[:, at]
            near, own = shares[mine], shares[mine, at, None]
            total[:, at] += _apart(near, own).sum(0)
            total[at] += np.where(has[mine], 0, _apart(own, base)).sum(0)
        lacking = (~has).astype(float)
        total += (lacking.T @ lacking).astype(np.int64) * _apart(base[:, None], base)
    return total


def _comparison(vectors: DataFrame, totals: DataFrame, shown_words: int) -> DataFrame:
    """The values of pairs of sources, summed over a bucket's words, and the words of the bucket that stand out most."""

    def run(table: pa.Table, totals: pa.Table) -> pa.Table:
        names, total = totals["source"].combine_chunks(), totals["total"].to_numpy() + totals["kept"].to_numpy()
        words = _flat(table, "word").dictionary_encode()
        word, n, n_words = words.indices.to_numpy(), _flat(table, "n").to_numpy(), len(words.dictionary)
        source = np.repeat(pc.index_in(table["source"], names).to_numpy(), pc.list_value_length(table["n"]).to_numpy())
        order = np.argsort(word, kind="stable")
        word, source, n = word[order], source[order], n[order]
        pairs = np.zeros((len(names), len(names)), np.int64)
        if n_words:
            share = _share(n, total[source])
            pairs = _pair_sums(word, source, share, n_words, _share(np.zeros_like(total), total))
            usual = _share(_summed(word, n, n_words), totals["total"].to_numpy().sum() + totals["kept"][0].as_py())[word]
            more = share > usual
            word, source, value = word[more], source[more], _apart(share[more], usual[more])
            alphabet = np.argsort(pc.sort_indices(words.dictionary).to_numpy())
            order = np.lexsort((alphabet[word], -value, source))
            word, source, value = word[order], source[order], value[order]
            first = np.arange(len(source)) - np.searchsorted(source, source) < shown_words
            word, source, value = word[first], source[first], value[first]
        else:
            value = n
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({
            "lang": pa.repeat(totals["lang"][0], len(one) + len(word)),
            "source": names.take(pa.array(np.concatenate([one, source]))),
            "part": pa.array(["pair"] * len(one) + ["term"] * len(word), pa.string()),
            "item": pa.concat_arrays([names.take(pa.array(other)), words.dictionary.take(pa.array(word))]),
            "value": np.concatenate([pairs[one, other], value]),
        })

    return vectors.groupBy(*KEY).cogroup(totals.groupBy(*KEY)).applyInArrow(run, "lang string, source string, part string, item string, value long")


def compare_sources(
    docs: DataFrame, min_docs: int = 3, shown_words: int = 200, words_per_model: int = 500_000, bucket_bytes: int = 32_000_000
) -> DataFrame:
    """lang, source, part, item, value and rank: part ``pair`` has every other source of the language, ``term`` words that stand out.

    A pair's value sums, over all words kept for the language, how far the
    source's share is from the other's. A word's value is how far its share is
    above that in the whole language; the first ``shown_words`` are listed.
    Values fall with the rank, ties go by item. Null texts, languages and
    sources count as empty. A language without words that enough documents
    have gives pairs of value 0; an empty table gives no rows. Other columns
    are not read.

    The last two options bound memory and don't change the result: a task
    passes its counts on whenever it holds ``words_per_model`` words, and every
    ``bucket_bytes`` of text add a bucket of words. A task holds one number for
    each pair of sources of a language, as many as the result has rows.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    n_buckets = 1 + size // bucket_bytes
    counts = _count_vectors(docs, n_buckets, words_per_model)
    if n_buckets > shuffle_partitions(docs.sparkSession):
        counts = counts.repartition(n_buckets, *KEY)
    vectors = pinned(_source_vectors(counts, min_docs))
    buckets = vectors.groupBy(*KEY).agg(F.first("kept").alias("kept"))
    langs = buckets.groupBy("lang").agg(F.sum("kept").alias("kept"))
    totals = vectors.groupBy("lang", "source").agg(F.sum("total").alias("total")).join(langs, "lang").join(buckets.select(*KEY), "lang")
    # aliases tell the columns from those of the vectors
    totals = totals.select(*(F.col(c).alias(c) for c in (*KEY, "source", "total", "kept")))
    values = _comparison(vectors.select(*KEY, "source", "word", "n"), totals, shown_words)
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    summed = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= shown_words))

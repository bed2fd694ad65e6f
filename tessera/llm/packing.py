"""Training sequences of power-of-two length, none of which crosses documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder, read_vocabulary, text_blocks


def binary_pieces(n: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: whole blocks of ``longest``, then the rest by its binary digits."""
    start = 0
    while start < n:
        length = min(longest, 1 << ((n - start).bit_length() - 1))
        yield start, length
        start += length


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut each document's tokens into sequences whose lengths are powers of two.

    A document is the ids of its whole text (null: empty) and ``end_id``.
    Every piece is a sequence by itself, so no sequence needs padding and no
    token attends to another document. Equal lengths form a bucket
    (``length``), from which a trainer draws batches; ``write_buckets``
    stores them so. ``longest`` must be a power of two.

    Returns per piece: doc_id (null stays null), start, length, ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id (unique),
    offset (0). Repeated rows are packed each, other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    vocabulary = read_vocabulary(docs, tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches):
            rows = [
                (key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4)
                for key, ids in zip(keys.to_pylist(), (i + end for i in encoder(vocabulary.value).encode(texts)))
                for start, length in binary_pieces(len(ids) // 4, longest)
            ]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences with one folder for each length."""
    pieces.write.partitionBy("length").parquet(path)

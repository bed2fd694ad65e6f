"""Token ids of whole documents, and their text again."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import Decoder, Encoder, MergeList

#: Texts encoded at a time; a text is always encoded whole.
BLOCK_CHARS = 2_000_000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each vocabulary in a Python worker, kept between tasks."""
    return Encoder(MergeList(tokenizer_json))


@lru_cache(maxsize=4)
def decoder(tokenizer_json: str) -> Decoder:
    return Decoder(encoder(tokenizer_json).merges)


def read_vocabulary(docs: DataFrame, path: str):
    """The vocabulary file, a few MB whatever the corpus, sent to the executors once."""
    with open(path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts (null: empty) of a few documents at a time; one long text may be a block."""
    for batch in batches:
        begin = size = 0
        texts = batch.column(1)
        for end, chars in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), 1):
            size += chars
            if size >= BLOCK_CHARS or end == len(texts):
                yield batch.column(0)[begin:end], [t or "" for t in texts[begin:end].to_pylist()]
                begin, size = end, 0


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each document's whole text and decode the ids again.

    Returns one row per input row: doc_id as given (null stays null), ids
    (binary, little-endian unsigned 32-bit; ``unpack_ids`` makes an array),
    n_tokens, and decoded (the text that the vocabulary file's own decoder
    gives). A null or empty text has no tokens. Repeated rows stay, other
    columns are ignored.
    """
    vocabulary = read_vocabulary(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, listing = encoder(vocabulary.value).encode, decoder(vocabulary.value).listing
        for keys, texts in text_blocks(batches):
            ids = list(encode(texts))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(listing, ids), pa.string())],
                ["doc_id", "ids", "n_tokens", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary, n_tokens long, decoded string"
    )


def unpack_ids(ids: bytes) -> list[int]:
    """The ids in a binary ``ids`` value."""
    return memoryview(ids).cast("I").tolist()

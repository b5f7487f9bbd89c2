"""Tokenize a corpus once and store it in chunks for reuse across language model passes."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.batches import chunks, repartition_if_small
from tallyworks.llm.context_branches import TEACHES
from tallyworks.llm.context_tree import Tokens, tokenize_and_hash
from tallyworks.llm.parcels import compress, decompress
from tallyworks.sources.workspace import materialize

# The three array columns have one element per text. A token ID indexes the chunk's vocabulary. Its
# `low` 16 bits compress poorly, so they are stored uncompressed for faster reads.
CHUNK_SCHEMA = """
    id array<long>, role array<int>, length array<long>, words binary, low binary, high binary
"""


@dataclass(frozen=True)
class Chunk:
    """Texts encoded as a `stream` of indices into a `vocabulary`, with each text's `role` and `length`."""

    vocabulary: np.ndarray
    stream: np.ndarray
    role: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> Chunk:
        """Deserialize a chunk from a single `CHUNK_SCHEMA` row."""
        vocabulary = np.frombuffer(row["words"][0].as_py(), np.uint64)
        token_ids = decompress(
            row["high"][0].as_buffer(), _high_bits_dtype(vocabulary)
        ).astype(np.int32)
        token_ids <<= 16
        token_ids |= np.frombuffer(row["low"][0].as_buffer(), np.uint16)
        return cls(
            vocabulary,
            token_ids,
            *(row[name][0].values.to_numpy() for name in ("role", "length")),
        )

    def tokens(self, positions: np.ndarray) -> Tokens:
        """Return the tokens at the given stream positions."""
        return Tokens(self.vocabulary, self.stream, positions)

    def teaching(self) -> Tokens:
        """Return the tokens of the training texts."""
        return self.tokens(
            np.flatnonzero(np.repeat(self.role & TEACHES > 0, self.length))
        )

    def texts_of(self, tokens: Tokens) -> np.ndarray:
        """Return the index of the text containing each token. Token positions must be ascending."""
        starts = np.searchsorted(tokens.places, arrays.lengths_to_offsets(self.length))
        return np.repeat(np.arange(len(self.length)), np.diff(starts))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per vocabulary word, over the tokens of each text."""
        return np.add.reduceat(
            values.take(self.stream), arrays.lengths_to_offsets(self.length)[:-1]
        )


def store_chunks(
    texts: DataFrame, chunk_bytes: int, sample_fraction: float
) -> DataFrame:
    """Tokenize rows of `id`, `text` and `role`, and materialize them as `CHUNK_SCHEMA` rows.

    Each chunk also gets a unique `key` and a `sample` of its tokens, used to partition the work.
    """

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", chunk_bytes):
            vocabulary, token_ids, lengths = tokenize_and_hash(chunk["text"])
            columns = {name: chunk[name] for name in ("id", "role")} | {
                "length": lengths
            }
            row = {
                name: arrays.to_list_array(column, [0, len(chunk)])
                for name, column in columns.items()
            }
            low = token_ids.astype(np.uint16)
            high = (token_ids >> 16).astype(_high_bits_dtype(vocabulary))
            row |= {
                "words": [vocabulary.tobytes()],
                "low": [low.tobytes()],
                "high": [compress(high)],
            }
            size = math.ceil(len(token_ids) * sample_fraction)
            sampled = Tokens(
                vocabulary,
                token_ids,
                np.random.default_rng(1).integers(len(token_ids), size=size),
            )
            bigrams = np.column_stack([sampled.words(1), sampled.words()])
            yield pa.record_batch(row | {"sample": [bigrams.tobytes()]})

    chunks_df = repartition_if_small(texts).mapInArrow(
        encode_chunks, f"{CHUNK_SCHEMA}, sample binary"
    )
    return materialize(chunks_df.withColumn("key", F.expr("uuid()")), "tokens")


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """Deserialize `CHUNK_SCHEMA` rows one at a time."""
    return map(Chunk.of, iter_rows(batches))


def read_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    """Yield each chunk's sampled tokens. A sampled token has only its preceding word as context."""
    for row in iter_rows(batches):
        words = np.frombuffer(row["sample"][0].as_py(), np.uint64)
        yield Tokens(words, np.arange(len(words)), np.arange(1, len(words), 2))


def _high_bits_dtype(vocabulary: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(vocabulary) >> 16)

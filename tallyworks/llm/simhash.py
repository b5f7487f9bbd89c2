"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import MIB, as_bytes, chunks, repartition_if_small
from tallyworks.llm.vantage_tree import link_fingerprints
from tallyworks.operators.components import connected_components
from tallyworks.operators.groups import SaltedGroups, first_per_group
from tallyworks.sources.workspace import materialize

# Same seed as Spark's `xxhash64`, so both produce the same shingle hashes.
SEED = 42
SHARD_SIZE = 100_000

# Matches about 64 KiB of whole words. Tokenizing and hashing use roughly 30x the text's memory.
_SLICE_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)

FINGERPRINT_GROUPS = SaltedGroups(["fingerprint"], spread_by=["id"])
COMPONENT_GROUPS = SaltedGroups(["component"], spread_by=["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its group).

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component
    forms a group. Fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0, which is linked like any other. Duplicate rows
    are preserved. Rows with a null id still link other rows, and `component_id` is null only if
    every id in the group is null. Empty input returns no rows. Only `id_col` and `text_col` are
    read.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    fingerprints = materialize(
        _compute_fingerprints(texts, shingle_words), "fingerprints"
    )
    distinct = materialize(
        FINGERPRINT_GROUPS.aggregate(fingerprints, first_id=F.min("id")), "distinct"
    )

    edges = link_fingerprints(distinct.select("fingerprint"), max_distance, shard_size)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = materialize(
        components.join(distinct.drop("_salts"), "fingerprint"), "linked"
    )
    min_ids = COMPONENT_GROUPS.attach(
        components, COMPONENT_GROUPS.aggregate(components, least=F.min("first_id"))
    )
    labels = distinct.join(
        min_ids.select("fingerprint", "least"), "fingerprint", "left"
    )
    return FINGERPRINT_GROUPS.attach(fingerprints, labels).select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("least", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, unchanged.

    If several rows share that id, only one is kept. Rows with a null id cannot be distinguished, so
    all are kept. The ids to drop are computed from the fingerprints, so the full texts are only
    joined against that id list.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    id_stats = groups.groupBy(F.col(id_col).alias("id")).agg(
        F.bool_or(F.col(id_col) == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = materialize(
        id_stats.filter("id IS NOT NULL AND (NOT stays OR rows > 1)"), "listed"
    )
    keyed_docs = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicate_ids, "id", "anti")
    tied_ids = duplicate_ids.filter("stays")
    if not tied_ids.isEmpty():
        tied_docs = keyed_docs.join(tied_ids, "id", "semi")
        deduplicated = deduplicated.union(
            first_per_group(tied_docs, ["id"], [F.col("row")[text_col]])
        )
    return deduplicated.select("row.*")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are joined with
    spaces and weighted by frequency. A text shorter than `shingle_words` forms a single shingle.
    """
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one slice at a time, carrying trailing words into the next slice."""
    words, is_short = [], True
    for match in _SLICE_PATTERN.finditer(text):
        words += match[0].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield [b" ".join(words)]


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", 4 * MIB):
            values = [
                compute_fingerprint(text, shingle_words)
                for text in as_bytes(chunk["text"])
            ]
            yield pa.record_batch(
                {"id": chunk["id"], "fingerprint": pa.array(values, pa.int64())}
            )

    return repartition_if_small(texts).mapInArrow(
        fingerprint_batches, "id long, fingerprint long"
    )

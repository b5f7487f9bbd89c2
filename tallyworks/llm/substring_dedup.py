"""Exact substring deduplication with a suffix array: remove passages found in earlier documents.

Most of a corpus is unique, so a prefilter avoids sorting it. Equal substrings have equal minimizers
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so a substring whose minimizer appears in no
other document is unique; hash collisions can only add false positives. Exact duplicate documents
are also excluded, since they are removed in full and contribute no new substrings. All remaining
positions go to `suffix_sort`, which determines what is removed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.batches import (
    MIB,
    as_bytes,
    chunks,
    compute_group_count,
    repartition_if_small,
)
from tallyworks.llm.parcels import SOURCED_PACKET_SCHEMA, ShuffleRouter, make_records
from tallyworks.llm.suffix_sort import PASSAGE_SCHEMA, find_repeats, make_passage_table
from tallyworks.operators.groups import SaltedGroups
from tallyworks.sources.workspace import materialize, release

# A span of `count` consecutive substrings, beginning at `start`, that share a minimizer.
SPAN_DTYPE = np.dtype([("doc", "i8"), ("start", "i4"), ("count", "i4")])
ANCHOR_DTYPE = np.dtype([("minimizer", "u8"), *SPAN_DTYPE.descr])

ROW_KEY = ["doc", "text_hash"]
DIGEST_GROUPS = SaltedGroups(["digest"], spread_by=["doc"])

MIN_MATCH_BYTES = 16
TEXT_BYTES_PER_BLOCK = 4 * MIB
SIEVED_BYTES = 8 * MIB
HASHED_BYTES = MIB // 16


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 50,
) -> DataFrame:
    """Return each row's id, `n_bytes`, `removed` spans and `kept` bytes.

    Texts are treated as UTF-8 bytes. A byte is removed if it lies in a substring of `min_bytes`
    that also occurs in the original text of a document with a smaller id. `removed` lists the
    maximal runs as `start` and `stop` offsets. Runs may split a character, so `kept` is binary.

    Null texts are treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are left intact and never cause removals. Empty input returns no rows.
    Only `id_col` and `text_col` are read. Task memory grows with the longest text.
    """
    if min_bytes < MIN_MATCH_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_MATCH_BYTES}")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long"), F.xxhash64(text), text).toDF(
        *ROW_KEY, "text"
    )
    size = F.length("text").cast("long")
    eligible = texts.filter(F.col("doc").isNotNull() & (size >= min_bytes))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        eligible.select(*ROW_KEY, size.alias("size"), digest), "digests"
    )
    duplicates = materialize(_find_exact_duplicates(digests), "copies")
    total_bytes = digests.agg(F.sum("size")).first()[0] or 0
    # Use a prime block count so that ids with a common stride still spread across all blocks.
    num_blocks = _next_prime(
        compute_group_count(docs, total_bytes, TEXT_BYTES_PER_BLOCK)
    )

    originals = repartition_if_small(eligible).join(duplicates, ROW_KEY, "anti")
    shared_spans = materialize(
        _find_shared_spans(originals, min_bytes, num_blocks), "shared"
    )
    passages = materialize(
        _extract_passages(eligible, shared_spans, min_bytes, num_blocks), "passages"
    )
    release(digests, shared_spans)
    runs = find_repeats(passages, min_bytes)
    release(passages)
    # A text's passages are never adjacent or overlapping, so neither are the runs found in them.
    repeats = runs.groupBy(ROW_KEY).agg(
        *(
            F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
            for bound in ("start", "stop")
        )
    )

    def get_removed_offsets(column: str, duplicate_offset: Column) -> Column:
        offsets = F.coalesce(column, F.array().cast("array<long>"))
        return F.when(F.col("is_copy"), F.array(duplicate_offset)).otherwise(offsets)

    starts = get_removed_offsets("starts", F.lit(0))
    stops = get_removed_offsets("stops", size)
    kept_segments = F.zip_with(
        F.array_prepend(stops, 0),
        F.array_append(starts, size),
        lambda start, stop: F.substring("text", start + 1, stop - start).cast("string"),
    )
    return (
        texts.join(repeats, ROW_KEY, "left")
        .join(duplicates.withColumn("is_copy", F.lit(True)), ROW_KEY, "left")
        .select(
            F.col("doc").alias(id_col),
            size.alias("n_bytes"),
            F.arrays_zip(starts.alias("start"), stops.alias("stop")).alias("removed"),
            F.array_join(kept_segments, "").cast("binary").alias("kept"),
        )
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return the keys of rows whose text is identical to that of a document with a smaller id."""
    id_ranges = DIGEST_GROUPS.aggregate(digests, first=F.min("doc"), last=F.max("doc"))
    duplicates = DIGEST_GROUPS.attach(digests, id_ranges.filter("first < last"))
    return duplicates.filter("doc > first").select(ROW_KEY).distinct()


def _find_shared_spans(texts: DataFrame, min_bytes: int, num_blocks: int) -> DataFrame:
    """Return per-block packets of `SPAN_DTYPE` records whose minimizer is in multiple documents."""
    minimizer_router = ShuffleRouter.to(num_blocks, ANCHOR_DTYPE)
    block_router = ShuffleRouter.to(num_blocks, SPAN_DTYPE)

    def send_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", SIEVED_BYTES):
            subchunks = chunks([chunk], "text", HASHED_BYTES)
            anchors = np.concatenate(
                [_compute_anchors(subchunk, min_bytes) for subchunk in subchunks]
            )
            yield minimizer_router.send(*_assign_shuffle_groups(anchors, num_blocks))

    def filter_shared(packets: pa.Table) -> pa.Table:
        anchors = minimizer_router.receive(packets)
        _, inverse, is_shared = _find_shared_minimizers(anchors)
        shared_anchors = anchors.compress(is_shared[inverse])
        spans = make_records(
            SPAN_DTYPE, *(shared_anchors[name] for name in SPAN_DTYPE.names)
        )
        return pa.table(block_router.send(spans, spans["doc"] % num_blocks))

    # Sort so that chunking and routing are deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(ROW_KEY)
    anchors = sorted_texts.mapInArrow(send_anchors, SOURCED_PACKET_SCHEMA)
    return minimizer_router.deliver(anchors).applyInArrow(
        filter_shared, SOURCED_PACKET_SCHEMA
    )


def _compute_anchors(texts: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Return `ANCHOR_DTYPE` records for all substrings of `min_bytes`.

    Each minimizer is the hash of an n-gram about two thirds of that length.
    """
    data, offsets = arrays.from_binary_array(texts["text"].cast(pa.binary()))
    ngram_bytes = min_bytes * 2 // 3 // 8 * 8
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)).copy()
    hashes = arrays.rolling_hashes(words, ngram_bytes, covered=8)
    minimizers = arrays.reduce_windows(hashes, min_bytes - ngram_bytes + 1, np.minimum)

    is_boundary = np.append(arrays.run_start_mask(minimizers), True)
    stops = offsets[1:] - min_bytes + 1
    is_boundary[offsets[:-1]] = is_boundary[stops] = True
    starts = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(offsets, starts[:-1], side="right") - 1
    in_bounds = starts[:-1] < stops[row_indices]
    starts, counts, row_indices = (
        starts[:-1][in_bounds],
        np.diff(starts)[in_bounds],
        row_indices[in_bounds],
    )
    doc_ids = texts["doc"].to_numpy()[row_indices]
    return make_records(
        ANCHOR_DTYPE, minimizers[starts], doc_ids, starts - offsets[row_indices], counts
    )


def _assign_shuffle_groups(
    anchors: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition anchors by minimizer, salting minimizers that are already shared within the chunk.

    The salt varies by chunk. One representative of each salted minimizer is also sent to the
    unsalted group.
    """
    representative_indices, inverse, is_shared = _find_shared_minimizers(anchors)
    salt = arrays.mix64(anchors["doc"][:1]) * is_shared[inverse]
    representatives = anchors[representative_indices[is_shared]]
    keys = np.concatenate([anchors["minimizer"] + salt, representatives["minimizer"]])
    return np.concatenate([anchors, representatives]), (
        keys % np.uint64(num_groups)
    ).astype(np.int64)


def _find_shared_minimizers(anchors: np.ndarray) -> Sequence[np.ndarray]:
    """Find the minimizers that occur in multiple documents.

    Returns a representative anchor index per distinct minimizer, the inverse index from anchors to
    distinct minimizers, and a mask of the minimizers that are shared.
    """
    distinct, inverse = arrays.dense_ranks(anchors["minimizer"])
    representative_indices = np.empty(len(distinct), np.int64)
    is_shared = np.zeros(len(distinct), bool)
    representative_indices[inverse] = np.arange(len(inverse))
    is_shared[
        inverse[anchors["doc"] != anchors["doc"][representative_indices][inverse]]
    ] = True
    return representative_indices, inverse, is_shared


def _extract_passages(
    texts: DataFrame, shared_spans: DataFrame, min_bytes: int, num_blocks: int
) -> DataFrame:
    """Extract the text covered by `shared_spans` as `PASSAGE_SCHEMA` rows."""
    router = ShuffleRouter.to(num_blocks, SPAN_DTYPE)

    def extract_block(rows: pa.Table, packets: pa.Table) -> pa.Table:
        spans = router.receive(packets)
        doc_ids, doc_ranks = arrays.dense_ranks(spans["doc"])
        starts = (doc_ranks.astype(np.int64) << 32) + spans["start"]
        starts, stops = arrays.merge_ranges(
            starts, starts + spans["count"] + min_bytes - 1
        )
        slices_by_doc: dict[int, list[slice]] = {}
        for doc_id, *bounds in zip(
            *map(list, (doc_ids[starts >> 32], starts % 2**32, stops % 2**32))
        ):
            slices_by_doc.setdefault(doc_id, []).append(slice(*bounds))

        keys = zip(rows["doc"].to_pylist(), rows["text_hash"].to_pylist())
        passages = [
            (doc_id, text_hash, text_slice.start, text[text_slice])
            for (doc_id, text_hash), text in dict(
                zip(keys, as_bytes(rows["text"]))
            ).items()
            for text_slice in slices_by_doc.get(doc_id, ())
            if text_slice.start + min_bytes <= len(text)
        ]
        return make_passage_table(passages)

    texts_by_block = texts.withColumn(
        "block", F.pmod("doc", F.lit(num_blocks))
    ).groupBy("block")
    return texts_by_block.cogroup(router.deliver(shared_spans)).applyInArrow(
        extract_block, PASSAGE_SCHEMA
    )


def _next_prime(least: int) -> int:
    candidates = itertools.count(max(least, 2))
    return next(
        n
        for n in candidates
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )

"""Approximate nearest neighbour search by inner product, using a permutation index.

Nearby vectors rank a set of pivots in a similar order. Each vector is represented by its ordered
nearest pivots and added to the posting lists (inverted files) of the first few. A query probes the
posting lists of its own nearest pivots, ranks their entries by the footrule distance between the
two permutations, and reranks the best candidates exactly (Amato and Savino, "Approximate similarity
search in metric spaces using inverted files", 2008).
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.batches import with_batch_columns, bounded_sample, chunks
from tallyworks.operators.groups import get_shuffle_partitions, top_per_group
from tallyworks.sources.workspace import materialize

MATCH_SCHEMA = "query_id long, id long, score double"

# By default, n vectors get 2 * sqrt(n) pivots, with DEFAULT_PIVOTS as the lower bound.
DEFAULT_PIVOTS = 512
MAX_PIVOTS = 16_384
COMPONENTS_PER_BATCH = 1 << 17
PAIRS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class PermutationIndex:
    """A searchable vector index; see `build_index`.

    `entries` holds each `id` with its `vector` and its pivot permutation (`order`). `file_sizes`
    holds the length of each pivot's posting list. A query probes at least `probes` posting lists
    and reranks the entries within the footrule distance `radius`.
    """

    entries: DataFrame
    pivots: _Pivots
    postings: int
    file_sizes: np.ndarray
    probes: int
    radius: int

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        tile_rows: int = 4096,
    ) -> DataFrame:
        """Return the top `k` matches per query: `query_id`, 1-based `rank`, the id and `score`.

        The score is the double-precision inner product of the original vectors, and ties are broken
        by the smaller id. An entry with the query's own id is excluded. If there are `k` candidates
        or fewer, all are returned. Queries are filtered and deduplicated as in `build_index`.

        Each posting list and its queries are split into tiles of about `tile_rows` rows per side.
        This mitigates skew by spreading a popular pivot across many tasks.
        """
        list_sizes = self.file_sizes
        pivots = self.pivots
        postings = self.postings
        min_probes, radius = self.probes, self.radius

        def select_posting_lists(vectors: pa.Array) -> list:
            order = pivots.order(_to_matrix(vectors, pivots.dimensions), stored=False)
            # Probe enough lists to cover k entries besides the query, however short the lists are.
            required_probes = (
                np.cumsum(list_sizes[order], axis=1) < (k + 1) * postings
            ).sum(axis=1) + 1
            probe_mask = (
                np.arange(len(list_sizes))
                < np.maximum(required_probes, min_probes)[:, None]
            )
            list_ids = arrays.to_list_array(
                order[probe_mask], arrays.lengths_to_offsets(probe_mask.sum(axis=1))
            )
            bitmap = np.zeros_like(probe_mask)
            np.put_along_axis(bitmap, order, probe_mask, axis=1)
            return [
                _serialize_matrix(order[:, : pivots.prefix]),
                list_ids,
                _serialize_matrix(np.packbits(bitmap, axis=1)),
            ]

        def search_tile(
            key: tuple, tile_queries: pa.Table, tile_entries: pa.Table
        ) -> pa.Table:
            return _search_posting_list(
                key[0].as_py(), tile_queries, tile_entries, pivots, postings, radius, k
            )

        query_df = _prepare_vectors(queries, id_col, vector_col)
        added_schema = "order binary, files array<int>, file_bits binary"
        query_df = materialize(
            with_batch_columns(
                query_df, "vector", added_schema, select_posting_lists, pivots.portion
            ),
            "asked",
        )
        block_counts, shard_counts = (
            -(-n // tile_rows)
            for n in (_posting_list_sizes(query_df, len(list_sizes)), list_sizes)
        )
        tiles = _group_into_tiles(
            query_df, "block", block_counts, "shard", shard_counts
        ).cogroup(
            _group_into_tiles(
                self.entries, "shard", shard_counts, "block", block_counts
            )
        )
        return _rank_matches(tiles.applyInArrow(search_tile, MATCH_SCHEMA), k, id_col)


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int | None = None,
    prefix: int = 32,
    postings: int = 4,
    k: int = 20,
    recall: float = 0.96,
    trial_queries: int = 200,
) -> PermutationIndex:
    """Index each vector by its `prefix` nearest pivots, posting it under the first `postings`.

    The index is built from two bounded samples: the `pivots`, and `trial_queries` vectors whose `k`
    exact neighbours among all rows determine the probe count and footrule radius needed to reach
    `recall`. Clustered data is therefore searched narrowly, and unclustered data as widely as needed.

    Rows are dropped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are
    zero-padded. An empty index returns no matches. No other column is read.
    """
    vector_df = materialize(_prepare_vectors(vectors, id_col, vector_col), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    agg_exprs = (F.count("*"), F.max(F.size("vector")), F.max(norm))
    num_vectors, dimensions, max_norm = vector_df.agg(*agg_exprs).first()
    pivots = min(pivots or max(2 * math.isqrt(num_vectors), DEFAULT_PIVOTS), MAX_PIVOTS)
    pivot_vectors = _to_matrix(
        bounded_sample(vector_df, pivots, num_vectors, "id")["vector"], dimensions or 1
    )
    pivot_set = _Pivots(
        _lift_to_sphere(pivot_vectors, max_norm or 1.0),
        max_norm or 1.0,
        min(prefix, len(pivot_vectors)),
    )
    postings = min(postings, pivot_set.prefix)

    def compute_permutations(batch: pa.Array) -> list:
        order = pivot_set.order(_to_matrix(batch, pivot_set.dimensions), stored=True)
        list_ids = arrays.to_list_array(
            order[:, :postings].ravel(), np.arange(len(order) + 1) * postings
        )
        return [_serialize_matrix(order[:, : pivot_set.prefix]), list_ids]

    entries = with_batch_columns(
        vector_df,
        "vector",
        "order binary, files array<int>",
        compute_permutations,
        pivot_set.portion,
    )
    entries = materialize(entries, "permutations")
    list_sizes = _posting_list_sizes(entries, len(pivot_vectors))
    index = PermutationIndex(
        entries, pivot_set, postings, list_sizes, probes=1, radius=0
    )
    return _calibrate_index(
        index, bounded_sample(vector_df, trial_queries, num_vectors, "id"), k, recall
    )


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_queries: int = 1000,
) -> DataFrame:
    """Run a brute-force `PermutationIndex.search` for a sample of at most `max_queries` queries."""
    query_df = _prepare_vectors(queries, id_col, vector_col)
    sample = bounded_sample(query_df, max_queries, query_df.count(), "id")
    return _rank_matches(
        _scan(_prepare_vectors(vectors, id_col, vector_col), sample, k), k, id_col
    )


def measure_recall(
    approx_df: DataFrame, exact_df: DataFrame, id_col: str = "vec_id"
) -> float:
    """Return the fraction of `exact_neighbours` present in `approx_df`, or 1 if there are none."""
    joined_df = exact_df.select("query_id", id_col).join(
        approx_df, ["query_id", id_col], "left"
    )
    hits, total = joined_df.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def footrule_distance(left: np.ndarray, right: np.ndarray, pivots: int) -> np.ndarray:
    """Compute the pairwise Spearman footrule between two sets of length-n permutation prefixes.

    The distance sums each pivot's absolute rank difference; a pivot outside the prefix has rank n.
    """
    n = left.shape[1]
    rank_weights = np.zeros((pivots, len(left)), np.min_scalar_type(n * (n + 1)))
    rank_weights[left, np.arange(len(left))[:, None]] = n - np.arange(n)
    overlap = np.zeros((len(right), len(left)), rank_weights.dtype)
    for rank in range(n):
        shared_weights = rank_weights.take(right[:, rank], axis=0)
        overlap += shared_weights.clip(0, n - rank, out=shared_weights)
    return (n * (n + 1) - 2 * overlap).T


@dataclass(frozen=True)
class _Pivots:
    """Pivots lifted to a sphere with one extra dimension, where nearest means largest inner product.

    The extra component gives indexed vectors unit norm and is 0 for queries (Bachrach et al.,
    RecSys 2014).
    """

    points: np.ndarray
    longest: float
    prefix: int

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.points.shape[1] - 1

    @property
    def portion(self) -> int:
        """The batch size, in vector components, that bounds the memory of the distance matrix."""
        return self.dimensions * max(
            PAIRS_AT_ONCE // (len(self.points) + self.dimensions), 1
        )

    def order(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Return all pivot indices for each vector, sorted nearest first."""
        lifted = (
            _lift_to_sphere(vectors, self.longest)
            if stored
            else np.pad(vectors, ((0, 0), (0, 1)))
        )
        return np.argsort(-(lifted @ self.points.T), axis=1, kind="stable").astype(
            np.uint16
        )


def _search_posting_list(
    pivot: int,
    queries: pa.Table,
    entries: pa.Table,
    pivots: _Pivots,
    postings: int,
    radius: int,
    k: int,
) -> pa.Table:
    """Return the top matches in one tile of a pivot's posting list, as `MATCH_SCHEMA` rows."""
    ids = entries["id"].to_numpy()
    vectors = _to_matrix(entries["vector"], pivots.dimensions)
    matches = [_top_matches(ids[:0], ids[:0], np.empty(0), k)]
    orders = _deserialize_matrix(entries["order"], pivots.prefix)
    # Deduplicate pairs that share several posting lists by scoring them only in the first.
    is_earlier_list = (np.cumsum(orders[:, :postings] == pivot, axis=1) == 0).T[
        :, :, None
    ]
    for batch in queries.to_batches(
        PAIRS_AT_ONCE // (len(ids) + len(pivots.points)) + 1
    ):
        query_ids = batch["id"].to_numpy()
        probe_bitmap = _deserialize_matrix(
            batch["file_bits"], math.ceil(len(pivots.points) / 8), np.uint8
        )
        is_probed = np.unpackbits(probe_bitmap, axis=1).T.astype(bool)
        is_duplicate = (
            (is_probed.take(orders[:, :postings].T, axis=0) & is_earlier_list)
            .any(axis=0)
            .T
        )
        is_eligible = ~is_duplicate & (query_ids[:, None] != ids)

        distances = footrule_distance(
            _deserialize_matrix(batch["order"], pivots.prefix),
            orders,
            len(pivots.points),
        )
        query_vectors = _to_matrix(batch["vector"], pivots.dimensions)
        query_idx, entry_idx = _prune_candidates(
            query_vectors,
            vectors,
            _select_candidates(distances, is_eligible, radius, k),
            k,
        )
        scores = _inner_products(query_vectors, query_idx, vectors, entry_idx)
        matches.append(_top_matches(query_ids[query_idx], ids[entry_idx], scores, k))
    return pa.Table.from_batches(matches)


def _select_candidates(
    distances: np.ndarray, is_eligible: np.ndarray, radius: int, k: int
) -> np.ndarray:
    """Select the eligible pairs within `radius`, keeping at least each query's `k` nearest."""
    is_candidate = is_eligible & (distances <= radius)
    underfilled = np.flatnonzero(is_candidate.sum(axis=1) < k)
    masked_distances = np.where(
        is_eligible[underfilled], distances[underfilled], np.float32(np.inf)
    )
    is_candidate[underfilled] = is_eligible[underfilled] & (
        masked_distances <= np.sort(masked_distances, axis=1)[:, :k][:, -1:]
    )
    return is_candidate


def _prune_candidates(
    queries: np.ndarray, vectors: np.ndarray, is_candidate: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs that may be in their query's top `k`, using one matrix product.

    The product's rounding error depends on a vector's position in the matrix, so pairs within the
    error tolerance of the cutoff are kept.
    """
    entries = np.flatnonzero(is_candidate.any(axis=0))
    is_candidate = is_candidate[:, entries]
    vectors = vectors[entries]
    if len(entries) > k:
        scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
        score_bound = np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        tolerance = 4 * vectors.shape[1] * np.finfo(np.float64).eps * score_bound
        is_candidate &= ~(
            scores < (np.partition(scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    query_idx, entry_idx = np.nonzero(is_candidate)
    return query_idx, entries[entry_idx]


def _calibrate_index(
    index: PermutationIndex, sample_queries: pa.Table, k: int, recall: float
) -> PermutationIndex:
    """Tune `probes` and `radius` so that each accounts for half of the allowed recall loss."""
    ground_truth = _rank_matches(_scan(index.entries, sample_queries, k), k, "id").join(
        index.entries, "id"
    )
    ground_truth = ground_truth.select("query_id", "order").toArrow()
    pivots = index.pivots
    orders = _deserialize_matrix(ground_truth["order"], pivots.prefix)
    query_orders = pivots.order(
        _to_matrix(sample_queries["vector"], pivots.dimensions), stored=False
    )
    probes, radii = [1], [0]
    for query_id, order in zip(sample_queries["id"].to_numpy(), query_orders):
        neighbours = orders[ground_truth["query_id"].to_numpy() == query_id]
        probes.extend(
            np.argsort(order)[neighbours[:, : index.postings]].min(axis=1) + 1
        )
        radii.extend(
            footrule_distance(order[None, : pivots.prefix], neighbours, len(order))[0]
        )
    thresholds = (
        int(np.quantile(values, (1 + recall) / 2, method="higher"))
        for values in (probes, radii)
    )
    return dataclasses.replace(index, **dict(zip(["probes", "radius"], thresholds)))


def _scan(df: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact top matches of a small query set per block of `df`, as `MATCH_SCHEMA` rows."""
    query_ids = queries["id"].to_numpy()
    width = max(map(len, queries["vector"]), default=1)
    query_vectors = _to_matrix(queries["vector"], width)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, "vector", COMPONENTS_PER_BATCH):
            ids = block["id"].to_numpy()
            scores = query_vectors @ _to_matrix(block["vector"], width).T
            cutoff = np.sort(scores, axis=1)[:, -k - 1 :][:, :1]
            query_idx, entry_idx = np.nonzero(
                (scores >= cutoff) & (query_ids[:, None] != ids)
            )
            yield _top_matches(
                query_ids[query_idx], ids[entry_idx], scores[query_idx, entry_idx], k
            )

    return df.select("id", "vector").mapInArrow(scan_partition, MATCH_SCHEMA)


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_valid_vector = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    valid_df = df.filter(F.col("id").isNotNull() & is_valid_vector)
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _posting_list_sizes(df: DataFrame, pivots: int) -> np.ndarray:
    counts = (
        df.select(F.explode("files").alias("pivot")).groupBy("pivot").count().toArrow()
    )
    return np.bincount(counts["pivot"], counts["count"], pivots).astype(np.int64)


def _group_into_tiles(
    df: DataFrame,
    hash_col: str,
    hash_counts: np.ndarray,
    replica_col: str,
    replica_counts: np.ndarray,
) -> GroupedData:
    """Hash each row to one `hash_col` bucket per posting list and replicate it across `replica_col`."""
    num_buckets, num_replicas = (
        F.get(F.split(F.lit(" ".join(map(str, counts))), " "), "pivot").cast("int")
        for counts in (hash_counts, replica_counts)
    )
    tiled_df = (
        df.withColumn("pivot", F.explode("files"))
        .drop("files")
        .filter(num_replicas > 0)
        .withColumn(hash_col, F.pmod(F.hash("id"), num_buckets))
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
    )
    # Tiles are small but compute-heavy, so their partitions must not be coalesced.
    keys = ["pivot", "block", "shard"]
    return tiled_df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def _rank_matches(matches: DataFrame, k: int, id_col: str) -> DataFrame:
    top_k_df = top_per_group(matches, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _top_matches(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((ids, -scores, query_ids))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[top_k], "id": ids[top_k], "score": scores[top_k]}
    )


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products with a fixed summation order, so that equal vectors tie exactly."""
    scores = np.empty(len(left_rows))
    batch_size = max(COMPONENTS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(axis=1)
    return scores


def _lift_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to `width`."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    if (lengths == width).all():
        return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), width)
    matrix = np.zeros((len(lists), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _serialize_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to binary, which Spark copies in bulk rather than element by element."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return arrays.to_binary_array(matrix.tobytes(), offsets)


def _deserialize_matrix(
    rows: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.uint16
) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), width)

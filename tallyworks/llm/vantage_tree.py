"""Exact Hamming-distance matching of 64-bit fingerprints using vantage-point trees.

Each node splits points at a radius around a vantage point (Yianilos, 1993). By the triangle
inequality, any neighbor of a point inside the radius lies at most `reach` beyond it. The inner
branch includes that margin, so pairs never need to be compared across branches.

Two points within the distance threshold differ by at most half of it in one of their 32-bit halves.
Building one tree per half therefore allows narrower margins: the overlap grows with the number of
leaves to the power of about 0.25, compared with 0.6 for a single tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm import arrays
from tallyworks.llm.batches import bounded_sample
from tallyworks.operators.groups import get_shuffle_partitions

ALL_BITS = (1 << 64) - 1
HALF_MASKS = (ALL_BITS >> 32, ALL_BITS ^ ALL_BITS >> 32)

VANTAGE_CANDIDATES = 2
# A split must reduce the comparison count to below this fraction of the unsplit count.
MAX_SPLIT_COST_RATIO = 0.97
LEAF_POINTS = 384
COMPARISONS_PER_BATCH = 1 << 20

SAMPLES_PER_SHARD = 256
MAX_SAMPLE_SIZE = 1 << 20


def link_fingerprints(
    points: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return (`node`, `other`) edges with the same connected components as all pairs within `max_distance`.

    `points` must have distinct `fingerprint` values. The top levels of each tree are fitted on at most
    `MAX_SAMPLE_SIZE` sampled points and partition all points into overlapping shards of about
    `shard_size`. The sample affects only performance, not the result. Each shard builds its own
    subtree and emits a spanning forest of its pairs, so a dense cluster has fewer edges than points.
    """
    n_points = points.count()
    sample_size = min(
        SAMPLES_PER_SHARD * math.ceil(n_points / shard_size), MAX_SAMPLE_SIZE
    )
    sample = _unsigned_fingerprints(
        bounded_sample(points, sample_size, n_points, "fingerprint")
    )
    samples_per_shard = max(shard_size * len(sample) / max(n_points, 1), 16)
    trees = [
        _VantageTree.fit(sample, half_mask, max_distance, samples_per_shard)
        for half_mask in HALF_MASKS
    ]

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(trees):
                shard_ids, members = zip(*tree.shards(_unsigned_fingerprints(batch)))
                shard_ids = np.repeat(shard_ids, [len(group) for group in members])
                columns = [
                    np.full(len(shard_ids), tree_id),
                    shard_ids,
                    np.concatenate(members).view("i8"),
                ]
                yield pa.record_batch(columns, ["tree", "shard", "fingerprint"])

    def find_shard_edges(key: tuple, shard: pa.Table) -> pa.Table:
        members = np.sort(_unsigned_fingerprints(shard))
        roots = spanning_forest(members, HALF_MASKS[key[0].as_py()], max_distance)
        is_non_root = roots != np.arange(len(roots))
        signed = members.view(np.int64)
        return pa.table(
            {"node": signed[is_non_root], "other": signed[roots[is_non_root]]}
        )

    sharded = points.select("fingerprint").mapInArrow(
        assign_shards, "tree long, shard long, fingerprint long"
    )
    # Shards are small but compute-heavy, so their partitions must not be coalesced.
    shards = sharded.repartition(
        get_shuffle_partitions(points), "tree", "shard"
    ).groupBy("tree", "shard")
    return shards.applyInArrow(find_shard_edges, "node long, other long")


def spanning_forest(
    points: np.ndarray, half_mask: int, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each point's connected component, using the tree for `half_mask`."""
    parents = np.arange(len(points))
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        if len(indices) > LEAF_POINTS and (
            split := _find_best_split(values, half_mask, max_distance)
        ):
            stack += [indices[side] for side in split.sides(values)]
            continue
        batch_size = max(COMPARISONS_PER_BATCH // len(indices), 1)
        for start in range(0, len(indices), batch_size):
            is_close = (
                np.bitwise_count(
                    values[start : start + batch_size, None] ^ values[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            _union(
                parents,
                indices[start + left[left < right]],
                indices[start + right[left < right]],
            )
    return _find_roots(parents, np.arange(len(points)))


@dataclass(frozen=True)
class _Split:
    vantage: np.uint64
    mask: int
    radius: int
    reach: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points of the inner and outer branches."""
        distances = np.bitwise_count((points ^ self.vantage) & np.uint64(self.mask))
        return distances <= self.radius + self.reach, distances > self.radius


def _find_best_split(
    points: np.ndarray, half_mask: int, max_distance: int
) -> _Split | None:
    """Return the split that minimizes comparisons, or None if no split saves enough.

    The full 64-bit mask is also tried, since it may separate points that `half_mask` cannot.
    """
    best_split = None
    best_cost = MAX_SPLIT_COST_RATIO * len(points) ** 2
    for vantage in points[
        arrays.mix64(np.arange(VANTAGE_CANDIDATES) + len(points)) % len(points)
    ]:
        for mask, margin in ((half_mask, max_distance // 2), (ALL_BITS, max_distance)):
            distances = np.bitwise_count((points ^ vantage) & np.uint64(mask))
            cumulative_counts = np.cumsum(np.bincount(distances, minlength=65 + margin))
            costs = (
                cumulative_counts[margin:] ** 2
                + (len(points) - cumulative_counts[:65]) ** 2
            )
            if costs.min() < best_cost:
                best_split = _Split(vantage, mask, int(costs.argmin()), margin)
                best_cost = costs.min()
    return best_split


@dataclass(frozen=True)
class _VantageTree:
    """The top levels of a vantage-point tree. Node n has children 2n and 2n + 1.

    Each leaf stores its first shard ID and its bucket count. An oversized leaf that cannot be split
    is hash-partitioned into several buckets, with one shard per pair of buckets.
    """

    cuts: dict[int, _Split]
    leaves: dict[int, tuple[int, int]]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        half_mask: int,
        max_distance: int,
        samples_per_shard: float,
    ) -> _VantageTree:
        tree = cls({}, {})
        stack = [(1, sample)]
        next_shard_id = 0
        while stack:
            node, points = stack.pop()
            if len(points) > samples_per_shard and (
                split := _find_best_split(points, half_mask, max_distance)
            ):
                tree.cuts[node] = split
                stack += tree._children(node, points)
            else:
                n_buckets = max(math.ceil(len(points) / samples_per_shard), 2)
                tree.leaves[node] = (next_shard_id, n_buckets)
                next_shard_id += n_buckets**2
        return tree

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route `points` through the tree and yield (shard ID, member points) pairs."""
        stack = [(1, points)]
        while stack:
            node, points = stack.pop()
            if node in self.cuts:
                stack += [
                    child for child in self._children(node, points) if len(child[1])
                ]
                continue
            first_shard_id, n_buckets = self.leaves[node]
            bucket_ids = (arrays.mix64(points) >> np.uint64(32)) % n_buckets
            for bucket in np.unique(bucket_ids).tolist():
                members = points[bucket_ids == bucket]
                for other in set(range(n_buckets)) - {bucket}:
                    yield first_shard_id + min(bucket, other) * n_buckets + max(
                        bucket, other
                    ), members

    def _children(self, node: int, points: np.ndarray) -> list[tuple[int, np.ndarray]]:
        inner, outer = self.cuts[node].sides(points)
        return [(2 * node, points[inner]), (2 * node + 1, points[outer])]


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != (grandparents := parents[parents[nodes]])).any():
        parents[nodes] = grandparents
    return grandparents


def _unsigned_fingerprints(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)

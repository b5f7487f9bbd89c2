"""Small NumPy and Arrow building blocks that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into (start, stop) stretches that exceed `limit` by at most their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each that differs from the one before."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, as ascending ranges that neither touch nor overlap."""
    starts, stops = np.sort(starts), np.sort(stops)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > stops[:-1]
    return starts[apart[:-1]], stops[apart[1:]]


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct integers in ascending order, and the index of each value among them."""
    # Where the integers lie close together, counting them is quicker than sorting.
    if len(values) and 0 <= values.min() and int(values.max()) < 2 * len(values):
        occurs = np.bincount(indices := values.astype(np.int64, copy=False)) > 0
        ranks = np.cumsum(occurs, dtype=np.int32) - 1
        return np.flatnonzero(occurs).astype(values.dtype), ranks.take(indices)
    order, ascending = sort_integers(values)
    is_new = run_start_mask(ascending)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ascending.compress(is_new), ranks


def sort_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of pairs of integers from 0 to 2**31, and the `changes` in that order."""
    keys = first.astype(np.int64) << int(second.max(initial=0)).bit_length()
    keys |= second
    order, ascending = sort_integers(keys)
    return order, run_start_mask(ascending)


def sort_integers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of integers, and the integers in it.

    Sorting values that carry their own index is several times faster than `argsort`. Where the
    index takes the place of their last bits, a second sort has little left to do. Only integers of
    up to 16 bits are left to `argsort`, which has a radix sort for them.
    """
    keys = values.astype(np.uint64)
    index_bits = len(keys).bit_length()
    value_bits = int(keys.max(initial=0)).bit_length()
    if value_bits <= 16:
        order = np.argsort(keys.astype(np.uint16), kind="stable")
        return order, values.take(order)
    lost_bits = max(value_bits + index_bits - 64, 0)
    keys >>= lost_bits
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = (keys & (1 << index_bits) - 1).view(np.int64)
    if not lost_bits:
        keys >>= index_bits
        return order, keys.astype(values.dtype, copy=False)
    ascending = values.take(order)
    if (ascending[1:] < ascending[:-1]).any():
        correction = np.argsort(ascending, kind="stable")
        return order.take(correction), ascending.take(correction)
    return order, ascending


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray], covered: int = 1
) -> np.ndarray:
    """A value for each window of `width` items, from `values` for windows of `covered` items.

    `combine` joins the values of two windows that touch or overlap, so it takes log(width) steps.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def rolling_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A 64-bit hash of each window; see `over_windows`."""
    values = values.astype(np.uint64, copy=False)
    return mix64(
        reduce_windows(values, width, lambda left, right: mix64(left) + right, covered)
    )


def to_code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(points: np.ndarray) -> str:
    """The inverse of `code_points`."""
    return points.tobytes().decode("utf-32-le")


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of `data` between consecutive offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `binary_array`."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The lists of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

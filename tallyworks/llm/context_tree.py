"""Task-local view of a probabilistic suffix tree's top levels: contexts and a shard of counts.

Words and contexts are identified by 64-bit hashes. With a billion distinct words, the probability
of any hash collision is 3%; colliding words are counted as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm import arrays
from tallyworks.llm.parcels import make_records

COUNT_DTYPE = np.dtype([("word", "u8"), ("node", "i4"), ("count", "i8")])

# The empty word is the end-of-text token, and also pads contexts before the start of a text.
END_TOKEN_HASH = np.frombuffer(xxhash.xxh3_64_digest(b""), "<u8")[0]
ROOT = 0
DISCOUNT = 0.9


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary of word hashes, the token IDs, and the token count per text.

    Texts are split on ASCII whitespace and ASCII-lowercased. The end token (`END_TOKEN_HASH`) is
    appended to each text, and nulls are treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"").view(pa.large_string())
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    lowercased = pc.ascii_lower(encoded.dictionary).cast(pa.large_binary())
    words = [*lowercased.to_numpy(zero_copy_only=False), b""]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
    vocabulary, ranks = arrays.dense_ranks(hashes)
    token_ids = ranks.take(encoded.indices.to_numpy())
    end_id = ranks[-1]
    # Leading or trailing whitespace produces an empty token.
    empty_idx = np.flatnonzero(token_ids == end_id)
    offsets = token_lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(empty_idx, offsets)
    return (
        vocabulary,
        np.insert(np.delete(token_ids, empty_idx), offsets[1:], end_id),
        np.diff(offsets) + 1,
    )


@dataclass(frozen=True)
class Tokens:
    """Tokens at selected positions (`places`) in a `stream` of IDs that index `vocabulary`."""

    vocabulary: np.ndarray
    stream: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def numbers(self, lag: int = 0) -> np.ndarray:
        """Return the token IDs `lag` positions back, wrapping around to the final end token."""
        return self.stream.take(self.places - lag, mode="wrap")

    def words(self, lag: int = 0) -> np.ndarray:
        """Return the word hashes `lag` positions back."""
        return self.vocabulary.take(self.numbers(lag))

    def earlier_numbers(self) -> Iterator[np.ndarray]:
        """Yield the token IDs at lag 1, 2, and so on, padded with the end token at text starts."""
        prev_ids = self.numbers(1)
        end_id = self.stream[-1]
        for lag in count(2):
            yield prev_ids
            prev_ids = np.where(prev_ids == end_id, end_id, self.numbers(lag))


def extend_context_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the context keys after prepending one word to each. The empty context has key 0."""
    return arrays.mix64(keys) + words


class SortedHashIndex:
    """Lookup index over sorted 64-bit hashes, using a table of bucket offsets by hash prefix."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        self._size = len(hashes)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._starts = arrays.lengths_to_offsets(bucket_sizes)
        self._hashes = np.append(hashes, ~np.uint64(0))

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or 0 if it is not found."""
        idx = self._starts.take((queries >> self._shift).view(np.int64))
        pending = np.flatnonzero(self._hashes.take(idx) < queries)
        while len(pending):
            idx[pending] += 1
            pending = pending[
                self._hashes.take(idx.take(pending)) < queries.take(pending)
            ]
        return idx * ((self._hashes.take(idx) == queries) & (idx < self._size))


@dataclass(frozen=True)
class ContextTree:
    """Contexts indexed by node ID. A context's parent is its suffix without the earliest word.

    `totals` counts the tokens that follow each context and `successors` the distinct ones. A
    context that isn't `retained` here may still be needed by a deeper subtree.
    """

    keys: np.ndarray
    parents: np.ndarray
    retained: np.ndarray
    totals: np.ndarray
    successors: np.ndarray

    def depths(self) -> np.ndarray:
        """Return the number of words in each node's context."""
        depths = np.zeros(len(self.keys), np.int64)
        nodes = np.arange(len(self.keys))
        while nodes.any():
            depths += nodes != ROOT
            nodes = self.parents[nodes]
        return depths

    def last_words(self) -> np.ndarray:
        """Return the hash of each context's last word, which is the key of its one-word suffix."""
        nodes = np.arange(len(self.keys))
        while self.parents[nodes].any():
            nodes = np.where(self.parents[nodes] == ROOT, nodes, self.parents[nodes])
        return self.keys[nodes]

    def retaining(self, nodes: np.ndarray) -> ContextTree:
        """Return a copy of the tree with `nodes` and all their suffixes also marked as retained."""
        retained = self.retained.copy()
        while nodes.any():
            retained[nodes], nodes = True, self.parents[nodes]
        return replace(self, retained=retained)

    def states(self, tokens: Tokens) -> np.ndarray:
        """Return the node of the longest context that matches each token's preceding words."""
        states = np.full(len(tokens), ROOT, np.int32)
        active_idx = np.arange(len(states))
        keys = np.zeros(len(states), np.uint64)
        for prev_ids in tokens.earlier_numbers():
            keys = extend_context_keys(
                keys, tokens.vocabulary.take(prev_ids.take(active_idx))
            )
            nodes = self._nodes.find(keys)
            matched_idx = np.flatnonzero(nodes)
            if not len(matched_idx):
                return states
            active_idx = active_idx[matched_idx]
            keys = keys[matched_idx]
            states[active_idx] = nodes[matched_idx]

    def counts_of(self, tokens: Tokens) -> np.ndarray:
        """Count tokens by word and longest matching context, as sorted `COUNT_DTYPE` records."""
        token_ids = tokens.numbers()
        nodes = self.states(tokens)
        order, is_group_start = arrays.sort_pairs(token_ids, nodes)
        starts = np.flatnonzero(is_group_start)
        first_idx = order.take(starts)
        group_sizes = np.diff(starts, append=len(order))
        words = tokens.vocabulary.take(token_ids.take(first_idx))
        return make_records(COUNT_DTYPE, words, nodes.take(first_idx), group_sizes)

    @cached_property
    def _nodes(self) -> SortedHashIndex:
        return SortedHashIndex(self.keys)

    def with_suffixes(self, counts: np.ndarray) -> np.ndarray:
        """Roll up `COUNT_DTYPE` records so each also counts toward every suffix of its context."""
        levels = [counts]
        while len(levels[-1]):
            parent_counts = levels[-1][levels[-1]["node"] != ROOT]
            parent_counts["node"] = self.parents[parent_counts["node"]]
            levels.append(parent_counts)
        all_counts = np.concatenate(levels)
        return aggregate_counts(
            all_counts["word"], all_counts["node"], all_counts["count"]
        )


def aggregate_counts(
    words: np.ndarray, nodes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum counts by word and node, returning `COUNT_DTYPE` records sorted by those keys."""
    order, is_group_start = arrays.sort_pairs(arrays.dense_ranks(words)[1], nodes)
    first_idx = order[is_group_start]
    sums = np.add.reduceat(counts.take(order), np.flatnonzero(is_group_start))
    return make_records(COUNT_DTYPE, words.take(first_idx), nodes.take(first_idx), sums)


class Prediction(NamedTuple):
    """Word probabilities (`chances`) and their leave-one-out estimates (`left_out`)."""

    chances: np.ndarray
    left_out: np.ndarray


class SmoothedDistributions:
    """Smoothed probabilities of a set of words given any context, built from all their counts.

    The empty context uses add-one smoothing, with one pseudocount reserved for unseen words. Longer
    contexts use absolute discounting: `DISCOUNT` is subtracted from each count and that mass is
    redistributed according to the parent's distribution (Ney et al., 1994).
    """

    def __init__(self, tree: ContextTree, counts: np.ndarray):
        # The counts arrive in a few sorted runs, which a stable sort merges quickly.
        order = np.argsort(counts["word"], kind="stable")
        words, nodes, frequencies = (
            counts[name].take(order) for name in COUNT_DTYPE.names
        )
        is_root = nodes == ROOT
        keys = np.cumsum(arrays.run_start_mask(words)) * len(tree.keys) + nodes
        self._tree = tree
        self._words = np.append(np.uint64(0), words[is_root])
        self._word_counts = np.append(0, frequencies[is_root])
        self._keys = np.append(keys[~is_root], np.iinfo(np.int64).max)
        self._counts = np.append(frequencies[~is_root], 0)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Return each word's 1-based ID in this shard's vocabulary, or 0 if it is not present."""
        word_ids = np.searchsorted(self._words, words, side="right") - 1
        return word_ids * (self._words.take(word_ids) == words)

    def seen(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the unigram count for each word ID."""
        return self._word_counts.take(word_ids)

    def after(self, nodes: np.ndarray, word_ids: np.ndarray) -> Prediction:
        """Return each word's probabilities given its context node. Sorted IDs are fastest."""
        tree = self._tree
        word_counts = self.seen(word_ids)
        word_ids = word_ids.astype(np.int64, copy=False)
        denominator = tree.totals[ROOT] + tree.successors[ROOT] + 1
        probs = (word_counts + 1) / denominator
        loo_probs = word_counts / max(denominator - 1, 1)

        active_idx, levels = np.arange(len(nodes)), []
        while len(non_root_idx := np.flatnonzero(nodes)):
            levels.append((active_idx.take(non_root_idx), nodes.take(non_root_idx)))
            active_idx = levels[-1][0]
            nodes = tree.parents.take(levels[-1][1])
        for active_idx, nodes in reversed(levels):
            keys = word_ids.take(active_idx) * len(tree.keys) + nodes
            key_idx = np.searchsorted(self._keys, keys)
            counts = self._counts.take(key_idx) * (self._keys.take(key_idx) == keys)
            parent_probs = probs.take(active_idx), loo_probs.take(active_idx)
            context_stats = tree.successors.take(nodes), tree.totals.take(nodes)
            probs[active_idx], loo_probs[active_idx] = interpolate(
                counts, *context_stats, *parent_probs
            )
        return Prediction(probs, loo_probs)


def interpolate(
    counts: np.ndarray,
    distinct_counts: np.ndarray,
    totals: np.ndarray,
    parent_probs: np.ndarray,
    parent_loo_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute smoothed and leave-one-out probabilities from those of the parent contexts."""

    def smooth(
        count: np.ndarray,
        distinct: np.ndarray,
        total: np.ndarray,
        parent_prob: np.ndarray,
    ):
        mass = (
            np.maximum(count - DISCOUNT, 0)
            + DISCOUNT * np.maximum(distinct, 1) * parent_prob
        )
        return mass / np.maximum(total, DISCOUNT)

    loo_probs = smooth(
        counts - 1, distinct_counts - (counts == 1), totals - 1, parent_loo_probs
    )
    return smooth(counts, distinct_counts, totals, parent_probs), loo_probs

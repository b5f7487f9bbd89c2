"""Build the contexts beyond the trunk of a probabilistic suffix tree, one shard at a time.

A branch is a context whose parent is in the trunk, plus all longer contexts that have it as a
suffix. Its only dependency on the trunk is each token's probability at the trunk node.
"""

from __future__ import annotations

import numpy as np

from tallyworks.llm import arrays
from tallyworks.llm.context_tree import interpolate

# Bit flags for a token's `role`: whether it is used for training, and whether it is scored.
TEACHES, IS_SCORED = 1, 2


def make_token_dtype(
    max_depth: int, code_dtype: np.dtype, row_dtype: np.dtype, with_probs: bool
) -> np.dtype:
    """Build the dtype of a token with its trunk `node` and the `path` of words before that context.

    Words are integer-encoded, and code 0 terminates a path. `with_probs` adds the fields looked up
    from the trunk's counts: the token's probability given that node (`chance`) and its
    leave-one-out probability (`left_out`).
    """
    fields = [("word", code_dtype), ("node", "i4"), ("role", "u1"), ("row", row_dtype)]
    fields += [("path", code_dtype, (max(max_depth, 1),))]
    return np.dtype([("chance", "f8"), ("left_out", "f8")] * with_probs + fields)


def compute_branch_probabilities(
    tokens: np.ndarray, min_count: float, min_divergence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build and score the branches for `tokens`, which must include every token of those branches.

    Returns each token's probability given its longest retained context, and the trunk nodes that
    are suffixes of the retained contexts.
    """
    # Under leave-one-out, a context seen only once predicts like its parent, so its divergence is 0.
    min_count = max(min_count, 2 if min_divergence > 0 else 1)
    words = tokens["word"].copy()
    is_training = (tokens["role"] & TEACHES).astype(np.int64)
    probs = tokens["chance"].copy()
    loo_probs = tokens["left_out"].copy()
    indices = np.arange(len(tokens))
    divergent_depth = np.zeros(len(tokens), np.int8)
    levels = []
    context_ids = tokens["node"].copy()
    for level, column in enumerate(tokens["path"].T, 1):
        previous_words = column.take(indices)
        extendable = np.flatnonzero(previous_words != 0)
        order, is_run_start = arrays.sort_pairs(
            context_ids.take(extendable), previous_words.take(extendable)
        )
        indices = indices.take(extendable).take(order)
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(indices))
        totals = np.add.reduceat(is_training.take(indices), starts)
        is_frequent = totals >= min_count
        indices = indices[np.repeat(is_frequent, sizes)]
        totals = totals[is_frequent]

        context_ids = np.repeat(np.arange(len(totals)), sizes[is_frequent])
        order, is_run_start = arrays.sort_pairs(context_ids, words.take(indices))
        indices = indices.take(order)
        starts = np.flatnonzero(is_run_start)
        first_indices = indices.take(starts)
        run_contexts = context_ids.take(starts)
        counts = np.add.reduceat(is_training.take(indices), starts)
        n_distinct = np.bincount(run_contexts, counts > 0).take(run_contexts)
        parent_loo_probs = loo_probs.take(first_indices)
        level_probs, level_loo_probs = interpolate(
            counts,
            n_distinct,
            totals.take(run_contexts),
            probs.take(first_indices),
            parent_loo_probs,
        )
        ratios = np.divide(
            level_loo_probs,
            parent_loo_probs,
            out=np.ones(len(level_loo_probs)),
            where=counts > 0,
        )
        is_divergent = (
            np.bincount(run_contexts, counts * np.log(ratios))
            >= min_divergence * totals
        )
        divergent_depth[indices[is_divergent.take(context_ids)]] = level

        run_lengths = np.diff(starts, append=len(indices))
        loo_probs[indices] = np.repeat(level_loo_probs, run_lengths)
        probs[indices] = level_probs = np.repeat(level_probs, run_lengths)
        levels.append((indices, context_ids, level_probs))

    probs = tokens["chance"].copy()
    for level, (indices, context_ids, level_probs) in enumerate(levels, 1):
        is_retained = (
            np.bincount(context_ids, divergent_depth.take(indices) >= level).take(
                context_ids
            )
            > 0
        )
        probs[indices[is_retained]] = level_probs[is_retained]
    return probs, np.flatnonzero(np.bincount(tokens["node"][divergent_depth > 0]))

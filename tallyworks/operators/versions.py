"""Merge-on-read and compaction for versioned rows, stored in layers from oldest to newest."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_COL = "_version"
DELETED_COL = "_deleted"

COMPACTION_SIZE_RATIO = 2


def drop_superseded(
    df: DataFrame, newer_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key has a higher `VERSION_COL` in `newer_df`. Null is the oldest version.

    Unlike a window over all versions, this anti join allows filters on the result to be pushed down
    to the scan of `df`, and key filters to `newer_df` too. It reads only keys and versions from
    `newer_df`, and needs no shuffle while these are small enough to broadcast. Keys must not be null.
    """
    newer_keys_df = newer_df.select(
        *(F.col(name).alias(f"_rival{name}") for name in [*keys, VERSION_COL])
    )
    key_conditions = [F.col(name) == F.col(f"_rival{name}") for name in keys]
    is_older = F.zeroifnull(VERSION_COL) < F.col(f"_rival{VERSION_COL}")
    return df.join(
        newer_keys_df, reduce(operator.and_, key_conditions, is_older), "anti"
    )


def find_compaction_start(layer_sizes: Sequence[int]) -> int:
    """Return the index of the oldest layer to compact, or `len(layer_sizes)` if none is due.

    The layers from an index onwards are compacted once the rest of them total at least
    `COMPACTION_SIZE_RATIO` times the largest. Full compaction compares against the oldest layer
    instead. This keeps the layer count and write amplification logarithmic in the table size,
    however uneven the layers are.
    """
    for i, size in enumerate(layer_sizes):
        reference_size = max(layer_sizes[i:]) if i else size
        if (
            sum(layer_sizes[i:]) - reference_size
            >= COMPACTION_SIZE_RATIO * reference_size
        ):
            return i
    return len(layer_sizes)

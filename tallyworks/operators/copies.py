"""Operators for processing duplicate rows once, regardless of how often they occur.

Salting cannot separate identical rows, so jobs that must preserve duplicates count them first,
process the distinct rows and restore the duplicates at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import get_shuffle_partitions

COPIES_PER_CHUNK = 250_000


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their count in `n_copies`. Nulls compare as equal."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))
    # This filter is always true. It stops the optimizer from pruning the count in branches that
    # don't use it, so all branches have the same plan and reuse one scan and shuffle.
    return counts_df.filter("n_copies > 0")


def repeat_rows(
    df: DataFrame,
    num_copies: Column,
    chunk_size: int = COPIES_PER_CHUNK,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Repeat each row `num_copies` times, splitting large counts into chunks across tasks.

    Chunks are hash-partitioned by their offset and `spread_by`, which defaults to all columns.
    """
    chunk_start = F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size)))
    chunks_df = df.filter(num_copies > 0).withColumn("_first", chunk_start)
    chunk_length = F.least(num_copies - F.col("_first"), F.lit(chunk_size))
    return (
        chunks_df.repartition(
            get_shuffle_partitions(df), *(spread_by or df.columns), "_first"
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_length)))
        .drop("_first", "_copy")
    )

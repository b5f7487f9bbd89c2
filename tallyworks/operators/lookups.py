"""Skew handling for joins to lookup tables that are too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import NUM_SALTS

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
# In a small sample, even a dominant key may not reach MIN_SAMPLED_ROWS. The threshold then drops
# to 10% of the sample, with this lower bound.
MIN_SMALL_SAMPLE_ROWS = 4
# Any key outside the top 100 holds under 1% of the rows and is left to adaptive execution.
MAX_HOT_KEYS = 100


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_keys: int = MAX_HOT_KEYS
) -> list[int]:
    """Eagerly sample `df` and return the hashes of its most frequent keys, including null.

    Hot keys only affect how work is distributed. Query results are the same for any list.
    """
    counts_df = (
        df.sample(SAMPLE_FRACTION, seed=1)
        .groupBy(F.xxhash64(*keys).alias("key"))
        .count()
    )
    top_counts = dict(counts_df.orderBy(F.desc("count")).take(max_keys))
    threshold = min(
        max(sum(top_counts.values()) // 10, MIN_SMALL_SAMPLE_ROWS), MIN_SAMPLED_ROWS
    )
    return [key for key, count in top_counts.items() if count >= threshold]


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[int],
    plain: Callable[[DataFrame], DataFrame],
    careful: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `careful` to the rows of `hot_keys` and `plain` to the rest, then union the results.

    `careful` must be the more expensive, skew-resistant equivalent of `plain`.
    """
    if not hot_keys:
        return plain(df)
    is_hot = F.xxhash64(*keys).isin(*hot_keys)
    return plain(df.filter(~is_hot)).unionByName(careful(df.filter(is_hot)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: Sequence[int]
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must have one row per key.

    Rows of `hot_keys` are distributed across `NUM_SALTS` salts, and their lookup rows are
    replicated for each salt. All other keys join as usual.
    """
    if not hot_keys:
        return df.join(lookup_df, list(keys), "left")
    cast_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    num_salts = F.when(F.xxhash64(*cast_keys).isin(*hot_keys), NUM_SALTS).otherwise(1)
    hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*hashable_columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")

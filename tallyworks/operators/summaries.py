"""Rollup helpers and summary statistics based on mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# Enough hash buckets per possible frequent value that few rare values collide with one.
BUCKETS_PER_FREQUENT_VALUE = 16


def rollup_level(*level_names: str) -> Column:
    """Return the row's level in `rollup(...).agg`, given names from finest to grand total."""
    return F.get(F.lit(list(level_names)), F.bit_count(F.grouping_id()))


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's exact value count `n` and percentiles such as `p05`, from one sketch."""
    probabilities = [percent / 100 for percent in percents]
    aggregated_df = df.groupBy(*keys).agg(
        F.count(value_column).alias("n"),
        F.percentile_approx(value_column, probabilities, PERCENTILE_ACCURACY).alias(
            "_values"
        ),
    )
    percentile_cols = [
        F.col("_values")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(percents)
    ]
    return aggregated_df.select(*keys, "n", *percentile_cols)


def frequent_values(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Find values that make up at least 1 / `one_in` of a string column's non-null entries.

    Returns `column_name`, `value`, the column's `n_values` and the value's exact count `n`. The
    first pass counts hash buckets, like one row of a count-min sketch. A frequent value's bucket is
    also frequent, so the second pass counts only values in those buckets. Little of the long tail
    is shuffled, and unlike `freqItems`, no single task merges all partial results.
    """
    values_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .withColumn(
            "bucket",
            F.pmod(F.xxhash64("value"), F.lit(BUCKETS_PER_FREQUENT_VALUE * one_in)),
        )
    )
    is_frequent = F.col("n") * one_in >= F.col("n_values")
    frequent_buckets_df = (
        values_df.groupBy("column_name", "bucket")
        .agg(F.count("*").alias("n"))
        .withColumn("n_values", F.sum("n").over(Window.partitionBy("column_name")))
        .filter(is_frequent)
        .drop("n")
    )
    # At most `one_in` buckets per column can be frequent, which bounds the broadcast size.
    return (
        values_df.join(F.broadcast(frequent_buckets_df), ["column_name", "bucket"])
        .groupBy("column_name", "value", "n_values")
        .agg(F.count("*").alias("n"))
        .filter(is_frequent)
    )

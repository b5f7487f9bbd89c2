"""Skew-resistant sorts, ranks, lags and medians.

Each operator splits a group into order-preserving ranges, processes the ranges in parallel, and
combines them using one summary row per range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import log_bucket
from tallyworks.operators.groups import join_null_safe, get_shuffle_partitions

RANGES_PER_TASK = 4
# Capped because the quantile sketch grows with the number of ranges.
MAX_RANGES = 4096


def sort_report(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort by `order`, breaking ties by input partition so equal keys can span several tasks."""
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    return tagged_df.orderBy(*order, "_source").drop("_source")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    stretch: Column,
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add `lag(value)` over `keys` in `order` as the column `name`. `value` must not be null.

    `stretch` assigns each row to a range and must be non-decreasing in `order`. Only the first row
    of each range goes to a per-key window partition, to get the previous range's last value.
    """
    range_window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    full_range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_lag_df = df.withColumn("_stretch", stretch).withColumns(
        {
            "_previous": F.lag(value).over(range_window),
            "_closing": F.last(value).over(full_range_window),
        }
    )
    range_unless_first = F.when(F.col("_previous").isNotNull(), F.col("_stretch"))
    boundary_window = Window.partitionBy(*keys, range_unless_first).orderBy(*order)
    previous = F.coalesce("_previous", F.lag("_closing").over(boundary_window))
    return local_lag_df.select(*df.columns, previous.alias(name))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    name: str,
    *,
    ties: Sequence[str] = (),
    kind: str = "int",
) -> DataFrame:
    """Add `row_number()` over `keys` as `name`, ordered by a numeric id (nulls first) and `ties`.

    Rows are split into quantile ranges of the id over the whole table, so each range holds a small,
    known fraction of the rows regardless of id or group skew. Computing the quantiles triggers an
    eager scan of the ids.
    """
    ranged_df = _with_quantile_range(df, id_column)
    range_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy(*range_keys)
        .count()
        .select(*range_keys, F.sum("count").over(preceding_window).alias("_offset"))
        .filter(F.col("_offset").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(id_column, *ties)
    )
    numbered_df = join_null_safe(
        ranged_df.withColumn(name, local_row_number), offsets_df, range_keys, "left"
    )
    row_number = F.col(name) + F.coalesce("_offset", F.lit(0))
    return numbered_df.select(*df.columns, row_number.cast(kind).alias(name))


def with_text_rank(
    df: DataFrame, column: str, name: str, nulls_last: bool = False
) -> DataFrame:
    """Add each row's zero-based position, in code point order of `column`, as the bigint `name`."""
    # The first six bytes, read as a number, preserve the order well enough to define the ranges.
    prefix = F.conv(
        F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0"), 16, 10
    )
    sort_key = F.coalesce(prefix.cast("bigint"), F.lit(1 << 48 if nulls_last else -1))
    numbered_df = with_row_number(
        df.withColumn("_start", sort_key),
        [],
        "_start",
        name,
        ties=[column],
        kind="bigint",
    )
    return numbered_df.select(*df.columns, (F.col(name) - 1).alias(name))


def aggregate_with_median(
    counts_df: DataFrame, keys: Sequence[str], value: str, weight: str, name: str
) -> DataFrame:
    """Compute each group's exact median of `value` as `name`, and sum every other column.

    `counts_df` has one row per group and distinct non-null value, with its frequency in `weight`.
    Values are bucketed first, and only the one or two buckets containing the median are sorted.
    """
    sum_columns = [
        column for column in counts_df.columns if column not in {*keys, value}
    ]
    bucket_keys = [*keys, "_band"]
    bucketed_df = counts_df.withColumn(
        "_band", log_bucket(F.col(value), per_doubling=64)
    )

    group_window = Window.partitionBy(*keys)
    cumulative_weight = F.sum(weight).over(group_window.orderBy("_band"))
    median_ranks = [F.expr(f"({weight} + {offset}) div 2") for offset in (1, 2)]
    median_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .select(
            *bucket_keys,
            (cumulative_weight - F.col(weight)).alias("_before"),
            cumulative_weight.alias("_through"),
            *(F.sum(column).over(group_window).alias(column) for column in sum_columns),
        )
        .filter(
            (F.col("_through") >= median_ranks[0])
            & (F.col("_before") < median_ranks[1])
        )
    )

    values_df = bucketed_df.select(*bucket_keys, value, F.col(weight).alias("_weight"))
    position = F.col("_before") + F.sum("_weight").over(
        Window.partitionBy(*bucket_keys).orderBy(value)
    )
    low, high = (
        F.min(F.when(F.col("_position") >= rank, F.col(value))) for rank in median_ranks
    )
    return (
        join_null_safe(values_df, median_buckets_df, bucket_keys, "inner")
        .withColumn("_position", position)
        .groupBy(*keys)
        .agg(
            *(F.max(column).alias(column) for column in sum_columns),
            (low / 2 + high / 2).alias(name),
        )
    )


def _with_quantile_range(df: DataFrame, column: str) -> DataFrame:
    num_ranges = min(RANGES_PER_TASK * get_shuffle_partitions(df), MAX_RANGES)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = sorted(
        set(df.approxQuantile(column, probabilities, 0.25 / num_ranges))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="_range"
    )
    return bucketizer.transform(df).withColumn("_range", F.col("_range").cast("int"))

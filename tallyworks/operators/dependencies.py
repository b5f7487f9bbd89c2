"""Functional dependency profiling between the columns of a table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import get_shuffle_partitions
from tallyworks.operators.lookups import find_hot_keys

PAIR_KEY = ["determinant", "dependent"]
CELL_KEY = ["a", "a_value"]

# Number of value pairs a task can aggregate in memory without spilling.
PAIRS_PER_TASK = 1_500_000
# Any value outside the top 1000 accounts for less than 0.1% of the table's cells.
MAX_FREQUENT_VALUES = 1000


def column_dependencies(df: DataFrame) -> DataFrame:
    """Measure the functional dependency `determinant` -> `dependent` for each ordered column pair.

    `n_rows` counts the rows where both values are non-null, and `n_groups` their distinct
    determinant values. `n_conflicting` counts groups with multiple dependent values, and
    `n_violations` rows that differ from their group's mode. `n_fillable` counts rows with a null
    dependent value that could be imputed from a conflict-free group.

    All counts are exact. Each column pair is keyed on its higher-cardinality column: a row is
    shuffled once per value, carrying its lower-cardinality columns, and is exploded into pairs only
    after the shuffle. Pairs for frequent values are aggregated before the shuffle to avoid skew.
    """
    row_count, *cardinalities = df.select(
        F.count("*"), *map(F.approx_count_distinct, df.columns)
    ).first()
    columns = [name for _, name in sorted(zip(cardinalities, df.columns), reverse=True)]
    num_partitions = max(
        math.ceil(row_count * math.comb(len(columns), 2) / PAIRS_PER_TASK),
        get_shuffle_partitions(df),
    )

    cells_df = _unpivot_cells(df, columns)
    is_frequent = _is_frequent(cells_df)
    frequent_df = _count_value_pairs(cells_df.filter(is_frequent))
    rare_df = _count_value_pairs(
        cells_df.filter(~is_frequent).repartition(num_partitions, *CELL_KEY)
    )
    forward_cols = _directed_pair_columns("a", "b")
    reverse_cols = _directed_pair_columns("b", "a")
    bidirectional_df = frequent_df.select(
        F.inline(F.array(F.struct(*forward_cols), F.struct(*reverse_cols)))
    )
    # Forward pairs of rare values are already partitioned by determinant, so aggregating them
    # separately avoids a second shuffle.
    groups_df = _aggregate_by_determinant(rare_df.select(*forward_cols)).union(
        _aggregate_by_determinant(bidirectional_df.union(rare_df.select(*reverse_cols)))
    )

    distinct_count = F.col("kinds")
    metrics = {
        "n_rows": F.sum("known"),
        "n_groups": F.count_if(distinct_count > 0),
        "n_conflicting": F.count_if(distinct_count > 1),
        "n_violations": F.sum(F.col("known") - F.col("usual")),
        "n_fillable": F.sum(F.when(distinct_count == 1, F.col("missing"))),
    }
    return (
        groups_df.unionByName(_all_column_pairs(df), allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(*(F.zeroifnull(metric).alias(name) for name, metric in metrics.items()))
        .withColumns({side: F.get(F.lit(columns), side) for side in PAIR_KEY})
    )


def _unpivot_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to column index `a`, string `a_value` and the row's subsequent values in `later`."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    values = [
        F.col(name) + 0.0 if name in float_columns else F.col(name) for name in columns
    ]
    return (
        df.select(F.array(*(value.cast("string") for value in values)).alias("values"))
        .select("values", F.posexplode("values").alias(*CELL_KEY))
        .filter(F.col("a") < len(columns) - 1)
        .select(
            *CELL_KEY, F.slice("values", F.col("a") + 2, len(columns)).alias("later")
        )
    )


def _is_frequent(cells_df: DataFrame) -> Column:
    """Return a predicate matching null and hot-key cells. It affects performance, not results."""
    is_null = F.col("a_value").isNull()
    in_list = ", ".join(
        f"{key}L" for key in find_hot_keys(cells_df, CELL_KEY, MAX_FREQUENT_VALUES)
    )
    return (
        is_null | F.expr(f"xxhash64(a, a_value) IN ({in_list})") if in_list else is_null
    )


def _count_value_pairs(cells_df: DataFrame) -> DataFrame:
    """Count each (`a_value`, `b_value`) pair for the columns at indexes `a` < `b`."""
    return (
        cells_df.select(
            *CELL_KEY, F.posexplode_outer("later").alias("offset", "b_value")
        )
        .groupBy(*CELL_KEY, (F.col("a") + F.col("offset") + 1).alias("b"), "b_value")
        .count()
    )


def _directed_pair_columns(determinant: str, dependent: str) -> list[Column]:
    return [
        F.col(determinant).alias("determinant"),
        F.col(dependent).alias("dependent"),
        F.col(f"{determinant}_value").alias("value"),
        F.col(f"{dependent}_value").isNotNull().alias("is_known"),
        F.col("count"),
    ]


def _aggregate_by_determinant(pairs_df: DataFrame) -> DataFrame:
    """Summarize the distribution of dependent values for each non-null determinant value."""
    count = F.col("count")
    has_dependent = F.col("is_known")
    return (
        pairs_df.filter(F.col("value").isNotNull())
        .groupBy(*PAIR_KEY, "value")
        .agg(
            F.count_if(has_dependent).alias("kinds"),
            F.sum(F.when(has_dependent, count)).alias("known"),
            F.max(F.when(has_dependent, count)).alias("usual"),
            F.sum(F.when(~has_dependent, count)).alias("missing"),
        )
    )


def _all_column_pairs(df: DataFrame) -> DataFrame:
    """Return all ordered pairs of column indexes, so pairs with no data appear in the output."""
    pairs = ", ".join(map(str, permutations(range(len(df.columns)), 2)))
    return df.sparkSession.sql(f"VALUES {pairs}").toDF(*PAIR_KEY)

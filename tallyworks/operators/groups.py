"""Skew-resistant operators for grouped data.

A window function shuffles an entire group to one task. These operators produce the same results
using aggregations, which Spark partially computes before the shuffle, and salted joins.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import bit_mask

# One salt per bit of a bigint. Adaptive execution splits any partitions that are still too large.
NUM_SALTS = 64


@dataclass(frozen=True)
class SaltedGroups:
    """Computes per-group aggregates and joins them back with a salted, null-safe join.

    Rows are assigned one of `NUM_SALTS` salts by hashing `spread_by`, which must vary within a
    group. The aggregation records which salts occur, so a small group's aggregates are replicated
    only once or twice, and only a large group's are replicated to every salt.
    """

    keys: Sequence[str]
    spread_by: Sequence[str]

    def aggregate(self, rows: DataFrame, **aggregations: Column) -> DataFrame:
        """Return one row per group with the named aggregates. Safe to filter before `attach`."""
        return rows.groupBy(*self.keys).agg(
            F.bit_or(bit_mask(self._salt())).alias("_salts"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )

    def attach(
        self, rows: DataFrame, groups_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `groups_df` to the rows it was aggregated from, or to a subset of them.

        Any other row may have a salt that its group wasn't replicated to, and would not match.
        """
        replicated_df = (
            groups_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
            )
            .filter(F.bit_get("_salts", "_salt") == 1)
            .drop("_salts")
        )
        salted_df = rows.withColumn("_salt", self._salt())
        return join_null_safe(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")

    def pair(
        self, rows: DataFrame, condition: Column, name: str, value: Column
    ) -> DataFrame:
        """Join each row to every row of its group matching `condition`, adding `value` as `name`.

        `value` is evaluated on the matching row. A large group's join is split across its salts.
        """
        groups_df = self.aggregate(rows, _chosen=F.bool_or(condition)).filter("_chosen")
        groups_df = groups_df.select(
            *self.keys, "_salts", F.col("_salts").alias("_all_salts")
        )
        matches_df = self.attach(rows.filter(condition), groups_df).select(
            *self.keys, F.col("_all_salts").alias("_salts"), value.alias(name)
        )
        return self.attach(rows, matches_df)

    def _salt(self) -> Column:
        return F.pmod(F.xxhash64(*self.spread_by), F.lit(NUM_SALTS)).cast("int")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing an explicit count to `repartition` stops adaptive execution from coalescing partitions.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of `rows` or a DataFrame derived from it.

    Spark estimates a join side's size from its compressed source files, ignoring rows added by
    `explode`. A broadcast estimated at a few megabytes could collect gigabytes on the driver.
    """
    return rows.hint("merge")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    For limits up to 1000, Spark plans this as a window group limit: each task keeps only its top
    rows per group before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; see `top_per_group`."""
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys, using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())

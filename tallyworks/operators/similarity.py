"""Fuzzy string matching using blocking keys instead of all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.groups import SaltedGroups, disable_broadcast


def find_min_id_neighbours(
    df: DataFrame, block_keys: Sequence[str], text_column: str, id_column: str
) -> DataFrame:
    """For each string, find the lowest-id other string in its block within edit distance 2.

    `df` has one row per block and distinct string, with a unique id. Returns that id with
    `neighbour_id` and `distance`; strings without a neighbour are omitted. The search is exact.

    Two strings are within two edits if and only if both can be written as P + x + M + y + S with
    the same P, M and S, where each x and y is at most one character. They therefore share the key
    (P, M, S), and the lowest id per key gives the result without generating pairs. Strings sharing
    a key vary in only two characters, so their number is bounded by the alphabet, not the block.
    """
    edit_key = [*block_keys, "_prefix", "_middle", "_suffix"]
    # Leading with a hash means the sort rarely has to compare the strings themselves.
    window = Window.partitionBy("_hash", *edit_key).orderBy(id_column)
    record = F.col("_own")
    first_record = F.first(record).over(window)
    next_record = F.lead(record).over(window)
    branch_points_df = _find_branch_points(df, block_keys, text_column, id_column)
    edit_keys_df = _generate_edit_keys(
        disable_broadcast(df).join(branch_points_df, id_column), text_column
    )
    return (
        edit_keys_df.withColumns(
            {"_hash": F.xxhash64(*edit_key), "_own": F.struct(id_column, text_column)}
        )
        .withColumn(
            "_best", F.when(first_record != record, first_record).otherwise(next_record)
        )
        .filter("_best <> _own")
        .groupBy(id_column)
        .agg(F.min("_best").alias("_best"), F.first(record).alias("_own"))
        .select(
            id_column,
            F.col("_best")[id_column].alias("neighbour_id"),
            F.levenshtein(record[text_column], F.col("_best")[text_column], 2).alias(
                "distance"
            ),
        )
    )


def _find_branch_points(
    df: DataFrame, block_keys: Sequence[str], text_column: str, id_column: str
) -> DataFrame:
    """Find the prefix and suffix lengths at which each string diverges from another in its block.

    P can be taken as a pair's longest common prefix and S as its longest common suffix, so only
    these few lengths need keys, however long the string. A hash collision only adds a length.
    """
    length = F.col("length")
    directed_text = F.col("side")
    directions = F.posexplode(F.array(text_column, F.reverse(text_column))).alias(
        "from_end", "side"
    )
    affixes_df = (
        df.select(id_column, F.xxhash64(*block_keys).alias("block"), directions)
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.length(directed_text))))
        .select(
            id_column,
            "from_end",
            "length",
            F.xxhash64("block", "from_end", F.left(directed_text, length)).alias(
                "stem"
            ),
            F.when(
                length < F.length(directed_text),
                F.ascii(F.substring(directed_text, length + 1, 1)),
            )
            .otherwise(-1)
            .alias("next"),
        )
    )
    by_affix = SaltedGroups(["stem"], spread_by=[id_column])
    branch_points_df = by_affix.aggregate(
        affixes_df, parts=F.min("next") != F.max("next")
    ).filter("parts")
    return (
        by_affix.attach(disable_broadcast(affixes_df), branch_points_df)
        .groupBy(id_column)
        .agg(
            F.collect_list(F.when(F.col("from_end") == 0, length)).alias(
                "_prefix_lengths"
            ),
            F.collect_list(F.when(F.col("from_end") == 1, length)).alias(
                "_suffix_lengths"
            ),
        )
    )


def _generate_edit_keys(df: DataFrame, text_column: str) -> DataFrame:
    remaining = F.length(text_column) - F.col("_p")
    # When strings differ only by insertions, the common suffix may overlap the common prefix.
    suffix_lengths = F.array_union(
        "_suffix_lengths", F.array(remaining, remaining - 1, remaining - 2)
    )
    middle_length = remaining - F.col("_s") - F.col("_x") - F.col("_y")
    return (
        df.withColumn("_p", F.explode("_prefix_lengths"))
        .withColumn("_s", F.explode(suffix_lengths))
        .withColumn("_x", F.explode(F.lit([0, 1])))
        .withColumn("_y", F.explode(F.lit([0, 1])))
        .filter((F.col("_s") >= 0) & (middle_length >= 0))
        .withColumns(
            {
                "_prefix": F.left(text_column, "_p"),
                "_middle": F.substring(
                    text_column, F.col("_p") + F.col("_x") + 1, middle_length
                ),
                "_suffix": F.right(text_column, "_s"),
            }
        )
    )

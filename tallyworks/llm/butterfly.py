"""Compute the upper levels of a Merkle tree with a butterfly exchange.

Each partition stores its ancestor `node` at the current level. The partitions under a node are
assigned lane numbers. In each round, partitions in the same lane of up to `fanout` sibling nodes
exchange nodes; each then computes the parent hash and appends the siblings to its `proof`. As a
result, no exchange has more than `fanout` participants, no node is broadcast to all partitions
below it, and every partition has its full proof on reaching the root, without a top-down pass.

Siblings can have different partition counts. The partitions of a smaller sibling are replicated
into its missing lanes, where they only send.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROOF_TYPE = "array<struct<before: string, after: string>>"


def tree_height(n_nodes: int, fanout: int) -> int:
    """Return the number of levels needed to reduce `n_nodes` nodes to at most one."""
    height = 0
    while fanout**height < n_nodes:
        height += 1
    return height


def reduce_within_groups(
    partitions: DataFrame, fanout: int, max_partitions: int
) -> DataFrame:
    """Reduce each `node` to its group's subtree root, and start building the `proof`.

    A group is identified by `rank` and has `n_partitions` partitions (at most `max_partitions`),
    numbered from 0.
    """
    partitions = partitions.withColumn("proof", F.array().cast(PROOF_TYPE))
    for level in range(tree_height(max_partitions, fanout)):
        subtree_size = fanout**level
        n_partitions = F.col("n_partitions")
        index = _int_div("partition", subtree_size)
        parent = _int_div("partition", subtree_size * fanout)
        partitions = _run_exchange_round(
            partitions,
            parent=F.struct("rank", parent),
            digit=index % fanout,
            lane=F.col("partition") % subtree_size,
            own_lanes=F.least(n_partitions - index * subtree_size, F.lit(subtree_size)),
            all_lanes=F.least(
                n_partitions - parent * subtree_size * fanout, F.lit(subtree_size)
            ),
            climbs=n_partitions > subtree_size,
        )
    return partitions


def reduce_across_groups(
    partitions: DataFrame, groups: DataFrame, fanout: int, n_groups: int
) -> DataFrame:
    """Reduce the subtree roots to the Merkle root, deriving lanes from the sizes of `groups`."""
    lane_counts = groups.select(
        F.col("rank").alias("index"), F.col("n_partitions").alias("own_lanes")
    )
    partitions = partitions.withColumns(
        {"index": F.col("rank"), "lane": F.col("partition")}
    )
    parent = _int_div("index", fanout)
    own_lanes = F.col("own_lanes")
    sibling_window = Window.partitionBy("parent")
    for _ in range(tree_height(n_groups, fanout)):
        lanes = lane_counts.withColumn("parent", parent).select(
            "index",
            "own_lanes",
            F.max(own_lanes).over(sibling_window).alias("all_lanes"),
            (F.sum(own_lanes).over(sibling_window.orderBy("index")) - own_lanes).alias(
                "lanes_before"
            ),
        )
        exchanged = _run_exchange_round(
            partitions.join(lanes, "index"),
            parent=parent,
            digit=F.col("index") % fanout,
            lane=F.col("lane"),
            own_lanes=own_lanes,
            all_lanes=F.col("all_lanes"),
            climbs=F.lit(True),
        )
        next_level_cols = {
            "index": parent,
            "lane": F.col("lanes_before") + F.col("lane"),
        }
        partitions = exchanged.withColumns(next_level_cols).select(partitions.columns)
        lane_counts = lane_counts.groupBy(parent.alias("index")).agg(
            F.sum(own_lanes).alias("own_lanes")
        )
    return partitions


def _run_exchange_round(
    partitions: DataFrame,
    *,
    parent: Column,
    digit: Column,
    lane: Column,
    own_lanes: Column,
    all_lanes: Column,
    climbs: Column,
) -> DataFrame:
    """Run one exchange round, updating `node` and `proof` where `climbs` is true.

    Each node is the child at index `digit` of its `parent`, and has `own_lanes` partitions.
    """
    lane_window = Window.partitionBy("_parent", "_lane").orderBy("_digit")
    unbounded_window = lane_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    child_hashes = F.col("_run")
    child_index = F.col("_digit")
    proof_step = F.struct(
        F.array_join(F.slice(child_hashes, 1, child_index), "").alias("before"),
        F.array_join(
            F.slice(child_hashes, child_index + 2, F.size(child_hashes)), ""
        ).alias("after"),
    )
    updates = {
        "node": F.sha2(F.array_join(child_hashes, ""), 256),
        "proof": F.concat("proof", F.array(proof_step)),
    }
    updates = {
        name: F.when(climbs, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return (
        partitions.withColumns({"_parent": parent, "_digit": digit.cast("int")})
        .withColumn("_lane", F.explode(F.sequence(lane, all_lanes - 1, own_lanes)))
        .withColumn("_run", F.collect_list("node").over(unbounded_window))
        .filter(F.col("_lane") == lane)
        .withColumns(updates)
        .select(partitions.columns)
    )


def _int_div(column: str, divisor: int) -> Column:
    return F.expr(f"`{column}` div {divisor}")

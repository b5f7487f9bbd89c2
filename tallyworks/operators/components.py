"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import SaltedGroups
from tallyworks.sources.workspace import materialize, release

NODE_GROUPS = SaltedGroups(["node"], spread_by=["other"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`node`, `other`) edge list with a representative node as its `component`.

    Each iteration merges every node into the node with the lowest hash within two hops, using a new
    hash seed each time. This contracts a star of any size in one step and a chain to about a third of
    its length, so n nodes take O(log n) iterations, each on less data. Isolated nodes are omitted.
    """
    edges = _materialize_edges(edges)
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        merges.append(
            materialize(_choose_merge_targets(edges, seed=len(merges)), "merges")
        )
        contracted = _materialize_edges(_contract_edges(edges, merges[-1]))
        release(edges)
        edges = contracted

    # Resolve merges in reverse order so each join is only as large as its own iteration.
    components = edges.select("node", F.col("node").alias("component")).limit(0)
    for merge in reversed(merges):
        target_components = components.withColumnRenamed("node", "target")
        components = merge.join(target_components, "target", "left").select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return components


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return materialize(
        edges.filter("node <> other").select(*endpoints).distinct(), "links"
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.unionByName(_reverse_edges(edges))
    node_hash, other_hash, candidate_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("node", "other", "offer")
    )
    min_endpoint = F.when(other_hash < node_hash, F.col("other")).otherwise(
        F.col("node")
    )
    one_hop_min = NODE_GROUPS.aggregate(
        symmetric_edges, offer=F.min_by(min_endpoint, F.least(node_hash, other_hash))
    )
    candidates = _reverse_edges(NODE_GROUPS.attach(symmetric_edges, one_hop_min))
    return NODE_GROUPS.aggregate(candidates, target=F.min_by("offer", candidate_hash))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    with_first_target = NODE_GROUPS.attach(edges, targets).withColumnRenamed(
        "target", "first_target"
    )
    with_both_targets = NODE_GROUPS.attach(_reverse_edges(with_first_target), targets)
    return with_both_targets.select("first_target", "target").toDF("node", "other")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"node": F.col("other"), "other": F.col("node")})

"""Merkle manifest of a dataset: a single root hash, plus an inclusion proof for every row.

Rows are sorted by id within each group, and every `fanout` adjacent nodes are hashed into a parent
until only the group's subroot remains. The subroots, in group order, are reduced to the root in the
same way. Digests are SHA-256 and are hashed as lowercase hex strings.

The leaves are split into partitions that each form a whole subtree. Each subtree is hashed in one
task, and the partitions then exchange hashes to complete their proofs; see `butterfly.py`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import to_list_array
from tallyworks.llm.butterfly import (
    PROOF_TYPE,
    reduce_across_groups,
    reduce_within_groups,
    tree_height,
)
from tallyworks.operators.groups import SaltedGroups
from tallyworks.operators.lookups import find_hot_keys, salted_left_join
from tallyworks.operators.ordering import with_row_number, with_text_rank
from tallyworks.sources.workspace import materialize, release

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES_PER_PARTITION = 512

PARTITION_KEY = ["group", "partition"]
PARTITION_GROUPS = SaltedGroups(["group"], spread_by=["partition"])
PROOF_STEP_TYPE = pa.struct([("before", pa.string()), ("after", pa.string())])


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle tree, held in two materialized tables.

    `leaves` holds each row's `id`, `leaf` hash and `position` within its `group`. `partitions`
    holds each `partition`'s subtree height, the proof above that subtree, its `subroot` and the
    `root`.
    """

    leaves: DataFrame
    partitions: DataFrame
    id_col: str
    fields: Sequence[str]
    fanout: int

    def root(self) -> str | None:
        """Return the root hash of the dataset, or `None` if it is empty."""
        return next((row.root for row in self.partitions.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return each row's `id`, `leaf`, `subroot`, `root` and `proof`.

        A proof lists the siblings `before` and `after` the path at each level, from the leaf up.
        """
        return self._with_proofs(self.leaves)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return `proofs` with a `folded_root` recomputed from each row's current data in `docs`.

        A row is `verified` if its `folded_root` equals the root. Modified rows fail verification,
        as do missing rows, whose `folded_root` is null. If several rows share an id, an unmodified
        one takes precedence. Rows that are not in the manifest have no proof and are omitted.
        """
        # Wrap the id in a struct to make the join null-safe.
        join_key = F.struct(F.col(self.id_col).cast("long").alias("id")).alias("name")
        current_hashes = materialize(
            docs.select(join_key, leaf_hash(self.fields)).distinct(), "present"
        )
        leaf_lookup = current_hashes.select("leaf", F.col("leaf").alias("same"))
        id_lookup = current_hashes.groupBy("name").agg(F.min("leaf").alias("other"))
        expected = self.leaves.withColumn("name", F.struct("id"))
        joined = salted_left_join(
            expected, leaf_lookup, ["leaf"], find_hot_keys(expected, ["leaf"])
        )
        joined = salted_left_join(
            joined, id_lookup, ["name"], find_hot_keys(expected, ["name"])
        )
        current = joined.select(
            *self.leaves.columns, F.coalesce("same", "other").alias("current")
        )
        return (
            self._with_proofs(current)
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("current"), F.col("proof"))
            )
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("current")
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        fanout = self.fanout
        passthrough_schema = leaves.drop(*PARTITION_KEY, "position").schema

        def attach_proofs(rows: pa.Table, partition: pa.Table) -> pa.Table:
            (subtree,), rows = partition.to_pylist(), rows.sort_by("position")
            levels = _build_tree_levels(
                rows["leaf"].to_pylist(), subtree["levels"], fanout
            )
            columns = {name: rows[name] for name in passthrough_schema.names}
            columns |= {
                name: pa.repeat(subtree[name], len(rows))
                for name in ("subroot", "root")
            }
            return pa.table(
                columns | {"proof": _build_proofs(levels, subtree["proof"], fanout)}
            )

        passthrough_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            for field in passthrough_schema
        )
        cogrouped = leaves.groupBy(*PARTITION_KEY).cogroup(
            self.partitions.groupBy(*PARTITION_KEY)
        )
        schema = f"{passthrough_ddl}, subroot string, root string, proof {PROOF_TYPE}"
        return cogrouped.applyInArrow(attach_proofs, schema)


def build_manifest(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    group_col: str = "lang",
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fanout: int = 8,
    leaves_per_partition: int = LEAVES_PER_PARTITION,
) -> Manifest:
    """Build a manifest with one leaf per row, hashed from its `fields`; see `leaf_hash`.

    Texts are read once and never shuffled. `leaves_per_partition` is rounded up to a power of
    `fanout` and does not affect any digest. Groups of any size are spread across partitions.

    The null group sorts first, followed by the others in code point order. Null ids sort first
    within their group. Ties on id are broken by leaf hash, and duplicate rows produce duplicate
    leaves. Null and empty fields hash differently. The subroot of a single-row group is its leaf,
    and empty input gives a manifest with no rows and no root. No other columns are read.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    depth = tree_height(leaves_per_partition, fanout)
    keys = F.col(id_col).cast("long").alias("id"), F.col(group_col).cast(
        "string"
    ).alias("group")
    hashed = materialize(docs.select(*keys, leaf_hash(fields)), "hashed")
    numbered = with_row_number(
        hashed, ["group"], "id", "position", ties=["leaf"], kind="bigint"
    )
    partitioned = numbered.withColumn(
        "partition", F.expr(f"(position - 1) div {fanout**depth}")
    )
    leaves = materialize(partitioned, "leaves")
    release(hashed)

    subtrees = materialize(_compute_subtree_roots(leaves, depth, fanout), "subtrees")
    group_sizes = PARTITION_GROUPS.aggregate(subtrees, n_partitions=F.count("*"))
    groups = materialize(with_text_rank(group_sizes, "group", "rank"), "groups")
    n_groups, max_partitions = groups.agg(F.count("*"), F.max("n_partitions")).first()
    reduced = reduce_within_groups(
        PARTITION_GROUPS.attach(subtrees, groups), fanout, max_partitions or 0
    )
    reduced = reduced.withColumn("subroot", F.col("node"))
    reduced = reduce_across_groups(reduced, groups, fanout, n_groups)
    partition_proofs = reduced.select(
        *PARTITION_KEY, "levels", "proof", "subroot", F.col("node").alias("root")
    )
    partitions = materialize(partition_proofs, "partitions")
    release(subtrees, groups)
    return Manifest(leaves, partitions, id_col, fields, fanout)


def leaf_hash(fields: Sequence[str]) -> Column:
    """Hash the given columns, encoding each as `<UTF-8 byte length>:<text>`, or `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    ).alias("leaf")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def _compute_subtree_roots(leaves: DataFrame, depth: int, fanout: int) -> DataFrame:
    """Return each partition's subtree root (`node`) and height (`levels`)."""

    def hash_subtree(key: tuple, rows: pa.Table) -> pa.Table:
        # A partial first partition is the entire group, so its tree stops once one node remains.
        height = depth if key[-1].as_py() else tree_height(len(rows), fanout)
        top_level = _build_tree_levels(
            rows.sort_by("position")["leaf"].to_pylist(), height, fanout
        )[-1]
        key_row = rows.select(PARTITION_KEY).slice(0, 1)
        return key_row.append_column("levels", [[height]]).append_column(
            "node", [top_level]
        )

    schema = "group string, partition long, levels long, node string"
    return leaves.drop("id").groupBy(*PARTITION_KEY).applyInArrow(hash_subtree, schema)


def _build_tree_levels(leaves: list[str], height: int, fanout: int) -> list[list[str]]:
    """Return the leaves followed by the `height` levels of nodes above them."""
    levels = [leaves]
    for _ in range(height):
        sibling_groups = (
            levels[-1][start : start + fanout]
            for start in range(0, len(levels[-1]), fanout)
        )
        levels.append(
            [
                hashlib.sha256("".join(siblings).encode()).hexdigest()
                for siblings in sibling_groups
            ]
        )
    return levels


def _build_proofs(
    levels: list[list[str]], upper_steps: list[dict], fanout: int
) -> pa.Array:
    """Build each leaf's proof: its steps within the subtree, then the shared `upper_steps`."""
    leaf_indices = np.arange(len(levels[0]))
    steps = []
    paths = np.empty((len(leaf_indices), len(levels) - 1 + len(upper_steps)), np.int64)
    for level, nodes in enumerate(levels[:-1]):
        paths[:, level] = len(steps) + leaf_indices // fanout**level
        for i in range(len(nodes)):
            start = i - i % fanout
            steps.append(
                ("".join(nodes[start:i]), "".join(nodes[i + 1 : start + fanout]))
            )
    paths[:, len(levels) - 1 :] = len(steps) + np.arange(len(upper_steps))
    steps += [(step["before"], step["after"]) for step in upper_steps]
    offsets = np.arange(len(leaf_indices) + 1) * paths.shape[1]
    return to_list_array(pa.array(steps, PROOF_STEP_TYPE).take(paths.ravel()), offsets)

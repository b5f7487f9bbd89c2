"""Operators for processing successive states of a table in a single pass.

`STATE_MASK_COL` is a bitmask of the states that contain a row. State 0 is the initial table, and
state k is the table after step k. An unchanged row is processed once rather than once per state.

Longer sequences are split into epochs of `MAX_STEPS` steps, which are processed in parallel. An
epoch's state 0 is the last state of the previous epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.groups import (
    SaltedGroups,
    first_per_group,
    join_null_safe,
    disable_broadcast,
)

STATE_MASK_COL = "_states"
# A bigint has 64 bits, one of which is reserved for state 0.
MAX_STEPS = 63
EPOCH_COL = "_epoch"


def state_mask_from_step(step: Column) -> Column:
    """Return the state mask of a row that is present from `step` onwards."""
    return F.call_function("shiftleft", F.lit(-1).cast("bigint"), step)


def deduplicate_per_state(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep each row only in the states where it ranks first in its group. Groups must be small."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    available_mask = F.bitwise_not(
        F.zeroifnull(F.bit_or(STATE_MASK_COL).over(preceding_window))
    )
    return df.withColumn(
        STATE_MASK_COL, F.col(STATE_MASK_COL).bitwiseAND(available_mask)
    ).filter(F.col(STATE_MASK_COL) != 0)


def assign_epochs(
    versions_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    group_column: str,
    num_steps: int,
) -> DataFrame:
    """Replace each row version's arrival `step` with `EPOCH_COL` and `STATE_MASK_COL`.

    A version is valid until superseded by one with the same key that sorts before it in `order_by`.
    If `num_steps` spans several epochs, a version is emitted only for the epochs in which its group
    gains or loses a version.
    """
    step, valid_until = F.col("step"), F.col("_until")
    if num_steps <= MAX_STEPS:
        single_epoch_df = versions_df.withColumns(
            {EPOCH_COL: F.lit(0), STATE_MASK_COL: state_mask_from_step(step)}
        )
        return deduplicate_per_state(single_epoch_df, keys, order_by).drop("step")

    def collect_epochs(global_step: Column) -> Column:
        return F.collect_set(
            F.when(global_step > 0, ((global_step - 1) / MAX_STEPS).cast("int"))
        )

    def build_epoch_mask(global_step: Column) -> Column:
        local_step = global_step - F.col(EPOCH_COL) * MAX_STEPS
        return F.when(
            local_step <= MAX_STEPS,
            state_mask_from_step(F.greatest(local_step, F.lit(0))),
        ).otherwise(0)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = versions_df.withColumn("_until", F.min(step).over(preceding_window))
    intervals_df = intervals_df.filter(valid_until.isNull() | (step < valid_until))
    groups = SaltedGroups([group_column], spread_by=keys)
    changed_epochs_df = groups.aggregate(
        intervals_df,
        _epochs=F.array_union(collect_epochs(step), collect_epochs(valid_until)),
    )
    return (
        groups.attach(disable_broadcast(intervals_df), changed_epochs_df)
        .withColumn(EPOCH_COL, F.explode("_epochs"))
        .withColumn(
            STATE_MASK_COL,
            build_epoch_mask(step).bitwiseXOR(build_epoch_mask(valid_until)),
        )
        .filter(F.col(STATE_MASK_COL) != 0)
        .drop("step", "_until", "_epochs")
    )


def deduplicate_per_state_skewed(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply `deduplicate_per_state` to groups of any size.

    Among rows with the same key and state mask only the first can be kept, so the others are
    dropped beforehand.
    """
    return deduplicate_per_state(
        first_per_group(df, [*keys, STATE_MASK_COL], order_by), keys, order_by
    )


def changes_by_step(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row per `step` and changed key, with `change` as `insert`, `update` or `delete`.

    A key must have at most one row in each state. Deletes carry the old row; inserts and updates
    carry the new row.
    """
    data_columns = [name for name in df.columns if name != STATE_MASK_COL]
    row_mask = F.col(STATE_MASK_COL)
    key_mask = F.col("_known")
    upsert_mask = row_mask.bitwiseAND(
        F.bitwise_not(F.shiftleft(row_mask, 1).bitwiseOR(1))
    )
    delete_mask = F.shiftleft(row_mask, 1).bitwiseAND(F.bitwise_not(key_mask))
    change_type = (
        F.when(F.bit_get(row_mask, F.col("step")) == 0, "delete")
        .when(F.bit_get(key_mask, F.col("step") - 1) == 0, "insert")
        .otherwise("update")
    )
    return (
        df.repartition(*keys)
        .groupBy(*data_columns)
        .agg(F.bit_or(STATE_MASK_COL).alias(STATE_MASK_COL))
        .withColumn("_known", F.bit_or(STATE_MASK_COL).over(Window.partitionBy(*keys)))
        .withColumn("_steps", upsert_mask.bitwiseOR(delete_mask))
        .filter("_steps <> 0")
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(MAX_STEPS))))
        .filter(F.bit_get("_steps", "step") == 1)
        .select("step", change_type.alias("change"), *data_columns)
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Idempotently apply upserts and deletes. `changes_df` must have at most one row per key."""
    unchanged_df = join_null_safe(target_df, changes_df.select(*keys), keys, "anti")
    return unchanged_df.union(
        changes_df.filter("change <> 'delete'").select(target_df.columns)
    )

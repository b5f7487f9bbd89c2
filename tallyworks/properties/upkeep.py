"""Incrementally compute how new and corrected sales change the cleaned table.

Cleaning is independent per parcel, so only the parcels that gain or lose a sale are read. These
are cleaned in their state before and after each step; see `operators/states.py`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import SaltedGroups, first_per_group
from tallyworks.operators.increments import filter_by_batch_keys
from tallyworks.operators.states import (
    EPOCH_COL,
    MAX_STEPS,
    STATE_MASK_COL,
    changes_by_step,
    deduplicate_per_state_skewed,
    assign_epochs,
)
from tallyworks.properties.cleaning import SALE_DEDUP_KEY
from tallyworks.sources.deed_exports import EXPORT_SCHEMA
from tallyworks.sources.layout import Layout
from tallyworks.sources.workspace import cached

SALE_KEY = ["unique_id"]
GROUP_HASH = "_kin"
PARCEL_EPOCH_GROUPS = SaltedGroups(["parcel_id", EPOCH_COL], spread_by=SALE_KEY)

# Stored sales are looked up by both columns.
SALES_LAYOUT = Layout(sort_by=[GROUP_HASH], bloom=[GROUP_HASH, "unique_id"])


def with_group_hash(sales: DataFrame) -> DataFrame:
    """Add `GROUP_HASH`, shared by sales that can fill each other's address or be duplicates.

    Sales are grouped by parcel, or by deduplication key if the parcel is null. A hash collision
    only causes an extra group to be cleaned.
    """
    fallback_hash = F.when(F.col("parcel_id").isNull(), F.xxhash64(*SALE_DEDUP_KEY))
    return sales.withColumn(GROUP_HASH, F.xxhash64("parcel_id", fallback_hash))


def build_sale_corrections(stored: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Build sale rows from parsed export lines, keeping the latest line per sale and `step`.

    Columns missing from the exports come from the `stored` row. If `stored` has a `GROUP_HASH`
    column, its value is added as `former_kin`. Lines whose `line_id` is not greater than the stored
    row's are dropped.
    """
    loaded_lines = parsed_lines.filter("status = 'loaded'").select(
        "step", "line_id", *EXPORT_SCHEMA.names
    )
    existing_sales = filter_by_batch_keys(stored, "unique_id", loaded_lines).select(
        *SALE_KEY, F.struct("*").alias("former")
    )
    latest_lines = with_group_hash(
        first_per_group(loaded_lines, [*SALE_KEY, "step"], [F.desc("line_id")])
    )
    columns = [
        name if name in latest_lines.columns else f"former.{name}"
        for name in stored.columns
    ]
    if GROUP_HASH in stored.columns:
        columns.append(F.col("former")[GROUP_HASH].alias("former_kin"))
    newer_lines = latest_lines.join(existing_sales, SALE_KEY, "left").filter(
        "(line_id <= former.line_id) IS NOT TRUE"
    )
    return newer_lines.select(*columns, "step")


def get_final_corrections(corrections: DataFrame) -> DataFrame:
    """Return the rows to store: the latest `build_sale_corrections` row for each sale."""
    return first_per_group(corrections, SALE_KEY, [F.desc("line_id")]).drop(
        "step", "former_kin"
    )


@contextmanager
def cleaned_changes(
    stored: DataFrame,
    arrivals: DataFrame,
    recency: str,
    finish: Callable[[DataFrame], DataFrame],
    steps: int = MAX_STEPS,
) -> Iterator[DataFrame]:
    """Yield the `changes_by_step` that `arrivals` cause in the cleaned `stored` sales.

    `arrivals` must have the stored columns, a `step` from 1 to `steps` and `former_kin`. From its
    step on, a row supersedes any row with the same id and a lower or null `recency`. `finish` is a
    row-wise transform from filled, deduplicated sales to cleaned rows, and must pass other columns
    through.
    """
    affected_groups = arrivals.select(
        F.explode(F.array(GROUP_HASH, "former_kin")).alias(GROUP_HASH)
    )
    existing_sales = filter_by_batch_keys(
        stored, GROUP_HASH, affected_groups
    ).withColumn("step", F.lit(0))
    all_versions = existing_sales.unionByName(arrivals.select(existing_sales.columns))
    with_epochs = assign_epochs(
        all_versions, SALE_KEY, [F.desc(recency)], GROUP_HASH, steps
    )
    with cached(with_epochs.drop(GROUP_HASH, recency)) as sales:
        deduplicated = deduplicate_per_state_skewed(
            _expand_address_fill_versions(sales), [*SALE_DEDUP_KEY, EPOCH_COL], SALE_KEY
        )
        changes = changes_by_step(finish(deduplicated), [*SALE_KEY, EPOCH_COL])
        yield changes.withColumn(
            "step", F.col(EPOCH_COL) * MAX_STEPS + F.col("step")
        ).drop(EPOCH_COL)


def _expand_address_fill_versions(sales: DataFrame) -> DataFrame:
    """Expand each sale missing an address into one row per fill value across its states."""
    has_parcel = F.col("parcel_id").isNotNull()
    is_fillable = has_parcel & F.col("property_address").isNull()
    # Nulls sort last, so null is selected only in states where the parcel has no address.
    fill_addresses = deduplicate_per_state_skewed(
        sales.filter(has_parcel).select(
            *PARCEL_EPOCH_GROUPS.keys, "property_address", STATE_MASK_COL
        ),
        PARCEL_EPOCH_GROUPS.keys,
        [F.asc_nulls_last("property_address")],
    ).toDF(*PARCEL_EPOCH_GROUPS.keys, "donor", "donor_states")
    fillable_sales = sales.filter(is_fillable)
    fill_candidates = PARCEL_EPOCH_GROUPS.aggregate(fillable_sales).join(
        fill_addresses, list(PARCEL_EPOCH_GROUPS.keys)
    )
    filled_sales = (
        PARCEL_EPOCH_GROUPS.attach(fillable_sales, fill_candidates)
        .withColumn("property_address", F.col("donor"))
        .withColumn(
            STATE_MASK_COL, F.col(STATE_MASK_COL).bitwiseAND(F.col("donor_states"))
        )
        .filter(F.col(STATE_MASK_COL) != 0)
    )
    return sales.filter(~is_fillable).union(filled_sales.select(sales.columns))

"""Apply and track the publisher's revisions to the case reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.epidemic.places import LOCATION_DATE_KEY
from tallyworks.functions.dates import epoch_day, timestamp_ntz_literal
from tallyworks.functions.numbers import parse_counter
from tallyworks.operators.groups import first_per_group
from tallyworks.operators.lookups import find_hot_keys, salted_left_join
from tallyworks.operators.ordering import with_lag


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per location and date, breaking ties by highest `revision_id`."""
    return first_per_group(
        revisions, LOCATION_DATE_KEY, [F.desc("revised_at"), F.desc("revision_id")]
    )


def select_revisions_to_apply(existing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision per location and date, if newer than the one in `existing`.

    Existing rows record their revision, and retracted days remain as tombstones. This makes the
    upsert idempotent and order-independent: a stale revision can neither overwrite a newer one nor
    restore a retracted day.
    """
    version = F.struct("revised_at", "revision_id")
    applied_versions = existing.filter("revision_id IS NOT NULL").select(
        *LOCATION_DATE_KEY, version.alias("applied")
    )
    candidates = get_latest_revisions(revisions).join(
        applied_versions, LOCATION_DATE_KEY, "left"
    )
    return candidates.filter(F.isnull("applied") | (version > F.col("applied"))).select(
        existing.columns
    )


def build_version_history(existing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge `revisions` into the `existing` SCD Type 2 history and recompute `valid_to`.

    A version is valid until the next revision for its location and date. Among revisions with the
    same timestamp, only the highest `revision_id` is kept. Retractions remain as tombstones, so
    out-of-order and duplicate revisions don't affect the result.
    """
    existing = existing.drop("valid_to")
    revised_at = F.col("revised_at")
    all_revisions = existing.filter("revision_id IS NOT NULL").unionByName(revisions)
    deduplicated = first_per_group(
        all_revisions, [*LOCATION_DATE_KEY, "revised_at"], [F.desc("revision_id")]
    )
    descending_sort_key = F.timestamp_diff(
        "MICROSECOND", revised_at, timestamp_ntz_literal(datetime(1970, 1, 1))
    )
    revised = with_lag(
        deduplicated.withColumn("age", descending_sort_key),
        keys=LOCATION_DATE_KEY,
        stretch=-epoch_day("revised_at"),
        order=["age"],
        value="revised_at",
        name="valid_to",
    )
    originals = _get_original_rows(
        existing,
        all_revisions.groupBy(*LOCATION_DATE_KEY).agg(
            F.min(revised_at).alias("valid_to")
        ),
    )
    return revised.drop("age").unionByName(originals)


def _get_original_rows(existing: DataFrame, daily_lookup: DataFrame) -> DataFrame:
    """Left-join the `existing` rows with no `revision_id` to `daily_lookup` on location and date."""
    originals = existing.filter("revision_id IS NULL")
    return salted_left_join(
        originals,
        daily_lookup,
        LOCATION_DATE_KEY,
        find_hot_keys(originals, LOCATION_DATE_KEY),
    )


def revision_impact(cases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Preview the effect of merging `revisions` on each revised location, without applying them.

    Returns the number of days corrected, added and retracted, and the net change in summed daily
    cases and deaths. A revision replaces all rows for its location and date, so duplicate rows
    contribute to that change.
    """
    current_totals = cases.groupBy(*LOCATION_DATE_KEY).agg(
        F.count("*").alias("old_rows"),
        F.sum("new_cases").alias("old_cases"),
        F.sum(parse_counter("new_deaths")).alias("old_deaths"),
    )
    is_upsert = ~F.col("retracted")
    has_existing_rows = F.col("old_rows").isNotNull()

    def sum_net_change(new_value: Column, old_col: str) -> Column:
        return F.sum(F.zeroifnull(F.when(is_upsert, new_value)) - F.zeroifnull(old_col))

    return (
        get_latest_revisions(revisions)
        .join(current_totals, LOCATION_DATE_KEY, "left")
        .groupBy("location")
        .agg(
            F.count_if(is_upsert & has_existing_rows).alias("n_corrected"),
            F.count_if(is_upsert & ~has_existing_rows).alias("n_added"),
            F.count_if(~is_upsert & has_existing_rows).alias("n_retracted"),
            sum_net_change(F.col("new_cases"), "old_cases").alias("cases_change"),
            sum_net_change(parse_counter("new_deaths"), "old_deaths").alias(
                "deaths_change"
            ),
        )
    )

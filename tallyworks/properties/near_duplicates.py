"""Detect near-duplicate sales that exact deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import normalize_text
from tallyworks.operators.groups import SaltedGroups, disable_broadcast
from tallyworks.operators.similarity import find_min_id_neighbours
from tallyworks.sources.workspace import materialize

BLOCKING_KEYS = ["parcel_id", "sale_price", "day"]


def find_near_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return each sale that matches a lower-ID sale, with the lowest `match_id` and its `distance`.

    Sales match if they share a parcel, price and day and their addresses are within an edit distance
    of 2, ignoring case and whitespace. Exact duplicates do not match, since cleaning removes them.

    All matches are found without generating record pairs. A sale's best match is either the first
    sale with a similar spelling, or the first with the same spelling that is not an exact duplicate.
    """
    candidates = materialize(_get_blocked_candidates(sales), "near-duplicates")
    spellings = candidates.filter("unique_id = first_id").select(
        *BLOCKING_KEYS, "spelling", "first_id"
    )
    neighbours = find_min_id_neighbours(
        spellings, BLOCKING_KEYS, "spelling", "first_id"
    )

    spelling_groups = SaltedGroups(["first_id"], spread_by=["unique_id"])
    second_id = F.min(F.when(~F.col("same_as_first"), F.col("unique_id")))
    second_ids = spelling_groups.aggregate(candidates, second_id=second_id)

    same_spelling_id = F.when(F.col("same_as_first"), F.col("second_id")).otherwise(
        F.col("first_id")
    )
    distance = F.when(
        F.col("match_id") == F.col("neighbour_id"), F.col("distance")
    ).otherwise(0)
    return (
        spelling_groups.attach(
            disable_broadcast(candidates),
            second_ids.join(neighbours, "first_id", "left"),
        )
        .withColumn("match_id", F.least(same_spelling_id, "neighbour_id"))
        .filter("match_id < unique_id")
        .select("unique_id", "match_id", distance.alias("distance"))
    )


def _get_blocked_candidates(sales: DataFrame) -> DataFrame:
    """Return sales that share a blocking key, each with the block's lowest ID for its spelling."""
    valid_sales = sales.dropna(
        subset=["parcel_id", "sale_price", "sale_date", "property_address"]
    )
    valid_sales = valid_sales.withColumn("day", F.col("sale_date").cast("date"))
    block_groups = SaltedGroups(BLOCKING_KEYS, spread_by=["unique_id"])
    multi_sale_blocks = block_groups.aggregate(valid_sales, n=F.count("*")).filter(
        "n > 1"
    )
    blocked_sales = block_groups.attach(
        disable_broadcast(valid_sales), multi_sale_blocks
    )

    candidates = blocked_sales.select(
        "unique_id",
        *BLOCKING_KEYS,
        normalize_text("property_address").alias("spelling"),
        F.struct("property_address", "sale_date", "legal_reference").alias(
            "as_entered"
        ),
    )
    spelling_groups = SaltedGroups(
        [*BLOCKING_KEYS, "spelling"], spread_by=["unique_id"]
    )
    first_records = spelling_groups.aggregate(
        candidates,
        first_id=F.min("unique_id"),
        first_entered=F.min_by("as_entered", "unique_id"),
    )
    same_as_first = F.col("as_entered").eqNullSafe(F.col("first_entered"))
    return spelling_groups.attach(candidates, first_records).select(
        "unique_id",
        *BLOCKING_KEYS,
        "spelling",
        "first_id",
        same_as_first.alias("same_as_first"),
    )

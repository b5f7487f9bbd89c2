"""Summarize parcel ownership and group parcels linked by shared deeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import normalize_text
from tallyworks.operators.components import connected_components
from tallyworks.operators.groups import SaltedGroups, first_per_group
from tallyworks.sources.workspace import materialize

DEED_GROUPS = SaltedGroups(["legal_reference"], spread_by=["unique_id"])


def filter_sales_with_deed(sales: DataFrame) -> DataFrame:
    """Return the sales that reference a deed, excluding a null or blank `legal_reference`."""
    return sales.filter(F.trim("legal_reference") != "")


def with_deed_size(sales: DataFrame) -> DataFrame:
    """Add `n_parcels`, the number of distinct parcels on the sale's deed, or 1 if it has no deed."""
    deed_sizes = DEED_GROUPS.aggregate(
        filter_sales_with_deed(sales), n_parcels=F.count_distinct("parcel_id")
    )
    joined = DEED_GROUPS.attach(sales, deed_sizes.filter("n_parcels > 1"), "left")
    return joined.fillna({"n_parcels": 1})


def owner_holdings(sales: DataFrame) -> DataFrame:
    """Summarize owners of two or more parcels, based on each parcel's latest sale.

    Owners are identified by mailing address. A parcel is excluded if its latest sale has no owner
    address; there is no fallback to earlier owners.
    """
    latest_sales = first_per_group(
        sales.filter(F.col("parcel_id").isNotNull()),
        ["parcel_id"],
        [F.desc_nulls_last("sale_date"), "unique_id"],
    )
    return (
        latest_sales.filter(F.trim("owner_address") != "")
        .groupBy(normalize_text("owner_address").alias("owner"))
        .agg(
            F.count("*").alias("n_parcels"),
            F.sum("sale_price").alias("total_price"),
            F.max("sale_date").cast("date").alias("last_bought"),
        )
        .filter("n_parcels > 1")
    )


def linked_parcel_groups(sales: DataFrame) -> DataFrame:
    """Assign each parcel to its connected component in the graph of shared deeds.

    `group_id` is the component's minimum parcel ID and `n_parcels` is its size. Each parcel is
    linked only to the minimum parcel ID on its deed, so there are never more edges than sales.
    """
    deed_sales = filter_sales_with_deed(sales).filter(F.col("parcel_id").isNotNull())
    deed_bounds = DEED_GROUPS.aggregate(
        deed_sales, other=F.min("parcel_id"), last=F.max("parcel_id")
    )
    edges = DEED_GROUPS.attach(deed_sales, deed_bounds.filter("other <> last"))
    components = connected_components(
        edges.select(F.col("parcel_id").alias("node"), "other")
    )
    members = materialize(
        components.withColumnRenamed("node", "parcel_id"), "linked-parcels"
    )

    component_groups = SaltedGroups(["component"], spread_by=["parcel_id"])
    component_stats = component_groups.aggregate(
        members, group_id=F.min("parcel_id"), n_parcels=F.count("*")
    )
    parcels = sales.select("parcel_id").dropna().distinct()
    return parcels.join(
        component_groups.attach(members, component_stats), "parcel_id", "left"
    ).select(
        "parcel_id",
        F.coalesce("group_id", "parcel_id").alias("group_id"),
        F.coalesce("n_parcels", F.lit(1)).alias("n_parcels"),
    )

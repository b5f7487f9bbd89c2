"""Cleaning transformations for `property_sales`. Each passes unrelated columns through unchanged.

Strings are not trimmed and are compared exactly. An empty string is not treated as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.text import null_if_empty
from tallyworks.operators.groups import SaltedGroups, top_per_group
from tallyworks.operators.lookups import find_hot_keys, apply_with_skew_handling
from tallyworks.operators.ordering import with_row_number

PARCEL_GROUPS = SaltedGroups(["parcel_id"], spread_by=["unique_id"])
PARCEL_ADDRESS_GROUPS = SaltedGroups(["parcel_id"], spread_by=["donor_address"])

# Records that match on these columns, using null-safe equality, are duplicates of the same sale.
SALE_DEDUP_KEY = [
    "parcel_id",
    "property_address",
    "sale_price",
    "sale_date",
    "legal_reference",
]

# Columns dropped from the cleaned table.
UNUSED_COLUMNS = ["owner_address", "tax_district", "property_address", "sale_date"]

MAX_OWNER_ADDRESS_PARTS = 4


def clean_sales(sales: DataFrame) -> DataFrame:
    """Run all cleaning steps and drop the columns they replace.

    Addresses are filled before deduplication, so filling an address can create a duplicate.
    Row-level transformations run last to keep their derived columns out of the shuffles.
    """
    deduplicated = apply_with_skew_handling(
        sales,
        PARCEL_GROUPS.keys,
        find_hot_keys(sales, PARCEL_GROUPS.keys),
        plain=lambda df: remove_duplicates(_fill_by_window(df)),
        careful=lambda df: remove_duplicates(fill_missing_address(df)),
    )
    return finish_sales(deduplicated)


def finish_sales(survivors: DataFrame) -> DataFrame:
    """Apply the row-level transformations of `clean_sales` to deduplicated sales."""
    return (
        survivors.transform(standardize_sale_date)
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(normalize_vacancy_flag)
        .drop(*UNUSED_COLUMNS, "row_num")
        .withColumn("row_num", F.lit(1))
    )


def standardize_sale_date(sales: DataFrame) -> DataFrame:
    """Add `sale_date_converted`, which is `sale_date` cast to a date."""
    return sales.withColumn("sale_date_converted", F.col("sale_date").cast("date"))


def fill_missing_address(sales: DataFrame) -> DataFrame:
    """Fill each null address with the minimum address of the sale's parcel, if it has a parcel ID.

    Only sales with a null address go through the join.
    """
    is_fillable = F.col("property_address").isNull() & F.col("parcel_id").isNotNull()
    fill_values = PARCEL_GROUPS.aggregate(
        sales, donor=F.min("property_address"), needed=F.bool_or(is_fillable)
    ).filter("needed")
    filled = PARCEL_GROUPS.attach(sales.filter(is_fillable), fill_values).withColumn(
        "property_address", F.col("donor")
    )
    return sales.filter(~is_fillable).union(filled.select(sales.columns))


def _fill_by_window(sales: DataFrame) -> DataFrame:
    """Window-based `fill_missing_address`. Its single shuffle by parcel also co-locates duplicates."""
    min_address = F.min("property_address").over(Window.partitionBy("parcel_id"))
    fill_value = F.when(F.col("parcel_id").isNotNull(), min_address)
    return sales.withColumn(
        "property_address", F.coalesce("property_address", fill_value)
    )


def address_fill_candidates(sales: DataFrame) -> DataFrame:
    """Pair each sale that has a null address with every other sale of its parcel, for review.

    Donor records whose own address is null are included. The output can be large for a parcel with
    many sales; `fill_missing_address` does not depend on it.
    """
    sales_with_parcel = sales.filter(F.col("parcel_id").isNotNull())
    is_missing = F.col("property_address").isNull()
    return (
        PARCEL_GROUPS.pair(
            sales_with_parcel, is_missing, "recipient_id", F.col("unique_id")
        )
        .filter("recipient_id <> unique_id")
        .select(
            F.col("recipient_id").alias("unique_id"),
            "parcel_id",
            F.lit(None).cast("string").alias("property_address"),
            F.col("unique_id").alias("donor_unique_id"),
            F.col("parcel_id").alias("donor_parcel_id"),
            F.col("property_address").alias("donor_address"),
            F.col("property_address").alias("filled_address"),
        )
    )


def address_fill_choices(sales: DataFrame) -> DataFrame:
    """Return the candidate fill addresses for each parcel that has a sale with a null address.

    This is an aggregated alternative to `address_fill_candidates`, so it never has more rows than
    the input. `n_donors` counts the sales with an address and `first_donor_id` is their lowest ID.
    `is_chosen` marks the address used to fill the parcel's `n_missing` sales. A parcel with no
    address at all gets a single row with a null address.
    """
    is_missing = F.col("donor_address").isNull()
    address_counts = (
        sales.filter(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id", F.col("property_address").alias("donor_address"))
        .agg(F.count("*").alias("n_sales"), F.min("unique_id").alias("first_id"))
    )
    parcel_stats = PARCEL_ADDRESS_GROUPS.aggregate(
        address_counts,
        n_missing=F.sum(F.when(is_missing, F.col("n_sales"))),
        chosen=F.min("donor_address"),
    )
    return (
        PARCEL_ADDRESS_GROUPS.attach(
            address_counts, parcel_stats.filter("n_missing > 0")
        )
        .filter(~is_missing | F.col("chosen").isNull())
        .select(
            "parcel_id",
            "n_missing",
            "donor_address",
            F.when(is_missing, 0).otherwise(F.col("n_sales")).alias("n_donors"),
            F.when(~is_missing, F.col("first_id")).alias("first_donor_id"),
            (~is_missing & (F.col("donor_address") == F.col("chosen"))).alias(
                "is_chosen"
            ),
        )
    )


def split_property_address(sales: DataFrame) -> DataFrame:
    """Split the address into street and city at the first comma. Without a comma, city is null."""
    parts = F.split("property_address", ",", 2)
    return sales.withColumns(
        {
            "property_split_address": F.get(parts, 0),
            "property_split_city": F.get(parts, 1),
        }
    )


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Add the owner's street, city and state from the last three comma- or period-delimited parts.

    A missing or empty part is null, and all three are null if there are more than four parts.
    Because periods are delimiters, `12 ST. VEX RD, X, QX` yields the street ` VEX RD`. See the
    `addresses` module for more robust parsing.
    """
    parts = F.split(F.replace("owner_address", F.lit("."), F.lit(",")), ",")
    valid_parts = F.when(
        F.array_size("_pieces") <= MAX_OWNER_ADDRESS_PARTS, F.col("_pieces")
    )
    part_indexes = {
        "owner_split_address": -3,
        "owner_split_city": -2,
        "owner_split_state": -1,
    }
    columns = {
        name: null_if_empty(F.try_element_at(valid_parts, F.lit(index)))
        for name, index in part_indexes.items()
    }
    return sales.withColumn("_pieces", parts).withColumns(columns).drop("_pieces")


def expand_vacancy_flag() -> Column:
    """Map `Y` and `N` in `sold_as_vacant` to `Yes` and `No`, ignoring case, and the rest to null."""
    flag = F.col("sold_as_vacant")
    return F.when(flag.isin("Y", "y"), "Yes").when(flag.isin("N", "n"), "No")


def normalize_vacancy_flag(sales: DataFrame) -> DataFrame:
    """Expand `Y` and `N` in `sold_as_vacant` to `Yes` and `No`, leaving other values unchanged."""
    return sales.withColumn(
        "sold_as_vacant", F.coalesce(expand_vacancy_flag(), "sold_as_vacant")
    )


def rank_duplicates(sales: DataFrame) -> DataFrame:
    """Add `row_num`, each record's row number within its duplicate group, ordered by ID."""
    row_number = F.row_number().over(
        Window.partitionBy(SALE_DEDUP_KEY).orderBy("unique_id")
    )
    return apply_with_skew_handling(
        sales,
        SALE_DEDUP_KEY,
        find_hot_keys(sales, SALE_DEDUP_KEY),
        plain=lambda df: df.withColumn("row_num", row_number),
        careful=lambda df: with_row_number(df, SALE_DEDUP_KEY, "unique_id", "row_num"),
    )


def remove_duplicates(sales: DataFrame) -> DataFrame:
    """Deduplicate sales, keeping the record with the lowest ID. Its `row_num` is 1."""
    return top_per_group(sales, SALE_DEDUP_KEY, ["unique_id"], 1, "row_num")

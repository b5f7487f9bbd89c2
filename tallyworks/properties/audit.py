"""Data quality reports for raw sales: profiling, address conflicts and a cleaning change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import null_if_empty, normalize_text
from tallyworks.operators.groups import SaltedGroups
from tallyworks.operators.summaries import frequent_values
from tallyworks.properties.cleaning import (
    SALE_DEDUP_KEY,
    fill_missing_address,
    expand_vacancy_flag,
)

# A value is dominant if it accounts for one in this many entries of its column.
DOMINANT_ONE_IN = 1000


def vacancy_value_counts(sales: DataFrame) -> DataFrame:
    """Count each distinct value of `sold_as_vacant`, least frequent first. Null has a count of 0."""
    return (
        sales.groupBy("sold_as_vacant")
        .agg(F.count("sold_as_vacant").alias("n"))
        .orderBy("n")
    )


def column_profile(sales: DataFrame) -> DataFrame:
    """Return exact row, null, blank and distinct counts and the maximum length for each column.

    The simple counts need one scan and no shuffle. For distinct counts, all columns are unpivoted
    into a single value column, because a `count_distinct` per column would shuffle full-width rows.
    """

    def build_column_stats(name: str, dtype: str) -> Column:
        text = F.col(name) if dtype == "string" else F.lit(None).cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            F.count_if(F.trim(text) == "").alias("n_blank"),
            F.max(F.length(text)).alias("max_length"),
        )

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so these equal values cast to the same string.
        value = F.col(name) + 0.0 if dtype == "double" else F.col(name)
        return value.cast("string")

    stats = sales.select(
        F.array(*(build_column_stats(*column) for column in sales.dtypes)).alias(
            "columns"
        )
    )
    unpivoted = F.posexplode(
        F.array(*(cast_to_string(*column) for column in sales.dtypes))
    )
    distinct_counts = (
        sales.select(unpivoted.alias("position", "value"))
        .groupBy("position")
        .agg(F.count_distinct("value").alias("n_distinct"))
    )
    return (
        stats.select(F.posexplode("columns").alias("position", "column"))
        .join(distinct_counts, "position", "left")
        .select("column.*", F.zeroifnull("n_distinct").alias("n_distinct"))
        .select(
            "column_name", "n_rows", "n_null", "n_blank", "n_distinct", "max_length"
        )
    )


def dominant_values(sales: DataFrame, one_in: int = DOMINANT_ONE_IN) -> DataFrame:
    """Find frequent values in each string column, such as placeholders, flags and hot parcel IDs."""
    string_cols = [name for name, dtype in sales.dtypes if dtype == "string"]
    return frequent_values(sales, string_cols, one_in).withColumnsRenamed(
        {"value": "frequent_value", "n": "n_estimate"}
    )


def parcel_address_conflicts(sales: DataFrame) -> DataFrame:
    """Find parcels with conflicting addresses, where filling a missing address is risky.

    Case and whitespace are ignored. `top_address` is the most frequent address, with ties going to
    the smallest, and `n_top` is its count. `n_missing` counts the parcel's null and blank addresses.
    """
    address, sale_count = F.col("address"), F.col("n")
    has_address = address.isNotNull()
    return (
        sales.filter(F.col("parcel_id").isNotNull())
        .select("parcel_id", normalize_text("property_address").alias("address"))
        .groupBy("parcel_id", "address")
        .agg(F.count("*").alias("n"))
        .withColumn("address", null_if_empty(address))
        .groupBy("parcel_id")
        .agg(
            F.count(address).alias("n_addresses"),
            F.min(F.when(has_address, F.struct(-sale_count, address)))["address"].alias(
                "top_address"
            ),
            F.max(F.when(has_address, sale_count)).alias("n_top"),
            F.sum(F.when(has_address, 0).otherwise(sale_count)).alias("n_missing"),
        )
        .filter("n_addresses > 1")
    )


def cleaning_change_log(sales: DataFrame) -> DataFrame:
    """Return one row per record and cleaning change, including records later dropped as duplicates.

    `address_filled` and `flag_recoded` rows hold the old and new values. `duplicate_removed` rows
    hold the ID of the retained record.
    """
    filled = fill_missing_address(
        sales.withColumn("was_null", F.col("property_address").isNull())
    )
    dedup_groups = SaltedGroups(SALE_DEDUP_KEY, spread_by=["unique_id"])
    group_stats = dedup_groups.aggregate(
        filled, kept_id=F.min("unique_id"), n=F.count("*")
    )

    def build_change(change_type: str, condition: Column, **values: Column) -> Column:
        field_types = {
            "old_value": "string",
            "new_value": "string",
            "kept_id": "bigint",
        }
        fields = [
            F.lit(values.get(field)).cast(dtype).alias(field)
            for field, dtype in field_types.items()
        ]
        return F.when(condition, F.struct(F.lit(change_type).alias("change"), *fields))

    address = F.col("property_address")
    flag = expand_vacancy_flag()
    kept_id = F.col("kept_id")
    changes = F.array(
        build_change(
            "address_filled", F.col("was_null") & address.isNotNull(), new_value=address
        ),
        build_change(
            "flag_recoded",
            flag.isNotNull(),
            old_value=F.col("sold_as_vacant"),
            new_value=flag,
        ),
        build_change(
            "duplicate_removed", kept_id != F.col("unique_id"), kept_id=kept_id
        ),
    )
    return (
        dedup_groups.attach(filled, group_stats.filter("n > 1"), "left")
        .select("unique_id", F.inline(changes))
        .filter(F.col("change").isNotNull())
    )

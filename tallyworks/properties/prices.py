"""Price statistics by city and month, by land use, and from repeat sales of the same parcel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.text import is_any_of, null_if_empty, normalize_text
from tallyworks.operators.groups import SaltedGroups
from tallyworks.operators.ordering import aggregate_with_median
from tallyworks.operators.summaries import approx_percentiles
from tallyworks.properties.cleaning import fill_missing_address, remove_duplicates
from tallyworks.sources.workspace import materialize

# Lower prices are nominal, such as transfers within a family, and do not reflect market value.
MIN_MARKET_PRICE = 1000.0


def property_city() -> Column:
    """Return the normalized text after the address's last comma, or null if empty or absent."""
    last_segment = F.substring_index("property_address", ",", -1)
    return F.when(
        F.col("property_address").contains(","),
        null_if_empty(normalize_text(last_segment)),
    )


def city_monthly_prices(sales: DataFrame) -> DataFrame:
    """Compute sale count, vacant count, total price and exact median price per city and month.

    Addresses are filled and duplicates removed first. Sales must have a date and a positive price.
    Sales with a null city form their own group.
    """
    valid_sales = fill_missing_address(sales).filter(
        "sale_date IS NOT NULL AND sale_price > 0"
    )
    stats_by_price = (
        remove_duplicates(valid_sales)
        .groupBy(
            property_city().alias("city"),
            F.trunc("sale_date", "month").alias("month_start"),
            "sale_price",
        )
        .agg(
            F.count("*").alias("n_sales"),
            F.count_if(is_any_of("sold_as_vacant", ["y", "yes"])).alias("n_vacant"),
            F.sum("sale_price").alias("total_price"),
        )
    )
    price_counts = materialize(stats_by_price, "price-counts")
    return aggregate_with_median(
        price_counts,
        ["city", "month_start"],
        value="sale_price",
        weight="n_sales",
        name="median_price",
    )


def approx_price_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate price percentiles per land use and year, as a baseline for outliers."""
    valid_sales = sales.dropna(subset=["sale_date", "sale_price"])
    return approx_percentiles(
        valid_sales.withColumn("sale_year", F.year("sale_date")),
        ["land_use", "sale_year"],
        "sale_price",
        [5, 25, 50, 75, 95],
    )


def parcel_price_shares(sales: DataFrame) -> DataFrame:
    """Return one row per deed and parcel, with an equal share of `sale_price` in `parcel_price`.

    The recorded price covers the whole deed, so summing it overcounts multi-parcel deeds, whereas
    the shares sum to the deed's price. `unique_id` is the parcel's lowest record ID on the deed. If
    a deed's records have different prices, the maximum is used. Its records with a null parcel ID
    count as one parcel, and a sale with no deed reference is treated as a separate deed.
    """
    surrogate_key = F.when(F.trim("legal_reference") != "", None).otherwise(
        F.col("unique_id")
    )
    deed_parcels = sales.groupBy(
        "legal_reference", surrogate_key.alias("on_its_own"), "parcel_id"
    ).agg(F.min("unique_id").alias("unique_id"), F.max("sale_price").alias("price"))
    deed_groups = SaltedGroups(
        ["legal_reference", "on_its_own"], spread_by=["unique_id", "price"]
    )
    deed_stats = deed_groups.aggregate(
        deed_parcels, sale_price=F.max("price"), n_parcels=F.count("*")
    )
    return deed_groups.attach(deed_parcels, deed_stats).select(
        "unique_id",
        "parcel_id",
        "legal_reference",
        "sale_price",
        "n_parcels",
        (F.col("sale_price") / F.col("n_parcels")).alias("parcel_price"),
    )


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Return each resale of a parcel with its holding period and price ratio, for positive prices."""
    return _pair_consecutive_sales(sales.filter("sale_price > 0")).select(
        "unique_id",
        "parcel_id",
        "previous_id",
        F.datediff("day", "previous_day").alias("days_held"),
        "price_ratio",
    )


def repeat_sales_price_index(sales: DataFrame) -> DataFrame:
    """Compute a yearly price index, base 100 in the first year (Bailey, Muth and Nourse, 1963).

    The index is a least-squares fit to the log price ratios of consecutive sales in different years.
    It is null for years not connected to the base year by a chain of such pairs. Spark aggregates
    the pairs to a count and a sum of log ratios per pair of years. These are sufficient for the
    fit, so only they are collected to the driver.
    """
    year_pair_stats = (
        _pair_consecutive_sales(sales.filter(F.col("sale_price") >= MIN_MARKET_PRICE))
        .groupBy(F.year("previous_day").alias("bought"), F.year("day").alias("sold"))
        .agg(F.count("*").alias("n"), F.sum(F.log("price_ratio")).alias("growth"))
        .filter("bought <> sold")
        .toArrow()
    )
    return sales.sparkSession.createDataFrame(_fit_index(year_pair_stats))


def _pair_consecutive_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the parcel's previous sale, keeping only the lowest ID per parcel and day.

    Deduplicating first limits each window partition to one row per calendar day before sorting.
    """
    parcel_window = Window.partitionBy("parcel_id").orderBy("day")
    return (
        sales.dropna(subset=["parcel_id", "sale_date"])
        .groupBy("parcel_id", F.col("sale_date").cast("date").alias("day"))
        .agg(
            F.min("unique_id").alias("unique_id"),
            F.min_by("sale_price", "unique_id").alias("price"),
        )
        .withColumns(
            {
                "previous_id": F.lag("unique_id").over(parcel_window),
                "previous_day": F.lag("day").over(parcel_window),
                "price_ratio": F.col("price") / F.lag("price").over(parcel_window),
            }
        )
        .filter(F.col("previous_id").isNotNull())
    )


def _fit_index(year_pair_stats: pa.Table) -> pa.Table:
    counts = year_pair_stats["n"].to_numpy()
    log_growth = year_pair_stats["growth"].to_numpy()
    year_pairs = np.stack(
        [year_pair_stats["bought"].to_numpy(), year_pair_stats["sold"].to_numpy()]
    )
    years = np.unique(year_pairs)
    bought_idx, sold_idx = np.searchsorted(years, year_pairs)

    pair_counts = np.zeros((len(years), len(years)), dtype=np.int64)
    pair_counts[bought_idx, sold_idx] = pair_counts[sold_idx, bought_idx] = counts
    net_growth = np.bincount(sold_idx, log_growth, len(years)) - np.bincount(
        bought_idx, log_growth, len(years)
    )

    is_base = np.arange(len(years)) == 0
    is_connected = is_base
    while (
        is_reachable := is_connected | (pair_counts @ is_connected > 0)
    ).sum() > is_connected.sum():
        is_connected = is_reachable

    # Solve the normal equations with the base year's log index fixed at 0.
    is_free = is_connected & ~is_base
    normal_matrix = np.diag(pair_counts.sum(axis=1)) - pair_counts
    log_index = np.zeros(len(years))
    log_index[is_free] = np.linalg.solve(
        normal_matrix[np.ix_(is_free, is_free)], net_growth[is_free]
    )
    price_index = pa.array(100 * np.exp(log_index), mask=~is_connected)
    return pa.table(
        {
            "sale_year": years,
            "n_pairs": pair_counts.sum(axis=1),
            "price_index": price_index,
        }
    )

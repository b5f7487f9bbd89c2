"""Read-only property jobs. Each takes a SparkSession and an input directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.dependencies import column_dependencies
from tallyworks.properties import (
    addresses,
    audit,
    cleaning,
    comparables,
    near_duplicates,
    ownership,
    prices,
    valuation,
)
from tallyworks.sources.inputs import read_input


def standardize_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with each sale timestamp converted to a calendar date."""
    return cleaning.standardize_sale_date(_read_sales(spark, data_dir))


def address_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale missing an address, list other sales of its parcel that could supply one."""
    return cleaning.address_fill_candidates(_read_sales(spark, data_dir))


def address_fill_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate and selected addresses for each parcel with missing addresses."""
    return cleaning.address_fill_choices(_read_sales(spark, data_dir))


def fill_missing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing addresses from other sales of the same parcel."""
    return cleaning.fill_missing_address(_read_sales(spark, data_dir))


def split_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the property address into street and city columns."""
    return cleaning.split_property_address(_read_sales(spark, data_dir))


def split_owner_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the owner address into street, city and state columns."""
    return cleaning.split_owner_address(_read_sales(spark, data_dir))


def normalize_vacancy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize one-letter vacancy flags to Yes and No."""
    return cleaning.normalize_vacancy_flag(_read_sales(spark, data_dir))


def vacancy_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw vacancy flag value."""
    return audit.vacancy_value_counts(_read_sales(spark, data_dir))


def property_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sales column: nulls, blanks, distinct values and string lengths."""
    return audit.column_profile(_read_sales(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, one_in: int = audit.DOMINANT_ONE_IN
) -> DataFrame:
    """Find the frequent values in each string column of the raw sales, using a sketch."""
    return audit.dominant_values(_read_sales(spark, data_dir), one_in)


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of every fill, recoding and removal made by cleaning."""
    return audit.cleaning_change_log(_read_sales(spark, data_dir))


def parcel_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels whose sales have conflicting addresses."""
    return audit.parcel_address_conflicts(_read_sales(spark, data_dir))


def near_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate sales that differ by a typo or by time of day."""
    return near_duplicates.find_near_duplicate_sales(_read_sales(spark, data_dir))


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize property and owner addresses as number, street, unit and city, fixing typos."""
    return addresses.standardize_addresses(_read_sales(spark, data_dir))


def owner_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners who currently hold multiple parcels."""
    return ownership.owner_holdings(_read_sales(spark, data_dir))


def linked_parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels that are linked by shared deeds, directly or transitively."""
    return ownership.linked_parcel_groups(_read_sales(spark, data_dir))


def parcel_price_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the price of each multi-parcel sale across its parcels."""
    return prices.parcel_price_shares(_read_sales(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holding period and price change between each parcel's consecutive sales."""
    return prices.repeat_sales(_read_sales(spark, data_dir))


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly price index from parcels that sold more than once."""
    return prices.repeat_sales_price_index(_read_sales(spark, data_dir))


def city_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales by city and month: count, vacant count, total and median price."""
    return prices.city_monthly_prices(_read_sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles by land use and year."""
    return prices.approx_price_quantiles(_read_sales(spark, data_dir))


def sale_price_estimates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = valuation.DEFAULT_ESTIMATE_START_DATE,
) -> DataFrame:
    """Return recorded and estimated prices from `first_day` on, training on earlier sales."""
    return valuation.sale_price_estimates(_read_sales(spark, data_dir), first_day)


def comparable_sales(
    spark: SparkSession, data_dir: str, count: int = 5, days: int = 365
) -> DataFrame:
    """For each building sold, find the most similar sales in its city in the preceding `days`."""
    return comparables.find_comparable_sales(_read_sales(spark, data_dir), count, days)


def property_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between raw sales columns and the nulls they could fill."""
    return column_dependencies(_read_sales(spark, data_dir))


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "property_sales")

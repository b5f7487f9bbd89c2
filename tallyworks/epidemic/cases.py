"""Standard reports on `daily_cases`: daily rates, peaks and totals.

The input is not deduplicated, so duplicate rows appear in row-level reports and count toward sums.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.epidemic.places import LOCATION_DATE_KEY, filter_countries
from tallyworks.functions.numbers import parse_counter, percentage
from tallyworks.functions.text import is_any_of
from tallyworks.operators.ordering import sort_report

# Default countries for the daily case fatality report.
FATALITY_LOCATIONS = (
    "ukraine",
    "poland",
    "estonia",
    "latvia",
    "lithuania",
    "united states",
    "united kingdom",
)


def country_rows(cases: DataFrame) -> DataFrame:
    """Return the country-level rows, sorted by location and date."""
    return sort_report(filter_countries(cases), *LOCATION_DATE_KEY)


def case_fatality_daily(cases: DataFrame, locations: Iterable[str]) -> DataFrame:
    """Compute the cumulative case fatality rate by day for `locations` (case-insensitive)."""
    filtered = cases.filter(is_any_of("location", locations)).select(
        *LOCATION_DATE_KEY,
        "total_cases",
        parse_counter("total_deaths").alias("total_deaths"),
    )
    death_pct = percentage("total_deaths", "total_cases")
    return sort_report(filtered, *LOCATION_DATE_KEY).withColumn("death_pct", death_pct)


def infection_rate_daily(cases: DataFrame) -> DataFrame:
    """Compute cumulative cases as a percentage of population, including for aggregate locations."""
    sorted_cases = sort_report(
        cases.select(*LOCATION_DATE_KEY, "population", "total_cases"),
        *LOCATION_DATE_KEY,
    )
    return sorted_cases.withColumn("cases_pct", percentage("total_cases", "population"))


def peak_infection_by_location(cases: DataFrame) -> DataFrame:
    """Rank locations by peak infection rate, with one row per location and population value."""
    # Population is constant within a group, so the rate peaks at the max or min case count.
    candidate_pcts = [
        percentage(agg_fn("total_cases"), "population") for agg_fn in (F.max, F.min)
    ]
    return (
        cases.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("peak_cases"),
            F.greatest(*candidate_pcts).alias("peak_cases_pct"),
        )
        .orderBy(F.desc("peak_cases_pct"))
    )


def peak_deaths(cases: DataFrame, by: str) -> DataFrame:
    """Return the maximum country-level cumulative deaths per `location` or `continent`, descending.

    For a continent this is its worst-hit country. See `trends.continent_daily_deaths` for totals.
    """
    return (
        filter_countries(cases)
        .groupBy(by)
        .agg(F.max(parse_counter("total_deaths")).alias("peak_deaths"))
        .orderBy(F.desc("peak_deaths"))
    )


def world_totals(cases: DataFrame) -> DataFrame:
    """Sum daily cases and deaths across all countries into one row, with the case fatality rate."""
    return _aggregate_totals(filter_countries(cases))


def income_group_totals(cases: DataFrame) -> DataFrame:
    """Compute the `world_totals` metrics for each aggregate location ending in "income"."""
    is_income_group = F.col("continent").isNull() & F.lower("location").endswith(
        "income"
    )
    return _aggregate_totals(cases.filter(is_income_group), "location")


def _aggregate_totals(cases: DataFrame, *group_cols: str) -> DataFrame:
    return (
        cases.groupBy(*group_cols)
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum(parse_counter("new_deaths")).alias("total_deaths"),
        )
        .withColumn("death_pct", percentage("total_deaths", "total_cases"))
    )

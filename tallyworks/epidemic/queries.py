"""Read-only epidemic report jobs, each taking a Spark session and an input directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.epidemic import (
    cases,
    coverage,
    forecast,
    lags,
    quality,
    repair,
    revisions,
    trends,
    waves,
)
from tallyworks.sources.inputs import read_input


def country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily case rows for countries, excluding aggregate locations such as `World`."""
    return cases.country_rows(_read_cases(spark, data_dir))


def case_fatality_daily(
    spark: SparkSession,
    data_dir: str,
    locations: Sequence[str] = cases.FATALITY_LOCATIONS,
) -> DataFrame:
    """Compute the cumulative case fatality rate by day for the selected countries."""
    return cases.case_fatality_daily(_read_cases(spark, data_dir), locations)


def infection_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative cases as a percentage of population for each location and day."""
    return cases.infection_rate_daily(_read_cases(spark, data_dir))


def peak_infection_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by peak cumulative cases as a percentage of population."""
    return cases.peak_infection_by_location(_read_cases(spark, data_dir))


def peak_deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by peak cumulative deaths."""
    return cases.peak_deaths(_read_cases(spark, data_dir), by="location")


def peak_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continents by the peak cumulative deaths of their worst-hit country."""
    return cases.peak_deaths(_read_cases(spark, data_dir), by="continent")


def world_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cases, deaths and case fatality rate across all countries."""
    return cases.world_totals(_read_cases(spark, data_dir))


def income_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cases, deaths and case fatality rate for each income group."""
    return cases.income_group_totals(_read_cases(spark, data_dir))


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's vaccinated, fully vaccinated and boosted population percentages."""
    return coverage.vaccination_coverage(
        _read_vaccinations(spark, data_dir), _read_cases(spark, data_dir)
    )


def daily_coverage_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill full-vaccination coverage onto every reported country-day."""
    return coverage.daily_coverage_filled(
        _read_cases(spark, data_dir), _read_vaccinations(spark, data_dir)
    )


def fatality_by_coverage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case fatality rate of country-days grouped by full-vaccination coverage band."""
    return coverage.fatality_by_coverage_band(
        _read_cases(spark, data_dir), _read_vaccinations(spark, data_dir)
    )


def vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which each country first reached 10, 50 and 70 percent vaccinated."""
    return coverage.vaccination_milestones(
        _read_vaccinations(spark, data_dir), _read_cases(spark, data_dir)
    )


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's rolling seven-day case count and incidence per 100,000 people."""
    return trends.rolling_incidence(_read_cases(spark, data_dir))


def continent_daily_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative deaths per continent and day, forward-filling each country's gaps."""
    return trends.continent_daily_deaths(_read_cases(spark, data_dir))


def monthly_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by incidence for each continent and month."""
    return trends.monthly_top_countries(_read_cases(spark, data_dir))


def case_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth rate of new cases for each country and month."""
    return trends.case_growth_rates(_read_cases(spark, data_dir))


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the change in a cumulative total differs from the reported daily value."""
    return quality.counter_reconciliation(_read_cases(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a country reported no vaccination count."""
    return quality.reporting_gaps(_read_vaccinations(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days, cases and deaths changed by the publisher's revisions, per location."""
    case_revisions = read_input(spark, data_dir, "case_revisions")
    return revisions.revision_impact(_read_cases(spark, data_dir), case_revisions)


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-week case forecast per country, returning forecast and actual values."""
    return forecast.case_forecast(_read_cases(spark, data_dir))


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each country's waves, with their start, peak, end, cases and case fatality rate."""
    return waves.epidemic_waves(_read_cases(spark, data_dir))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's case-to-death lag in days and the case fatality rate at that lag."""
    return lags.case_death_lag(_read_cases(spark, data_dir))


def repair_vaccination_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily vaccination series, dropping non-monotonic readings and interpolating gaps."""
    return repair.repaired_series(_read_vaccinations(spark, data_dir))


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_cases")


def _read_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_vaccinations")

"""Vaccination coverage reports. Population is only available from the case table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.epidemic.places import (
    LOCATION_DATE_KEY,
    location_date_window,
    filter_countries,
    aggregate_daily_max,
)
from tallyworks.functions.numbers import (
    clamp,
    parse_counter,
    per_population,
    percentage,
)

# Maps each coverage column to its source cumulative counter.
COVERAGE_COUNTERS = {
    "vaccinated_pct": "people_vaccinated",
    "fully_vaccinated_pct": "people_fully_vaccinated",
    "booster_pct": "total_boosters",
}
MILESTONES_PCT = (10, 50, 70)
BAND_WIDTH_PCT = 10


def vaccination_coverage(vaccinations: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute each country's peak counters as percentages of its maximum population.

    Only days present in both tables are used. Null percentages become 0, and values above 100 are
    not capped. The result is sorted by continent and location.
    """
    return _peak_coverage(vaccinations, cases).orderBy("continent", "location")


def coverage_of_known_populations(
    vaccinations: DataFrame, cases: DataFrame
) -> DataFrame:
    """Compute `vaccination_coverage` over days with a non-null population.

    The result is unsorted, and `population` is cast to decimal.
    """
    coverage = _peak_coverage(
        vaccinations, cases.filter(F.col("population").isNotNull())
    )
    return coverage.withColumn(
        "population", F.col("population").try_cast("decimal(18,0)")
    )


def daily_coverage_filled(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Forward-fill full-vaccination coverage onto every country-day in `cases`."""
    coverage_pct = per_population(F.col("fully_vaccinated"), F.col("population"), 100)
    return _asof_join_latest_reading(
        cases, vaccinations, population=F.col("population")
    ).select(
        *LOCATION_DATE_KEY,
        "reading_date",
        "fully_vaccinated",
        coverage_pct.alias("coverage_pct"),
    )


def fatality_by_coverage_band(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Aggregate cases, deaths and case fatality rate by 10% band of full-vaccination coverage.

    Only country-days with a positive population and non-null daily cases and deaths are included.
    Coverage is treated as 0 before a country's first reading.
    """
    daily = _asof_join_latest_reading(
        cases,
        vaccinations,
        population=F.col("population"),
        cases=F.col("new_cases"),
        deaths=parse_counter("new_deaths"),
    )
    coverage_pct = clamp(
        F.try_divide(100 * F.col("fully_vaccinated"), "population"), 0, 100
    )
    band = F.floor(coverage_pct / BAND_WIDTH_PCT) * BAND_WIDTH_PCT
    return (
        daily.filter("population > 0 AND cases IS NOT NULL AND deaths IS NOT NULL")
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
        )
        .withColumn("death_pct", F.try_divide("deaths", "cases") * 100)
    )


def vaccination_milestones(
    vaccinations: DataFrame,
    cases: DataFrame,
    thresholds: Sequence[int] = MILESTONES_PCT,
) -> DataFrame:
    """Find the date on which each country first reached each vaccination threshold.

    Thresholds are percentages of the country's maximum population. `days_taken` counts from its
    first reading. `reached_on` and `days_taken` are null if the threshold was never reached.
    """
    populations = (
        filter_countries(cases)
        .filter("population > 0")
        .groupBy("location")
        .agg(F.max("population").alias("population"))
    )
    readings = aggregate_daily_max(
        filter_countries(vaccinations), reading=parse_counter("people_vaccinated")
    )
    reading_date = F.col("date").cast("date")

    def build_milestone(threshold: int) -> Column:
        is_reached = F.col("reading") * 100 >= threshold * F.col("population")
        return F.struct(
            F.lit(threshold).alias("threshold_pct"),
            F.min(F.when(is_reached, reading_date)).alias("reached_on"),
        )

    return (
        readings.filter(F.col("reading").isNotNull())
        .join(populations, "location")
        .groupBy("location")
        .agg(
            F.min(reading_date).alias("began"),
            F.array(*map(build_milestone, thresholds)).alias("milestones"),
        )
        .select("location", "began", F.inline("milestones"))
        .withColumn("days_taken", F.datediff("reached_on", "began"))
        .drop("began")
    )


def _peak_coverage(vaccinations: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute peak coverage per country.

    Both sides are aggregated to daily grain first, so duplicate reports don't fan out in the join.
    """
    counters = list(COVERAGE_COUNTERS.values())
    readings = (
        filter_countries(vaccinations)
        .groupBy("continent", *LOCATION_DATE_KEY)
        .agg(*(F.max(parse_counter(name)).alias(name) for name in counters))
    )
    peaks = (
        readings.join(
            aggregate_daily_max(cases, population="population"), LOCATION_DATE_KEY
        )
        .groupBy("continent", "location")
        .agg(
            F.max("population").try_cast("bigint").alias("population"),
            *(F.max(name).alias(name) for name in counters),
        )
    )
    coverage_cols = [
        F.zeroifnull(percentage(counter_name, "population")).alias(pct_name)
        for pct_name, counter_name in COVERAGE_COUNTERS.items()
    ]
    return peaks.select("continent", "location", "population", *coverage_cols)


def _asof_join_latest_reading(
    cases: DataFrame, vaccinations: DataFrame, /, **metrics: Column
) -> DataFrame:
    """Return each country-day in `cases` with `metrics` and its latest full-vaccination reading.

    The as-of join unions the two tables and forward-fills the reading over a window, which avoids a
    range join between each day and all earlier readings.
    """
    reports = filter_countries(cases).select(
        *LOCATION_DATE_KEY,
        F.lit(True).alias("reported"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    readings = (
        filter_countries(vaccinations)
        .filter(F.col("people_fully_vaccinated").isNotNull())
        .select(
            *LOCATION_DATE_KEY,
            parse_counter("people_fully_vaccinated").alias("reading"),
        )
    )
    daily = aggregate_daily_max(
        reports.unionByName(readings, allowMissingColumns=True),
        **{name: name for name in ["reported", "reading", *metrics]},
    )
    reading_date = F.when(F.col("reading").isNotNull(), F.col("date"))
    forward_filled_cols = {
        "reading_date": F.max(reading_date).over(location_date_window()),
        "fully_vaccinated": F.last("reading", ignorenulls=True).over(
            location_date_window()
        ),
    }
    return daily.withColumns(forward_filled_cols).filter("reported")

"""Case and death trends over time. Reports are deduplicated per day unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.epidemic.places import (
    LOCATION_DATE_KEY,
    filter_countries,
    aggregate_daily_max,
)
from tallyworks.functions.dates import epoch_day
from tallyworks.functions.numbers import parse_counter, per_population
from tallyworks.operators.groups import top_per_group

INCIDENCE_BASE = 100_000
MIN_DAYS_FOR_GROWTH = 7


def rolling_incidence(cases: DataFrame) -> DataFrame:
    """Compute each country's rolling 7-day case count and incidence per 100,000 people.

    The window spans calendar days, so missing days add nothing and don't extend it.
    `days_reported` is the number of days in the window with a non-null value.
    """
    daily = aggregate_daily_max(
        filter_countries(cases), cases="new_cases", population="population"
    )
    window_7d = Window.partitionBy("location").orderBy("day").rangeBetween(-6, 0)
    incidence = per_population(F.col("cases_7d"), F.col("population"), INCIDENCE_BASE)
    return (
        daily.withColumn("day", epoch_day("date"))
        .withColumns(
            {
                "cases_7d": F.sum("cases").over(window_7d),
                "days_reported": F.count("cases").over(window_7d).cast("int"),
            }
        )
        .select(
            *LOCATION_DATE_KEY, "cases_7d", "days_reported", incidence.alias("per_100k")
        )
    )


def continent_daily_deaths(cases: DataFrame) -> DataFrame:
    """Compute cumulative deaths per continent and calendar day, forward-filling missing reports.

    Countries are grouped by location, case-insensitively, and assigned to the continent of their
    latest report. To avoid filling gaps per country, the reported totals are converted to deltas,
    which are then accumulated per continent.
    """
    reports = filter_countries(cases).withColumn("day", F.col("date").cast("date"))
    daily = reports.groupBy(F.lower("location").alias("country"), "day").agg(
        F.min("continent").alias("continent"),
        F.max(parse_counter("total_deaths")).alias("reading"),
    )
    country_window = Window.partitionBy("country").orderBy("day")
    preceding_frame = country_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = country_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current = F.col("reading")
    previous = F.last("reading", ignorenulls=True).over(preceding_frame)
    deltas = (
        daily.select(
            F.last("continent").over(full_frame).alias("continent"),
            "day",
            (current - F.zeroifnull(previous)).alias("deaths"),
            (current.isNotNull() & previous.isNull()).alias("is_first"),
        )
        .groupBy("continent", "day")
        .agg(
            F.zeroifnull(F.sum("deaths")).alias("deaths"),
            F.count_if("is_first").alias("joined"),
        )
    )

    # Forward-fill each total until the continent's next delta; zero-fill the days before its first.
    continent_window = Window.partitionBy("continent").orderBy("day")
    first_day, last_day = (
        reports.select(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    totals = deltas.select(
        "continent",
        "day",
        F.sum("deaths").over(continent_window).alias("total_deaths"),
        F.sum("joined").over(continent_window).alias("n_countries"),
        F.when(F.row_number().over(continent_window) > 1, F.col("day")).alias("since"),
        F.date_sub(F.lead("day").over(continent_window), 1).alias("until"),
    )
    date_range = F.sequence(
        F.coalesce("since", first_day), F.coalesce("until", last_day)
    )
    is_effective = F.col("date") >= F.col("day")
    return (
        totals.withColumn("calendar", date_range)
        .withColumn("date", F.explode("calendar"))
        .select(
            "continent",
            F.col("date").cast("timestamp_ntz"),
            *(
                F.when(is_effective, F.col(name)).otherwise(0).alias(name)
                for name in ["total_deaths", "n_countries"]
            ),
        )
    )


def monthly_top_countries(cases: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` countries by cases per 100,000 people for each continent and month."""
    monthly = (
        filter_countries(cases)
        .groupBy("continent", *LOCATION_DATE_KEY)
        .agg(F.max("new_cases").alias("cases"), F.max("population").alias("population"))
        .groupBy("continent", "location", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.sum("cases").alias("cases"),
            per_population(F.sum("cases"), F.max("population"), INCIDENCE_BASE).alias(
                "per_100k"
            ),
        )
        .filter(F.col("per_100k").isNotNull())
    )
    group_keys = ["continent", "month_start"]
    ranked = top_per_group(
        monthly, group_keys, [F.desc("per_100k"), "location"], top_n, "place"
    )
    return ranked.select(*group_keys, "place", "location", "cases", "per_100k")


def case_growth_rates(cases: DataFrame) -> DataFrame:
    """Fit an exponential curve to positive daily case counts per country and month.

    `daily_factor` is the day-over-day growth factor (1 means no growth), and `start_level` is the
    fitted value on the first of the month. Months with fewer than seven positive days are dropped.
    """
    daily = aggregate_daily_max(
        filter_countries(cases).filter("new_cases > 0"), cases="new_cases"
    )
    log_cases = F.log("cases")
    day_offset = F.dayofmonth("date") - 1
    return (
        daily.groupBy("location", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.exp(F.regr_slope(log_cases, day_offset)).alias("daily_factor"),
            F.exp(F.regr_intercept(log_cases, day_offset)).alias("start_level"),
        )
        .filter(F.col("n_days") >= MIN_DAYS_FOR_GROWTH)
    )


def weekly_continent_totals(cases: DataFrame) -> DataFrame:
    """Aggregate reports, cases, deaths and case fatality rate per continent and week.

    Weeks start on Monday. Accepts batch or streaming input. The totals reflect everything that was
    reported, so rows are not deduplicated.
    """
    return (
        filter_countries(cases)
        .groupBy("continent", F.trunc("date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("n_reports"),
            F.sum("new_cases").alias("cases"),
            F.sum(parse_counter("new_deaths")).alias("deaths"),
        )
        .withColumn("death_pct", F.try_divide("deaths", "cases") * 100)
    )

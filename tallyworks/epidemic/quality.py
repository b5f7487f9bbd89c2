"""Data quality checks for malformed or conflicting rows, counter mismatches and reporting gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.epidemic.deltas import get_country_readings
from tallyworks.epidemic.places import (
    LOCATION_DATE_KEY,
    location_date_window,
    aggregate_daily_max,
)
from tallyworks.functions.numbers import parse_counter
from tallyworks.operators.copies import deduplicate_with_counts
from tallyworks.operators.groups import SaltedGroups

DEATH_COUNTERS = ("total_deaths", "new_deaths")


def check_case_reports(cases: DataFrame) -> DataFrame:
    """Deduplicate the raw rows, adding `n_copies` and the first matching validation `status`:

    * `bad_counter`: a string counter is not blank but can't be parsed as an integer;
    * `bad_population`: the population is 0 or less;
    * `conflict`: another distinct row has the same location and date;
    * `ok`: none of the above. Nulls and negative daily values are valid.
    """
    deduplicated = deduplicate_with_counts(cases)
    day_groups = SaltedGroups(LOCATION_DATE_KEY, spread_by=cases.columns)
    conflicts = day_groups.aggregate(deduplicated, versions=F.count("*")).filter(
        "versions > 1"
    )
    is_total_malformed, is_new_malformed = (
        (F.trim(name) != "") & parse_counter(name).isNull() for name in DEATH_COUNTERS
    )
    status = (
        F.when(is_total_malformed | is_new_malformed, "bad_counter")
        .when(F.col("population") <= 0, "bad_population")
        .when(F.col("versions").isNotNull(), "conflict")
        .otherwise("ok")
    )
    return day_groups.attach(deduplicated, conflicts, "left").select(
        *deduplicated.columns, status.alias("status")
    )


def cast_death_counters(cases: DataFrame) -> DataFrame:
    """Cast both death counters from string to bigint."""
    return cases.withColumns({name: parse_counter(name) for name in DEATH_COUNTERS})


def counter_reconciliation(cases: DataFrame) -> DataFrame:
    """Find days on which the change in a cumulative total differs from the reported daily value.

    `measure` is `cases` or `deaths`. A day is only checked if the previous calendar day has a
    non-null total.
    """
    daily = aggregate_daily_max(
        cases,
        total_cases="total_cases",
        new_cases="new_cases",
        total_deaths=parse_counter("total_deaths"),
        new_deaths=parse_counter("new_deaths"),
    )
    is_consecutive_day = (
        F.datediff("date", F.lag("date").over(location_date_window())) == 1
    )

    def build_comparison(measure: str) -> Column:
        total = F.col(f"total_{measure}")
        implied_delta = F.when(
            is_consecutive_day, total - F.lag(total).over(location_date_window())
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            implied_delta.cast("double").alias("implied"),
            F.col(f"new_{measure}").cast("double").alias("reported"),
        )

    return (
        daily.select(
            *LOCATION_DATE_KEY,
            F.array(build_comparison("cases"), build_comparison("deaths")).alias(
                "comparisons"
            ),
        )
        .select(*LOCATION_DATE_KEY, F.inline("comparisons"))
        .filter("implied <> reported")
        .withColumn("difference", F.col("implied") - F.col("reported"))
    )


def reporting_gaps(vaccinations: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each country's consecutive first-dose readings."""
    reported_days = (
        get_country_readings(vaccinations, "people_vaccinated")
        .select(LOCATION_DATE_KEY)
        .distinct()
    )
    reading_date = F.col("date").cast("date")
    previous_date = F.lag(reading_date).over(location_date_window())
    return reported_days.select(
        "location",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub(reading_date, 1).alias("gap_end"),
        (F.datediff(reading_date, previous_date) - 1).alias("n_days"),
    ).filter("n_days > 0")

"""Daily deltas derived from the cumulative vaccination counters."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.epidemic.places import LOCATION_DATE_KEY, filter_countries
from tallyworks.functions.numbers import parse_counter, log_bucket
from tallyworks.functions.text import is_any_of, build_prefix_pushdown_filter
from tallyworks.operators.copies import deduplicate_with_counts, repeat_rows
from tallyworks.operators.lookups import find_hot_keys, apply_with_skew_handling
from tallyworks.operators.ordering import sort_report, with_lag

# Maps each cumulative counter to its delta column.
DELTA_COLUMNS = {
    "people_vaccinated": "new_vacc",
    "people_fully_vaccinated": "new_full_vacc",
    "total_boosters": "new_boost_vacc",
}
COUNT_TYPE = "decimal(18,0)"

LOCATION_KEY = ["location"]
READING_ORDER = ["date", "reading", "continent"]

# Default countries for the delta report.
DELTA_LOCATIONS = ("china", "united states", "ukraine", "poland")


def get_country_readings(vaccinations: DataFrame, counter_name: str) -> DataFrame:
    """Return continent, location, date and `reading` for country rows with a parseable counter."""
    return (
        filter_countries(vaccinations)
        .filter(F.col(counter_name).isNotNull())
        .select(
            "continent",
            *LOCATION_DATE_KEY,
            parse_counter(counter_name).alias("reading"),
        )
        .filter(F.col("reading").isNotNull())
    )


def counter_deltas(vaccinations: DataFrame, counter_name: str) -> DataFrame:
    """Return each reading of a counter with its delta from the location's previous reading.

    Readings are ordered by date, value and continent. The first delta equals the reading itself,
    negative deltas are kept, and extra duplicates of a row get 0, so a location's deltas sum to its
    last reading.
    """
    reading = F.col("reading")
    readings = get_country_readings(vaccinations, counter_name)
    hot_keys = find_hot_keys(vaccinations, LOCATION_KEY)
    lagged = apply_with_skew_handling(
        readings, LOCATION_KEY, hot_keys, _lag_with_window, _lag_with_range_buckets
    )
    return lagged.select(
        "continent",
        *LOCATION_DATE_KEY,
        reading.cast(COUNT_TYPE).alias(counter_name),
        (reading - F.zeroifnull("previous"))
        .cast(COUNT_TYPE)
        .alias(DELTA_COLUMNS[counter_name]),
    )


def _lag_with_window(readings: DataFrame) -> DataFrame:
    window = Window.partitionBy(LOCATION_KEY).orderBy(READING_ORDER)
    return readings.withColumn("previous", F.lag("reading").over(window))


def _lag_with_range_buckets(readings: DataFrame) -> DataFrame:
    """Add the previous reading for skewed locations that are too large for a single task.

    Handles skew from both a large number of days and many duplicates of one row.
    """
    deduplicated = deduplicate_with_counts(readings)
    lagged = with_lag(
        deduplicated.drop("n_copies"),
        keys=LOCATION_KEY,
        stretch=F.struct("date", log_bucket(F.col("reading"), per_doubling=64)),
        order=READING_ORDER,
        value="reading",
        name="previous",
    )
    duplicates = repeat_rows(deduplicated, F.col("n_copies") - 1).drop("n_copies")
    return lagged.unionByName(duplicates.withColumn("previous", F.col("reading")))


def deltas_for_locations(
    deltas: Mapping[str, DataFrame], locations: Collection[str]
) -> DataFrame:
    """Union all `counter_deltas` results, filter to `locations` (case-insensitive) and sort."""
    counter_dfs = [
        df.select(
            F.lit(name).alias("counter"),
            "continent",
            *LOCATION_DATE_KEY,
            F.col(name).alias("reading"),
            F.col(DELTA_COLUMNS[name]).alias("delta"),
        )
        for name, df in deltas.items()
    ]
    location_filter = build_prefix_pushdown_filter("location", locations) & is_any_of(
        "location", locations
    )
    filtered = reduce(DataFrame.unionByName, counter_dfs).filter(location_filter)
    return sort_report(filtered, "counter", *LOCATION_DATE_KEY, "reading")


def vaccination_dynamics(
    vaccinations: DataFrame, deltas: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per country-day, with a column of summed `counter_deltas` for each counter.

    A day's deltas sum to its maximum reading minus that of the previous day with a reading. Days
    without a reading get null, not 0.
    """
    delta_cols = [DELTA_COLUMNS[name] for name in deltas]
    all_deltas = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        deltas.values(),
    )
    daily_deltas = all_deltas.groupBy(*LOCATION_DATE_KEY).agg(
        *(
            F.sum(F.col(name).cast("bigint")).cast(COUNT_TYPE).alias(name)
            for name in delta_cols
        )
    )
    country_days = (
        filter_countries(vaccinations)
        .select("continent", *LOCATION_DATE_KEY)
        .distinct()
    )
    return country_days.join(daily_deltas, LOCATION_DATE_KEY, "left").select(
        "continent", *LOCATION_DATE_KEY, *delta_cols
    )

"""Estimate the lag between cases and deaths by cross-correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.epidemic.places import filter_countries, aggregate_daily_max
from tallyworks.functions.dates import epoch_day
from tallyworks.functions.numbers import parse_counter
from tallyworks.operators.groups import first_per_group

MAX_LAG_DAYS = 28
MIN_PAIRS = 28
# Correlations within this tolerance are ties, so floating-point error can't decide the best lag.
TOLERANCE = 1e-9


def case_death_lag(cases: DataFrame) -> DataFrame:
    """Find the lag per country that maximizes the correlation of daily cases with later deaths.

    Ties go to the shortest lag. A lag requires `MIN_PAIRS` non-null pairs, and neither series may
    be constant. `death_pct` is the case fatality rate over those pairs. Pairs are generated from a
    window partitioned by country, so they are never shuffled.
    """
    daily = aggregate_daily_max(
        filter_countries(cases), cases="new_cases", deaths=parse_counter("new_deaths")
    )
    country_window = Window.partitionBy("location")
    death_report = F.when(
        F.col("deaths").isNotNull(), F.struct(F.col("day").alias("later"), "deaths")
    )
    following_deaths = F.collect_list(death_report).over(
        country_window.orderBy("day").rangeBetween(0, MAX_LAG_DAYS)
    )
    stddev_product = F.stddev_pop("cases") * F.stddev_pop("deaths")
    lag_stats = (
        daily.withColumns(
            {"day": epoch_day("date"), "deaths": F.col("deaths").cast("double")}
        )
        .withColumn("following", following_deaths)
        .filter("cases IS NOT NULL")
        .select("location", "day", "cases", F.inline("following"))
        .groupBy("location", (F.col("later") - F.col("day")).alias("lag_days"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.try_divide(F.covar_pop("cases", "deaths"), stddev_product).alias(
                "correlation"
            ),
            (F.try_divide(F.sum("deaths"), F.sum("cases")) * 100).alias("death_pct"),
        )
        .filter((F.col("n_pairs") >= MIN_PAIRS) & F.col("correlation").isNotNull())
        .withColumn(
            "shortfall",
            F.max("correlation").over(country_window) - F.col("correlation"),
        )
    )
    best_lags = lag_stats.filter(F.col("shortfall") <= TOLERANCE).drop("shortfall")
    return first_per_group(best_lags, ["location"], ["lag_days"])

"""One-week forecast of new cases per country, backtested on the last week of data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.epidemic.places import (
    LOCATION_DATE_KEY,
    filter_countries,
    aggregate_daily_max,
)
from tallyworks.functions.numbers import clamp
from tallyworks.operators.increments import get_column_bounds

DAYS_PER_WEEK = 7
HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 14

# Half-life of the exponential decay that weights observations in the trend fit.
HALF_LIFE_DAYS = 5.0
# Log-scale residual at which an observation's weight is halved, so corrections have little effect.
OUTLIER_SCALE = 0.7
# Fractions of the estimated weekday effect and growth rate that are applied in the forecast.
WEEKDAY_SHRINKAGE_FACTOR = 0.8
GROWTH_DAMPING_FACTOR = 0.8
MAX_DAILY_GROWTH = 0.2


def case_forecast(cases: DataFrame) -> DataFrame:
    """Return each country's `actual` and `forecast` cases for the last seven days of data.

    The daily value is the maximum `new_cases`, floored at 0. The model is fitted on the preceding
    28 days, and a country needs data for at least 14 of them. Log cases are modelled as a linear
    trend plus a weekday effect, weighted toward recent days and away from outliers. All fits are
    window aggregates over at most 35 rows per country.
    """
    reported = filter_countries(cases).filter(F.col("new_cases").isNotNull())
    _, max_date = get_column_bounds(reported, "date")
    # Day 0 is the last day of the training period; days 1 to 7 are the forecast horizon.
    daily = aggregate_daily_max(
        reported.filter(
            F.col("date")
            > max_date - F.make_dt_interval(F.lit(HISTORY_DAYS + DAYS_PER_WEEK))
        ),
        day=F.datediff("date", max_date) + DAYS_PER_WEEK,
        actual=F.greatest("new_cases", F.lit(0.0)),
    )

    day = F.col("day")
    log_cases = F.col("seen")
    weekday_effect = F.col("weekday_effect")
    country_window = Window.partitionBy("location")
    weekday_window = Window.partitionBy("location", F.pmod(day, F.lit(DAYS_PER_WEEK)))
    centered_window = country_window.orderBy("day").rangeBetween(
        -(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2
    )
    scaled_residual = (log_cases - weekday_effect - F.col("typical")) / OUTLIER_SCALE
    weight = F.pow(2.0, day / HALF_LIFE_DAYS) / (1 + F.pow(scaled_residual, 4))
    level, growth = _fit_weighted_line(day, log_cases - weekday_effect, F.col("weight"))
    damped_growth = GROWTH_DAMPING_FACTOR * clamp(
        growth, -MAX_DAILY_GROWTH, MAX_DAILY_GROWTH
    )
    forecast = F.greatest(
        F.expm1(level + damped_growth * day + weekday_effect), F.lit(0.0)
    )
    return (
        daily.withColumn("seen", F.when(day <= 0, F.log1p("actual")))
        .withColumn(
            "typical",
            _array_median(
                F.sort_array(F.collect_list(log_cases).over(centered_window))
            ),
        )
        .withColumn(
            "usual_offset", F.median(log_cases - F.col("typical")).over(weekday_window)
        )
        .withColumn(
            "weekday_effect", WEEKDAY_SHRINKAGE_FACTOR * F.zeroifnull("usual_offset")
        )
        .withColumn("weight", weight)
        .withColumns(
            {"forecast": forecast, "n_seen": F.count(log_cases).over(country_window)}
        )
        .filter((day > 0) & (F.col("n_seen") >= MIN_HISTORY_DAYS))
        .select(*LOCATION_DATE_KEY, "actual", "forecast")
    )


def _array_median(sorted_values: Column) -> Column:
    """Return the upper median of a short sorted array.

    Spark's built-in `median` doesn't support sliding window frames.
    """
    return F.get(sorted_values, F.floor(F.array_size(sorted_values) / 2).cast("int"))


def _fit_weighted_line(x: Column, y: Column, weight: Column) -> tuple[Column, Column]:
    """Return the weighted least-squares intercept and slope per country, ignoring null weights."""
    country_window = Window.partitionBy("location")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(country_window),
            F.sum(weight).over(country_window),
        )

    slope = F.zeroifnull(
        F.try_divide(
            weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
            weighted_mean(x * x) - weighted_mean(x) ** 2,
        )
    )
    return weighted_mean(y) - slope * weighted_mean(x), slope

"""Segmentation of each country's case curve into epidemic waves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.epidemic.places import filter_countries
from tallyworks.functions.dates import epoch_day
from tallyworks.functions.numbers import parse_counter, percentage

# Use whole weeks to cancel out weekly seasonality in reporting.
SMOOTHING_DAYS = 21
# A wave has receded once the curve falls by this factor; the next is detected once it rises by the
# same factor. Both changes must also reach MIN_SWING_CASES daily cases, to ignore low-count noise.
SWING_FACTOR = 2.0
MIN_SWING_CASES = 3.0


def epidemic_waves(
    cases: DataFrame, factor: float = SWING_FACTOR, min_swing: float = MIN_SWING_CASES
) -> DataFrame:
    """Return one row per country and wave, with its dates, cases, deaths and case fatality rate.

    Waves are numbered from 1, run from trough to trough of the smoothed curve and cover all
    reported days, so their cases sum to the country total. `peak_cases` is the smoothed daily count
    on `peak_date`. `ongoing` flags a final wave that hasn't receded yet. Countries are grouped by
    location, case-insensitively, and those without any cases are excluded.

    Duplicate reports are reduced to their daily maximum, which bounds each country's collected
    array to one element per calendar day.
    """
    curves = (
        _smooth_daily_cases(cases)
        .groupBy("country")
        .agg(
            # Lowercase sorts last, so this prefers `Poland` to `POLAND`.
            F.max("location").alias("location"),
            F.sort_array(
                F.collect_list(F.struct("day", "level", "cases", "deaths"))
            ).alias("days"),
            F.max("cases").alias("most_cases"),
        )
        .filter("most_cases > 0")
        .withColumn("turns", _detect_troughs(F.col("days"), factor, min_swing))
    )
    trough_indices = F.transform(
        "turns.troughs", lambda day: F.array_position("days.day", day).cast("int")
    )
    segments = F.zip_with(
        F.array_prepend(trough_indices, 1),
        F.array_append(trough_indices, F.array_size("days") + 1),
        lambda start, end: F.slice("days", start, end - start),
    )
    is_last = F.col("earlier") == F.array_size("turns.troughs")
    waves = (
        curves.select("country", "location", "turns", F.posexplode(segments))
        .withColumnsRenamed({"pos": "earlier", "col": "days"})
        .withColumns(
            {"wave": F.col("earlier") + 1, "ongoing": is_last & F.col("turns.rising")}
        )
    )
    return _summarize_waves(
        waves.select("country", "location", "wave", "ongoing", F.inline("days"))
    )


def _smooth_daily_cases(cases: DataFrame) -> DataFrame:
    """Return one row per country and day, with a centered moving average of cases as `level`.

    Negative counts (data corrections) are excluded from the average.
    """
    radius = SMOOTHING_DAYS // 2
    window = Window.partitionBy("country").orderBy("day").rangeBetween(-radius, radius)
    return (
        filter_countries(cases)
        .groupBy(F.lower("location").alias("country"), epoch_day("date").alias("day"))
        .agg(
            F.max("location").alias("location"),
            F.max("new_cases").alias("cases"),
            F.max(parse_counter("new_deaths")).alias("deaths"),
        )
        .withColumn(
            "level", F.avg(F.when(F.col("cases") >= 0, F.col("cases"))).over(window)
        )
    )


def _detect_troughs(days: Column, factor: float, min_swing: float) -> Column:
    """Scan a curve and return a struct with the days of its `troughs` and whether it ends `rising`.

    The accumulator tracks the running maximum while rising and the running minimum while falling.
    The direction reverses when the change from that extremum meets both thresholds.
    """

    def make_state(
        rising: Column, level: Column, day: Column, troughs: Column
    ) -> Column:
        return F.struct(
            rising.alias("rising"),
            level.alias("level"),
            day.alias("day"),
            troughs.alias("troughs"),
        )

    def meets_thresholds(high: Column, low: Column) -> Column:
        return (high >= factor * low) & (high - low >= min_swing)

    def update_state(acc: Column, point: Column) -> Column:
        def advance(rising: Column | bool, troughs: Column = acc.troughs) -> Column:
            return make_state(F.lit(rising), point.level, point.day, troughs)

        is_extremum = F.when(acc.rising, point.level > acc.level).otherwise(
            point.level <= acc.level
        )
        new_troughs = F.array_append(acc.troughs, acc.day)
        return (
            F.when(is_extremum, advance(acc.rising))
            .when(acc.rising & meets_thresholds(acc.level, point.level), advance(False))
            .when(
                ~acc.rising & meets_thresholds(point.level, acc.level),
                advance(True, new_troughs),
            )
            .otherwise(acc)
        )

    initial_state = make_state(
        F.lit(True), F.lit(0.0), F.lit(0), F.array().cast("array<int>")
    )
    return F.aggregate(days, initial_state, update_state)


def _summarize_waves(daily: DataFrame) -> DataFrame:
    day = F.date_from_unix_date("day")
    metrics = {
        "start_date": F.min(day),
        "peak_date": F.max_by(day, F.struct("level", -F.col("day"))),
        "end_date": F.max(day),
        "peak_cases": F.max("level"),
        "cases": F.sum("cases"),
        "deaths": F.sum("deaths"),
        "death_pct": percentage(F.sum("deaths"), F.sum("cases")),
    }
    return (
        daily.groupBy("country", "location", "wave", "ongoing")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("location", "wave", *metrics, "ongoing")
    )

"""Clean cumulative vaccination counters into non-decreasing, gap-free daily series for charts."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.epidemic.deltas import DELTA_COLUMNS
from tallyworks.epidemic.places import (
    LOCATION_DATE_KEY,
    filter_countries,
    aggregate_daily_max,
)
from tallyworks.functions.dates import epoch_day
from tallyworks.functions.numbers import parse_counter

SERIES_KEY = ["location", "counter"]


def repaired_series(vaccinations: DataFrame) -> DataFrame:
    """Return a daily series per country and counter, from its first to its last kept reading.

    Drops the fewest readings needed to make the series non-decreasing, keeping the earliest on
    ties. `cumulative` is linearly interpolated between kept readings. The `source` of an
    interpolated day is `replaced` if it had a reading and `filled` otherwise.
    """
    readings = (
        aggregate_daily_max(
            filter_countries(vaccinations),
            **{name: parse_counter(name) for name in DELTA_COLUMNS},
        )
        .unpivot(LOCATION_DATE_KEY, list(DELTA_COLUMNS), "counter", "reading")
        .filter("reading >= 0")
        .select(*SERIES_KEY, epoch_day("date").alias("day"), "reading")
    )
    day, reading, is_kept, output_day = map(F.col, ["day", "reading", "kept", "each"])
    asc_window, desc_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(order) for order in (day, day.desc())
    )
    nearest_kept = F.last(F.when(is_kept, F.struct(day, reading)), ignorenulls=True)
    prev_kept = F.col("before")
    next_kept = F.col("after")
    slope = (next_kept.reading - prev_kept.reading) / (next_kept.day - prev_kept.day)
    is_reported = is_kept & (output_day == day)
    return (
        _flag_longest_nondecreasing_subsequence(readings)
        .withColumn("after", nearest_kept.over(desc_window))
        .withColumn(
            "before",
            nearest_kept.over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "since",
            F.when(prev_kept.isNull(), day).otherwise(F.lag(day).over(asc_window) + 1),
        )
        .filter(is_kept | (prev_kept.isNotNull() & next_kept.isNotNull()))
        .withColumn("each", F.explode(F.sequence("since", day)))
        .select(
            *SERIES_KEY,
            F.date_from_unix_date(output_day).cast("timestamp_ntz").alias("date"),
            F.when(is_reported, "reported")
            .when(output_day == day, "replaced")
            .otherwise("filled")
            .alias("source"),
            F.when(is_reported, reading)
            .otherwise(prev_kept.reading + slope * (output_day - prev_kept.day))
            .alias("cumulative"),
            slope.alias("daily"),
        )
    )


def _flag_longest_nondecreasing_subsequence(readings: DataFrame) -> DataFrame:
    """Flag the earliest longest non-decreasing subsequence of each series as `kept`.

    A series has at most one reading per calendar day, which bounds the collected array size.
    """

    def compute_keep_mask(values: list[int]) -> list[bool]:
        # Patience sorting in reverse gives the longest subsequence length starting at each value.
        piles, lengths = [], []
        for value in reversed(values):
            lengths.append(bisect_right(piles, -value) + 1)
            piles[lengths[-1] - 1 : lengths[-1]] = [-value]
        mask, remaining, lower_bound = [], len(piles), 0
        for value, length in zip(values, reversed(lengths)):
            mask.append(length == remaining and value >= lower_bound)
            if mask[-1]:
                remaining, lower_bound = remaining - 1, value
        return mask

    def flag_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series_values = (
                points.values.field("reading").to_pylist() for points in batch["days"]
            )
            yield batch.append_column(
                "kept",
                pa.array(map(compute_keep_mask, series_values), pa.list_(pa.bool_())),
            )

    sorted_points = F.sort_array(F.collect_list(F.struct("day", "reading"))).alias(
        "days"
    )
    series = readings.groupBy(*SERIES_KEY).agg(sorted_points)
    flagged = series.mapInArrow(
        flag_batches, f"{series.schema.toDDL()}, kept array<boolean>"
    )
    exploded = flagged.select(*SERIES_KEY, F.inline(F.arrays_zip("days", "kept")))
    return exploded.select(*SERIES_KEY, "days.*", "kept")

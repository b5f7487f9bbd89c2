"""Helpers for filtering by location and aggregating to one row per location and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

LOCATION_DATE_KEY = ["location", "date"]


def filter_countries(rows: DataFrame) -> DataFrame:
    """Drop aggregate locations such as `World`, which have no continent and overlap countries."""
    return rows.filter(F.col("continent").isNotNull())


def aggregate_daily_max(rows: DataFrame, **metrics: Column | str) -> DataFrame:
    """Aggregate to one row per location and date, taking the maximum of each named metric.

    Duplicate reports count once. Each location has at most one row per calendar day, so
    `location_date_window` partitions stay small even when the input is heavily skewed.
    """
    return rows.groupBy(*LOCATION_DATE_KEY).agg(
        *(F.max(value).alias(name) for name, value in metrics.items())
    )


def location_date_window() -> WindowSpec:
    """Return a window partitioned by location and ordered by date.

    Use it on rows that are unique per location and date.
    """
    return Window.partitionBy("location").orderBy("date")

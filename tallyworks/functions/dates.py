"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)


def month_index(day: Column | str) -> Column:
    """Return calendar months since January 1970, so 31 January and 1 February differ by 1."""
    return F.year(day) * 12 + F.month(day) - (EPOCH.year * 12 + 1)


def month_index_of(day: date) -> int:
    """Return the `month_index` of a Python date."""
    return (day.year - EPOCH.year) * 12 + day.month - 1


def month_end_date(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is `month_offset` months after `day`."""
    years, month = divmod(month_index_of(day) + month_offset, 12)
    year = EPOCH.year + years
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return F.add_months(day_literal(EPOCH), index.cast("int"))


def in_months(timestamp_col: str, months: Iterable[int]) -> Column:
    """Check whether a timestamp's `month_index` is in `months`.

    Uses range comparisons to allow Parquet predicate pushdown.
    """
    month_set, predicate = set(months), F.lit(False)
    boundary_months = sorted(month_set ^ {month + 1 for month in month_set})
    bounds = [
        month_start(F.lit(month)).cast("timestamp_ntz") for month in boundary_months
    ]
    for start, stop in zip(bounds[::2], bounds[1::2]):
        predicate |= (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < stop)
    return predicate


def day_literal(day: date) -> Column:
    """Create a date literal, cast from a string to avoid time zone conversion."""
    return F.lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal from a Python datetime."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_day(column: str) -> Column:
    """Return days since 1970-01-01, for range-based window frames over calendar days."""
    return F.unix_date(F.col(column).cast("date"))


def format_report_date(day: Column | str) -> Column:
    """Format a date as `dd.MM.yyyy` for reports, e.g. `30.04.2020`."""
    # Avoid `date_format`: it uses the session time zone, and some zones have skipped a day.
    return F.array_join(F.reverse(F.split(F.to_date(day).cast("string"), "-")), ".")


def add_months_stepwise(start: Column, n_months: Column) -> Column:
    """Add `n_months` months one at a time, e.g. 31 January, 29 February, 29 March.

    Once clamped by a short month, the day of month stays clamped, so it is capped at the length of
    the shortest month traversed. This has a closed form: any three consecutive months include one
    of at most 30 days, and one of any two consecutive Februaries has 28.
    """

    def month_length_if_reached(offset: Column | int) -> Column:
        return F.when(
            n_months >= offset, F.dayofmonth(F.last_day(F.add_months(start, offset)))
        )

    months_to_february = F.pmod(1 - F.month(start), F.lit(12)) + 1
    clamped_day = F.least(
        F.dayofmonth(start),
        month_length_if_reached(1),
        month_length_if_reached(2),
        F.when(n_months >= 3, 30),
        month_length_if_reached(months_to_february),
        F.when(n_months >= months_to_february + 12, 28),
    )
    return F.when(F.dayofmonth(start) <= 28, F.add_months(start, n_months)).otherwise(
        F.date_add(F.add_months(F.trunc(start, "month"), n_months), clamped_day - 1)
    )

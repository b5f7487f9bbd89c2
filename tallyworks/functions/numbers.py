"""Numeric column expressions for parsing, safe division, clamping and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and 1-15 digits, optionally space-padded. `$` would accept a trailing newline.
COUNTER_PATTERN = r"\A *[+-]?[0-9]{1,15} *\z"


def parse_counter(column: str) -> Column:
    """Parse an integer string as bigint; invalid values (`n/a`, `1,204`, `1204.0`) become null."""
    text = F.col(column)
    return F.when(text.rlike(COUNTER_PATTERN), text.try_cast("bigint"))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimals.

    The result is null if either input is null or `total` is 0. The value is scaled and rounded to
    an integer, half away from zero, because `round(x, 2)` on a double differs across SQL engines.
    """
    return F.round(F.try_divide(part, total) * 100 * 100) / 100


def per_population(amount: Column, population: Column, scale: int) -> Column:
    """Return the unrounded rate per `scale` people, or null unless the population is positive."""
    return F.when(population > 0, F.try_divide(amount, population) * scale)


def clip_negative_to_zero(amount: Column) -> Column:
    """Replace negative amounts with 0. Unlike `greatest`, this preserves nulls."""
    return F.when(amount < 0, 0).otherwise(amount)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`]; null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def log_bucket(value: Column, per_doubling: int) -> Column:
    """Return the value's bucket index on a log scale, monotonically non-decreasing in `value`.

    This splits ordered values into a bounded number of ranges without scanning the data first.
    """
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * per_doubling)

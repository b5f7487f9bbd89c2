"""Pre-aggregate payments by contract, or by contract and month, before any join.

Payments are by far the largest input. Aggregating first allows map-side partial aggregation of
hot keys, and leaves joins with at most one row per contract and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_index
from tallyworks.functions.numbers import bit_mask
from tallyworks.installments.terms import CONTRACT_KEY, last_due_month

PERIOD_MONTHS = 64


def join_payment_aggregates(
    plans: DataFrame, payments: DataFrame, **measures: Column
) -> DataFrame:
    """Left-join the named payment aggregates to `plans`; null for contracts with no payments."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return plans.join(
        payments.groupBy(*CONTRACT_KEY).agg(*aggregates), CONTRACT_KEY, "left"
    )


def filter_dated_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that have both a date and an amount."""
    return payments.filter("date_payment IS NOT NULL AND payment IS NOT NULL")


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Aggregate `filter_dated_payments` into `paid` and `n_payments` per contract and `month`."""
    return (
        filter_dated_payments(payments)
        .groupBy(*CONTRACT_KEY, month_index("date_payment").alias("month"))
        .agg(F.sum("payment").alias("paid"), F.count("*").alias("n_payments"))
    )


def aggregate_payment_periods(payments: DataFrame) -> DataFrame:
    """Compute `paid`, `largest`, `latest` and `bits` per contract and 64-month `period`.

    `bits` is a bitmap of the months with a payment. Unlike a set of months or a distinct count, it
    is a fixed-width integer that merges in place, and most contracts need only one row.
    """
    month = F.col("month")
    return (
        payments.withColumn("month", month_index("date_payment"))
        .groupBy(
            *CONTRACT_KEY, (month - F.pmod(month, F.lit(PERIOD_MONTHS))).alias("period")
        )
        .agg(
            F.bit_or(bit_mask(F.pmod(month, F.lit(PERIOD_MONTHS)))).alias("bits"),
            F.sum("payment").alias("paid"),
            F.max("payment").alias("largest"),
            F.max("date_payment").alias("latest"),
        )
    )


def collect_month_bitmaps() -> Column:
    """Collect the bitmaps from `aggregate_payment_periods` into an array for the helpers below."""
    return F.collect_list(
        F.when(F.col("period").isNotNull(), F.struct("period", "bits"))
    )


def count_months_through(bitmaps_col: str, last_month: Column) -> Column:
    """Count the months set in the bitmaps, up to and including `last_month`."""

    def add_period_count(acc: Column, bitmap: Column) -> Column:
        # Shift left to discard the high bits, which represent months after `last_month`.
        shift = F.greatest(bitmap.period + PERIOD_MONTHS - 1 - last_month, F.lit(0))
        month_count = F.bit_count(
            F.call_function("shiftleft", bitmap.bits, shift.cast("int"))
        )
        return acc + F.when(bitmap.period <= last_month, month_count).otherwise(0)

    return F.zeroifnull(F.aggregate(bitmaps_col, F.lit(0), add_period_count))


def has_month(bitmaps_col: str, month: Column) -> Column:
    """Return whether `month` is set in the bitmaps."""
    bit_index = F.pmod(month, F.lit(PERIOD_MONTHS))
    is_set = F.exists(
        bitmaps_col,
        lambda bitmap: (bitmap.period == month - bit_index)
        & (F.bit_get(bitmap.bits, bit_index) == 1),
    )
    return F.coalesce(is_set, F.lit(False))


def count_within_term(bitmaps_col: str) -> Column:
    """Count the months set in the bitmaps through the last due month; null instead of 0."""
    return F.nullifzero(count_months_through(bitmaps_col, last_due_month())).cast(
        "bigint"
    )


def payment_totals(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum each contract's payments, net of refunds and regardless of date; null if it has none."""
    return join_payment_aggregates(plans, payments, paid=F.sum("payment")).select(
        *CONTRACT_KEY, "paid"
    )


def paid_months(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Count the calendar months with a payment of any amount, through the last due month.

    Months before the purchase are included. Contracts with no such month are omitted.
    """
    return (
        join_payment_aggregates(
            plans, aggregate_payment_periods(payments), months=collect_month_bitmaps()
        )
        .select(*CONTRACT_KEY, count_within_term("months").alias("paid_months"))
        .filter(F.col("paid_months").isNotNull())
    )

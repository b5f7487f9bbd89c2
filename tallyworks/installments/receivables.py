"""Monthly receivables roll-forward per merchant, by booking date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_index, month_index_of, month_start
from tallyworks.installments.terms import (
    CONTRACT_KEY,
    contract_amount,
    purchase_month,
    filter_usable_contracts,
)

AMOUNT_COLUMNS = ["financed", "received", "refunded", "backdated", "suspense"]


def monthly_close(
    plans: DataFrame, payments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Roll receivables from `opening` to `closing` per merchant and month since its first entry.

    A contract is `financed` in its purchase month. A payment is `received` or `refunded` in its
    booking month, so late-arriving payments never change a closed month; `backdated` sums those
    dated before their booking month. Payments that match no usable contract go to `suspense` and
    are excluded from receivables.
    """
    first_index = month_index_of(first_month)
    last_index = month_index_of(last_month)
    month = F.col("month")
    # Collapse all entries before the period into one row that provides the opening balance.
    monthly_totals = (
        _build_journal_entries(filter_usable_contracts(plans), payments)
        .filter(month <= last_index)
        .groupBy(
            "merchant_id", F.greatest(month, F.lit(first_index - 1)).alias("month")
        )
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in AMOUNT_COLUMNS))
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy(month)
    net_change = F.col("financed") - F.col("received") + F.col("refunded")
    zero_filled_amounts = {
        name: F.when(F.col("closed") == month, F.col(name)).otherwise(0)
        for name in AMOUNT_COLUMNS
    }
    return (
        monthly_totals.withColumn("closing", F.sum(net_change).over(merchant_window))
        .withColumn(
            "next_entry", F.lead(month, 1, last_index + 1).over(merchant_window)
        )
        .withColumn("closed", F.explode(F.sequence(month, F.col("next_entry") - 1)))
        .filter(F.col("closed") >= first_index)
        .withColumns(zero_filled_amounts)
        .select(
            "merchant_id",
            month_start(F.col("closed")).alias("month_start"),
            (F.col("closing") - net_change).alias("opening"),
            "financed",
            "received",
            "refunded",
            "closing",
            "backdated",
            "suspense",
        )
    )


def _build_journal_entries(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    amount = F.col("payment").cast("bigint")
    booking_month = month_index("booked_at")
    is_matched = F.col("matched")
    payment_entries = (
        payments.filter(amount.isNotNull())
        .groupBy(*CONTRACT_KEY, booking_month.alias("month"))
        .agg(
            F.sum(amount).alias("net"),
            F.sum(F.greatest(amount, F.lit(0))).alias("gross"),
            F.sum(F.when(month_index("date_payment") < booking_month, amount)).alias(
                "late"
            ),
        )
        .join(
            contracts.select(*CONTRACT_KEY, F.lit(True).alias("matched")),
            CONTRACT_KEY,
            "left",
        )
        .select(
            "merchant_id",
            "month",
            F.when(is_matched, F.col("gross")).alias("received"),
            F.when(is_matched, F.col("gross") - F.col("net")).alias("refunded"),
            F.when(is_matched, F.col("late")).alias("backdated"),
            F.when(is_matched.isNull(), F.col("net")).alias("suspense"),
        )
    )
    purchase_entries = contracts.select(
        "merchant_id",
        purchase_month().alias("month"),
        contract_amount().alias("financed"),
    )
    return payment_entries.unionByName(purchase_entries, allowMissingColumns=True)

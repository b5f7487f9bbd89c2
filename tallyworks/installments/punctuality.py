"""Payment punctuality per contract: installment settlement dates and missed months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import add_months_stepwise, month_index_of, month_start
from tallyworks.functions.numbers import clamp
from tallyworks.installments import terms
from tallyworks.installments.payments import (
    filter_dated_payments,
    has_month,
    collect_month_bitmaps,
    aggregate_payment_periods,
    join_payment_aggregates,
)
from tallyworks.installments.terms import CONTRACT_KEY


def payment_allocation(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each contract's payments to its installments, oldest first (FIFO).

    A fully paid installment is settled on the first day whose end-of-day running total covers it.
    Refunds are included, so an installment reopened by a refund is unsettled. Payments are summed
    per day first, which limits each window partition to one row per calendar day.
    """
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("date_payment")
    preceding_window = contract_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = contract_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_payments = (
        filter_dated_payments(payments)
        .groupBy(*CONTRACT_KEY, "date_payment")
        .agg(F.sum("payment").alias("paid"))
        .withColumn(
            "so_far",
            F.sum("paid").over(
                contract_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "best_before": F.max("so_far").over(preceding_window),
                "total": F.last("so_far").over(full_window),
                "next_day": F.lead("date_payment").over(contract_window),
            }
        )
    )
    amount = terms.monthly_amount()
    installment_no = F.col("installment_no")

    def count_covered_installments(cumulative_paid: Column | str) -> Column:
        capped_paid = clamp(
            F.least(F.zeroifnull(cumulative_paid), "total"), 0, terms.contract_amount()
        )
        return F.call_function("div", capped_paid, amount).cast("int")

    # Each day emits a row per installment it settles; the last day also emits the unsettled ones.
    last_installment = F.when(F.col("next_day").isNull(), F.col("qu_inst")).otherwise(
        F.col("settled")
    )
    installment_numbers = F.when(
        F.col("first") <= last_installment, F.sequence("first", last_installment)
    )
    return (
        terms.filter_usable_contracts(plans)
        .join(daily_payments, CONTRACT_KEY, "left")
        .withColumn("first", count_covered_installments("best_before") + 1)
        .withColumn("settled", count_covered_installments("so_far"))
        .withColumn("installment_no", F.explode(installment_numbers))
        .select(
            *CONTRACT_KEY,
            installment_no,
            add_months_stepwise(F.col("date_purch"), installment_no - 1).alias(
                "due_date"
            ),
            clamp(F.col("total") - (installment_no - 1) * amount, 0, amount).alias(
                "allocated"
            ),
            F.when(installment_no <= F.col("settled"), F.col("date_payment")).alias(
                "settled_on"
            ),
        )
        .withColumn("days_late", F.datediff("settled_on", "due_date"))
    )


def missed_month_streaks(
    plans: DataFrame, payments: DataFrame, report_date: date
) -> DataFrame:
    """Return the missed-month count and longest streak for each contract that missed a due month.

    A due month up to the report month is missed if it has no positive payment, even if prepaid.
    Streaks are the gaps between paid months, computed with array functions on one row per
    contract. Ties go to the earliest streak.
    """
    last_month = F.least(
        terms.last_due_month(), F.lit(month_index_of(report_date))
    ).cast("int")
    contracts = (
        terms.filter_usable_contracts(plans)
        .select(
            *CONTRACT_KEY,
            terms.purchase_month().alias("first"),
            last_month.alias("last"),
        )
        .filter("first <= last")
    )
    first_month = F.col("first")
    last_month = F.col("last")
    paid_months = F.filter(
        F.sequence(first_month, last_month), lambda month: has_month("months", month)
    )
    # Structs sort by negated length, then start, so the minimum is the longest, earliest gap.
    gaps = F.zip_with(
        F.array_prepend("paid", first_month - 1),
        F.array_append("paid", last_month + 1),
        lambda prev_month, next_month: F.struct(
            (prev_month + 1 - next_month).alias("negated_length"),
            (prev_month + 1).alias("start"),
        ),
    )
    periods = aggregate_payment_periods(payments.filter("payment > 0"))
    return (
        join_payment_aggregates(contracts, periods, months=collect_month_bitmaps())
        .withColumn("paid", paid_months)
        .withColumns(
            {
                "n_missed": last_month - first_month + 1 - F.array_size("paid"),
                "gap": F.array_min(gaps),
            }
        )
        .filter("n_missed > 0")
        .select(
            *CONTRACT_KEY,
            "n_missed",
            (-F.col("gap.negated_length")).alias("longest_streak"),
            month_start(F.col("gap.start")).alias("streak_start"),
        )
    )

"""Debt aging: contract positions as of a report date and their summary by status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_report_date, month_index_of
from tallyworks.functions.numbers import clip_negative_to_zero
from tallyworks.installments import terms
from tallyworks.installments.payments import (
    count_within_term,
    collect_month_bitmaps,
    aggregate_payment_periods,
    join_payment_aggregates,
)

# Aging buckets, by the number of overdue months.
AGING_BUCKETS = ("0", "1", "2", "3", "4plus")


def contract_positions(
    plans: DataFrame, payments: DataFrame, report_date: date
) -> DataFrame:
    """Compute each contract's status, arrears and aging bucket at the end of the report month.

    The report follows some non-obvious business rules:

    * Buckets count due months without a payment, regardless of amount. A partially paid contract
      can have debt in bucket 0, and one settled with a lump sum is overdue with no debt.
    * A contract with more paid months than due months has no bucket.
    * A contract with no payments has a null debt, the status `No debt` and no bucket.
    * Payments after the report date are included, and a later purchase has a negative amount due.
    """
    return positions_from_periods(
        plans, aggregate_payment_periods(payments), report_date
    )


def positions_from_periods(
    plans: DataFrame, periods: DataFrame, report_date: date
) -> DataFrame:
    """Compute `contract_positions` from the output of `aggregate_payment_periods`."""
    paid, due = F.col("paid"), F.col("due_amount")
    overdue_months = terms.due_count(report_date) - count_within_term("months")
    positions = (
        join_payment_aggregates(
            plans, periods, paid=F.sum("paid"), months=collect_month_bitmaps()
        )
        .withColumns(
            {
                "contract_amount": terms.contract_amount(),
                "due_amount": terms.due_amount(report_date),
                "bucket": F.least(
                    F.coalesce(overdue_months, F.lit(-1)), F.lit(len(AGING_BUCKETS) - 1)
                ),
            }
        )
        .withColumn("debt", clip_negative_to_zero(due - paid))
    )
    is_finished = terms.last_due_month() < month_index_of(report_date)
    return positions.select(
        *terms.CONTRACT_KEY,
        format_report_date("date_purch").alias("purchase_date"),
        F.col("qu_inst").alias("term_months"),
        terms.monthly_amount().alias("monthly_amount"),
        format_report_date(terms.last_due_date()).alias("last_due_date"),
        "contract_amount",
        "due_amount",
        "paid",
        "debt",
        F.when(is_finished, "Finished").otherwise("Actual").alias("contract_status"),
        F.when(paid < due, "Have a debt").otherwise("No debt").alias("debt_status"),
        (F.col("contract_amount") - due).alias("not_yet_due"),
        *(
            F.expr(f"if(bucket = {index}, {value}, 0)").alias(
                f"{prefix}_overdue_{name}"
            )
            for prefix, value in [("is", "1"), ("debt", "debt")]
            for index, name in enumerate(AGING_BUCKETS)
        ),
    )


def debt_aging_summary(
    plans: DataFrame, payments: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate `contract_positions` by contract status and debt status (at most four rows)."""
    return summarize_positions(contract_positions(plans, payments, report_date))


def summarize_positions(positions: DataFrame) -> DataFrame:
    """Compute `debt_aging_summary` from precomputed positions."""
    return positions.groupBy("contract_status", "debt_status").agg(
        *(
            F.sum(name).alias(name)
            for name in ["contract_amount", "due_amount", "paid"]
        ),
        F.count("*").alias("n_contracts"),
        *(F.sum(name).alias(name) for name in ["debt", "not_yet_due"]),
        *(
            F.sum(f"is_overdue_{name}").alias(f"n_overdue_{name}")
            for name in AGING_BUCKETS
        ),
        *(
            F.zeroifnull(F.sum(f"debt_overdue_{name}")).alias(f"debt_overdue_{name}")
            for name in AGING_BUCKETS
        ),
    )


def unaged_debt(plans: DataFrame, payments: DataFrame, report_date: date) -> DataFrame:
    """Sum the arrears that `contract_positions` assigns to no bucket, by merchant and `cause`.

    The cause is `never_paid` for contracts reported as `No debt` despite an amount due, and
    `no_bucket` for contracts in debt whose count of paid months maps to no bucket.
    """
    unpaid_amount = F.col("due_amount") - F.zeroifnull("paid")
    aged_debt = sum(F.zeroifnull(f"debt_overdue_{name}") for name in AGING_BUCKETS)
    cause = F.when(F.col("paid").isNull(), "never_paid").otherwise("no_bucket")
    return (
        contract_positions(plans, payments, report_date)
        .filter(unpaid_amount > aged_debt)
        .groupBy("merchant_id", cause.alias("cause"))
        .agg(F.count("*").alias("n_contracts"), F.sum(unpaid_amount).alias("debt"))
    )

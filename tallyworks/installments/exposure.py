"""Credit exposure by merchant and buyer as of a report date, and collection call lists.

Unlike the aging report, these reports treat a contract with no payments as owing the full amount
due.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import day_literal
from tallyworks.functions.numbers import clip_negative_to_zero
from tallyworks.installments.payments import join_payment_aggregates
from tallyworks.installments.terms import (
    contract_amount,
    due_amount,
    filter_usable_contracts,
)
from tallyworks.operators.groups import top_per_group
from tallyworks.operators.summaries import approx_percentiles, rollup_level

CALLS_PER_MERCHANT = 20


def contract_debts(
    plans: DataFrame, payments: DataFrame, report_date: date
) -> DataFrame:
    """Compute amounts due, paid and outstanding for usable contracts purchased by the report date.

    `debt` is the unpaid part of the amount due, and `balance` is the unpaid part of the contract
    amount. Both are floored at 0, so overpaying one contract never offsets another.
    """
    contracts = filter_usable_contracts(plans).filter(
        F.col("date_purch") <= day_literal(report_date)
    )
    last_payment = F.max(F.when(F.col("payment") > 0, F.col("date_payment")))
    paid = F.zeroifnull("paid")
    return join_payment_aggregates(
        contracts, payments, paid=F.sum("payment"), last_payment_date=last_payment
    ).withColumns(
        {
            "contract_amount": contract_amount(),
            "due_amount": due_amount(report_date),
            "paid": paid,
            "balance": clip_negative_to_zero(contract_amount() - paid),
            "debt": clip_negative_to_zero(due_amount(report_date) - paid),
        }
    )


def debt_by_merchant_and_period(debts: DataFrame) -> DataFrame:
    """Roll up `contract_debts` by merchant and purchase year, with subtotals and a grand total.

    `n_clients` is an exact distinct count at every level: a buyer with contracts in two years is
    counted once in the merchant subtotal and the grand total.
    """
    amount_cols = ["contract_amount", "due_amount", "paid", "debt"]
    totals = (
        debts.withColumn("purchase_year", F.year("date_purch"))
        .rollup("merchant_id", "purchase_year")
        .agg(
            F.count("*").alias("n_contracts"),
            F.count_if(F.col("debt") > 0).alias("n_in_debt"),
            F.count_distinct("client_id").alias("n_clients"),
            *(F.sum(name).alias(name) for name in amount_cols),
            rollup_level("year", "merchant", "total").alias("level"),
        )
    )
    return totals.select("level", *totals.columns[:-1])


def client_exposure(debts: DataFrame, buyers: DataFrame) -> DataFrame:
    """Aggregate `contract_debts` per buyer across merchants; unmatched buyers have a null name."""
    totals = (
        debts.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count("*").alias("n_contracts"),
            F.count_distinct("merchant_id").alias("n_merchants"),
            *(F.sum(name).alias(name) for name in ["paid", "balance", "debt"]),
        )
    )
    enriched = totals.join(buyers, "client_id", "left")
    return enriched.select("client_id", "client_name", *totals.columns[1:])


def collection_call_list(
    debts: DataFrame, buyers: DataFrame, top_n: int = CALLS_PER_MERCHANT
) -> DataFrame:
    """Return each merchant's `top_n` contracts by debt, breaking ties by lowest contract number."""
    order_by = [F.desc("debt"), "contract_number"]
    top_debts = top_per_group(
        debts.filter("debt > 0"), ["merchant_id"], order_by, top_n, "place"
    )
    return top_debts.join(buyers, "client_id", "left").select(
        "merchant_id",
        "place",
        "contract_number",
        "client_name",
        "debt",
        "last_payment_date",
    )


def approx_debt_quantiles(debts: DataFrame) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 of positive debts per merchant."""
    return approx_percentiles(
        debts.filter("debt > 0"), ["merchant_id"], "debt", [50, 90, 99]
    )

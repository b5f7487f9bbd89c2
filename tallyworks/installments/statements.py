"""Contract details, balances and statements that the contact center provides to buyers."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_report_date
from tallyworks.installments.dimensions import Dimensions
from tallyworks.installments.ledger import compute_ledger_spans, build_ledger_from_spans
from tallyworks.installments.payments import join_payment_aggregates
from tallyworks.installments.terms import (
    CONTRACT_KEY,
    contract_amount,
    due_amount,
    due_count,
    monthly_amount,
    filter_by_contract,
)
from tallyworks.operators.ordering import sort_report
from tallyworks.sources.workspace import materialize


def contract_details(
    plans: DataFrame, dimensions: Dimensions, report_date: date
) -> DataFrame:
    """Return each contract's merchant, buyer, product, terms and amount due by the report month.

    A null or unmatched dimension id yields a null name; the contract is never dropped.
    """
    return dimensions.join_to(plans).select(
        *CONTRACT_KEY,
        "merchant_name",
        "client_name",
        "brand_name",
        "phone_name",
        "color_name",
        F.col("qu_inst").alias("term_months"),
        monthly_amount().alias("monthly_amount"),
        format_report_date("date_purch").alias("purchase_date"),
        due_count(report_date).alias("due_count"),
        due_amount(report_date).alias("due_amount"),
    )


def contract_balance(
    plans: DataFrame, payments: DataFrame, report_date: date
) -> DataFrame:
    """Return each contract's total amount, amount paid, balance and arrears (negative if overpaid).

    All payments are included, even those after the report date. For a contract with no payments,
    `paid` and the columns derived from it are null rather than 0.
    """
    return join_payment_aggregates(plans, payments, paid=F.sum("payment")).select(
        *CONTRACT_KEY,
        contract_amount().alias("contract_amount"),
        "paid",
        (contract_amount() - F.col("paid")).alias("balance"),
        (due_amount(report_date) - F.col("paid")).alias("signed_debt"),
    )


def contract_statement(
    plans: DataFrame,
    payments: DataFrame,
    dimensions: Dimensions,
    merchant_id: int,
    contract_number: int,
    report_date: date,
) -> DataFrame:
    """Return one contract's sorted ledger, with its details and balance on every row.

    A contract with no ledger entries yields one row, and an unknown contract yields none. Each
    large table is scanned once with the id filters pushed down, so most of a table sorted by key
    is skipped.
    """
    # The two ids are the contract's primary key, so every input but payments has at most one row.
    plan = _materialize_single_row(
        filter_by_contract(plans, (merchant_id, contract_number))
    )
    contract_payments = materialize(
        filter_by_contract(payments, (merchant_id, contract_number)), "statement"
    )
    last_payment_date = F.max("date_payment").alias("date_payment")
    total_paid = F.sum("payment").alias("payment")
    payment_totals = _materialize_single_row(
        contract_payments.groupBy(*CONTRACT_KEY).agg(last_payment_date, total_paid)
    )

    client_ids = [row.client_id for row in plan.take(1)]
    buyer = dimensions.buyers.filter(F.col("client_id").isin(client_ids))
    details = contract_details(plan, replace(dimensions, buyers=buyer), report_date)
    header = details.join(
        contract_balance(plan, payment_totals, report_date), CONTRACT_KEY
    )
    spans = _materialize_single_row(compute_ledger_spans(plan, payment_totals))
    ledger = build_ledger_from_spans(spans, contract_payments)
    if spans.isEmpty():
        statement = header.unionByName(ledger.limit(0), allowMissingColumns=True)
    else:
        statement = ledger.join(F.broadcast(header), CONTRACT_KEY)
    columns = dict.fromkeys([*details.columns, *ledger.columns, *header.columns])
    sort_keys = [
        "due_year",
        "due_month",
        "payment_date",
        "paid_amount",
        F.desc("installment_amount"),
    ]
    return sort_report(statement.select(*columns), *sort_keys)


def _materialize_single_row(df: DataFrame) -> DataFrame:
    """Collect a DataFrame of at most one row so downstream query plans embed it as a constant."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)

"""Entry points for the stateless installment reports, taking a session and an input directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.installments import (
    aging,
    arrears,
    exposure,
    ledger,
    orphans,
    payments,
    punctuality,
    receipts,
    recovery,
    risk,
    segments,
    standing,
    statements,
    validation,
)
from tallyworks.installments.dimensions import Dimensions
from tallyworks.installments.terms import DEFAULT_REPORT_DATE, filter_by_contract
from tallyworks.sources.contract_index import read_indexed
from tallyworks.sources.inputs import read_input, read_inputs


def contract_details(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    contract: Sequence[int] = (),
    index_dir: str = "",
) -> DataFrame:
    """Return each contract's merchant, buyer, product, terms and amount due by the report month.

    Pass `contract` as (merchant id, contract number) to filter to one contract. An `index_dir`
    maintained by `update_contract_index` speeds up that lookup.
    """
    plans = filter_by_contract(
        read_indexed(spark, data_dir, index_dir, "installment_plan"), contract
    )
    dimensions = Dimensions.read(spark, data_dir, index_dir)
    return statements.contract_details(plans, dimensions, report_date)


def contract_balance(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    contract: Sequence[int] = (),
    index_dir: str = "",
) -> DataFrame:
    """Return each contract's value, amount paid, balance and arrears as of the report month.

    Pass `contract` as (merchant id, contract number) to filter to one contract. An `index_dir`
    maintained by `update_contract_index` speeds up that lookup.
    """
    return statements.contract_balance(
        *_read_fact_tables(spark, data_dir, contract, index_dir), report_date
    )


def single_contract_statement(
    spark: SparkSession,
    data_dir: str,
    merchant_id: int = 11,
    contract_number: int = 2222,
    report_date: date = DEFAULT_REPORT_DATE,
    index_dir: str = "",
) -> DataFrame:
    """Return the details, ledger and balance of a single contract.

    With an `index_dir` maintained by `update_contract_index`, only a few pages per table are read.
    """
    dimensions = Dimensions.read(spark, data_dir, index_dir)
    plans, payments_df = _read_fact_tables(spark, data_dir, index_dir=index_dir)
    return statements.contract_statement(
        plans, payments_df, dimensions, merchant_id, contract_number, report_date
    )


def contract_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date of each contract's ledger."""
    return ledger.contract_horizon(*_read_fact_tables(spark, data_dir))


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's monthly due dates and amounts, extended to its latest payment."""
    return ledger.installment_schedule(*_read_fact_tables(spark, data_dir))


def payment_ledger(
    spark: SparkSession,
    data_dir: str,
    contract: Sequence[int] = (),
    index_dir: str = "",
) -> DataFrame:
    """Return each contract's schedule with the payments made in each month.

    Pass `contract` as (merchant id, contract number) to filter to one contract. An `index_dir`
    maintained by `update_contract_index` speeds up that lookup.
    """
    return ledger.payment_ledger(
        *_read_fact_tables(spark, data_dir, contract, index_dir)
    )


def ledger_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments included in a contract's balance but not its ledger, with the reason."""
    return ledger.ledger_omissions(*_read_fact_tables(spark, data_dir))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid on each contract."""
    return payments.payment_totals(*_read_fact_tables(spark, data_dir))


def paid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months in which each contract received a payment, through its last due month."""
    return payments.paid_months(*_read_fact_tables(spark, data_dir))


def contract_positions(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each contract's status, arrears and aging bucket as of the report date."""
    return aging.contract_positions(*_read_fact_tables(spark, data_dir), report_date)


def debt_aging_summary(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Summarize contracts and debt in each aging bucket, by contract status and debt status."""
    return aging.debt_aging_summary(*_read_fact_tables(spark, data_dir), report_date)


def unaged_debt(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return debt at the report date that the aging buckets exclude, by merchant and cause."""
    return aging.unaged_debt(*_read_fact_tables(spark, data_dir), report_date)


def validate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts with unknown ids or unusable terms."""
    plans = read_input(spark, data_dir, "installment_plan")
    return validation.find_contract_violations(plans, Dimensions.read(spark, data_dir))


def debt_by_merchant_and_period(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return amounts due, paid and owed by merchant and purchase year, with subtotals."""
    return exposure.debt_by_merchant_and_period(
        _load_contract_debts(spark, data_dir, report_date)
    )


def client_exposure(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Summarize each buyer's contracts, remaining balance and arrears across all merchants."""
    buyers = read_input(spark, data_dir, "buyers")
    return exposure.client_exposure(
        _load_contract_debts(spark, data_dir, report_date), buyers
    )


def collection_call_list(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    per_merchant: int = exposure.CALLS_PER_MERCHANT,
) -> DataFrame:
    """Return each merchant's top contracts by arrears, to prioritize collection calls."""
    buyers = read_input(spark, data_dir, "buyers")
    return exposure.collection_call_list(
        _load_contract_debts(spark, data_dir, report_date), buyers, per_merchant
    )


def approx_debt_quantiles(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the approximate median and upper quantiles of arrears per merchant."""
    return exposure.approx_debt_quantiles(
        _load_contract_debts(spark, data_dir, report_date)
    )


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installment's settlement date and days late, allocating payments oldest first."""
    return punctuality.payment_allocation(*_read_fact_tables(spark, data_dir))


def missed_month_streaks(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each contract's longest streak of due months without a payment."""
    return punctuality.missed_month_streaks(
        *_read_fact_tables(spark, data_dir), report_date
    )


def arrears_roll_rates(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return contract transitions between arrears buckets from one month end to the next."""
    return arrears.arrears_roll_rates(
        _histories(spark, data_dir, report_date), report_date
    )


def arrears_projection(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    months: int = 12,
) -> DataFrame:
    """Project each arrears bucket's contracts over the coming months from historical roll rates."""
    return arrears.arrears_projection(
        _histories(spark, data_dir, report_date), report_date, months
    )


def vintage_curves(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return repayment and serious arrears by purchase-month cohort and contract age."""
    return arrears.vintage_curves(_histories(spark, data_dir, report_date), report_date)


def monthly_collections_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and received amounts per phone brand and month."""
    product_tables = read_inputs(spark, data_dir, "phones", "brands")
    return receipts.monthly_collections_by_brand(
        *_read_fact_tables(spark, data_dir), *product_tables
    )


def approx_paying_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying buyers per merchant and month, with totals."""
    return receipts.approx_paying_clients(*_read_fact_tables(spark, data_dir))


def default_risk_scores(
    spark: SparkSession,
    data_dir: str,
    first_day: date = risk.SCORED_PURCHASES[0],
    last_day: date = risk.SCORED_PURCHASES[1],
) -> DataFrame:
    """Score the default risk of contracts purchased in a date range, training on earlier ones."""
    phones = read_input(spark, data_dir, "phones")
    return risk.default_risk_scores(
        *_read_fact_tables(spark, data_dir), phones, (first_day, last_day)
    )


def payer_segments(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Cluster matured contracts into four segments by repayment behavior."""
    return segments.payer_segments(
        segments.build_repayment_features(
            *_read_fact_tables(spark, data_dir), report_date
        )
    )


def orphan_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments with a missing or wrong id to their most likely contract."""
    return orphans.orphan_payment_matches(*_read_fact_tables(spark, data_dir))


def recovery_forecast(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each open balance's forecast and actual recovery rate over the next three months."""
    return recovery.recovery_forecast(*_read_fact_tables(spark, data_dir), report_date)


def buyer_standing_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return what each buyer owed on earlier contracts as of the start of each purchase day."""
    return standing.standing_at_purchase(*_read_fact_tables(spark, data_dir))


def _read_fact_tables(
    spark: SparkSession,
    data_dir: str,
    contract: Sequence[int] = (),
    index_dir: str = "",
) -> list[DataFrame]:
    table_names = ["installment_plan", "payments"]
    tables = [read_indexed(spark, data_dir, index_dir, name) for name in table_names]
    return [filter_by_contract(df, contract) for df in tables]


def _load_contract_debts(
    spark: SparkSession, data_dir: str, report_date: date
) -> DataFrame:
    return exposure.contract_debts(*_read_fact_tables(spark, data_dir), report_date)


def _histories(spark: SparkSession, data_dir: str, report_date: date) -> DataFrame:
    return arrears.build_payment_histories(
        *_read_fact_tables(spark, data_dir), report_date
    )

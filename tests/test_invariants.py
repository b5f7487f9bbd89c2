"""Cross-job invariants that must hold for any input."""

import pytest
from pyspark.sql import functions as F

from tallyworks.epidemic.deltas import counter_deltas
from tallyworks.installments import queries
from tallyworks.installments.aging import AGING_BUCKETS
from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.properties import cleaning
from tallyworks.sources.inputs import read_input
from tests.support import assert_same_rows, rows_of


def test_deltas_sum_to_latest_counter_value(spark, awkward_dir):
    deltas_df = counter_deltas(
        read_input(spark, awkward_dir, "daily_vaccinations"), "total_boosters"
    )
    latest_value = F.max(F.struct("date", "total_boosters"))["total_boosters"]
    totals = rows_of(
        deltas_df.groupBy("location").agg(F.sum("new_boost_vacc"), latest_value)
    )
    assert totals and all(total == latest for _, total, latest in totals)


@pytest.mark.parametrize(
    "step",
    [
        cleaning.fill_missing_address,
        cleaning.normalize_vacancy_flag,
        cleaning.remove_duplicates,
    ],
)
def test_cleaning_is_idempotent_and_independent_of_partitioning(
    spark, awkward_dir, step
):
    sales_df = read_input(spark, awkward_dir, "property_sales")
    assert_same_rows(
        rows_of(step(step(sales_df.repartition(7)))), rows_of(step(sales_df))
    )


def test_ledger_and_omissions_sum_to_payment_totals(spark, awkward_dir):
    def sum_by_contract(df):
        totals_df = df.groupBy(*CONTRACT_KEY).agg(F.sum(df.columns[-1]).alias("total"))
        return rows_of(totals_df.filter("total <> 0"))

    ledger_df = queries.payment_ledger(spark, awkward_dir).select(
        *CONTRACT_KEY, "paid_amount"
    )
    omitted_df = queries.ledger_omissions(spark, awkward_dir).select(
        *CONTRACT_KEY, "omitted"
    )
    paid_df = queries.payment_totals(spark, awkward_dir)
    assert_same_rows(
        sum_by_contract(ledger_df.union(omitted_df)), sum_by_contract(paid_df)
    )


def test_aging_buckets_and_unaged_debt_sum_to_total_arrears(spark, awkward_dir):
    def sum_amount(job, amount_expr):
        return job(spark, awkward_dir).selectExpr(f"sum({amount_expr})").first()[0]

    aged_debt = sum_amount(
        queries.debt_aging_summary,
        " + ".join(f"debt_overdue_{x}" for x in AGING_BUCKETS),
    )
    total_arrears = sum_amount(
        queries.contract_positions, "greatest(due_amount - coalesce(paid, 0), 0)"
    )
    assert aged_debt + sum_amount(queries.unaged_debt, "debt") == total_arrears


@pytest.mark.parametrize("contract", [(11, 2200), (99, 2222), (2**40, 2259)])
def test_statement_matches_join_of_details_ledger_and_balance(
    spark, awkward_dir, contract
):
    statement_df = queries.single_contract_statement(spark, awkward_dir, *contract)
    joined_df = (
        queries.contract_details(spark, awkward_dir)
        .join(queries.payment_ledger(spark, awkward_dir), CONTRACT_KEY, "left")
        .join(queries.contract_balance(spark, awkward_dir), CONTRACT_KEY)
    )
    assert statement_df.columns == joined_df.columns
    assert_same_rows(
        rows_of(statement_df),
        [row for row in rows_of(joined_df) if row[:2] == contract],
    )

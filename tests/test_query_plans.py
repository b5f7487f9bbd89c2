"""Test sort order and physical plans, which row comparisons do not cover."""

import re
from datetime import date

import pytest

from tallyworks.catalog import discover_jobs
from tallyworks.epidemic.deltas import counter_deltas
from tallyworks.properties.cleaning import (
    clean_sales,
    rank_duplicates,
    remove_duplicates,
)
from tallyworks.sources.inputs import read_input, read_inputs
from tests.support import rows_of, settings

ASCENDING_SORT_KEYS = {
    "country_rows": ["location", "date"],
    "case_fatality_daily": ["location", "date"],
    "infection_rate_daily": ["location", "date"],
    "vaccination_coverage": ["continent", "location"],
    "deltas_for_locations": ["counter", "location", "date"],
    "vacancy_value_counts": ["n"],
    "payment_ledger": ["merchant_id", "contract_number", "due_year", "due_month"],
    "single_contract_statement": ["due_year", "due_month"],
}
DESCENDING_SORT_KEYS = {
    "peak_infection_by_location": "peak_cases_pct",
    "peak_deaths_by_country": "peak_deaths",
    "peak_deaths_by_continent": "peak_deaths",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_explain_output(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.concurrent
@pytest.mark.parametrize("name", ASCENDING_SORT_KEYS)
def test_reports_are_sorted_ascending(spark, awkward_dir, name):
    rows = discover_jobs()[name](spark, awkward_dir).collect()
    keys = [[row[column] for column in ASCENDING_SORT_KEYS[name]] for row in rows]
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize("name", DESCENDING_SORT_KEYS)
def test_rankings_are_sorted_descending_with_nulls_last(spark, awkward_dir, name):
    values = [
        value
        for (value,) in rows_of(
            discover_jobs()[name](spark, awkward_dir), DESCENDING_SORT_KEYS[name]
        )
    ]
    assert values == sorted(values, key=lambda value: (value is None, -(value or 0)))


def test_statement_pushes_down_buyer_filter_and_does_not_rescan_large_tables(
    spark, sample_dir, capsys
):
    plan = get_explain_output(
        discover_jobs()["single_contract_statement"](spark, sample_dir), capsys
    )
    assert re.search(r"buyers\.parquet\]\nPushedFilters: .*EqualTo\(client_id,", plan)
    assert "payments.parquet" not in plan and "installment_plan.parquet" not in plan


def test_month_end_reports_push_down_payment_date_filter(spark, sample_dir, capsys):
    plan = get_explain_output(
        discover_jobs()["vintage_curves"](spark, sample_dir, date(2019, 2, 3)), capsys
    )
    assert "LessThanOrEqual(date_payment,2019-02-28)" in plan


def test_debt_aging_scans_each_table_once_and_prunes_columns(spark, sample_dir, capsys):
    plan = get_explain_output(
        discover_jobs()["debt_aging_summary"](spark, sample_dir), capsys
    )
    assert len(re.findall("ReadSchema", plan)) == 2
    assert "booked_at" not in plan and "client_id" not in plan


def test_ledger_has_single_global_sort(spark, sample_dir, capsys):
    plan = get_explain_output(
        discover_jobs()["payment_ledger"](spark, sample_dir), capsys
    )
    assert plan.count("rangepartitioning") == 1


def test_rows_are_partially_deduplicated_before_shuffle(spark, sample_dir, capsys):
    plan = get_explain_output(
        remove_duplicates(read_input(spark, sample_dir, "property_sales")), capsys
    )
    assert "row_number(), 1, Partial" in plan


def test_lookup_joins_do_not_force_broadcast(spark, sample_dir, capsys):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_explain_output(
            discover_jobs()["contract_details"](spark, sample_dir), capsys
        )


def test_forecast_pushes_down_date_filter(spark, sample_dir, capsys):
    plan = get_explain_output(
        discover_jobs()["case_forecast"](spark, sample_dir), capsys
    )
    assert re.findall(r"PushedFilters: .*GreaterThan\(date,([-\d]+)", plan) == [
        "2021-12-19"
    ]


def test_tables_without_hot_keys_use_one_scan_and_one_shuffle(
    spark, sample_dir, capsys
):
    sales_df, vaccinations_df = read_inputs(
        spark, sample_dir, "property_sales", "daily_vaccinations"
    )
    for table, result_df in [
        ("payments", discover_jobs()["payment_ledger"](spark, sample_dir)),
        ("property_sales", rank_duplicates(sales_df)),
        ("property_sales", clean_sales(sales_df)),
        ("daily_vaccinations", counter_deltas(vaccinations_df, "total_boosters")),
    ]:
        plan = get_explain_output(result_df, capsys)
        assert (plan.count(f"{table}.parquet"), plan.count(") Exchange")) == (1, 1)


def test_statement_shuffle_count_and_omissions_scan_count(spark, sample_dir, capsys):
    statement_plan = get_explain_output(
        discover_jobs()["single_contract_statement"](spark, sample_dir), capsys
    )
    assert statement_plan.count(") Exchange") <= 3
    assert (
        get_explain_output(
            discover_jobs()["ledger_omissions"](spark, sample_dir), capsys
        ).count("ReadSchema")
        == 2
    )


@pytest.mark.parametrize(
    "name", ["contract_details", "payment_ledger", "contract_balance"]
)
def test_contract_filter_is_pushed_down_to_scans(spark, awkward_dir, capsys, name):
    contract_df = discover_jobs()[name](spark, awkward_dir, contract=(11, 2222))
    filters = re.findall(
        r"(?:payments|installment_plan)\.parquet\]\n(.*)",
        get_explain_output(contract_df, capsys),
    )
    predicates = ("EqualTo(merchant_id,11)", "EqualTo(contract_number,2222)")
    assert filters and all(
        predicate in pushed for pushed in filters for predicate in predicates
    )
    expected = [
        row
        for row in rows_of(discover_jobs()[name](spark, awkward_dir))
        if row[:2] == (11, 2222)
    ]
    assert expected and rows_of(contract_df) == expected

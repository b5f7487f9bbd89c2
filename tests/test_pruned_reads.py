"""Test data skipping and shuffle avoidance using query plans and event log metrics."""

import re
import sys
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyworks.catalog import discover_jobs
from tallyworks.functions.text import is_any_of, build_prefix_pushdown_filter
from tallyworks.installments.accounts import Accounts
from tallyworks.installments.terms import DEFAULT_REPORT_DATE, filter_by_contract
from tallyworks.plans.contract_lookups import update_contract_index
from tallyworks.plans.vaccination_tables import deltas_for_locations
from tallyworks.sources.contract_index import read_indexed
from tallyworks.sources.inputs import read_inputs
from tests.support import (
    add_input_file,
    assert_matches_sql,
    list_commit_files,
    finished_tasks,
    rows_of,
    settings,
    stopping_at_commit,
    write_inputs,
)


def get_explain_output(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def count_rows_read(tasks):
    return sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks)


def test_reading_stored_deltas_skips_most_row_groups(
    spark, tmp_path, event_log_dir, capsys
):
    # Synthetic readings for 200 locations over 100 days, with row groups scaled down to match.
    locations = [
        "China",
        "POLAND",
        *(f"{chr(65 + i % 26)}land {i}" for i in range(198)),
    ]
    counters = ["people_vaccinated", "people_fully_vaccinated", "total_boosters"]
    readings = [
        {
            "continent": "East",
            "location": location,
            "date": datetime(2021, 1, 1) + timedelta(day),
        }
        | dict.fromkeys(counters, str(day))
        for day in range(100)
        for location in locations
    ]
    data_dir = write_inputs(tmp_path / "in", daily_vaccinations=readings)
    output_dir = tmp_path / "out"
    with settings(spark, {"parquet.block.row.count.limit": "250"}):
        deltas_for_locations(spark, data_dir, str(output_dir))
    files = output_dir.glob("*/rows-*/*.parquet")
    assert (
        sum(pq.read_metadata(file).num_row_groups for file in files)
        >= 3 * len(readings) / 250
    )

    with finished_tasks(spark, event_log_dir) as tasks:
        deltas_df = deltas_for_locations(spark, data_dir, str(output_dir))
        pushed_filters = re.findall(
            "PushedFilters: (.*)", get_explain_output(deltas_df, capsys)
        )
        assert_matches_sql(deltas_df, data_dir, "deltas_for_locations")
    assert len(pushed_filters) == 3 and all(
        "StringStartsWith(location,POL)" in f for f in pushed_filters
    )
    assert count_rows_read(tasks) < 0.1 * 3 * len(readings)


@pytest.mark.parametrize(
    "names",
    [
        ["china", "Ukraine"],
        ["İzmir", "côte"],
        ["é"],
        [""],
        [],
        [f"{i}x" for i in range(300)],
    ],
)
def test_prefix_pushdown_filter_has_no_false_negatives(spark, names):
    spellings = [
        "cHiNa",
        "U\N{KELVIN SIGN}RAINE",
        "İZMIR",
        "i̇zmir",
        "CÔTE",
        "É",
        "",
        "17X",
    ]
    places_df = spark.sql(
        "SELECT explode(split(:all, ',')) AS place", {"all": ",".join(spellings)}
    )
    matches_df = places_df.select(
        is_any_of("place", names), build_prefix_pushdown_filter("place", names)
    )
    assert (True, False) not in rows_of(matches_df)
    assert bool(names) == ((True, True) in rows_of(matches_df))


def test_only_two_non_ascii_characters_lowercase_to_ascii():
    non_ascii_chars = [chr(code_point) for code_point in range(128, sys.maxunicode + 1)]
    assert [
        char.lower()[0] for char in non_ascii_chars if char.lower()[0].isascii()
    ] == ["i", "k"]


def test_bucketed_accounts_are_joined_without_an_exchange(spark, awkward_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        accounts = Accounts.of(
            *read_inputs(spark, awkward_dir, "installment_plan", "payments")
        )
        balances_df = accounts.balances(DEFAULT_REPORT_DATE)
        aging_df = accounts.aging_summary(DEFAULT_REPORT_DATE)
        for joined_df in (balances_df, accounts.spans()):
            plan = get_explain_output(joined_df, capsys)
            assert "SortMergeJoin" in plan and "Exchange" not in plan
        shuffle_keys = re.findall(
            r"hashpartitioning\((\w+)", get_explain_output(aging_df, capsys)
        )
        assert shuffle_keys == ["contract_status"]
        assert_matches_sql(balances_df, awkward_dir, "contract_balance")
        assert_matches_sql(aging_df, awkward_dir, "debt_aging_summary")

    files = [Path(file.removeprefix("file:")) for file in accounts.periods.inputFiles()]
    assert len(files) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    accounts.close()
    assert (
        not any(map(Path.exists, files))
        and spark.sql("SHOW TABLES LIKE 'buckets*'").isEmpty()
    )


def test_contract_statement_reads_small_fraction_of_index(
    spark, large_dir, tmp_path, event_log_dir
):
    row_counts = dict(rows_of(update_contract_index(spark, large_dir, str(tmp_path))))
    with finished_tasks(spark, event_log_dir) as tasks:
        statement_df = discover_jobs()["single_contract_statement"](
            spark, large_dir, index_dir=str(tmp_path)
        )
        assert_matches_sql(statement_df, large_dir, "single_contract_statement")
    assert count_rows_read(tasks) < 0.02 * row_counts["payments"]


def test_bloom_filters_skip_files_without_the_requested_contract(
    spark, tmp_path, event_log_dir
):
    def add_payments_file(parity):
        # Synthetic payments. Each file spans the full contract number range but holds only
        # the odd or the even numbers.
        base_payment = {
            "merchant_id": 11,
            "payment": 5,
            "booked_at": datetime(2020, 1, 1 + parity),
        }
        rows = [
            base_payment | {"contract_number": number}
            for number in range(parity, 3000, 2)
        ]
        add_input_file(data_dir, "payments", rows)

    terms = {"qu_inst": 3, "inst": 10, "date_purch": date(2020, 1, 1)}
    plans = [{"merchant_id": 11, "contract_number": 2222} | terms]
    data_dir = write_inputs(tmp_path / "in", installment_plan=plans)
    index_dir = str(tmp_path / "out")
    add_payments_file(1)
    update_contract_index(spark, data_dir, index_dir)
    with finished_tasks(spark, event_log_dir) as tasks:
        assert not filter_by_contract(
            read_indexed(spark, data_dir, index_dir, "payments"), (11, 2222)
        ).take(9)
    assert tasks and count_rows_read(tasks) == 0

    add_payments_file(0)
    with stopping_at_commit(1, published=True):
        update_contract_index(spark, data_dir, index_dir)
    counts_df = update_contract_index(spark, data_dir, index_dir)
    assert_matches_sql(counts_df, data_dir, "update_contract_index")
    assert len(list_commit_files(index_dir)) == 4
    balance_df = discover_jobs()["contract_balance"](
        spark, data_dir, contract=(11, 2222), index_dir=index_dir
    )
    assert rows_of(balance_df, "paid", "balance") == [(5, 25)]

"""Tests that archiving moves each row exactly once. All contracts and names are synthetic."""

from datetime import date, datetime

import duckdb
import pytest

from tallyworks.plans.archive import ArchiveTables, archive_settled_contracts
from tallyworks.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_commit_files,
    rows_of,
    stopping_at_commit,
    write_inputs,
)

# (contract number, client ID, purchase date, amount paid out of 200, payment booking time)
CONTRACTS = [
    (1, 1, date(2019, 2, 28), 200, datetime(2019, 4, 30, 23, 59)),
    (2, 2, date(2019, 3, 1), 200, datetime(2019, 4, 1)),
    (3, 3, date(2019, 1, 1), 200, datetime(2019, 2, 1)),
    (4, 3, date(2019, 1, 1), 199, datetime(2019, 2, 1)),
    (5, 4, date(2019, 1, 1), 200, datetime(2020, 5, 1)),
]
BUYERS = {1: "Early", 2: "Later", 3: "Owing", 4: "Busy", 5: "Idle"}


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    plans = []
    payments = [{"payment": 7, "booked_at": datetime(2018, 1, 1)}]
    for contract_number, client_id, purchase_date, amount_paid, booked_at in CONTRACTS:
        key = {"merchant_id": 1, "contract_number": contract_number}
        plans += [
            key
            | {
                "client_id": client_id,
                "date_purch": purchase_date,
                "qu_inst": 2,
                "inst": 100,
            }
        ]
        payments += [key | {"payment": amount_paid, "booked_at": booked_at}]
    buyers = [
        {"client_id": client_id, "client_name": name}
        for client_id, name in BUYERS.items()
    ]
    data_dir = tmp_path_factory.mktemp("store")
    return write_inputs(
        data_dir, installment_plan=plans, payments=payments, buyers=buyers
    )


def find_files_by_buyer_name(output_dir):
    """Map each buyer name found under `output_dir` to the Parquet files that contain it."""
    source = f"read_parquet('{output_dir}/**/*.parquet', union_by_name = true, filename = true)"
    query = f"SELECT client_name, list(filename) FROM {source} WHERE client_name > '' GROUP BY ALL"
    return dict(duckdb.sql(query).fetchall())


def test_single_run_leaves_no_files_containing_deleted_buyers(
    spark, store_dir, tmp_path
):
    result = archive_settled_contracts(spark, store_dir, str(tmp_path))
    assert_same_rows(
        rows_of(result.drop("merchant_id", "n_payments")),
        [
            (None, "live", False, 7, None),
            (1, "archive", True, 200, None),
            (2, "archive", True, 200, None),
            (3, "archive", True, 200, "Owing"),
            (4, "live", True, 199, "Owing"),
            (5, "live", True, 200, "Busy"),
        ],
    )
    assert find_files_by_buyer_name(tmp_path).keys() == {"Owing", "Busy", "Idle"}
    commits_before_rerun = list_commit_files(tmp_path)
    archive_settled_contracts(
        spark, store_dir, str(tmp_path), ["2020-04-30", "2019-12-31"]
    )
    assert list_commit_files(tmp_path) == commits_before_rerun


def test_later_run_logs_files_it_cannot_delete(spark, store_dir, tmp_path, caplog):
    archive_settled_contracts(spark, store_dir, str(tmp_path), [date(2019, 4, 30)])
    assert find_files_by_buyer_name(tmp_path).keys() == {
        "Later",
        "Owing",
        "Busy",
        "Idle",
    }
    result = archive_settled_contracts(
        spark, "not read again", str(tmp_path), ["2020-04-30"]
    )
    assert_matches_sql(result, store_dir, "archive_settled_contracts")
    (stale_dir,) = ArchiveTables.at(spark, str(tmp_path)).folders_to_erase()
    assert stale_dir in caplog.text
    assert all(
        stale_dir in path for path in find_files_by_buyer_name(tmp_path)["Later"]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("stop", [3, 4, 5, 6])
def test_interrupted_archive_resumes_with_later_cutoff(
    spark, store_dir, tmp_path, stop
):
    output_dir = str(tmp_path / "out")
    with stopping_at_commit(stop, published=True, within=output_dir):
        archive_settled_contracts(spark, store_dir, output_dir, ["2019-04-30"])
    result = archive_settled_contracts(spark, store_dir, output_dir, ["2020-04-30"])
    assert_matches_sql(result, store_dir, "archive_settled_contracts")
    tables = ArchiveTables.at(spark, output_dir)
    for name, live_table, archive_table in [
        ("installment_plan", tables.live_contracts, tables.archived_contracts),
        ("payments", tables.live_payments, tables.archived_payments),
    ]:
        combined_df = live_table.read().unionByName(archive_table.read())
        assert_same_rows(
            rows_of(combined_df), rows_of(read_input(spark, store_dir, name))
        )

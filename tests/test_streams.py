"""Test that streams match batch results regardless of micro-batching, restarts and crashes."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.catalog import discover_jobs
from tallyworks.sources.tables import Table
from tallyworks.streaming import match_state
from tallyworks.streaming.double_bookings import stream_double_booking_alerts
from tallyworks.streaming.epidemic_feeds import stream_vaccination_deltas
from tallyworks.streaming.first_payments import stream_first_payment_match
from tallyworks.streaming.property_feed import stream_clean_property_sales
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    add_input_file,
    assert_matches_sql,
    list_commit_files,
    rows_of,
    settings,
    stopping_at_commit,
    write_inputs,
)

# Job name -> (streaming source tables, number of tables written per micro-batch).
STREAMS = {
    "stream_weekly_continent_totals": (["daily_cases"], 1),
    "stream_vaccination_deltas": (["daily_vaccinations"], 2),
    "stream_clean_property_sales": (["property_sales"], 2),
    "stream_contract_balances": (["payments"], 1),
    "stream_daily_collections": (["payments"], 2),
    "stream_first_payment_match": (["installment_plan", "payments"], 1),
    "stream_double_booking_alerts": (["payments"], 2),
}


def get_io_dirs(base_dir):
    return str(base_dir / "in"), str(base_dir / "out")


@pytest.fixture
def folders(tmp_path):
    return get_io_dirs(tmp_path)


@pytest.fixture(autouse=True)
def patches_hold_each_key_once(monkeypatch):
    original_patch = Table.patch

    def patch_and_assert_unique_keys(table, rows, key, progress=None):
        original_patch(table, rows, key, progress)
        assert table.last_written().groupBy(key).count().filter("count > 1").isEmpty()

    monkeypatch.setattr(Table, "patch", patch_and_assert_unique_keys)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_one_record_per_output_file(spark, tmp_path, name):
    folders = get_io_dirs(tmp_path)
    (source_tables, _), tables = STREAMS[name], generate_edge_case_tables(seed=3)
    for table in ("installment_plan", "payments"):
        tables[table] = [
            row for row in tables[table] if row["contract_number"] in (2222, 2223)
        ]
    write_inputs(
        folders[0],
        **{table: tables[table] for table in tables if table not in source_tables},
    )
    for table in source_tables:
        add_input_file(folders[0], table, tables[table][:15])
        has_unique_key = table in ("property_sales", "installment_plan")
        add_input_file(
            folders[0], table, tables[table][15 if has_unique_key else 5 : 25]
        )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        assert_matches_sql(
            discover_jobs()[name](spark, *folders, files_per_batch=1), folders[0], name
        )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_crashes(
    spark, tmp_path, name
):
    (source_tables, writes_per_batch), job, tables = (
        STREAMS[name],
        discover_jobs()[name],
        generate_edge_case_tables(seed=2),
    )
    data_dir, output_dir = folders = get_io_dirs(tmp_path)
    write_inputs(
        data_dir,
        **{table: tables[table] for table in tables if table not in source_tables},
    )

    def add_input_slice(offset):
        for table in source_tables:
            add_input_file(data_dir, table, tables[table][offset::3])

    add_input_slice(0)
    assert_matches_sql(job(spark, *folders, files_per_batch=1), data_dir, name)

    add_input_slice(1)
    with stopping_at_commit(writes_per_batch, within=output_dir):
        job(spark, *folders)
    with stopping_at_commit(1, published=True, within=output_dir):
        job(spark, *folders)

    add_input_slice(2)
    job(spark, *folders)
    commit_files = list_commit_files(output_dir)
    assert len(commit_files) == 4 * writes_per_batch
    assert_matches_sql(job(spark, *folders), data_dir, name)
    assert list_commit_files(output_dir) == commit_files


def test_late_reading_rewrites_only_its_month_and_month_of_next_reading(spark, folders):
    def ingest(readings):
        base_row = {"continent": "East", "location": "Vexland"}
        rows = [
            base_row
            | {"date": datetime(2021, month, 9), "people_vaccinated": raw_value}
            for month, raw_value in readings.items()
        ]
        add_input_file(folders[0], "daily_vaccinations", rows)
        deltas = stream_vaccination_deltas(spark, *folders).collect()
        return {row.date.month: row.new_vacc for row in deltas}

    assert ingest({1: "4", 2: "10", 8: "50", 9: "45"}) == {1: 4, 2: 6, 8: 40, 9: -5}
    assert ingest({5: "35", 9: "7"}) == {1: 4, 2: 6, 5: 25, 8: 15, 9: -5}
    written_df = Table(
        spark, folders[1], "vaccination_deltas/first_doses"
    ).last_written()
    assert sorted(row.date.month for row in written_df.collect()) == [5, 8]


def test_later_sales_update_address_fill_and_deduplication_of_earlier_sale(
    spark, folders
):
    def ingest(unique_id, address, legal_reference):
        sale = {
            "unique_id": unique_id,
            "property_address": address,
            "legal_reference": legal_reference,
        }
        add_input_file(folders[0], "property_sales", [sale | {"parcel_id": "A"}])
        cleaned_df = stream_clean_property_sales(spark, *folders)
        return dict(rows_of(cleaned_df, "unique_id", "property_address"))

    assert ingest(5, None, "D1") == {5: None}
    assert ingest(7, "OAK", "D2") == {5: "OAK", 7: "OAK"}
    assert ingest(1, "OAK", "D1") == {1: "OAK", 7: "OAK"}
    assert ingest(9, "ELM", "D3") == {1: "OAK", 5: "ELM", 7: "OAK", 9: "ELM"}


def test_late_booking_merges_two_sessions(spark, folders):
    def ingest(*times):
        booking = {"merchant_id": 1, "contract_number": 1, "payment": 100}
        rows = [booking | {"booked_at": datetime(2020, 1, 1, *time)} for time in times]
        add_input_file(folders[0], "payments", rows)
        alerts = stream_double_booking_alerts(spark, *folders).collect()
        return {
            f"{start:%H:%M}-{end:%H:%M}": row_count
            for *_, start, end, row_count in alerts
        }

    assert ingest((9, 0), (9, 10), (10, 10), (10, 10)) == {
        "09:00-09:10": 2,
        "10:10-10:10": 2,
    }
    assert ingest((9, 40), (10, 41)) == {"09:00-10:10": 5}
    assert ingest((8, 30), (9, 0)) == {"08:30-10:10": 7}
    assert ingest((8, 30)) == {"08:30-10:10": 8}


def test_session_can_span_month_boundary(spark, folders):
    def ingest(*minute_offsets):
        booking = {"merchant_id": 1, "contract_number": 1, "payment": 100}
        times = (
            datetime(2020, 2, 1) + timedelta(minutes=offset)
            for offset in minute_offsets
        )
        add_input_file(
            folders[0], "payments", [booking | {"booked_at": time} for time in times]
        )
        return sorted(rows_of(stream_double_booking_alerts(spark, *folders), "n_rows"))

    assert ingest(-40, -20, 20, 45, 70) == [(2,), (3,)]
    assert ingest(0) == [(6,)]
    assert ingest(95) == [(7,)]


def test_payment_is_buffered_until_its_contract_arrives(spark, folders):
    contract_key = {"merchant_id": 1, "contract_number": 1}

    def ingest(table, **row):
        add_input_file(folders[0], table, [contract_key | row])
        return rows_of(stream_first_payment_match(spark, *folders), "paid", "status")

    def get_buffered_amounts():
        state_df = spark.read.format("statestore").load(
            f"{folders[1]}/first_payments/checkpoint"
        )
        return state_df.first().value.groupState.waiting_amount

    write_inputs(folders[0])
    assert ingest("payments", date_payment=date(2020, 1, 1), payment=60) == []
    assert get_buffered_amounts() == [60]
    assert ingest("installment_plan", date_purch=date(2020, 1, 31), inst=100) == [
        (60, "partial")
    ]
    assert get_buffered_amounts() == []
    assert ingest("payments", date_payment=date(2020, 3, 2), payment=40) == [
        (60, "partial")
    ]
    assert ingest("payments", date_payment=date(2020, 3, 1), payment=40) == [
        (100, "paid")
    ]


@pytest.mark.parametrize("batch_rows", [7000, 700_000])
def test_payment_pre_aggregation_uses_bounded_memory(batch_rows):
    # Synthetic payments of 3 each: every other row shares one hot key; the rest have unique keys.
    blocks = np.arange(700_001) % 2 * np.arange(700_001)
    columns = dict.fromkeys(match_state.EVENT_COLUMNS, np.zeros_like(blocks))
    payments = pa.table(columns | {"block": blocks, "amount": np.full_like(blocks, 3)})
    baseline_bytes = pa.total_allocated_bytes()
    totals = Counter()
    for partial_sums in match_state.combine(iter(payments.to_batches(batch_rows))):
        assert pa.total_allocated_bytes() - baseline_bytes < 5_000_000
        totals.update(
            rows=len(partial_sums), paid=partial_sums["amount"].to_numpy().sum()
        )
    assert totals["paid"] == 3 * len(payments) and 350_000 < totals["rows"] < 350_100

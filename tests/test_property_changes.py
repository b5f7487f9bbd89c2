"""Tests for incremental updates to the cleaned sales. All sales and export lines are synthetic."""

import random
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyworks.plans import property_changes
from tallyworks.plans.property_changes import (
    property_change_feed,
    property_refresh_run,
)
from tallyworks.sources.tables import Table
from tests.support import (
    add_input_file,
    assert_matches_sql,
    assert_same_rows,
    list_commit_files,
    rows_of,
    stopping_at_commit,
    write_inputs,
)


def make_sale(unique_id, parcel_id, address, deed):
    base_fields = {
        "unique_id": unique_id,
        "parcel_id": parcel_id,
        "property_address": address,
    }
    return base_fields | {
        "legal_reference": deed,
        "sale_date": datetime(2019, 4, 9),
        "bedrooms": 3,
    }


def make_export_line(line_id, file_name, unique_id, parcel_id, address, deed):
    line_text = f"{unique_id},{parcel_id or ''},{address or ''},2019-04-09,,{deed},,,"
    return {"line_id": line_id, "file_name": file_name, "line_text": line_text}


def make_high_collision_tables(deliveries):
    """Generate low-cardinality data, so most lines backfill, supersede or restore other sales."""
    rng = random.Random(deliveries)

    def sample_fields():
        parcel_id = rng.choice([None, *"ABCDEFGH"])
        return (
            parcel_id,
            rng.choice([None, None, None, "ASH", "ELM", "OAK"]),
            rng.choice("12"),
        )

    sales = [make_sale(unique_id, *sample_fields()) for unique_id in range(20)]
    # Line ID ranges overlap across files, so lines may arrive out of order.
    line_ids = sorted(
        range(3 * deliveries), key=lambda line_id: line_id + rng.uniform(0, 9)
    )
    lines = [
        make_export_line(line_id, f"{i // 3}.csv", rng.randrange(28), *sample_fields())
        for i, line_id in enumerate(line_ids)
    ]
    return sales, lines


def test_changes_propagate_to_sales_not_in_delivery(spark, tmp_path):
    sales = [
        make_sale(1, "A", "OAK", "D1"),
        make_sale(2, "A", None, "D1"),
        make_sale(3, "B", None, "D2"),
    ]
    lines = [
        make_export_line(1, "moves the donor", 1, "B", "OAK", "D1"),
        make_export_line(2, "changes nothing", 1, "B", "OAK", "D1"),
        {"line_id": 3, "file_name": "changes nothing", "line_text": "broken"},
        make_export_line(4, "displaces", 0, "B", "OAK", "D2"),
    ]
    data_dir = write_inputs(tmp_path, property_sales=sales, deed_export_lines=lines)
    columns = [
        "delivery_no",
        "unique_id",
        "change",
        "parcel_id",
        "property_split_address",
    ]
    assert sorted(
        rows_of(property_change_feed(spark, data_dir), *columns, "bedrooms")
    ) == [
        (1, 1, "update", "B", "OAK", 3),
        (1, 2, "insert", "A", None, 3),
        (1, 3, "update", "B", "OAK", 3),
        (3, 0, "insert", "B", "OAK", None),
        (3, 3, "delete", "B", "OAK", 3),
    ]


def test_processes_hundreds_of_deliveries_in_one_pass(spark, tmp_path):
    sales, lines = make_high_collision_tables(deliveries=200)
    # Add two parcels that are rarely updated, with updates at epoch boundaries.
    sales += [
        make_sale(100, "Y", "OAK", "D1"),
        make_sale(101, "Y", None, "D2"),
        make_sale(102, "Z", None, "D3"),
    ]
    sorted_lines = sorted(lines, key=lambda row: row["line_id"])
    file_names = list(dict.fromkeys(row["file_name"] for row in sorted_lines))
    for delivery_no, parcel_id in {63: "Z", 64: "Y", 190: "Z"}.items():
        lines.append(
            make_export_line(
                1000 + delivery_no,
                file_names[delivery_no - 1],
                100,
                parcel_id,
                "ELM",
                "D1",
            )
        )
    data_dir = write_inputs(
        tmp_path / "in", property_sales=sales, deed_export_lines=lines
    )
    feed_df = property_change_feed(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(feed_df, data_dir, "property_change_feed")
    assert len(list_commit_files(tmp_path / "out/property_changes/changes")) == 1


def test_deliveries_over_limit_are_processed_in_next_pass(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(property_changes, "DELIVERIES_PER_PASS", 64)
    sales, lines = make_high_collision_tables(deliveries=70)
    data_dir = write_inputs(tmp_path, property_sales=sales, deed_export_lines=lines)
    assert_matches_sql(
        property_change_feed(spark, data_dir), data_dir, "property_change_feed"
    )


def test_reverting_correction_after_interrupted_run_restores_original_rows(
    spark, tmp_path
):
    sales = [make_sale(1, "A", "OAK", "D1"), make_sale(2, "A", None, "D2")]
    output_dir = str(tmp_path / "out")
    data_dir = write_inputs(tmp_path / "in", property_sales=sales)
    original_rows = rows_of(property_refresh_run(spark, data_dir, output_dir))
    lines = [
        make_export_line(1, "a", 1, "A", "ELM", "D1"),
        make_export_line(2, "b", 1, "A", "OAK", "D1"),
    ]
    add_input_file(data_dir, "deed_export_lines", lines)
    with stopping_at_commit(2):
        property_refresh_run(spark, data_dir, output_dir)
    published = duckdb.sql(
        f"SELECT property_split_address FROM '{output_dir}/refreshed_sales/*.parquet'"
    )
    assert published.fetchall() == [("ELM",)] * 2
    assert_same_rows(
        rows_of(property_refresh_run(spark, data_dir, output_dir, deliveries=1)),
        original_rows,
    )

"""Check near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections import defaultdict
from datetime import datetime

import pytest

from tallyworks.properties.near_duplicates import find_near_duplicate_sales
from tallyworks.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    edit_distance,
    finished_tasks,
    make_input_df,
    rows_of,
    write_inputs,
)


def brute_force_matches(sales_df):
    def normalize_address(sale):
        return re.sub(" +", " ", sale.property_address.upper()).strip(" ")

    def get_raw_fields(sale):
        return sale.property_address, sale.sale_date, sale.legal_reference

    blocks = defaultdict(list)
    required_cols = ["parcel_id", "sale_price", "sale_date", "property_address"]
    for sale in sales_df.dropna(subset=required_cols).orderBy("unique_id").collect():
        candidates = blocks[sale.parcel_id, sale.sale_price, sale.sale_date.date()]
        for candidate in candidates:
            distance = edit_distance(
                normalize_address(sale), normalize_address(candidate)
            )
            if distance <= 2 and get_raw_fields(sale) != get_raw_fields(candidate):
                yield sale.unique_id, candidate.unique_id, distance
                break
        candidates.append(sale)


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_near_duplicates_match_brute_force(spark, request, inputs):
    sales_df = read_input(spark, request.getfixturevalue(inputs), "property_sales")
    assert_same_rows(
        rows_of(find_near_duplicate_sales(sales_df)),
        list(brute_force_matches(sales_df)),
    )


def test_large_block_of_similar_addresses_matches_brute_force(spark):
    # Synthetic addresses that differ only by unit number.
    sale = {"parcel_id": "T", "sale_price": 9000.0, "sale_date": datetime(2019, 1, 1)}
    rows = [
        sale | {"unique_id": i, "property_address": f"1 VEX PLZ {i**3 % 30011}, X"}
        for i in range(250)
    ]
    sales_df = make_input_df(
        spark, "property_sales", rows + [row | {"unique_id": -1} for row in rows[-1:]]
    )
    assert_same_rows(
        rows_of(find_near_duplicate_sales(sales_df)),
        list(brute_force_matches(sales_df)),
    )


def test_address_characters_are_not_collected_to_driver(spark, tmp_path, event_log_dir):
    # Synthetic sales, each duplicated with a typo.
    sale = {"sale_price": 9000.0, "sale_date": datetime(2019, 1, 1)}
    parcel_addresses = [
        (f"P{i}", f"{i} {name} RD, VEXTON")
        for i in range(2000)
        for name in ("OAK", "OK")
    ]
    rows = [
        sale | {"unique_id": i, "parcel_id": parcel_id, "property_address": address}
        for i, (parcel_id, address) in enumerate(parcel_addresses)
    ]
    sales_df = read_input(
        spark, write_inputs(tmp_path, property_sales=rows), "property_sales"
    )
    with finished_tasks(spark, event_log_dir) as tasks:
        matches = rows_of(find_near_duplicate_sales(sales_df))
    assert_same_rows(matches, [(i + 1, i, 1) for i in range(0, len(rows), 2)])
    assert max(metrics["Result Size"] for _, metrics in tasks) < 300_000

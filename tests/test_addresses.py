"""Tests for address standardization. All addresses are synthetic; many have deliberate typos."""

import itertools
import random

import pytest

from tallyworks.properties.addresses import standardize_addresses
from tallyworks.sources.inputs import read_input
from tests.support import finished_tasks, make_input_df, rows_of

ADDRESS_COMPONENTS = ["house_number", "street", "unit", "city", "state"]
EXPECTED_PARSES = {
    "12 ELM ST, VEXTON": ("12", "ELM ST", None, "VEXTON", None),
    " 12  Elm  Street , Vexton ": ("12", "ELM ST", None, "VEXTON", None),
    "12 ELM ST VEXTON": ("12", "ELM ST", None, "VEXTON", None),
    "12 ELM ST VEXTON QX 37000": ("12", "ELM ST", None, "VEXTON", "QX"),
    "12 ELM ST": ("12", "ELM ST", None, None, None),
    "12 ELM ST,,QX.": ("12", "ELM ST", None, None, "QX"),
    "12 ELM ST, UNIT 4, OLD VEXTON, QX": ("12", "ELM ST", "4", "OLD VEXTON", "QX"),
    "12 ELM ST APT. 4B OLD VEXTON": ("12", "ELM ST", "4B", "OLD VEXTON", None),
    "12 ELM ST #4": ("12", "ELM ST", "4", None, None),
    "SUITE C, 12A ELM ST, VEXTON": ("12A", "ELM ST", "C", "VEXTON", None),
    "7 N. ST. VEX RD, MT. ÖRRA": ("7", "N ST VEX RD", None, "MT ÖRRA", None),
    "7 North Saint Vex Road Mount Örra": ("7", "N ST VEX RD", None, "MT ÖRRA", None),
    "7 WEST AVE, VEXTON": ("7", "WEST AVE", None, "VEXTON", None),
    "7 WEST AVE VEXTON": ("7", "WEST AVE", None, "VEXTON", None),
    "7 STEW LN, VEXTON": ("7", "STEW LN", None, "VEXTON", None),
    "7 5TH AVENUE NORTH, VEXTON": ("7", "5TH AVE N", None, "VEXTON", None),
    "7 5TH AVE NW": ("7", "5TH AVE NW", None, None, None),
    "7 1/2 BROADWALK, VEXTON": ("7 1/2", "BROADWALK", None, "VEXTON", None),
    "VEX HOLDINGS, 12 ELM ST, VEXTON, QX": ("12", "ELM ST", None, "VEXTON", "QX"),
    "P.O. BOX 9, VEXTON, QX": (None, "P O BOX 9", None, "VEXTON", "QX"),
    "VEXTON, QX": (None, None, None, "VEXTON", "QX"),
    f'12 ELM ST "{"REMARK, " * 5000}", VEXTON': ("12", "ELM ST", None, "VEXTON", None),
    f"C/O {'NAME ' * 5000}12 ELM ST, VEXTON, QX": (
        "12",
        "ELM ST",
        None,
        "VEXTON",
        "QX",
    ),
    "904 MAIN ST (APT 3), VEXTON": ("904", "MAIN ST", "3", "VEXTON", None),
    "904 MAIN ST (Apt. 4), VEXTON": ("904", "MAIN ST", "4", "VEXTON", None),
    '904 MAIN ST "REAR, UNIT C" VEXTON': ("904", "MAIN ST", "C", "VEXTON", None),
    "904 MAIN ST (SEE DEED #3), VEXTON": ("904", "MAIN ST", None, "VEXTON", None),
    "12 OAK ST, VEXTON, 37201": ("12", "OAK ST", None, "VEXTON", None),
    "12 OAK ST VEXTON 37201-0001": ("12", "OAK ST", None, "VEXTON", None),
    "12 OAK ST, 37201": ("12", "OAK ST", None, None, None),
    "12 OAK ST, VEXTON, 37201, QX": ("12", "OAK ST", None, "VEXTON", "QX"),
    "12345 OAK ST APT 37201, VEXTON": ("12345", "OAK ST", "37201", "VEXTON", None),
    "VEXTON, 37201": (None, None, None, "VEXTON", None),
    " , ": (None, None, None, None, None),
}


def make_sales_with_addresses(spark, addresses):
    rows = [
        {"unique_id": unique_id, "parcel_id": parcel_id, "property_address": address}
        for unique_id, (parcel_id, address) in enumerate(addresses)
    ]
    return make_input_df(spark, "property_sales", rows)


def test_parses_address_components(spark):
    result = standardize_addresses(
        make_sales_with_addresses(spark, [(None, text) for text in EXPECTED_PARSES])
    )
    assert {
        row[0]: row[1:] for row in rows_of(result, "raw_address", *ADDRESS_COMPONENTS)
    } == EXPECTED_PARSES


def test_extracts_remarks_and_postal_codes_into_separate_columns(spark):
    addresses = [
        "9 ELM ST (rear, apt 3) (as is), X 37201",
        "9 ELM ST #4 (APT 3), X",
        "9 ELM ST, X",
    ]
    result = standardize_addresses(
        make_sales_with_addresses(spark, [("A", text) for text in addresses])
    )
    assert rows_of(
        result.orderBy("unique_id"), "canonical_address", "postal_code", "remarks"
    ) == [
        ("9 ELM ST UNIT 3, X", "37201", "REAR, AS IS"),
        ("9 ELM ST UNIT 4, X", None, "APT 3"),
        ("9 ELM ST, X", None, None),
    ]


def test_repairs_addresses_from_other_records_of_same_property(spark):
    records = [("A", "5 QUORA RD, X"), ("A", "5 QUORA RD, X"), ("A", "5 QOURA RD,")]
    records += [
        ("A", "5 ELM ST,"),
        ("A", "6 QUORA RD,"),
        ("B", "5 QUORA RD,"),
        ("B", "9 ELM ST Y"),
    ]
    result = standardize_addresses(make_sales_with_addresses(spark, records)).orderBy(
        "unique_id"
    )
    assert rows_of(result, "canonical_address", "repairs")[2:] == [
        ("5 QUORA RD, X", "street,city"),
        ("5 ELM ST", None),
        ("6 QUORA RD", None),
        ("5 QUORA RD", None),
        ("9 ELM ST, Y", "comma"),
    ]


def test_corrects_injected_typos_and_preserves_valid_addresses(spark):
    rng = random.Random(7)
    syllables = map(
        str.split, ["BEL COR DUN FAR GLEN HAZ", "AM IR OL UD", "ETH INE OVA"]
    )
    names = ["".join(parts) for parts in itertools.product(*syllables)]

    def add_typo(word):
        i = rng.randrange(len(word) - 1)
        replacement = rng.choice(
            [word[i], word[i : i + 2][::-1], f"{word[i]}Z{word[i + 1]}"]
        )
        return word[:i] + replacement + word[i + 2 :]

    ground_truth, raw_addresses = [], []
    for number in range(1, 2001):
        name = rng.choice(names)
        city = rng.choice(["VEXTON", "OLD QUORRA", "MYLBURY"])
        ground_truth.append(f"{number} {name} RD, {city}")
        corrupted = [
            f"{add_typo(name)} RD, {city}",
            f"{name} RD, {add_typo(city)}",
            f"{name} Road {city}",
        ]
        raw_addresses.append(
            f"{number} {rng.choice(corrupted)}"
            if number % 16 == 0
            else ground_truth[-1]
        )

    result = standardize_addresses(
        make_sales_with_addresses(spark, zip(ground_truth, raw_addresses))
    ).orderBy("unique_id")
    outcomes = list(
        zip(
            raw_addresses,
            ground_truth,
            rows_of(result, "canonical_address"),
            strict=True,
        )
    )
    assert all(
        actual == expected for raw, expected, (actual,) in outcomes if raw == expected
    )
    corrected = [
        actual == expected for raw, expected, (actual,) in outcomes if raw != expected
    ]
    assert sum(corrected) >= 0.95 * len(corrected)


@pytest.mark.concurrent
@pytest.mark.parametrize("size", [5000, 200_000])
def test_corrects_same_typo_rate_at_any_dataset_size(spark, size):
    city_expr = (
        "CASE id % 100 WHEN 7 THEN 'VEXOTN' WHEN 8 THEN 'VAXTON' ELSE 'VEXTON' END"
    )
    sales_df = spark.range(size).selectExpr(
        "id AS unique_id",
        "string(id) AS parcel_id",
        f"concat(id % 997, ' ELM ST, ', {city_expr}) AS property_address",
        "string(NULL) AS owner_address",
    )
    assert rows_of(standardize_addresses(sales_df).groupBy("city").count()) == [
        ("VEXTON", size)
    ]


def test_corrects_short_street_names_and_types_within_city_without_losing_text(spark):
    valid = [
        f"{n} {name} ST, VEXTON" for n in range(300) for name in ("OAK", "MAIN", "HILL")
    ]
    valid += [
        "7 MILL RD, QUORRA",
        "7 MILL ST, QUORRA",
        "7 MILL RD, VEXTON",
        "7 MAIN CT, VEXTON",
    ]
    valid += ["904 MAIN ST, BLDG 2, VEXTON", "904 MAIN ST, BLDG 3, REAR, VEXTON"]
    typos = {
        "OKA ST": "OAK ST",
        "MAN ST": "MAIN ST",
        "MAIN STRET": "MAIN ST",
        "OAK TS": "OAK ST",
    }
    expected = {
        f"5 {typo}, VEXTON": f"5 {street}, VEXTON" for typo, street in typos.items()
    }
    expected |= dict(zip(valid, valid))
    result = standardize_addresses(
        make_sales_with_addresses(spark, zip(expected, expected))
    )
    assert dict(rows_of(result, "raw_address", "canonical_address")) == expected


@pytest.mark.parametrize("inputs", ["awkward_dir", "empty_dir"])
def test_returns_one_row_per_address(spark, request, inputs):
    sales_df = read_input(spark, request.getfixturevalue(inputs), "property_sales")
    expected = [
        (sale.unique_id, kind, sale[f"{kind}_address"])
        for sale in sales_df.collect()
        for kind in ("owner", "property")
        if sale[f"{kind}_address"] is not None
    ]
    result = rows_of(
        standardize_addresses(sales_df), "unique_id", "address_kind", "raw_address"
    )
    assert sorted(result) == sorted(expected)


def test_street_name_characters_are_not_collected_to_driver(spark, event_log_dir):
    rng = random.Random(1)
    streets = [
        "".join(rng.choices("BCDFGHKLMPQVXZ", k=14)) + " RD" for _ in range(3000)
    ]
    sales_df = make_sales_with_addresses(
        spark, [(street, f"1 {street}, VEXTON") for street in streets]
    )
    with finished_tasks(spark, event_log_dir) as tasks:
        actual = rows_of(standardize_addresses(sales_df), "street")
    assert sorted(street for (street,) in actual) == sorted(streets)
    assert max(metrics["Result Size"] for _, metrics in tasks) < 300_000

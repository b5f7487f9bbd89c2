"""Hand-computed examples of the cleaning rules, using synthetic sales and export lines."""

from datetime import datetime

from tallyworks.properties import audit, cleaning
from tallyworks.properties.prices import parcel_price_shares
from tallyworks.sources.deed_exports import parse_export_lines
from tests.support import make_input_df, rows_of

COLUMNS = [
    "unique_id",
    "parcel_id",
    "legal_reference",
    "property_address",
    "sold_as_vacant",
]
SALES = [
    dict(zip(COLUMNS, values))
    for values in [
        (1, "A", "L1", "1 ELM ST, X", "Y"),
        (2, "A", "L1", None, "N"),
        (3, "A", "L3", "9 OAK AVE, UNIT 2, X", "Yes"),
        (4, "B", "L4", None, "No"),
        (5, "B", "L4", None, "No"),
        (6, None, "L6", "NO COMMA", None),
        (7, None, "L7", None, None),
    ]
]


def test_deduplication_runs_after_address_fill_and_is_null_safe(spark):
    cleaned_df = cleaning.clean_sales(
        make_input_df(spark, "property_sales", SALES)
    ).orderBy("unique_id")
    columns = [
        "unique_id",
        "property_split_address",
        "property_split_city",
        "sold_as_vacant",
    ]
    assert rows_of(cleaned_df, *columns) == [
        (1, "1 ELM ST", " X", "Yes"),
        (3, "9 OAK AVE", " UNIT 2, X", "Yes"),
        (4, None, None, "No"),
        (6, "NO COMMA", None, None),
        (7, None, None, None),
    ]


def test_address_fill_candidates_and_vacancy_value_counts(spark):
    sales_df = make_input_df(spark, "property_sales", SALES)
    pairs = rows_of(
        cleaning.address_fill_candidates(sales_df), "unique_id", "donor_unique_id"
    )
    assert sorted(pairs) == [(2, 1), (2, 3), (4, 5), (5, 4)]
    counts = dict(rows_of(audit.vacancy_value_counts(sales_df)))
    assert counts == {None: 0, "Y": 1, "N": 1, "Yes": 1, "No": 2}


def test_splits_owner_address_from_right_on_commas_and_periods(spark):
    expected = {
        "1 ELM ST, X, QX": ("1 ELM ST", " X", " QX"),
        "X, QX": (None, "X", " QX"),
        "1 ELM ST,,QX": ("1 ELM ST", None, "QX"),
        "12 ST. VEX RD, X, QX": (" VEX RD", " X", " QX"),
        "1 ELM ST, X, QX.": (" X", " QX", None),
        "1 N. ST. VEX RD, X, QX": (None, None, None),
    }
    sales_df = make_input_df(
        spark, "property_sales", [{"owner_address": address} for address in expected]
    )
    split_df = cleaning.split_owner_address(sales_df.select("owner_address"))
    assert {row[0]: row[1:] for row in rows_of(split_df)} == expected


def test_unclosed_quote_rejects_only_its_line_and_long_fields_are_not_truncated(spark):
    long_text = 'a "b", ' * 20_000
    escaped_text = long_text.replace('"', '""')
    raw_lines = [
        f'1,P,"{escaped_text}',
        f'2,P,"{escaped_text}","April 9, 2019","$125,800.50",,"", x ,',
    ]
    lines_df = make_input_df(
        spark, "deed_export_lines", [{"line_text": line} for line in raw_lines]
    )
    assert rows_of(parse_export_lines(lines_df).drop(*lines_df.columns)) == [
        ("rejected", *[None] * 9),
        (
            "loaded",
            2,
            "P",
            long_text,
            datetime(2019, 4, 9),
            125800.5,
            None,
            None,
            " x ",
            None,
        ),
    ]


def test_parcel_shares_sum_to_deed_price_with_duplicates_and_null_parcels(spark):
    records = [
        ("D", "A", 900.0),
        ("D", "A", 900.0),
        ("D", "B", None),
        ("D", None, 900.0),
    ]
    records += [
        ("D", None, 900.0),
        ("", "A", 50.0),
        ("", "A", 70.0),
        (None, None, None),
    ]
    columns = ["unique_id", "legal_reference", "parcel_id", "sale_price"]
    sales = [
        dict(zip(columns, (unique_id, *record)))
        for unique_id, record in enumerate(records)
    ]
    shares_df = parcel_price_shares(make_input_df(spark, "property_sales", sales))
    expected = {0: 300.0, 2: 300.0, 3: 300.0, 5: 50.0, 6: 70.0, 7: None}
    assert dict(rows_of(shares_df, "unique_id", "parcel_price")) == expected

"""Test jobs on small synthetic inputs against results computed by hand rather than by SQL."""

from datetime import date, datetime

import pytest

from tallyworks.catalog import discover_jobs
from tests.support import assert_same_rows, rows_of, write_inputs


def day(number):
    return datetime(2021, 3, number)


def make_case_report(number, **metrics):
    return dict(
        continent="East", location="V", date=day(number), population=200.0, **metrics
    )


def make_revision(revision_id, revised_day, **metrics):
    metadata = {
        "revision_id": revision_id,
        "revised_at": day(revised_day),
        "retracted": not metrics,
    }
    return metadata | make_case_report(1, **metrics)


def make_sale(unique_id, parcel_id, address=None, price=100.0, vacant=None, deed=None):
    return {
        "unique_id": unique_id,
        "parcel_id": parcel_id,
        "property_address": address,
        "sale_date": day(9),
        "sale_price": price,
        "sold_as_vacant": vacant,
        "legal_reference": deed,
    }


def make_contract(number, purchase_date, term_months):
    terms = {
        "client_id": 1,
        "date_purch": purchase_date,
        "qu_inst": term_months,
        "inst": 100,
    }
    return {"merchant_id": number, "contract_number": 7} | terms


def make_payment(number, payment_date, amount):
    dates = {
        "date_payment": payment_date,
        "booked_at": datetime(*payment_date.timetuple()[:3], 8),
    }
    return {"merchant_id": number, "contract_number": 7, "payment": amount} | dates


SALES_TABLES = {
    "property_sales": [
        make_sale(1, "A", "1 ELM, vex ", vacant="y"),
        make_sale(2, "A"),
        make_sale(3, "B", "2 OAK,VEX", 300.0),
        make_sale(4, "C", "NO COMMA", 50.0),
        make_sale(5, "B", "2 OAK ST,VEX", 0.0),
    ]
}
# The first contract goes from one to two months in arrears. The second is one month in arrears,
# then overpaid.
PLANS = [make_contract(1, date(2020, 3, 31), 6), make_contract(2, date(2019, 1, 1), 2)]
INSTALLMENT_TABLES = {
    "installment_plan": PLANS,
    "payments": [
        make_payment(1, date(2020, 3, 31), 50),
        make_payment(2, date(2019, 2, 10), 300),
    ],
    "buyers": [{"client_id": 1, "client_name": "Vex"}],
}

# Job name -> (input tables, transform selecting the rows and columns to compare, expected rows).
EXAMPLES = {
    "case_version_history": (
        {
            "daily_cases": [make_case_report(1, new_cases=1.0)],
            "case_revisions": [
                make_revision(1, 12, new_cases=2.0),
                make_revision(2, 14),
                make_revision(3, 11, new_cases=3.0),
                make_revision(4, 12, new_cases=4.0),
            ],
        },
        lambda df: df.select("new_cases", "revision_id", "valid_from", "valid_to"),
        [
            (1.0, None, None, day(11)),
            (3.0, 3, day(11), day(12)),
            (4.0, 4, day(12), day(14)),
        ],
    ),
    "rolling_incidence": (
        {
            "daily_cases": [
                make_case_report(d, new_cases=n)
                for d, n in [(1, 9), (1, 4), (7, -2), (8, None)]
            ]
        },
        lambda df: df.drop("location"),
        [
            (day(1), 9.0, 1, 4500.0),
            (day(7), 7.0, 2, 3500.0),
            (day(8), -2.0, 1, -1000.0),
        ],
    ),
    "counter_reconciliation": (
        {
            "daily_cases": [
                make_case_report(1, total_cases=10.0, total_deaths="1"),
                make_case_report(
                    2,
                    total_cases=15.0,
                    new_cases=3.0,
                    total_deaths="3",
                    new_deaths=" 2",
                ),
                make_case_report(4, total_cases=99.0, new_cases=1.0),
            ]
        },
        lambda df: df,
        [("V", day(2), "cases", 5.0, 3.0, 2.0)],
    ),
    "daily_coverage_filled": (
        {
            "daily_cases": [
                make_case_report(1),
                make_case_report(3),
                make_case_report(9),
            ],
            "daily_vaccinations": [
                make_case_report(d, people_fully_vaccinated=raw_value)
                for d, raw_value in [(2, "50"), (3, "n/a"), (9, " 300")]
            ],
        },
        lambda df: df.drop("location"),
        [
            (day(1), None, None, None),
            (day(3), day(2), 50, 25.0),
            (day(9), day(9), 300, 150.0),
        ],
    ),
    "linked_parcel_groups": (
        {
            "property_sales": [
                make_sale(unique_id, parcel_id, deed=deed)
                for unique_id, (parcel_id, deed) in enumerate(
                    ["C1", "B1", "B2", "A2", "E ", "F "]
                )
            ]
        },
        lambda df: df,
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("E", "E", 1), ("F", "F", 1)],
    ),
    "city_monthly_prices": (
        SALES_TABLES,
        lambda df: df.drop("month_start"),
        [("VEX", 2, 1, 400.0, 200.0), (None, 1, 0, 50.0, 50.0)],
    ),
    "cleaning_change_log": (
        SALES_TABLES,
        lambda df: df,
        [
            (1, "flag_recoded", "y", "Yes", None),
            (2, "address_filled", None, "1 ELM, vex ", None),
            (2, "duplicate_removed", None, None, 1),
        ],
    ),
    "address_fill_choices": (
        SALES_TABLES,
        lambda df: df,
        [("A", 1, "1 ELM, vex ", 1, 1, True)],
    ),
    "property_column_dependencies": (
        SALES_TABLES,
        lambda df: df.filter(
            "determinant = 'parcel_id' AND dependent = 'property_address'"
        ),
        [("parcel_id", "property_address", 4, 3, 1, 1, 1)],
    ),
    "client_exposure": (
        INSTALLMENT_TABLES,
        lambda df: df,
        [(1, "Vex", 2, 2, 350, 550, 150)],
    ),
    "arrears_projection": (
        INSTALLMENT_TABLES,
        lambda df: df.filter("months_ahead = 12 AND probability > 0").drop(
            "months_ahead"
        ),
        [(0, 0, 1.0), (1, 0, 0.5), (1, 2, 0.5), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0)],
    ),
    "buyer_standing_at_purchase": (
        # Standing is as of the start of the purchase date, so the 10 February payment is excluded.
        INSTALLMENT_TABLES
        | {"installment_plan": [*PLANS, make_contract(3, date(2019, 2, 10), 3)]},
        lambda df: df.drop("contract_number", "client_id", "date_purch"),
        [(2, 0, 0, 0, 0, 0), (3, 1, 1, 1, 200, 100), (1, 2, 1, 1, 300, 300)],
    ),
}


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(spark, tmp_path, name):
    tables, transform, expected = EXAMPLES[name]
    result_df = discover_jobs()[name](spark, write_inputs(tmp_path, **tables))
    assert_same_rows(rows_of(transform(result_df)), expected)

"""Hand-computed examples of the standard reports' conventions, using ten synthetic contracts."""

from datetime import date, datetime

import pytest

from tallyworks.installments import queries
from tallyworks.installments.orphans import orphan_payment_matches
from tallyworks.plans.installment_reports import monthly_receivables_close
from tallyworks.sources.inputs import read_inputs
from tests.support import make_input_df, rows_of, write_inputs

SPLIT_AND_MISSED_PAYMENTS = {
    "2020-01-15": 100,
    "2020-02-10": 60,
    "2020-02-20": 40,
    "2020-04-15": 100,
}

# (merchant_id, contract_number) -> (term, installment amount, purchase date, payments by date).
CONTRACTS = {
    (11, 2222): (6, 100, "2020-01-15", SPLIT_AND_MISSED_PAYMENTS),
    (12, 2222): (
        3,
        200,
        "2019-10-20",
        {"2019-10-20": 200, "2019-11-20": 200, "2020-02-05": 200},
    ),
    (11, 3): (3, 100, "2020-02-01", {}),
    (11, 4): (6, 100, "2020-04-10", {"2020-04-10": 100, "2020-05-10": 100}),
    (11, 5): (2, 100, "2020-01-31", {"2020-01-31": 100, "2020-03-30": 100}),
    (11, 6): (2, 100, "2020-03-05", {"2020-03-05": 100, "2020-04-05": 30}),
    (11, 7): (6, 100, "2019-06-01", {"2019-06-01": 100}),
    (11, 8): (3, 100, "2020-07-01", {"2020-07-01": 100}),
    (11, 9): (3, 100, "2019-12-01", {"2019-12-01": 100}),
    (11, 10): (12, 100, "2020-01-01", {"2020-01-01": 100}),
}


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    plans, payments = [], []
    for (merchant_id, contract_number), (
        term,
        amount,
        purchase_date,
        payments_by_date,
    ) in CONTRACTS.items():
        key = {"merchant_id": merchant_id, "contract_number": contract_number}
        terms = {
            "qu_inst": term,
            "inst": amount,
            "date_purch": date.fromisoformat(purchase_date),
        }
        plans.append(key | terms)
        for payment_date, payment in payments_by_date.items():
            booking = {
                "payment": payment,
                "booked_at": datetime.fromisoformat(payment_date),
            }
            payments.append(
                key | booking | {"date_payment": date.fromisoformat(payment_date)}
            )
    return write_inputs(
        tmp_path_factory.mktemp("store"), installment_plan=plans, payments=payments
    )


def test_debt_aging(spark, store):
    rows = sorted(rows_of(queries.debt_aging_summary(spark, store)))
    assert [row[:8] for row in rows] == [
        ("Actual", "Have a debt", 2000, 1000, 530, 3, 470, 1000),
        ("Actual", "No debt", 1200, 200, 300, 3, 0, 1000),
        ("Finished", "Have a debt", 900, 900, 200, 2, 700, 0),
        ("Finished", "No debt", 800, 800, 800, 2, 0, 0),
    ]
    assert [(row[8:13], row[13:]) for row in rows] == [
        ((1, 1, 0, 1, 0), (70, 100, 0, 300, 0)),
        ((0, 0, 0, 0, 0), (0, 0, 0, 0, 0)),
        ((0, 0, 1, 0, 1), (0, 0, 200, 0, 500)),
        ((0, 2, 0, 0, 0), (0, 0, 0, 0, 0)),
    ]


def test_balances_for_unpaid_prepaid_and_future_contracts(spark, store):
    balances = {
        row[1]: row[2:] for row in rows_of(queries.contract_balance(spark, store))
    }
    assert balances[3] == (300, None, None, None)
    assert balances[4] == (600, 200, 400, -100)
    assert balances[8] == (300, 100, 200, -300)


def test_contract_without_payments_is_unaged_debt(spark, store):
    assert rows_of(queries.unaged_debt(spark, store)) == [(11, "never_paid", 1, 300)]


def get_ledger_rows(spark, data_dir, *contract_key):
    statement_df = queries.single_contract_statement(spark, data_dir, *contract_key)
    return rows_of(
        statement_df, "due_month", "installment_amount", "payment_date", "paid_amount"
    )


def test_ledger_shows_installment_once_for_split_payments(spark, store):
    assert get_ledger_rows(spark, store, 11, 2222) == [
        (1, 100, "15.01.2020", 100),
        (2, 100, "10.02.2020", 60),
        (2, 0, "20.02.2020", 40),
        (3, 100, None, 0),
        (4, 100, "15.04.2020", 100),
        (5, 100, None, 0),
        (6, 100, None, 0),
    ]


def test_schedule_clamped_to_month_end_includes_payment_on_30th(spark, store):
    assert get_ledger_rows(spark, store, 11, 5)[1:] == [
        (2, 100, None, 0),
        (3, 0, "30.03.2020", 100),
    ]


def test_ledger_omits_late_payment_before_scheduled_day(spark, store):
    assert get_ledger_rows(spark, store, 12, 2222)[2:] == [
        (12, 200, None, 0),
        (1, 0, None, 0),
    ]
    omissions_df = queries.ledger_omissions(spark, store)
    assert rows_of(omissions_df) == [(12, 2222, "after_last_schedule_date", 1, 200)]


def test_statements_for_undated_and_unknown_contracts(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, installment_plan=[{"merchant_id": 1, "contract_number": 2}]
    )
    assert get_ledger_rows(spark, data_dir, 1, 2) == [(None, None, None, None)]
    assert get_ledger_rows(spark, data_dir, 2, 1) == []


def test_payments_are_allocated_to_oldest_installment_first(spark, store):
    allocation_df = queries.payment_allocation(spark, store).filter(
        "contract_number = 2222"
    )
    rows = rows_of(
        allocation_df, "merchant_id", "installment_no", "allocated", "days_late"
    )
    assert sorted(rows) == [
        *[(11, 1, 100, 0), (11, 2, 100, 5), (11, 3, 100, 31)],
        *[(11, 4, 0, None), (11, 5, 0, None), (11, 6, 0, None)],
        *[(12, 1, 200, 0), (12, 2, 200, 0), (12, 3, 200, 47)],
    ]


def test_missed_month_streaks(spark, store):
    assert sorted(rows_of(queries.missed_month_streaks(spark, store))) == [
        (11, 3, 3, 3, date(2020, 2, 1)),
        (11, 5, 1, 1, date(2020, 2, 1)),
        (11, 7, 5, 5, date(2019, 7, 1)),
        (11, 9, 2, 2, date(2020, 1, 1)),
        (11, 10, 3, 3, date(2020, 2, 1)),
        (11, 2222, 1, 1, date(2020, 3, 1)),
        (12, 2222, 1, 1, date(2019, 12, 1)),
    ]


def test_arrears_roll_rates_for_april(spark, store):
    roll_rates_df = queries.arrears_roll_rates(spark, store).filter(
        "month_start = '2020-04-01'"
    )
    rows = sorted(
        rows_of(roll_rates_df, "from_behind", "to_behind", "n_contracts", "share")
    )
    assert rows == [(0, 1, 1, 1.0), (1, 1, 1, 1.0), (2, 3, 2, 1.0)]


def test_vintage_curve_for_january_cohort(spark, store):
    cohort_df = (
        queries.vintage_curves(spark, store)
        .filter("cohort = '2020-01-01'")
        .drop("cohort")
    )
    assert sorted(rows_of(cohort_df)) == [
        (0, 3, 0, 300, 0.15),
        (1, 3, 0, 400, 0.2),
        (2, 3, 0, 500, 0.25),
        (3, 3, 1, 600, 0.3),
    ]


def test_receivables_close_for_single_contract_merchant(spark, store):
    close_df = monthly_receivables_close(
        spark, store, None, date(2019, 11, 1), date(2020, 2, 1)
    )
    rows = rows_of(
        close_df.filter("merchant_id = 12"),
        "month_start",
        "opening",
        "received",
        "closing",
    )
    assert [row[1:] for row in sorted(rows)] == [
        (400, 200, 200),
        *[(200, 0, 200)] * 2,
        (200, 200, 0),
    ]


def test_orphan_payment_matches_unpaid_contract_with_nearest_purchase_day(spark, store):
    plans_df, payments_df = read_inputs(spark, store, "installment_plan", "payments")
    orphan = {
        "date_payment": date(2020, 3, 12),
        "payment": 100,
        "booked_at": datetime(2020, 3, 12),
    }
    orphans = [orphan | {"merchant_id": 11}] * 2 + [
        orphan | {"contract_number": 10},
        orphan,
    ]
    matches_df = orphan_payment_matches(
        plans_df, payments_df.union(make_input_df(spark, "payments", orphans))
    )
    assert {row[:2]: row[5:] for row in rows_of(matches_df)} == {
        (11, None): (2, 3, 11, 2222),
        (None, 10): (1, 1, 11, 10),
        (None, None): (1, 0, None, None),
    }

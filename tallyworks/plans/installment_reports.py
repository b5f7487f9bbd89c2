"""Installment reports stored by date: standard reports, arrears snapshots and the monthly close."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import day_literal, month_end_date, month_index_of
from tallyworks.installments import arrears
from tallyworks.installments.accounts import Accounts
from tallyworks.installments.dimensions import DIMENSION_TABLES, Dimensions
from tallyworks.installments.ledger import build_ledger_from_spans
from tallyworks.installments.receivables import monthly_close
from tallyworks.installments.statements import contract_details
from tallyworks.installments.terms import DEFAULT_REPORT_DATE
from tallyworks.plans.runs import Run, made_on_demand, row_counts, run_concurrently
from tallyworks.sources.inputs import read_inputs
from tallyworks.sources.tables import Table, month_partition_expr
from tallyworks.sources.workspace import materialize, create_work_folder

FACT_TABLES = ("installment_plan", "payments")
DEFAULT_FIRST_MONTH = date(2019, 5, 1)
FIRST_CLOSED_MONTH = date(2018, 1, 1)


def installment_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    resume: bool = True,
) -> DataFrame:
    """Write details, ledger, balance and debt aging for a report date, and return their row counts.

    Each report atomically overwrites only `<report>/<report date>`. With `resume`, reports already
    built from the same input files are skipped. The last three reports share a single aggregation
    pass over the payments; see `Accounts`.
    """
    folder = output_dir or create_work_folder(spark, "installments")
    run = Run.over(spark, data_dir, FACT_TABLES + DIMENSION_TABLES, folder, resume)
    plans, payments = read_inputs(spark, data_dir, *FACT_TABLES)
    build_details = partial(
        contract_details, plans, Dimensions.read(spark, data_dir), report_date
    )

    with made_on_demand(partial(Accounts.of, plans, payments)) as get_accounts:
        builders = {
            "contract_details": build_details,
            "payment_ledger": lambda: build_ledger_from_spans(
                get_accounts().spans(), payments
            ),
            "contract_balance": lambda: get_accounts().balances(report_date),
            "debt_aging_summary": lambda: get_accounts().aging_summary(report_date),
        }
        reports = run_concurrently(
            spark,
            lambda name: run.store(f"{name}/{report_date}", builders[name]),
            builders,
        )
    report_date_col = day_literal(report_date).alias("report_date")
    return row_counts(reports).select("report", report_date_col, "n_rows")


def month_end_arrears_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = DEFAULT_FIRST_MONTH,
    last_month: date = DEFAULT_REPORT_DATE,
    resume: bool = True,
) -> DataFrame:
    """Backfill month-end snapshots of every contract's arrears for a period, and summarize them.

    Each month overwrites only `arrears_snapshots/<month-end date>`. With `resume`, months already
    built from the same input files are skipped. The inputs are read and joined once, regardless of
    how many months are missing.
    """
    snapshot_dates = {
        f"arrears_snapshots/{day}": day for day in _month_ends(first_month, last_month)
    }
    folder = output_dir or create_work_folder(spark, "arrears")
    run = Run.over(spark, data_dir, FACT_TABLES, folder, resume)
    histories = arrears.build_payment_histories(
        *read_inputs(spark, data_dir, *FACT_TABLES), last_month
    )
    if sum(not run.is_finished(name) for name in snapshot_dates) > 1:
        histories = materialize(histories, "payment-histories")

    def write_snapshot(name: str) -> DataFrame:
        return run.store(
            name, partial(arrears.month_end_snapshot, histories, snapshot_dates[name])
        )

    snapshots = run_concurrently(spark, write_snapshot, snapshot_dates).values()
    return arrears.summarize_snapshots(reduce(DataFrame.union, snapshots))


def monthly_receivables_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = FIRST_CLOSED_MONTH,
    last_month: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Compute each merchant's monthly close for a period, and write it partitioned by month.

    Only the period's partitions of `receivables` are overwritten, in a single atomic commit.
    """
    months = set(map(month_index_of, _month_ends(first_month, last_month)))
    receivables = monthly_close(
        *read_inputs(spark, data_dir, *FACT_TABLES), first_month, last_month
    )
    folder = output_dir or create_work_folder(spark, "receivables")
    table = Table(spark, folder, "receivables", month_partition_expr("month_start"))
    table.replace(receivables, parts=months)
    return table.read(months)


def _month_ends(first_month: date, last_month: date) -> list[date]:
    num_months = month_index_of(last_month) - month_index_of(first_month) + 1
    if num_months < 1:
        raise ValueError(
            f"The first month, {first_month}, is after the last, {last_month}"
        )
    return [month_end_date(first_month, offset) for offset in range(num_months)]

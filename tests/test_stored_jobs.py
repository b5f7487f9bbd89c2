"""Test that jobs writing tables can crash, resume and rerun without losing or duplicating rows."""

import os
from datetime import date

import duckdb
import pytest

from tallyworks.plans.case_table import (
    case_version_history,
    load_daily_cases,
    merge_case_revisions,
)
from tallyworks.plans.epidemic_reports import epidemic_reports_run
from tallyworks.plans.installment_reports import (
    installment_reports_run,
    month_end_arrears_backfill,
    monthly_receivables_close,
)
from tallyworks.plans.payment_tables import (
    incremental_monthly_payments,
    validate_payments,
)
from tallyworks.plans.property_changes import (
    property_refresh_run,
    upsert_property_sales,
)
from tallyworks.plans.property_tables import (
    clean_property_sales,
    load_property_sale_files,
)
from tallyworks.plans.publishing import publish_lasting_tables
from tallyworks.plans.vaccination_tables import (
    deltas_for_locations,
    vaccination_coverage_snapshot,
    vaccination_dynamics,
)
from tallyworks.sources.inputs import read_input
from tallyworks.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_commit_files,
    rows_of,
    stopping_at_commit,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_installment_run_resumes_and_preserves_other_report_dates(
    spark, awkward_dir, out
):
    with stopping_at_commit(3):
        installment_reports_run(spark, awkward_dir, out)
    counts_df = installment_reports_run(spark, awkward_dir, out)
    installment_reports_run(spark, awkward_dir, out, report_date=date(2019, 1, 31))

    assert len(list_commit_files(out)) == 8
    for name, report_date, _ in rows_of(counts_df):
        assert_matches_sql(
            Table(spark, out, f"{name}/{report_date}").read(), awkward_dir, name
        )
    earlier_due_count, later_due_count = (
        Table(spark, out, f"contract_details/{report_date}")
        .read()
        .groupBy()
        .sum("due_count")
        .first()[0]
        for report_date in ("2019-01-31", "2020-04-30")
    )
    assert earlier_due_count < later_due_count


def test_interrupted_cleaning_preserves_previous_table(
    spark, awkward_dir, sample_dir, out
):
    clean_property_sales(spark, awkward_dir, out)
    with stopping_at_commit(1):
        clean_property_sales(spark, sample_dir, out)
    previous_df = Table(spark, out, "cleaned_sales").read()
    assert_matches_sql(previous_df, awkward_dir, "clean_property_sales")
    replaced_df = clean_property_sales(spark, sample_dir, out)
    assert_matches_sql(replaced_df, sample_dir, "clean_property_sales")


def test_stored_deltas_are_reused_for_other_locations(spark, awkward_dir, out):
    deltas_for_locations(spark, awkward_dir, out)
    deltas_df = deltas_for_locations(spark, awkward_dir, out, locations=["côte"])
    assert set(rows_of(deltas_df, "location")) == {("Côte",), ("CÔTE",)}
    assert len(list_commit_files(out)) == 3


def test_quarantined_cases_keep_raw_counters(spark, awkward_dir, sample_dir, out):
    load_daily_cases(spark, sample_dir, out)
    assert_matches_sql(
        load_daily_cases(spark, awkward_dir, out), awkward_dir, "load_daily_cases"
    )
    typed_df = Table(spark, out, "typed_cases").read()
    quarantined_df = Table(spark, out, "quarantined_cases").read()
    assert (
        set(rows_of(typed_df, "status")) == {("ok",)}
        and ("total_deaths", "bigint") in typed_df.dtypes
    )
    assert ("1,204", "bad_counter") in rows_of(quarantined_df, "total_deaths", "status")


def test_quarantined_lines_keep_source_file_and_raw_text(
    spark, awkward_dir, sample_dir, out
):
    load_property_sale_files(spark, sample_dir, out)
    result_df = load_property_sale_files(spark, awkward_dir, out)
    assert_matches_sql(result_df, awkward_dir, "load_property_sale_files")
    quarantined_df = Table(spark, out, "quarantined_lines").read()
    assert (1504, "3.csv", "1,2", "rejected") in rows_of(quarantined_df)


def test_union_of_accepted_and_quarantined_payments_equals_input(
    spark, awkward_dir, sample_dir, out
):
    validate_payments(spark, sample_dir, out)
    quarantined_df = validate_payments(spark, awkward_dir, out).drop("reason")
    combined_df = (
        Table(spark, out, "accepted_payments").read().unionByName(quarantined_df)
    )
    assert_same_rows(
        rows_of(combined_df), rows_of(read_input(spark, awkward_dir, "payments"))
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("stop", [1, 3])
@pytest.mark.parametrize("job", [merge_case_revisions, incremental_monthly_payments])
def test_incremental_loads_resume_with_different_batch_count(
    spark, awkward_dir, tmp_path, job, stop
):
    output_dir = str(tmp_path / "out")
    with stopping_at_commit(stop, within=output_dir):
        job(spark, awkward_dir, output_dir, batches=5)
    job(spark, awkward_dir, output_dir, batches=2)
    commit_files = list_commit_files(output_dir)
    assert_matches_sql(job(spark, awkward_dir, output_dir), awkward_dir, job.__name__)
    assert list_commit_files(output_dir) == commit_files


def read_with_duckdb(base_dir, table_name):
    return duckdb.sql(f"FROM '{base_dir}/{table_name}/**/*.parquet'").fetchall()


def test_rerunning_monthly_close_overwrites_only_that_month(
    spark, awkward_dir, empty_dir, out
):
    initial_rows = rows_of(monthly_receivables_close(spark, awkward_dir, out))
    may = date(2019, 5, 1)
    with stopping_at_commit(1):
        monthly_receivables_close(spark, empty_dir, out)
    rerun_df = monthly_receivables_close(spark, awkward_dir, out, may, may)
    assert_same_rows(rows_of(rerun_df), [row for row in initial_rows if row[1] == may])
    monthly_receivables_close(spark, empty_dir, out, may, may)
    stored_rows = rows_of(Table(spark, out, "receivables").read())
    assert_same_rows(stored_rows, [row for row in initial_rows if row[1] != may])

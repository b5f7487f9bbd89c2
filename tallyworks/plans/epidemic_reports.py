"""Build all epidemic reports in a single run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.epidemic import cases, coverage, deltas
from tallyworks.plans.runs import Run, row_counts, run_concurrently
from tallyworks.plans.vaccination_tables import DELTA_LAYOUT, DELTA_TABLES
from tallyworks.sources.inputs import read_inputs
from tallyworks.sources.workspace import create_work_folder

INPUT_TABLES = ("daily_cases", "daily_vaccinations")


def epidemic_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fatality_locations: Sequence[str] = cases.FATALITY_LOCATIONS,
    delta_locations: Sequence[str] = deltas.DELTA_LOCATIONS,
    resume: bool = True,
) -> DataFrame:
    """Write each of the fifteen epidemic reports to its own table, and return their row counts.

    Each report is overwritten atomically. With `resume`, reports already built from the same input
    files and locations are skipped, so an interrupted run only does the remaining work.
    """
    run = Run.over(
        spark,
        data_dir,
        INPUT_TABLES,
        output_dir or create_work_folder(spark, "epidemic"),
        resume,
    )
    daily_cases, vaccinations = read_inputs(spark, data_dir, *INPUT_TABLES)
    parameters = {
        "case_fatality_daily": repr(sorted(fatality_locations)),
        "deltas_for_locations": repr(sorted(delta_locations)),
    }
    layouts = dict.fromkeys(DELTA_TABLES.values(), DELTA_LAYOUT)

    def write_reports(**builders: partial[DataFrame]) -> dict[str, DataFrame]:
        def write_report(name: str) -> DataFrame:
            return run.store(
                name, builders[name], parameters.get(name, ""), layouts.get(name)
            )

        return run_concurrently(spark, write_report, builders)

    reports = write_reports(
        **{
            table: partial(deltas.counter_deltas, vaccinations, counter)
            for counter, table in DELTA_TABLES.items()
        },
        vaccination_coverage=partial(
            coverage.vaccination_coverage, vaccinations, daily_cases
        ),
        vaccination_coverage_snapshot=partial(
            coverage.coverage_of_known_populations, vaccinations, daily_cases
        ),
        country_rows=partial(cases.country_rows, daily_cases),
        case_fatality_daily=partial(
            cases.case_fatality_daily, daily_cases, fatality_locations
        ),
        infection_rate_daily=partial(cases.infection_rate_daily, daily_cases),
        peak_infection_by_location=partial(
            cases.peak_infection_by_location, daily_cases
        ),
        peak_deaths_by_country=partial(cases.peak_deaths, daily_cases, "location"),
        peak_deaths_by_continent=partial(cases.peak_deaths, daily_cases, "continent"),
        world_totals=partial(cases.world_totals, daily_cases),
        income_group_totals=partial(cases.income_group_totals, daily_cases),
    )
    deltas_by_counter = {
        counter: reports[table] for counter, table in DELTA_TABLES.items()
    }
    reports |= write_reports(
        deltas_for_locations=partial(
            deltas.deltas_for_locations, deltas_by_counter, delta_locations
        ),
        vaccination_dynamics=partial(
            deltas.vaccination_dynamics, vaccinations, deltas_by_counter
        ),
    )
    return row_counts(reports)

"""Stored vaccination tables and the views that dashboards read."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.epidemic import deltas
from tallyworks.epidemic.coverage import coverage_of_known_populations
from tallyworks.plans.runs import Run, replace_tables, run_concurrently
from tallyworks.sources.inputs import read_input, read_inputs
from tallyworks.sources.layout import Layout
from tallyworks.sources.workspace import materialize, create_work_folder

# Maps each cumulative counter to the table that holds its deltas.
DELTA_TABLES = {
    "people_vaccinated": "first_dose_deltas",
    "people_fully_vaccinated": "full_vaccination_deltas",
    "total_boosters": "booster_deltas",
}
# Deltas are computed per location, so this sort order needs no extra shuffle. Parquet pages are
# sized to match the few hundred readings of a location.
DELTA_LAYOUT = Layout(sort_by=["location", "date"], page_rows=256)


def first_dose_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of newly vaccinated people per country and reading."""
    return _store_counter_deltas(spark, data_dir, output_dir, "people_vaccinated")


def full_vaccination_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of newly fully vaccinated people per country and reading."""
    return _store_counter_deltas(spark, data_dir, output_dir, "people_fully_vaccinated")


def booster_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of new booster doses per country and reading."""
    return _store_counter_deltas(spark, data_dir, output_dir, "total_boosters")


def deltas_for_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    locations: Sequence[str] = deltas.DELTA_LOCATIONS,
) -> DataFrame:
    """Return the rows of the three stored delta tables for the given locations.

    The tables cover all countries and are written first, unless this job has already built them
    from the same input files. They are sorted by location, so the query can skip the Parquet pages
    that hold only other countries.
    """
    folder = output_dir or create_work_folder(spark, "deltas")
    run = Run.over(spark, data_dir, ["daily_vaccinations"], folder, resume=True)
    vaccinations = read_input(spark, data_dir, "daily_vaccinations")

    def write_deltas(counter: str) -> DataFrame:
        build_deltas = partial(deltas.counter_deltas, vaccinations, counter)
        return run.store(DELTA_TABLES[counter], build_deltas, layout=DELTA_LAYOUT)

    return deltas.deltas_for_locations(
        run_concurrently(spark, write_deltas, DELTA_TABLES), locations
    )


def vaccination_dynamics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view: str = "vaccination_dynamics",
) -> DataFrame:
    """Write the three delta tables, and register a temp view combining them by country and date."""
    vaccinations = read_input(spark, data_dir, "daily_vaccinations")
    deltas_by_counter = _store_deltas(vaccinations, output_dir, list(DELTA_TABLES))
    deltas.vaccination_dynamics(
        vaccinations, deltas_by_counter
    ).createOrReplaceTempView(view)
    return spark.table(view)


def vaccination_coverage_snapshot(
    spark: SparkSession, data_dir: str, view: str = "vaccination_coverage_snapshot"
) -> DataFrame:
    """Materialize coverage for countries with a known population and register it as a temp view."""
    inputs = read_inputs(spark, data_dir, "daily_vaccinations", "daily_cases")
    materialize(
        coverage_of_known_populations(*inputs), "snapshot"
    ).createOrReplaceTempView(view)
    return spark.table(view)


def _store_counter_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None, counter: str
) -> DataFrame:
    vaccinations = read_input(spark, data_dir, "daily_vaccinations")
    return _store_deltas(vaccinations, output_dir, [counter])[counter]


def _store_deltas(
    vaccinations: DataFrame, output_dir: str | None, counters: Sequence[str]
) -> dict[str, DataFrame]:
    spark = vaccinations.sparkSession
    tables = {
        DELTA_TABLES[name]: deltas.counter_deltas(vaccinations, name)
        for name in counters
    }
    folder = output_dir or create_work_folder(spark, "deltas")
    stored_deltas = replace_tables(spark, folder, DELTA_LAYOUT, **tables)
    return dict(zip(counters, stored_deltas, strict=True))

"""Job registry used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from tallyworks.epidemic import queries as epidemic
from tallyworks.installments import queries as installments
from tallyworks.plans import (
    archive,
    case_table,
    contract_lookups,
    epidemic_reports,
    installment_reports,
    payment_tables,
    property_changes,
    property_tables,
    publishing,
    vaccination_tables,
)
from tallyworks.properties import queries as properties
from tallyworks.streaming import (
    double_bookings,
    epidemic_feeds,
    first_payments,
    payment_totals,
    property_feed,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    epidemic_reports,
    epidemic,
    vaccination_tables,
    case_table,
    epidemic_feeds,
    property_tables,
    property_changes,
    properties,
    property_feed,
    installment_reports,
    installments,
    contract_lookups,
    archive,
    payment_tables,
    payment_totals,
    first_payments,
    double_bookings,
    publishing,
)


def discover_jobs(modules: Iterable[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in `modules` whose signature starts with `spark, data_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def load_sql_statements() -> dict[str, str]:
    """Load the reference DuckDB query for each job that can be expressed in SQL.

    Each query lives at `sql/<job>.sql` in the job's package and assumes the default parameters. The
    queries favor clarity over speed, and the tests compare job output against them.
    """
    sql_files = {
        name: resources.files(inspect.getmodule(job).__package__)
        / "sql"
        / f"{name}.sql"
        for name, job in discover_jobs().items()
    }
    return {
        name: file.read_text("utf-8")
        for name, file in sql_files.items()
        if file.is_file()
    }

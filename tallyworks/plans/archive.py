"""Archive settled contracts and delete buyers who have no live contracts left."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import day_literal, month_index_of
from tallyworks.installments import terms
from tallyworks.installments.payments import join_payment_aggregates
from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.operators.lookups import find_hot_keys, salted_left_join
from tallyworks.sources.inputs import read_input
from tallyworks.sources.tables import Table
from tallyworks.sources.workspace import create_work_folder

DEFAULT_CUTOFFS = ("2019-04-30", "2020-04-30")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveTables:
    """The five tables of the archive job. Each records the last cutoff applied to it."""

    live_contracts: Table
    live_payments: Table
    live_buyers: Table
    archived_contracts: Table
    archived_payments: Table

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> ArchiveTables:
        """Open the tables in an output folder."""
        return cls(*(Table(spark, folder, field.name) for field in fields(cls)))

    def folders_to_erase(self) -> list[str]:
        """List obsolete buyer folders. Deleted rows stay on disk until these are removed."""
        return self.live_buyers.unused_folders()


def archive_settled_contracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date | str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Archive paid-off contracts and their payments, and delete buyers with no other contracts.

    The first run copies the three input tables, and later runs work on those copies. `cutoffs` are
    applied in ascending order; a cutoff on or before that of an earlier run is a no-op. Returns
    the current store (live or archive) of each contract key in the stored contracts or payments.

    Buyers are written once, at the end of a run, so its files never contain a buyer it deleted.
    Files from earlier runs are not removed: they are logged, and listed by
    `ArchiveTables.folders_to_erase`.
    """
    tables = ArchiveTables.at(spark, output_dir or create_work_folder(spark, "archive"))
    tables_by_input = {
        "installment_plan": tables.live_contracts,
        "payments": tables.live_payments,
    }
    cutoff_dates = {date.fromisoformat(str(cutoff)) for cutoff in cutoffs}
    if not cutoff_dates:
        raise ValueError("At least one cutoff is needed")
    for name, table in tables_by_input.items():
        if not table.exists:
            table.replace(read_input(spark, data_dir, name))

    # Complete any interrupted cutoff before applying later ones.
    last_started = _get_cutoff(tables.archived_contracts)
    for cutoff in sorted(
        day for day in {last_started, *cutoff_dates} if day >= last_started
    ):
        _archive_settled_contracts(tables, cutoff)

    buyers_table = tables.live_buyers
    if buyers_table.progress != tables.live_contracts.progress:
        buyers = (
            buyers_table.read()
            if buyers_table.exists
            else read_input(spark, data_dir, "buyers")
        )
        retained_buyers = buyers.join(
            _find_archived_only_clients(tables), "client_id", "anti"
        )
        buyers_table.replace(retained_buyers, tables.live_contracts.progress)
    if stale_folders := tables.folders_to_erase():
        logger.warning(
            "Deleted buyers stay on disk until these folders are removed: %s",
            stale_folders,
        )
    return _build_inventory(tables)


def settled_contracts(plans: DataFrame, payments: DataFrame, cutoff: date) -> DataFrame:
    """Return paid-off contracts that ended before the cutoff month, with no booking past cutoff."""
    ended = terms.filter_usable_contracts(plans).filter(
        terms.last_due_month() < month_index_of(cutoff)
    )
    totals = join_payment_aggregates(
        ended, payments, paid=F.sum("payment"), booked=F.max("booked_at")
    )
    is_inactive = F.col("booked").cast("date") <= day_literal(cutoff)
    return totals.filter(
        (F.col("paid") >= terms.contract_amount()) & is_inactive
    ).select(plans.columns)


def _get_cutoff(table: Table) -> date:
    return date.fromisoformat(table.progress.get("cutoff", date.min.isoformat()))


def _archive_settled_contracts(tables: ArchiveTables, cutoff: date) -> None:
    """Apply one cutoff. Rows are archived before deletion, so an interruption loses no data."""
    if _get_cutoff(tables.live_contracts) >= cutoff:
        return
    progress = {"cutoff": cutoff.isoformat()}
    plans = tables.live_contracts.read()
    payments = tables.live_payments.read()
    if _get_cutoff(tables.archived_contracts) < cutoff:
        tables.archived_contracts.append(
            settled_contracts(plans, payments, cutoff), progress
        )
    archived_keys = tables.archived_contracts.last_written().select(
        *CONTRACT_KEY, F.lit(True).alias("moves")
    )
    if _get_cutoff(tables.live_payments) < cutoff:
        flagged = salted_left_join(
            payments, archived_keys, CONTRACT_KEY, find_hot_keys(payments, CONTRACT_KEY)
        )
        if _get_cutoff(tables.archived_payments) < cutoff:
            tables.archived_payments.append(
                flagged.filter("moves")[payments.columns], progress
            )
        tables.live_payments.replace(
            flagged.filter("moves IS NULL")[payments.columns], progress
        )
    tables.live_contracts.replace(
        plans.join(archived_keys, CONTRACT_KEY, "anti"), progress
    )


def _find_archived_only_clients(tables: ArchiveTables) -> DataFrame:
    archived_clients, live_clients = (
        table.read().select("client_id").distinct()
        for table in (tables.archived_contracts, tables.live_contracts)
    )
    return archived_clients.join(live_clients, "client_id", "anti")


def _build_inventory(tables: ArchiveTables) -> DataFrame:
    def union_stores(**tables_by_store: Table) -> DataFrame:
        tagged = (
            table.read().withColumn("store", F.lit(name))
            for name, table in tables_by_store.items()
        )
        return reduce(DataFrame.unionByName, tagged)

    plans = union_stores(live=tables.live_contracts, archive=tables.archived_contracts)
    payments = union_stores(live=tables.live_payments, archive=tables.archived_payments)
    with_buyers = salted_left_join(
        plans,
        tables.live_buyers.read(),
        ["client_id"],
        find_hot_keys(plans, ["client_id"]),
    )
    return (
        with_buyers.select(
            *CONTRACT_KEY, "store", "client_name", F.lit(True).alias("is_contract")
        )
        .unionByName(
            payments.withColumn("is_contract", F.lit(False)), allowMissingColumns=True
        )
        .groupBy(*CONTRACT_KEY, "store")
        .agg(
            F.bool_or("is_contract").alias("has_contract"),
            F.count_if(~F.col("is_contract")).alias("n_payments"),
            F.sum("payment").alias("paid"),
            F.max("client_name").alias("client_name"),
        )
    )

"""Load the publisher's case reports and keep them in sync with later revisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.epidemic.places import LOCATION_DATE_KEY
from tallyworks.epidemic.quality import check_case_reports, cast_death_counters
from tallyworks.epidemic.revisions import (
    select_revisions_to_apply,
    build_version_history,
)
from tallyworks.operators.increments import filter_by_batch_range
from tallyworks.plans.runs import replace_tables
from tallyworks.sources.inputs import read_input, read_inputs, stream_input
from tallyworks.sources.layout import Layout
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import Progress, Table, month_partition_expr
from tallyworks.sources.workspace import cached, create_work_folder
from tallyworks.streaming.runner import FILES_PER_BATCH, StreamJob

REVISION_COLUMNS = ["revision_id", "revised_at", "retracted"]


def load_daily_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid case reports with typed counters, and quarantine the rest with their raw values.

    Returns the typed union of both tables: each distinct input row with its count and status.
    """
    with cached(
        check_case_reports(read_input(spark, data_dir, "daily_cases"))
    ) as checked:
        valid, quarantined = replace_tables(
            spark,
            output_dir or create_work_folder(spark, "case-load"),
            typed_cases=cast_death_counters(checked.filter("status = 'ok'")),
            quarantined_cases=checked.filter("status <> 'ok'"),
        )
    return valid.unionByName(cast_death_counters(quarantined))


def merge_case_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply the publisher's corrections, additions and retractions to a stored case table.

    The first run initializes the table from `daily_cases`. Every run then applies the unprocessed
    revision files in `batches` ranges of `revision_id`. Revisions are scattered across all months,
    so only the location-dates where a revision takes precedence are upserted.
    """
    job = StreamJob(spark, output_dir, "revised_cases")
    table = job.table(layout=Layout(sort_by=["date"]))

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        existing = filter_by_batch_range(table.read(), "date", batch)
        table.patch(
            select_revisions_to_apply(existing, batch), LOCATION_DATE_KEY, progress
        )

    _sync_revisions(job, table, data_dir, batches, process_batch)
    return table.read().filter("retracted IS NOT TRUE").drop(*REVISION_COLUMNS)


def case_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain every version of each case report with its validity interval (SCD Type 2).

    Rows from `daily_cases` have a null `valid_from`, and current versions have a null `valid_to`.
    Revisions are ingested as in `merge_case_revisions` and may arrive out of order. Only the
    affected month partitions are rewritten.
    """
    job = StreamJob(spark, output_dir, "case_versions")
    table = job.table(partitioning=month_partition_expr("date"))

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        months = table.parts_of(batch)
        table.replace(
            build_version_history(table.read(months), batch), progress, months
        )

    _sync_revisions(
        job, table, data_dir, batches, process_batch, valid_to=F.col("revised_at")
    )
    versions = table.read().filter("retracted IS NOT TRUE")
    return versions.select(
        *SCHEMAS["daily_cases"].names,
        "revision_id",
        F.col("revised_at").alias("valid_from"),
        "valid_to",
    )


def _sync_revisions(
    job: StreamJob,
    table: Table,
    data_dir: str,
    batches: int,
    process_batch: Callable[[DataFrame, Progress], None],
    **extra_columns: Column,
) -> None:
    """Initialize the table from the cases if needed, then run `process_batch` on new revisions."""
    cases, revisions = read_inputs(job.spark, data_dir, "daily_cases", "case_revisions")
    if not table.exists:
        initial_cases = cases.unionByName(revisions.limit(0), allowMissingColumns=True)
        table.replace(initial_cases.withColumns(extra_columns))
    revision_stream = stream_input(
        job.spark, data_dir, "case_revisions", FILES_PER_BATCH
    )
    job.run_in_steps(revision_stream, [table], "revision_id", batches, process_batch)

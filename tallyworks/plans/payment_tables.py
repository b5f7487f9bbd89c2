"""Stored payment tables: validated rows, and totals per contract and month."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.installments.validation import (
    accepted_payments,
    check_payments,
    get_rejected_payments,
)
from tallyworks.operators.increments import merge_totals
from tallyworks.plans.runs import replace_tables
from tallyworks.sources.inputs import read_input, read_inputs, stream_input
from tallyworks.sources.tables import Progress, Table, month_partition_expr
from tallyworks.sources.workspace import cached, create_work_folder
from tallyworks.streaming.runner import FILES_PER_BATCH, StreamJob

CONTRACT_MONTH_KEY = [*CONTRACT_KEY, "pay_month"]


def validate_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payments that are valid for their contracts, and quarantine the rest with a reason.

    Every input row ends up in exactly one of the two tables. Returns the quarantined rows.
    """
    inputs = read_inputs(spark, data_dir, "payments", "installment_plan")
    with cached(check_payments(*inputs)) as checked:
        _, quarantined = replace_tables(
            spark,
            output_dir or create_work_folder(spark, "payment-checks"),
            accepted_payments=accepted_payments(checked),
            quarantined_payments=get_rejected_payments(checked),
        )
    return quarantined


def incremental_monthly_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally merge new bookings into a table of payment totals per contract and month.

    Unprocessed files are loaded in `batches` ranges of `booked_at`. A late-arriving booking updates
    the month it was paid in, and only the month partitions affected by a batch are rewritten. Rows
    and progress are committed atomically, so replaying a batch is idempotent.
    """
    job = StreamJob(spark, output_dir, "monthly_payments")
    table = job.table(partitioning=month_partition_expr("pay_month"))
    payment_stream = stream_input(spark, data_dir, "payments", FILES_PER_BATCH)
    job.run_in_steps(
        payment_stream, [table], "booked_at", batches, partial(_merge_bookings, table)
    )
    return table.read_or_empty(
        like=_to_monthly_totals(read_input(spark, data_dir, "payments"))
    )


def _merge_bookings(table: Table, payments: DataFrame, progress: Progress) -> None:
    incoming = _to_monthly_totals(payments)
    months = table.parts_of(incoming)
    existing = table.read_or_empty(incoming, months)
    table.replace(
        merge_totals(incoming, existing, CONTRACT_MONTH_KEY, ["last_booked_at"]),
        progress,
        months,
    )


def _to_monthly_totals(payments: DataFrame) -> DataFrame:
    """Map each payment with a contract key and date to one row in the monthly totals schema."""
    return payments.dropna(subset=[*CONTRACT_KEY, "date_payment"]).select(
        *CONTRACT_KEY,
        F.trunc("date_payment", "month").alias("pay_month"),
        F.lit(1).cast("bigint").alias("n_payments"),
        F.col("payment").cast("bigint").alias("paid"),
        F.col("booked_at").alias("last_booked_at"),
    )

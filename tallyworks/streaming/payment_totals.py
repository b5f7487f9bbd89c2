"""Running totals of the payment stream, per contract and per merchant and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.installments import terms
from tallyworks.installments.payments import filter_dated_payments
from tallyworks.operators.groups import join_null_safe
from tallyworks.operators.increments import merge_totals, filter_by_batch_range
from tallyworks.sources.inputs import stream_input
from tallyworks.sources.layout import Layout
from tallyworks.streaming.runner import FILES_PER_BATCH, MicroBatch, StreamJob

MERCHANT_DAY_KEY = ["merchant_id", "date_payment"]


def stream_contract_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = terms.DEFAULT_REPORT_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the balance and arrears of every contract that has payments.

    Duplicates, refunds and undated payments are all included. Spark's state store holds each
    contract's totals along with the amounts owed, so each report date has its own folder and
    contract terms are assumed to be immutable. A batch needs no lookups and upserts only the
    contracts affected by its payments.
    """
    amount_columns = {
        "balance": terms.contract_amount(),
        "signed_debt": terms.due_amount(report_date),
    }
    amounts_owed = (
        stream_input(spark, data_dir, "installment_plan", files_per_batch)
        .withColumns(amount_columns)
        .select(*terms.CONTRACT_KEY, *amount_columns, F.lit(True).alias("is_known"))
    )
    updated_balances = (
        stream_input(spark, data_dir, "payments", files_per_batch)
        .dropna(subset=[*terms.CONTRACT_KEY, "payment"])
        .unionByName(amounts_owed, allowMissingColumns=True)
        .groupBy(*terms.CONTRACT_KEY)
        .agg(
            F.count("payment").alias("n_payments"),
            F.sum("payment").alias("paid"),
            F.max("date_payment").alias("last_payment_date"),
            *((F.max(name) - F.sum("payment")).alias(name) for name in amount_columns),
            F.max("is_known").alias("is_known"),
        )
        .filter("is_known AND n_payments > 0")
        .drop("is_known")
    )
    job = StreamJob(spark, output_dir, f"contract_balances/{report_date}")
    return job.keep_patched(updated_balances, job.table("balances"), terms.CONTRACT_KEY)


def stream_daily_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each merchant's daily receipts and refunds, deduplicating redelivered payments.

    Processed payments are stored in a table. A duplicate has the same `booked_at` as its original,
    so only the batch's `booked_at` range is scanned, no matter how late the duplicate arrives.
    """
    job = StreamJob(spark, output_dir, "daily_collections")
    processed_table = job.table(
        "counted_payments", layout=Layout(sort_by=["booked_at"])
    )
    totals_table = job.table("totals", layout=Layout(sort_by=["date_payment"]))

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(processed_table):
            new_payments = batch.rows.distinct()
            if processed_table.exists:
                seen_payments = filter_by_batch_range(
                    processed_table.read(), "booked_at", batch.rows
                )
                new_payments = join_null_safe(
                    new_payments, seen_payments, new_payments.columns, "anti"
                )
            processed_table.append(new_payments, batch.progress)
        if batch.is_new_to(totals_table):
            new_totals = _to_daily_totals(processed_table.last_written())
            stored_totals = new_totals.limit(0)
            if totals_table.exists:
                totals_in_range = filter_by_batch_range(
                    totals_table.read(), "date_payment", new_totals
                )
                affected_keys = new_totals.select(*MERCHANT_DAY_KEY).distinct()
                stored_totals = join_null_safe(
                    totals_in_range, affected_keys, MERCHANT_DAY_KEY, "semi"
                )
            merged_totals = merge_totals(new_totals, stored_totals, MERCHANT_DAY_KEY)
            # Upsert keys must be non-null, and a struct is non-null even if the merchant is null.
            keyed_totals = merged_totals.withColumn("_key", F.struct(*MERCHANT_DAY_KEY))
            totals_table.patch(keyed_totals, ["_key"], batch.progress)

    job.run(
        filter_dated_payments(
            stream_input(spark, data_dir, "payments", files_per_batch)
        ),
        process_batch,
    )
    return totals_table.read()


def _to_daily_totals(payments: DataFrame) -> DataFrame:
    """Map each payment to one row in the daily totals schema, without aggregating."""
    amount = F.col("payment").cast("bigint")
    zero = F.lit(0)
    is_late = F.col("booked_at").cast("date") > F.col("date_payment")
    return payments.select(
        *MERCHANT_DAY_KEY,
        F.lit(1).cast("bigint").alias("n_payments"),
        F.greatest(amount, zero).alias("received"),
        F.greatest(-amount, zero).alias("refunded"),
        is_late.cast("bigint").alias("n_late"),
    )

"""The contact center's index: copies of the store tables optimized for single-contract lookups."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.installments.queries import single_contract_statement
from tallyworks.installments.terms import DEFAULT_REPORT_DATE
from tallyworks.plans.runs import Run, row_counts, run_concurrently
from tallyworks.sources.contract_index import INDEX_NAME, INDEX_LAYOUTS
from tallyworks.sources.inputs import read_input, stream_input
from tallyworks.sources.workspace import create_work_folder
from tallyworks.streaming.runner import FILES_PER_BATCH, MicroBatch, StreamJob


def update_contract_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the contract, buyer and payment index tables, and return their row counts.

    Unprocessed payment files are appended. Contracts and buyers can be corrected in place, so each
    is fully reloaded if its files have changed. Pass `output_dir` as `index_dir` to the
    single-contract reports to have them read these tables.
    """
    folder = output_dir or create_work_folder(spark, "contract-index")

    def refresh_table(name: str) -> DataFrame:
        if name == "payments":
            return _append_payments(spark, data_dir, folder)
        run = Run.over(spark, data_dir, [name], folder, resume=True)
        read_source = partial(read_input, spark, data_dir, name)
        return run.store(
            f"{INDEX_NAME}/{name}", read_source, layout=INDEX_LAYOUTS[name]
        )

    return row_counts(run_concurrently(spark, refresh_table, INDEX_LAYOUTS)).toDF(
        "table_name", "n_rows"
    )


def indexed_contract_statement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merchant_id: int = 11,
    contract_number: int = 2222,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Refresh the index tables, then return one contract's statement from them."""
    folder = output_dir or create_work_folder(spark, "contract-index")
    update_contract_index(spark, data_dir, folder)
    return single_contract_statement(
        spark, data_dir, merchant_id, contract_number, report_date, index_dir=folder
    )


def _append_payments(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    job = StreamJob(spark, folder, f"{INDEX_NAME}/payments")
    payments_table = job.table(layout=INDEX_LAYOUTS["payments"])

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(payments_table):
            payments_table.append(batch.rows, batch.progress)

    job.run(stream_input(spark, data_dir, "payments", FILES_PER_BATCH), process_batch)
    return payments_table.read()

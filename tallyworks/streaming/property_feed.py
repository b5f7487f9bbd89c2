"""Incremental cleaning of the property sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.versions import DELETED_COL
from tallyworks.properties import cleaning
from tallyworks.properties.upkeep import (
    GROUP_HASH,
    SALE_KEY,
    SALES_LAYOUT,
    cleaned_changes,
    with_group_hash,
)
from tallyworks.sources.inputs import stream_input
from tallyworks.sources.tables import Table
from tallyworks.streaming.runner import FILES_PER_BATCH, MicroBatch, StreamJob

CLEANED_COLUMNS = [
    "unique_id",
    "parcel_id",
    "property_address",
    "sale_date_converted",
    "sale_price",
    "legal_reference",
    "sold_as_vacant",
]


def stream_clean_property_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a deduplicated table of sales with missing addresses filled in.

    A new sale can backfill an earlier sale's address, supersede it as a duplicate, or make it no
    longer a duplicate, so all raw sales are retained. Each batch reprocesses only its own parcels
    and writes only the inserted, updated or deleted rows.
    """
    job = StreamJob(spark, output_dir, "property_sales")
    raw_table = job.table("received", layout=SALES_LAYOUT)
    cleaned_table = job.table("cleaned")
    sales = stream_input(spark, data_dir, "property_sales", files_per_batch)
    job.run(
        with_group_hash(
            sales.select(*SALE_KEY, *cleaning.SALE_DEDUP_KEY, "sold_as_vacant")
        ),
        lambda batch: _process_batch(batch, raw_table, cleaned_table),
    )
    return cleaned_table.read()


def _process_batch(batch: MicroBatch, raw_table: Table, cleaned_table: Table) -> None:
    # Changes are computed against the sales from before this batch, so `raw_table` is written last.
    if not cleaned_table.exists:
        deduplicated_sales = cleaning.remove_duplicates(
            cleaning.fill_missing_address(batch.rows)
        )
        cleaned_table.replace(
            _finalize_cleaned_sales(deduplicated_sales).select(CLEANED_COLUMNS),
            batch.progress,
        )
    elif batch.is_new_to(cleaned_table):
        new_sales = batch.rows.withColumns(
            {"step": F.lit(1), "former_kin": F.col(GROUP_HASH)}
        )
        with cleaned_changes(
            raw_table.read(hidden=True), new_sales, "step", _finalize_cleaned_sales
        ) as changes:
            flagged_changes = changes.select(
                *CLEANED_COLUMNS, (F.col("change") == "delete").alias(DELETED_COL)
            )
            cleaned_table.patch(flagged_changes, SALE_KEY, batch.progress)
    if batch.is_new_to(raw_table):
        raw_table.append(batch.rows, batch.progress)


def _finalize_cleaned_sales(survivors: DataFrame) -> DataFrame:
    standardized_df = cleaning.standardize_sale_date(survivors).drop("sale_date")
    return cleaning.normalize_vacancy_flag(standardized_df)

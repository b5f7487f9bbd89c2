"""Stored property tables: cleaned sales, deduplicated sales, and sales loaded from CSV exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.runs import replace_tables
from tallyworks.properties import cleaning
from tallyworks.sources.deed_exports import EXPORT_SCHEMA, parse_export_lines
from tallyworks.sources.inputs import read_input
from tallyworks.sources.tables import Table
from tallyworks.sources.workspace import cached, create_work_folder


def clean_property_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated sales with normalized dates and flags, and filled and split addresses."""
    return _store_sales(
        spark, data_dir, output_dir, "cleaned_sales", cleaning.clean_sales
    )


def rank_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the sales with each record's rank within its duplicate group."""
    return _store_sales(
        spark, data_dir, output_dir, "ranked_sales", cleaning.rank_duplicates
    )


def remove_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated sales, keeping the first record of each sale."""
    return _store_sales(
        spark, data_dir, output_dir, "distinct_sales", cleaning.remove_duplicates
    )


def load_property_sale_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid lines of the CSV exports as typed sales, and quarantine the rest.

    Rejected lines and headers are kept with their file name and text, so the two tables account for
    every line. Returns each line's id and status, plus the parsed values of the loaded lines.
    """
    is_loaded = F.col("status") == "loaded"
    with cached(
        parse_export_lines(read_input(spark, data_dir, "deed_export_lines"))
    ) as lines:
        loaded, quarantined = replace_tables(
            spark,
            output_dir or create_work_folder(spark, "export-load"),
            exported_sales=lines.filter(is_loaded).select(
                "line_id", *EXPORT_SCHEMA.names
            ),
            quarantined_lines=lines.filter(~is_loaded).drop(*EXPORT_SCHEMA.names),
        )
    sales = loaded.select(
        "line_id", F.lit("loaded").alias("status"), *EXPORT_SCHEMA.names
    )
    return sales.unionByName(
        quarantined.select("line_id", "status"), allowMissingColumns=True
    )


def _store_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    step: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    sales = step(read_input(spark, data_dir, "property_sales"))
    table = Table(spark, output_dir or create_work_folder(spark, "sales"), name)
    table.replace(sales)
    return table.read()

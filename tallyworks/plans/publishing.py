"""Publish results for later sessions and other tools."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.epidemic.deltas import COUNT_TYPE, DELTA_COLUMNS, counter_deltas
from tallyworks.plans.runs import run_concurrently
from tallyworks.plans.vaccination_tables import DELTA_TABLES
from tallyworks.properties.cleaning import clean_sales
from tallyworks.sources.inputs import input_path, read_inputs
from tallyworks.sources.published import (
    parquet_source,
    publish_table,
    publish_view,
    restore_interrupted_swaps,
)
from tallyworks.sources.workspace import create_work_folder

VIEW_NAME = "vaccination_dynamics"


def publish_lasting_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the vaccination deltas and cleaned sales as plain Parquet, plus a view for charts.

    The view is a stored query over the published deltas and the dates in `daily_vaccinations`.
    Reads each published object back and returns its row count and null count per column.
    """
    vaccinations, sales = read_inputs(
        spark, data_dir, "daily_vaccinations", "property_sales"
    )
    folder = output_dir or create_work_folder(spark, "published")
    restore_interrupted_swaps(spark, folder)
    tables = {
        name: counter_deltas(vaccinations, counter)
        for counter, name in DELTA_TABLES.items()
    }
    tables["clean_property_sales"] = clean_sales(sales)
    published = run_concurrently(
        spark, lambda name: publish_table(tables[name], folder, name), tables
    )
    published[VIEW_NAME] = publish_view(
        spark, folder, VIEW_NAME, _build_dynamics_query(spark, data_dir, folder)
    )
    return reduce(
        DataFrame.union, map(_count_nulls_by_column, published, published.values())
    )


def _build_dynamics_query(spark: SparkSession, data_dir: str, folder: str) -> str:
    vaccinations_source = parquet_source(
        spark, input_path(data_dir, "daily_vaccinations")
    )
    sql_lines = [
        f"SELECT continent, location, date, {', '.join(DELTA_COLUMNS.values())}",
        f"FROM (SELECT DISTINCT continent, location, date FROM {vaccinations_source} WHERE continent IS NOT NULL)",
    ]
    for counter, delta_col in DELTA_COLUMNS.items():
        sql_lines += [
            f"LEFT JOIN (SELECT location, date, CAST(sum({delta_col}) AS {COUNT_TYPE}) AS {delta_col}",
            f"    FROM {parquet_source(spark, posixpath.join(folder, DELTA_TABLES[counter]))}",
            "    GROUP BY location, date) USING (location, date)",
        ]
    return "\n".join(sql_lines)


def _count_nulls_by_column(name: str, rows: DataFrame) -> DataFrame:
    null_counts = [
        F.count_if(F.col(column).isNull()).alias(column) for column in rows.columns
    ]
    counts = rows.agg(F.count("*").alias("n_rows"), *null_counts)
    return counts.unpivot("n_rows", rows.columns, "column_name", "n_null").select(
        F.lit(name).alias("object_name"),
        "column_name",
        F.lit("view" if name == VIEW_NAME else "table").alias("kind"),
        "n_rows",
        "n_null",
    )

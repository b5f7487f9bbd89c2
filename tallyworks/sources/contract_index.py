"""Indexed copies of the three large retail tables, optimized for single-contract lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.inputs import read_input
from tallyworks.sources.layout import Layout
from tallyworks.sources.tables import Table

INDEX_NAME = "contract_index"

# Each payments batch spans nearly all contracts, so min/max statistics prune little. The Bloom
# filter lets a lookup skip batches with no payment for the requested contract.
INDEX_LAYOUTS = {
    "installment_plan": Layout(["merchant_id", "contract_number"], across_files=True),
    "buyers": Layout(["client_id"], across_files=True),
    "payments": Layout(
        ["merchant_id", "contract_number", "booked_at"],
        ["contract_number"],
        across_files=True,
    ),
}


def read_indexed(
    spark: SparkSession, data_dir: str, index_dir: str, name: str
) -> DataFrame:
    """Read an input table, using the last indexed copy if `index_dir` is set and it is indexed."""
    if index_dir and name in INDEX_LAYOUTS:
        return Table(spark, index_dir, f"{INDEX_NAME}/{name}").read()
    return read_input(spark, data_dir, name)

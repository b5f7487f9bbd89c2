"""Incremental processing: combine a new batch with the stored rows that it affects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With more scattered keys than this, nearly every row group matches and an IN filter skips nothing.
MAX_LISTED_KEYS = 2000


def filter_by_batch_keys(stored: DataFrame, column: str, batch: DataFrame) -> DataFrame:
    """Return the `stored` rows whose bigint `column` matches a non-null value in `batch`.

    Small key sets are collected eagerly into an IN filter, so the scan can skip data using
    statistics and Bloom filters. Larger sets fall back to a semi join.
    """
    keys_df = batch.select(column).dropna()
    collected_keys = keys_df.take(MAX_LISTED_KEYS + 1)
    if len(collected_keys) > MAX_LISTED_KEYS:
        return stored.join(keys_df.distinct(), column, "semi").select(stored.columns)
    literals = sorted({f"{key}L" for (key,) in collected_keys})
    return stored.filter(
        f"{column} IN ({', '.join(literals)})" if literals else "false"
    )


def get_column_bounds(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Eagerly compute the minimum and maximum of a column and return them as literals.

    Filtering on literals lets the scan skip files and row groups outside the range.
    """
    data_type = rows.schema[column].dataType
    low, high = rows.select(
        *(agg_fn(column).cast("string") for agg_fn in (F.min, F.max))
    ).first()
    return F.lit(low).cast(data_type), F.lit(high).cast(data_type)


def filter_by_batch_range(
    stored: DataFrame, column: str, batch: DataFrame
) -> DataFrame:
    """Return the `stored` rows whose `column` lies between the batch's minimum and maximum."""
    return stored.filter(F.col(column).between(*get_column_bounds(batch, column)))


def merge_totals(
    new: DataFrame, stored: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Sum the `new` and `stored` rows by key. Both inputs must have the same columns.

    Columns in `greatest` take their maximum instead. Null keys are grouped together and null values
    are ignored.
    """
    aggregations = [
        (F.max if name in greatest else F.sum)(name).alias(name)
        for name in new.columns
        if name not in keys
    ]
    return new.unionByName(stored).groupBy(*keys).agg(*aggregations).select(new.columns)

"""Parquet file layouts that enable data skipping for selective lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyworks.operators.ordering import sort_report

# Far below Parquet's defaults, since a reader can only skip whole row groups and whole pages.
ROW_GROUP_BYTES = 8 << 20
PAGE_ROWS = 1024
# Number of candidate Bloom filter sizes, halving from 1 MiB down to one disk block. The writer
# picks the smallest size that is sufficient.
BLOOM_FILTER_CANDIDATES = 9


@dataclass(frozen=True)
class Layout:
    """A Parquet layout sorted by `sort_by`, with Bloom filters on the `bloom` columns.

    Sorting narrows the min/max range of each row group and page, so a filter on the leading sort
    columns skips nearly all of them. A Bloom filter prunes row groups whose range covers a value
    that they don't contain. By default rows are sorted within partitions, without a shuffle. Set
    `across_files` to sort globally so that file ranges don't overlap.
    """

    sort_by: Sequence[str]
    bloom: Sequence[str] = ()
    across_files: bool = False
    page_rows: int = PAGE_ROWS

    def arrange(self, df: DataFrame) -> DataFrame:
        """Sort the rows into write order."""
        if self.across_files:
            return sort_report(df, *self.sort_by)
        return df.sortWithinPartitions(*self.sort_by)

    def options(self) -> dict[str, int | bool]:
        """Return the options for Spark's Parquet writer."""
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for column in self.bloom:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.candidates.number#{column}"] = (
                BLOOM_FILTER_CANDIDATES
            )
            # Parquet omits the Bloom filter for a fully dictionary-encoded column.
            options[f"parquet.enable.dictionary#{column}"] = False
        return options

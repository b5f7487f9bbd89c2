"""Helpers for running NumPy code over a DataFrame in chunks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyworks.llm.arrays import split_by_weight

MIB = 1 << 20
ROWS_PER_BATCH = 256

# Below this many bytes per core, a scan leaves cores idle and the cost of a shuffle is negligible.
SMALL_SCAN_BYTES = 4 * MIB
MIN_TASK_BYTES = MIB // 2


def with_batch_columns(
    df: DataFrame,
    column: str,
    added_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_bytes: int = MIB,
) -> DataFrame:
    """Add the columns declared in `added_ddl`, replacing existing columns of the same name.

    `compute` receives about `chunk_bytes` of `column` per call and returns the new columns' values.
    """
    added_schema = StructType.fromDDL(added_ddl)
    fields = [*df.schema, *added_schema]
    added_indices = {
        name.lower(): i for i, name in enumerate(added_schema.names, len(df.columns))
    }
    output_indices = list(
        dict.fromkeys(
            added_indices.get(field.name.lower(), i) for i, field in enumerate(fields)
        )
    )
    # Use positional column names, since Arrow mishandles duplicate names and names containing dots.
    positional_df = repartition_if_small(df).toDF(
        *(f"c{i}" for i in range(len(df.columns)))
    )
    schema = StructType(
        [StructField(f"c{i}", fields[i].dataType) for i in output_indices]
    )
    arrow_types = to_arrow_schema(added_schema).types
    input_index = df.columns.index(column)

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, input_index, chunk_bytes):
            columns = [
                *chunk.columns,
                *map(_to_arrow_array, compute(chunk.column(input_index)), arrow_types),
            ]
            yield pa.record_batch(
                [columns[i] for i in output_indices], names=schema.names
            )

    return positional_df.mapInArrow(add_columns, schema).toDF(
        *(fields[i].name for i in output_indices)
    )


def drop_flagged_rows(
    df: DataFrame,
    text_col: str,
    flag_col: str,
    add_flag: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep the rows for which `add_flag` sets `flag_col` to false.

    `add_flag` reads `text_col` as `text`. The other columns are temporarily renamed so that it
    cannot overwrite them.
    """
    temp_names = [
        "text" if name == text_col else f"c{i}" for i, name in enumerate(df.columns)
    ]
    return (
        add_flag(df.toDF(*temp_names))
        .where(~F.col(flag_col))
        .select(temp_names)
        .toDF(*df.columns)
    )


def map_rows(
    df: DataFrame,
    largest_col: str,
    transform: Callable[[Iterator], Iterator],
    schema: str,
) -> DataFrame:
    """Stream each partition through a generator of tuples, using Arrow for serialization.

    Rows are converted to Python objects one chunk at a time. Chunks are sized by `largest_col`, a
    string or array column.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    chunk_size = (
        ROWS_PER_BATCH
        if isinstance(df.schema[largest_col].dataType, ArrayType)
        else MIB
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_chunks = (
            chunk.to_pydict().values()
            for chunk in chunks(batches, largest_col, chunk_size)
        )
        results = transform(row for columns in column_chunks for row in zip(*columns))
        for batch in batched(results, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    return df.mapInArrow(process_partition, schema)


def batched(items: Iterator, size: int) -> Iterator[list]:
    """Yield lists of `size` items; the last may be shorter."""
    while batch := list(islice(items, size)):
        yield batch


def chunks(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that each hold about `size` bytes, or list elements, of `column`."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in split_by_weight(
            length_fn(values).fill_null(0).to_numpy(), size
        ):
            yield batch.slice(start, stop - start)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert texts to strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across the cores. A large one already has enough partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_tasks = min(n_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes < n_cores * SMALL_SCAN_BYTES
        else df
    )


def compute_group_count(df: DataFrame, total: int, group_size: int) -> int:
    """Return how many groups of `group_size` are needed for `total`, with at least one per core."""
    return max(
        math.ceil(total / group_size), df.sparkSession.sparkContext.defaultParallelism
    )


def bounded_sample(df: DataFrame, size: int, total_rows: int, *keys: str) -> pa.Table:
    """Sample at most `size` of `total_rows` rows by a hash of `keys`, regardless of data layout."""
    hash_fraction = F.pmod(F.xxhash64(*keys, F.lit(size)), F.lit(1 << 53)) / (1 << 53)
    # Pre-filter so that each task does not have to send its own top `size` rows.
    candidates = df.where(hash_fraction * total_rows < 2 * size + 100)
    return candidates.orderBy(hash_fraction).limit(size).toArrow()


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

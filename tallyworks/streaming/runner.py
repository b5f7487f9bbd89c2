"""Helpers for writing a stream to tables with exactly-once micro-batch semantics.

The stream's checkpoint records which input files have been consumed. Input files must not change
after delivery.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.layout import Layout
from tallyworks.sources.tables import Progress, Table
from tallyworks.sources.workspace import create_work_folder

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. On restart, an unfinished batch is replayed with the same number and rows."""

    rows: DataFrame
    number: int

    @property
    def progress(self) -> Progress:
        """The progress metadata to commit with every write of this batch."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has not yet been committed to `table`."""
        return table.progress.get("batch", -1) < self.number

    def steps(
        self, tables: Sequence[Table], column: str, num_steps: int
    ) -> Iterator[tuple[DataFrame, Progress]]:
        """Split the rows not yet committed to `tables` into equal-width ranges of `column`.

        `column` must be an integer or time column. Yields each range's rows and the progress to
        commit with them; `tables` must be written in the given order. A range committed to only
        some tables is replayed with the same bounds. The high-water mark in the progress applies
        only within this batch, so a later file may contain earlier values.
        """
        first_progress = tables[0].progress
        last_progress = tables[-1].progress
        if last_progress.get("batch", -1) > self.number:
            return

        def is_at_most(bound: str) -> Column:
            return F.col(column) <= F.lit(bound).cast(self.rows.schema[column].dataType)

        remaining_df = self.rows
        if not self.is_new_to(tables[-1]):
            remaining_df = remaining_df.filter(~is_at_most(last_progress[column]))
        if first_progress != last_progress:
            yield remaining_df.filter(
                is_at_most(first_progress[column])
            ), first_progress
            remaining_df = remaining_df.filter(~is_at_most(first_progress[column]))
        low, high = remaining_df.select(F.min(column), F.max(column)).first()
        if low is None:
            return
        for end in sorted(
            {low + (high - low) * step // num_steps for step in range(1, num_steps + 1)}
        ):
            yield remaining_df.filter(is_at_most(str(end))), {
                **self.progress,
                column: str(end),
            }
            remaining_df = remaining_df.filter(~is_at_most(str(end)))


class StreamJob:
    """A streaming job whose checkpoint and tables are stored under `<output_dir>/<name>`."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.folder = posixpath.join(
            output_dir or create_work_folder(spark, "stream"), name
        )

    def table(
        self,
        name: str = "",
        partitioning: str | None = None,
        layout: Layout | None = None,
    ) -> Table:
        """Return one of the job's tables. An empty name refers to the job's folder itself."""
        return Table(self.spark, self.folder, name, partitioning, layout)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> None:
        """Call `process_batch` on each micro-batch of the currently available input, then stop."""
        query = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", posixpath.join(self.folder, "checkpoint"))
            .trigger(availableNow=True)
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(MicroBatch(batch_df, batch_id))
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_in_steps(
        self,
        stream: DataFrame,
        tables: Sequence[Table],
        column: str,
        num_steps: int,
        process_step: Callable[[DataFrame, Progress], None],
    ) -> None:
        """Like `run`, but split into `MicroBatch.steps`, which `process_step` commits to `tables`."""
        if num_steps < 1:
            raise ValueError(
                f"The number of batches must be at least 1, not {num_steps}"
            )

        def process_batch(batch: MicroBatch) -> None:
            for step_df, progress in batch.steps(tables, column, num_steps):
                process_step(step_df, progress)

        self.run(stream, process_batch)

    def keep_patched(
        self, changes: DataFrame, table: Table, key: Sequence[str]
    ) -> DataFrame:
        """Upsert a stateful stream's updated rows into `table` and return the table's contents."""

        def upsert_batch(batch: MicroBatch) -> None:
            if batch.is_new_to(table):
                table.patch(batch.rows, key, batch.progress)
            else:
                # Force evaluation: Spark commits a batch's state only if all its rows are computed.
                batch.rows.count()

        self.run(changes, upsert_batch, mode="update")
        return table.read()

"""Shared helpers for jobs that write tables: resumable runs and concurrent writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from functools import cache, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.inputs import input_path, list_files
from tallyworks.sources.layout import Layout
from tallyworks.sources.tables import Table

# Submit several writes at once, so that one write's straggler tasks don't leave the cluster idle.
CONCURRENT_WRITES = 6

Key = TypeVar("Key")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Run:
    """A resumable run that stores each result with a fingerprint of its inputs and parameters."""

    spark: SparkSession
    output_dir: str
    inputs: str
    resume: bool

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        input_names: Iterable[str],
        output_dir: str,
        resume: bool,
    ) -> Run:
        """Create a run, fingerprinting the input files by path, size and modification time.

        Call this before reading the inputs, so a file that arrives in between only causes a rerun.
        """
        files = list_files(spark, *(input_path(data_dir, name) for name in input_names))
        digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        return cls(spark, output_dir, files.select(digest).first()[0], resume)

    def is_finished(self, name: str, parameters: str = "") -> bool:
        """Return whether `resume` is set and the stored result has a matching fingerprint."""
        stored_fingerprint = Table(self.spark, self.output_dir, name).progress
        return self.resume and stored_fingerprint == self._stamp(parameters)

    def store(
        self,
        name: str,
        build: Callable[[], DataFrame],
        parameters: str = "",
        layout: Layout | None = None,
    ) -> DataFrame:
        """Overwrite table `name` with `build()` unless it is already finished, and read it back."""
        table = Table(self.spark, self.output_dir, name, layout=layout)
        if not self.is_finished(name, parameters):
            table.replace(build(), self._stamp(parameters))
        return table.read()

    def _stamp(self, parameters: str) -> dict[str, str]:
        return {"inputs": self.inputs, "parameters": parameters}


def run_concurrently(
    spark: SparkSession, job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run `job` for each key in a thread pool. A failure is raised after all jobs have finished."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


@contextmanager
def made_on_demand(make: Callable[[], Result]) -> Iterator[Callable[[], Result]]:
    """Yield a thread-safe getter for a shared resource, created lazily and closed on exit."""
    lock = threading.Lock()
    with ExitStack() as stack:
        create_once = cache(lambda: stack.enter_context(closing(make())))

        def get_resource() -> Result:
            with lock:
                return create_once()

        yield get_resource


def replace_tables(
    spark: SparkSession,
    output_dir: str,
    layout: Layout | None = None,
    **tables: DataFrame,
) -> list[DataFrame]:
    """Overwrite the named tables concurrently, and read them back in the order given."""

    def replace_table(name: str) -> DataFrame:
        table = Table(spark, output_dir, name, layout=layout)
        table.replace(tables[name])
        return table.read()

    return list(run_concurrently(spark, replace_table, tables).values())


def row_counts(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per report, with its name in `report` and its row count in `n_rows`."""
    counts = [
        df.select(F.lit(name).alias("report"), F.count("*").alias("n_rows"))
        for name, df in reports.items()
    ]
    return reduce(DataFrame.union, counts)

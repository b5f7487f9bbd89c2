"""Publish results for other tools, each as a plain directory holding only its current version.

New content is staged under `_drafts` and then renamed into place, so readers never see partial or
duplicated data. File systems can't swap two directories atomically, so the old version is first
moved to `_previous`. If a run is interrupted at that point, the next open or publish restores it.
After a successful swap, the old version moves to `_superseded`, where a retention job may delete it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.files import Folder

VIEW_FILE = "view.sql"
MAX_SWAP_ATTEMPTS = 5


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish `df` as the Parquet table `name` in `folder`, and return the published table."""
    _publish(df.sparkSession, folder, name, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(posixpath.join(folder, name))


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published table, first recovering from any interrupted swap."""
    restore_interrupted_swaps(spark, folder, name)
    return spark.read.parquet(posixpath.join(folder, name))


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a table or view exists, first recovering from any interrupted swap."""
    restore_interrupted_swaps(spark, folder, name)
    return bool(Folder(spark, folder).names(name))


def publish_view(spark: SparkSession, folder: str, name: str, query: str) -> DataFrame:
    """Store a Spark SQL query as `<name>/view.sql`, a statement that any later session can run."""
    statement = f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\n{query.strip()}\n"
    _publish(
        spark,
        folder,
        name,
        lambda path: Folder(spark, path).publish_text(VIEW_FILE, statement),
    )
    return open_view(spark, folder, name)


def open_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Register a published view in this session and return it as a DataFrame.

    The view may read any table in `folder`, so all interrupted swaps are recovered first.
    """
    restore_interrupted_swaps(spark, folder)
    spark.sql(Folder(spark, posixpath.join(folder, name)).read_text(VIEW_FILE))
    return spark.table(name)


def restore_interrupted_swaps(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> None:
    """Restore the previous version of tables and views whose swap did not complete."""
    root = Folder(spark, folder)
    for name in root.names(f"_previous/{pattern}"):
        # The target exists if the swap completed or another reader already restored it.
        with suppress(FileExistsError):
            root.move(f"_previous/{name}", name)


def parquet_source(spark: SparkSession, path: str) -> str:
    """Return a SQL identifier for the Parquet table at `path`, valid from any working directory."""
    return "parquet.`" + Folder(spark, path).full_path().replace("`", "``") + "`"


def _publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> None:
    root = Folder(spark, folder)
    staging_dir = f"_drafts/{name}-{uuid.uuid4().hex}"
    restore_interrupted_swaps(spark, folder, name)
    _retire_previous_version(root, name)
    write(posixpath.join(folder, staging_dir))
    _swap_in_staged(root, staging_dir, name)
    _retire_previous_version(root, name)


def _swap_in_staged(root: Folder, staging_dir: str, name: str) -> None:
    # Retry, since a reader may mistake this swap for an interrupted one and restore the old version.
    for _ in range(MAX_SWAP_ATTEMPTS):
        if root.names(name):
            root.move(name, f"_previous/{name}")
        with suppress(FileExistsError):
            root.move(staging_dir, name)
            return
    raise FileExistsError(
        f"The place of {name} in {root.full_path()} keeps being taken"
    )


def _retire_previous_version(root: Folder, name: str) -> None:
    if root.names(f"_previous/{name}"):
        root.move(f"_previous/{name}", f"_superseded/{name}-{uuid.uuid4().hex}")

"""Room for intermediate results, in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.groups import get_shuffle_partitions
from tallyworks.sources.files import Folder

# Without this, a finished query's shuffle files stay on the executors until garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_work_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="tallyworks-")).as_uri())
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the checkpoint folder that lasts until the application exits."""
    return Folder(spark, get_checkpoint_folder(spark)).new_temporary_child(label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a work folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan later
    joins from the actual data size.
    """
    spark = rows.sparkSession
    folder = create_work_folder(spark, label)
    path = posixpath.join(folder, "rows")
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _work_folders[materialized_df] = folder
    return materialized_df


def materialize_bucketed(rows: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Materialize `rows` as a table bucketed by `keys`, with one bucket per shuffle partition.

    Such tables can be grouped by those keys, and joined with each other, without a shuffle. Spark
    reads bucketing metadata only from its catalog, but the returned DataFrame retains it, so the
    catalog entry is dropped.
    """
    spark = rows.sparkSession
    folder = create_work_folder(spark, label)
    table_name = f"buckets_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(get_shuffle_partitions(rows), max_buckets)
    # Repartition by the bucketing hash so each task writes one file instead of one per bucket.
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _enable_shuffle_cleanup(spark):
        writer.saveAsTable(table_name, "parquet", path=posixpath.join(folder, "rows"))
    materialized_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    _work_folders[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files behind materialized DataFrames. They must not be read afterwards."""
    for df in materialized_dfs:
        Folder(df.sparkSession, _work_folders.pop(df)).remove_temporary()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context for reuse across writes. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    if not was_enabled:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "false")

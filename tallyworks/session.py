"""SparkSession setup for the CLI. Every job can also run in a caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes wide reports much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let AQE split partitions that are still skewed after salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Listing a few years of monthly partitions on the driver is faster than starting a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming aggregations keep state per contract, which may not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`. `spark-submit` sets master and sizing."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("tallyworks").config(map=conf).getOrCreate()

"""Input table readers. Each table is a `<name>.parquet` file or directory in the data directory."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.files import Folder
from tallyworks.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, ignoring extra columns.

    By default, Spark reads a missing column as nulls and fails mid-job on a type mismatch. This
    function fails fast with a `SchemaError` that names the file and the columns.
    """
    path = input_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    files = df._jdf.inputFiles()
    # Join the paths in the JVM, since fetching a million of them one by one takes minutes.
    joined_paths = spark._jvm.org.apache.hadoop.util.StringUtils.arrayToString(files)
    _validate_file_schemas(
        spark,
        name,
        path,
        len(files),
        (hash(joined_paths), Folder(spark, path).modified_at()),
    )
    return df


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, returning them in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    read_input(spark, data_dir, name)
    # The file source rejects a single-file path, but accepts a glob pattern that matches one file.
    pattern = input_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, files more than a week older than the newest file are silently skipped.
        .option("maxFileAge", "36500d")
        .parquet(pattern)
    )


@lru_cache(maxsize=256)
def _validate_file_schemas(
    spark: SparkSession, name: str, path: str, n_files: int, version: tuple
) -> None:
    """Validate file schemas. Cached until the files change, as reading footers runs a Spark job."""
    for file in (
        _sample_file_per_schema(spark, path) if n_files > 1 else [path] * n_files
    ):
        actual_types = dict(spark.read.parquet(file).dtypes)
        errors = []
        for field in SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types and f"/{field.name}=" not in file:
                errors.append(f"column {field.name} ({expected_type}) is missing")
            elif actual_types.get(field.name, expected_type) != expected_type:
                errors.append(
                    f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
                )
        if errors:
            raise SchemaError(f"Table {name} at {file}: " + "; ".join(errors))


def _sample_file_per_schema(spark: SparkSession, path: str) -> Iterator[str]:
    """Return one file path per distinct schema, reading every Parquet footer on the executors."""

    def add_schema_column(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def read_schema_key(file: str) -> str:
            try:
                return str(
                    pq.read_schema(
                        file.removeprefix("file:").replace("s3a://", "s3://", 1)
                    )
                )
            except (OSError, pa.ArrowException):
                # Use a unique key so that Spark, which supports more file systems, checks the file.
                return file

        for batch in batches:
            yield batch.append_column(
                "layout", pa.array(map(read_schema_key, batch["path"].to_pylist()))
            )

    files = list_files(spark, path).select("path")
    file_schemas = files.mapInArrow(add_schema_column, "path string, layout string")
    return (
        file for _, file in file_schemas.groupBy("layout").agg(F.min("path")).collect()
    )


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the `path`, `modificationTime` and `length` of every file, without opening any."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.drop("content")

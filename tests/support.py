"""Test helpers for building input tables, running reference SQL and comparing results."""

import itertools
import json
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.catalog import load_sql_statements
from tallyworks.sources.files import Folder
from tallyworks.sources.schemas import SCHEMAS

SQL = load_sql_statements()

# Config that makes Spark plan queries on small tables as it would on large ones.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(18,0)": "decimal(18,0)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def make_arrow_table(name, rows):
    """Build an Arrow input table from dicts, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(SCHEMAS[name]))


def make_input_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def add_input_file(folder, name, rows):
    """Append a Parquet file to an input table and return its path."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(name, rows), file_path)
    return file_path


def write_inputs(folder, files=1, **tables):
    """Write each input table round-robin across `files` files; omitted tables are empty."""
    for name in SCHEMAS:
        for file_index in range(files):
            add_input_file(folder, name, tables.get(name, [])[file_index::files])
    return str(folder)


def run_sql(data_dir, statement):
    """Run a DuckDB query and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(statement)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def rows_of(result, *columns):
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def assert_same_rows(actual, expected):
    """Assert rows are equal as multisets, tolerating float error from summation order."""

    def sort_key(row):
        exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
        return exact_key, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for got, want in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key)):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, data_dir, name):
    columns, expected = run_sql(data_dir, SQL[name])
    assert result.dtypes == columns, f"{result.dtypes} is not {columns}"
    assert_same_rows(rows_of(result), expected)


@contextmanager
def settings(spark, values):
    """Override Spark session config for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def finished_tasks(spark, event_log_dir):
    """Yield a list, filled on exit from the event log with (stage ID, metrics) per task run."""
    tasks = []
    stage_ids = set()
    tag = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("test.block", tag)
    with next(event_log_dir.glob("local-*")).open("rb") as log:
        log.seek(0, 2)
        yield tasks
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(300_000)
        for line in (line for line in log if line.endswith(b"\n")):
            if (
                line.startswith(b'{"Event":"SparkListenerStageSubmitted"')
                and tag.encode() in line
            ):
                stage_ids.add(json.loads(line)["Stage Info"]["Stage ID"])
            elif line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                event = json.loads(line)
                if event["Stage ID"] in stage_ids:
                    tasks.append((event["Stage ID"], event["Task Metrics"]))


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


_original_publish_text = Folder.publish_text
_scheduled_crashes = {}


def publish_or_stop(folder, name, text):
    """Replace `Folder.publish_text` to inject the crashes scheduled by `stopping_at_commit`."""
    for within, (should_crash, published) in list(_scheduled_crashes.items()):
        if within in folder.full_path() and next(should_crash):
            if published:
                _original_publish_text(folder, name, text)
            raise SimulatedCrash("stopped on purpose")
    _original_publish_text(folder, name, text)


@contextmanager
def stopping_at_commit(number, published=False, within=""):
    """Inject and expect a crash just before the block's nth commit, or after it if `published`."""
    _scheduled_crashes[within] = (map(number.__le__, itertools.count(1)), published)
    try:
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield
    finally:
        del _scheduled_crashes[within]


def list_commit_files(folder):
    """Return the relative paths of the commit files of all tables under `folder`."""
    return {
        str(path.relative_to(folder))
        for path in Path(folder).glob("**/_commits/*.json")
    }

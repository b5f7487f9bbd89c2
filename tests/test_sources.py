"""Test input schema validation, table storage and the shared checkpoint directory."""

import tempfile
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.operators.groups import join_null_safe
from tallyworks.plans.epidemic_reports import epidemic_reports_run
from tallyworks.plans.installment_reports import installment_reports_run
from tallyworks.sources import tables
from tallyworks.sources.files import Folder
from tallyworks.sources.inputs import SchemaError, read_input
from tallyworks.sources.tables import Table
from tallyworks.sources.workspace import materialize, release, get_checkpoint_folder
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    rows_of,
    stopping_at_commit,
    write_inputs,
)


def test_read_input_reports_all_schema_errors_and_ignores_extra_columns(
    spark, tmp_path
):
    path = tmp_path / "phones.parquet"
    columns = {"phone_name": ["x"], "extra": [0], "brand_id": [2], "phone_id": [1]}
    pq.write_table(pa.table(columns), path)
    assert rows_of(read_input(spark, str(tmp_path), "phones")) == [(1, 2, "x")]

    pq.write_table(pa.table({"phone_id": ["1"], "phone_name": ["x"]}), path)
    error_pattern = "phone_id is string, expected bigint.*brand_id .* missing"
    with pytest.raises(SchemaError, match=error_pattern):
        read_input(spark, str(tmp_path), "phones")


@pytest.mark.parametrize(
    ("job", "name", "column"),
    [
        (installment_reports_run, "colors", "color_name"),
        (installment_reports_run, "payments", "payment"),
        (epidemic_reports_run, "daily_cases", "new_cases"),
    ],
)
def test_job_validates_every_file_schema_before_writing(
    spark, tmp_path, job, name, column
):
    data_dir = write_inputs(tmp_path / "in", files=3)
    read_input(spark, data_dir, name)
    invalid_table = make_arrow_table(name, [{}]).drop_columns(column)
    pq.write_table(invalid_table, Path(data_dir) / f"{name}.parquet" / "z-late.parquet")
    with pytest.raises(
        SchemaError, match=f"z-late.parquet: column {column} .* missing"
    ):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    expected = {}
    for batch_id, batch in enumerate(
        [{1: "a", 12: "b", None: "n"}, {12: "c", 23: "d"}, {None: "m"}]
    ):
        changes_df = spark.createDataFrame(batch.items(), "key int, value string")
        table = Table(spark, str(tmp_path), "t", "key div 10")
        partitions = table.parts_of(changes_df)
        unchanged_df = join_null_safe(
            table.read_or_empty(changes_df, partitions), changes_df, ["key"], "anti"
        )
        table.replace(unchanged_df.union(changes_df), {"batch": batch_id}, partitions)

        expected |= batch
        reopened = Table(spark, str(tmp_path), "t")
        assert_same_rows(rows_of(reopened.read()), list(expected.items()))
        assert reopened.progress == {"batch": batch_id}

    assert_same_rows(rows_of(reopened.last_written()), [(1, "a"), (None, "m")])
    assert rows_of(reopened.read({2, 7})) == [(23, "d")]
    (stale_folder,) = reopened.unused_folders()
    assert not any(stale_folder in file for file in reopened.read().inputFiles())
    with pytest.raises(ValueError, match="outside the partitions"):
        reopened.replace(changes_df, parts={1})


def test_appended_folders_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PART", 2)
    table = Table(spark, str(tmp_path), "t", "id % 2")
    for start in range(0, 20, 4):
        table.append(spark.range(start, start + 4))
    assert sorted(rows_of(table.read())) == [(number,) for number in range(20)]
    assert table.last_written().count() == len(table.read().inputFiles()) == 4


def test_table_can_be_overwritten_from_itself_after_failed_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path), "t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with stopping_at_commit(1):
        table.append(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert (snapshot_df.count(), Table(spark, str(tmp_path), "t").read().count()) == (
        3,
        2,
    )


def test_table_rejects_schema_mismatch_and_concurrent_writer(spark, tmp_path):
    table = Table(spark, str(tmp_path), "t")
    concurrent_writer = Table(spark, str(tmp_path), "t")
    table.append(spark.range(3))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(3).selectExpr("string(id) AS id"))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(spark.range(1))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_removes_only_managed_temp_folders(spark, tmp_path):
    materialized_df = materialize(spark.range(3), "numbers")
    file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
    release(materialized_df)
    Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists() and not file.exists()


def test_cluster_requires_configured_checkpoint_dir():
    cluster_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_spark)


def test_local_mode_falls_back_to_temp_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    context = mock.Mock(wraps=spark.sparkContext, master="local[2]")
    context.getCheckpointDir.side_effect = [None, mock.DEFAULT]
    local_spark = mock.Mock(sparkContext=context, **{"conf.get.return_value": None})
    assert str(tmp_path) in get_checkpoint_folder(local_spark)

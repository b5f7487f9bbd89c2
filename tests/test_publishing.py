"""Test that an interrupted publish leaves either the old or the new table version readable."""

import itertools

import pytest

from tallyworks.sources.files import Folder
from tallyworks.sources.published import (
    open_table,
    open_view,
    parquet_source,
    publish_table,
    publish_view,
    restore_interrupted_swaps,
)
from tests.support import SimulatedCrash


def numbers(spark, count):
    return spark.range(0, count, 1, 1)


def inject_before_move(monkeypatch, call_number, callback):
    """Patch `Folder.move` to run `callback` just before the n-th subsequent call."""
    original_move = Folder.move
    call_counter = itertools.count(1)

    def patched_move(folder, name, new_name):
        if next(call_counter) == call_number:
            callback()
        original_move(folder, name, new_name)

    monkeypatch.setattr(Folder, "move", patched_move)


def stop():
    raise SimulatedCrash


@pytest.mark.parametrize(("rename", "rows"), [(1, 1), (2, 1), (3, 2)])
def test_crash_before_any_rename_leaves_complete_table(
    spark, tmp_path, monkeypatch, rename, rows
):
    publish_table(numbers(spark, 1), str(tmp_path), "t")
    inject_before_move(monkeypatch, rename, stop)
    with pytest.raises(SimulatedCrash):
        publish_table(numbers(spark, 2), str(tmp_path), "t")
    assert (tmp_path / "t").exists() == (rename != 2)
    assert open_table(spark, str(tmp_path), "t").count() == rows
    assert publish_table(numbers(spark, 3), str(tmp_path), "t").count() == 3
    assert not list((tmp_path / "_previous").iterdir())


def test_open_view_and_next_publish_restore_previous_table(
    spark, tmp_path, monkeypatch
):
    def crash_between_renames():
        inject_before_move(monkeypatch, 2, stop)
        with pytest.raises(SimulatedCrash):
            publish_table(numbers(spark, 2), str(tmp_path), "t")
        assert not (tmp_path / "t").exists()

    publish_table(numbers(spark, 1), str(tmp_path), "t")
    query = f"SELECT * FROM {parquet_source(spark, str(tmp_path / 't'))}"
    publish_view(spark, str(tmp_path), "all_of_t", query)
    crash_between_renames()
    assert open_view(spark.newSession(), str(tmp_path), "all_of_t").count() == 1

    crash_between_renames()
    failing_df = numbers(spark, 1).selectExpr(
        "IF(id = 0, raise_error('no luck'), id) AS id"
    )
    with pytest.raises(Exception, match="no luck"):
        publish_table(failing_df, str(tmp_path), "t")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1


def test_concurrent_reader_between_renames_does_not_fail_writer(
    spark, tmp_path, monkeypatch
):
    publish_table(numbers(spark, 1), str(tmp_path), "t")
    inject_before_move(
        monkeypatch, 2, lambda: restore_interrupted_swaps(spark, str(tmp_path))
    )
    assert publish_table(numbers(spark, 2), str(tmp_path), "t").count() == 2

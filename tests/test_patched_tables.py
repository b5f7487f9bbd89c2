"""Check keyed table upserts and deletes against an in-memory dictionary."""

import math
import random

import pytest

from tallyworks.operators import increments
from tallyworks.operators.increments import filter_by_batch_keys
from tallyworks.operators.versions import DELETED_COL, find_compaction_start
from tallyworks.sources.tables import Table
from tests.support import assert_same_rows, rows_of, stopping_at_commit


def make_changes_df(spark, changes):
    """Build a DataFrame of changes from a dictionary. A `None` value marks its key as deleted."""
    values_sql = ", ".join(
        f"({key}, {value})" for key, value in changes.items()
    ).replace("None", "NULL")
    df = spark.sql(
        f"SELECT bigint(col1) AS key, int(col2) AS value FROM VALUES {values_sql}"
    )
    return df.selectExpr("*", f"value IS NULL AS {DELETED_COL}").coalesce(1)


def test_compaction_preserves_random_upserts_and_deletes(spark, tmp_path):
    rng, expected = random.Random(1), dict.fromkeys(range(600), 0)
    Table(spark, str(tmp_path), "t").replace(
        make_changes_df(spark, expected).drop(DELETED_COL)
    )
    layer_counts = []
    for batch_id in range(1, 9):
        keys = range(-4, 4000) if batch_id == 6 else rng.sample(range(-4, 8), 6)
        batch = {key: rng.choice([None, batch_id, batch_id]) for key in keys}
        Table(spark, str(tmp_path), "t").patch(
            make_changes_df(spark, batch), ["key"], {"batch": batch_id}
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }

        reopened = Table(spark, str(tmp_path), "t")
        assert_same_rows(rows_of(reopened.read()), list(expected.items()))
        assert reopened.progress == {"batch": batch_id}
        layer_counts.append(len(reopened.read().inputFiles()))
    assert reopened.last_written().count() == 6
    # Small patches are compacted together; the large one is compacted with all older layers.
    assert (
        max(layer_counts) <= 5 and min(layer_counts[1:6]) == 3 and layer_counts[6] == 2
    )
    active_files = reopened.read().inputFiles()
    assert not any(
        folder in file for folder in reopened.unused_folders() for file in active_files
    )


@pytest.mark.parametrize("base", [1, 10**3, 10**9])
def test_layer_count_and_write_amplification_grow_logarithmically(base):
    layer_sizes = [base]
    total_rewritten = 0
    n_batches = 20_000
    for _ in range(n_batches):
        start = find_compaction_start(layer_sizes)
        if compacted_size := sum(layer_sizes[start:]):
            layer_sizes[start:], total_rewritten = [
                compacted_size
            ], total_rewritten + compacted_size
        layer_sizes.append(1)
        assert len(layer_sizes) <= 3 + 2 * math.log(n_batches, 3)
    assert total_rewritten / n_batches <= math.log(n_batches, 3) + 1


def test_patch_is_atomic_and_rejects_key_changes_and_partitioned_tables(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), "t")
    table.patch(make_changes_df(spark, {1: 1, 2: 1, 3: None}), ["key"])
    with stopping_at_commit(1):
        table.patch(make_changes_df(spark, {1: None, 2: 2}), ["key"])
    assert_same_rows(rows_of(Table(spark, str(tmp_path), "t").read()), [(1, 1), (2, 1)])
    with pytest.raises(ValueError, match="another key"):
        table.patch(make_changes_df(spark, {1: 1}), ["value"])
    with pytest.raises(ValueError, match="has partitions"):
        Table(spark, str(tmp_path), "u", "key % 2").patch(
            make_changes_df(spark, {1: 1}), ["key"]
        )


def test_key_filter_is_pushed_down_and_returns_only_current_rows(
    spark, tmp_path, monkeypatch, capsys
):
    table = Table(spark, str(tmp_path), "t")
    table.replace(spark.range(9).selectExpr("id AS key", "id div 3 AS _group"))
    table.patch(spark.sql("SELECT 4L AS key, 0L AS _group"), ["key"])
    assert table.read().columns == ["key"]

    keys_df = spark.sql(
        "SELECT explode(array(1L, 1L, NULL, -9223372036854775808L)) AS _group"
    )
    pushdown_df = filter_by_batch_keys(table.read(hidden=True), "_group", keys_df)
    pushdown_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "In(_group, " in plan and ") Exchange" not in plan
    assert filter_by_batch_keys(
        table.read(hidden=True), "_group", keys_df.limit(0)
    ).isEmpty()
    monkeypatch.setattr(increments, "MAX_LISTED_KEYS", 1)
    joined_df = filter_by_batch_keys(table.read(hidden=True), "_group", keys_df)
    assert (
        sorted(rows_of(pushdown_df)) == sorted(rows_of(joined_df)) == [(3, 1), (5, 1)]
    )

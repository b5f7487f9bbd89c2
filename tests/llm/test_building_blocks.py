"""Tests for the array helpers, shuffle packets and batch utilities shared by the operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import arrays
from tallyworks.llm.batches import with_batch_columns, as_bytes, bounded_sample, chunks
from tallyworks.llm.parcels import (
    SOURCED_PACKET_SCHEMA,
    ShuffleRouter,
    compress,
    decompress,
    make_records,
    pack_records,
    unpack_records,
)
from tests import support

RECORD_DTYPE = np.dtype([("key", "u8"), ("value", "i4")])
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.tuples(*[st.integers(0, 5) | st.integers(0, 2**31 - 1)] * 2)))
def test_sort_pairs_is_stable(pairs):
    order, is_group_start = arrays.sort_pairs(
        *np.array(pairs, np.int64).reshape(-1, 2).T
    )
    assert order.tolist() == sorted(range(len(pairs)), key=pairs.__getitem__)
    assert is_group_start.sum() == len(set(pairs))


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9))))
def test_merge_ranges_matches_runs_of_union(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    covered = np.isin(np.arange(70), arrays.expand_ranges(starts, lengths))
    assert np.array_equal(
        arrays.merge_ranges(starts, starts + lengths), arrays.find_true_runs(covered)
    )


@no_deadline
@given(
    st.sampled_from(["u1", "i4", "u8, ?, ?", ">u8, >u8, i8"]),
    st.binary(),
    st.integers(1, 48),
)
def test_compression_round_trip(dtype_spec, data, copies):
    dtype, data = np.dtype(dtype_spec), data * copies
    records = np.frombuffer(data, dtype, len(data) // dtype.itemsize)
    assert decompress(compress(records), dtype).tobytes() == records.tobytes()


def test_unpack_preserves_order_for_large_and_small_packets():
    rng = np.random.default_rng(1)
    records = make_records(
        RECORD_DTYPE, rng.integers(0, 2**63, 1000), np.arange(1000) - 500
    )
    few_groups = rng.integers(0, 3, 1000)
    many_groups = rng.integers(0, 400, 1000)
    packets = pa.Table.from_batches(
        [
            pack_records(records, many_groups),
            pack_records(records, few_groups),
            pack_records(records[:0], few_groups[:0]),
        ]
    )
    assert set(packets["compressed"].to_pylist()) == {False, True}
    expected = [
        records[np.argsort(groups, kind="stable")]
        for groups in (many_groups, few_groups)
    ]
    assert np.array_equal(
        unpack_records(packets, RECORD_DTYPE), np.concatenate(expected)
    )


@pytest.mark.parametrize("region_size, parcels_per_group", [(1, 200), (8, 1)])
def test_two_stage_shuffle_delivers_same_records_in_fewer_packets(
    spark, region_size, parcels_per_group
):
    router = ShuffleRouter(RECORD_DTYPE, region_size)
    values = np.arange(90)[::-1]

    def send(batches):
        for source in (
            source for batch in batches for source in batch["id"].to_pylist()
        ):
            yield router.send(
                make_records(RECORD_DTYPE, values + source, values), values % 30, source
            )

    def summarize_group(key, packets):
        records, sources = router.receive_by_source(packets)
        received = np.column_stack(
            [sources, records["key"].view(np.int64), records["value"]]
        )
        return pa.table(
            {"group": [key[0]], "parcels": [len(packets)], "found": [received.tolist()]}
        )

    packets_df = spark.range(199, -1, -1, 2).mapInArrow(send, SOURCED_PACKET_SCHEMA)
    schema = "group long, parcels long, found array<array<long>>"
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        delivered = (
            router.deliver(packets_df).applyInArrow(summarize_group, schema).collect()
        )
    assert sorted(delivered) == [
        (
            g,
            parcels_per_group,
            [[s, v + s, v] for s in range(200) for v in (g + 60, g + 30, g)],
        )
        for g in range(30)
    ]


def test_chunks_are_size_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["abc", None, "x" * 50, "", "de", "fgh", "ijklm"]})
    parts = [as_bytes(chunk["text"]) for chunk in chunks([batch], "text", 6)]
    assert sum(parts, []) == as_bytes(batch["text"])
    assert all(len(b"".join(part[:-1])) < 6 for part in parts)


def test_with_batch_columns_replaces_existing_columns_and_preserves_unusual_names(
    spark,
):
    df = spark.createDataFrame([("old", "abc", 1, 2)]).toDF(
        "SIZE", "text", "a.b", "a.b"
    )
    result_df = with_batch_columns(
        df, "text", "size long", lambda texts: [list(map(len, as_bytes(texts)))]
    )
    assert result_df.columns == ["size", "text", "a.b", "a.b"]
    assert tuple(result_df.first()) == (3, "abc", 1, 2)


@pytest.mark.parametrize("total", [0, 7, 5000])
def test_sample_is_bounded_and_independent_of_partitioning(spark, total):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, total, 1, n), 50, total, "id") for n in (1, 5)
    )
    assert len(single_partition) == min(total, 50) and single_partition.equals(
        multi_partition
    )

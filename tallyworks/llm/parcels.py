"""Shuffle one record per word or byte of a corpus without creating a Spark row for each.

The records that a chunk sends to one group are packed into a single row, called a packet. This
takes a few bytes per record instead of about twenty. Packets get smaller as the number of groups
grows, so `ShuffleRouter` switches to a two-stage shuffle to keep them large.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    to_binary_array,
    from_binary_array,
    run_start_mask,
    lengths_to_offsets,
    sort_pairs,
    split_by_weight,
)

PACKET_SCHEMA = "group long, size long, compressed boolean, records binary"
SOURCED_PACKET_SCHEMA = f"{PACKET_SCHEMA}, source long"

# Below this many records per packet, compression costs more than it saves.
COMPRESSION_THRESHOLD = 64

# A chunk has up to about a million records, enough for this many reasonably sized packets.
MAX_DESTINATIONS = 2048
RELAYS_PER_REGION = 64
RELAY_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records of one dtype to their destination groups.

    With up to `MAX_DESTINATIONS` groups, packets are shuffled directly. With more, each chunk
    builds one packet per region (a range of consecutive groups). A relay stage then collects each
    region's packets from many chunks and repacks them by group. Two shuffles of large packets move
    less data than one shuffle of single records, and each group receives the same records either
    way. Set `compressible` to False for records that consist mostly of hashes.
    """

    dtype: np.dtype
    region_size: int
    compressible: bool = True

    @classmethod
    def to(
        cls, num_groups: int, dtype: np.dtype, compressible: bool = True
    ) -> ShuffleRouter:
        """Create a router for `num_groups` groups, numbered from 0."""
        return cls(
            dtype, max(math.ceil(num_groups / MAX_DESTINATIONS), 1), compressible
        )

    def send(
        self, records: np.ndarray, group_ids: np.ndarray, source: int = 0
    ) -> pa.RecordBatch:
        """Pack a chunk's records into `SOURCED_PACKET_SCHEMA` rows, keyed by destination."""
        if self.region_size > 1:
            order, _ = sort_pairs(group_ids, np.zeros(len(group_ids), np.int8))
            records = make_records(self._addressed, records, group_ids, source).take(
                order
            )
            group_ids = records["group"] // self.region_size
        return _with_source(pack_records(records, group_ids, self.compressible), source)

    def deliver(
        self, packets_df: DataFrame, beside: DataFrame | None = None
    ) -> GroupedData:
        """Shuffle the output of `send` by group, along with any `PACKET_SCHEMA` rows in `beside`."""
        if self.region_size > 1:
            packets_df = (
                packets_df.withColumn(
                    "relay", F.spark_partition_id() % RELAYS_PER_REGION
                )
                .repartition("group", "relay")
                .sortWithinPartitions("group")
                .mapInArrow(self._repack, SOURCED_PACKET_SCHEMA)
            )
        if beside is not None:
            packets_df = packets_df.unionByName(beside, allowMissingColumns=True)
        return packets_df.groupBy("group")

    def receive(self, parcels: pa.Table) -> np.ndarray:
        """Unpack the records of one shuffled group, in no guaranteed order."""
        if self.region_size == 1:
            return unpack_records(parcels, self.dtype)
        return unpack_records(parcels, self._addressed)["record"].copy()

    def receive_by_source(self, parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return records and their sources, sorted by source. Order within a `send` is preserved."""
        if self.region_size == 1:
            parcels = parcels.sort_by("source")
            sources = np.repeat(
                parcels["source"].to_numpy(), parcels["size"].to_numpy()
            )
            return unpack_records(parcels, self.dtype), sources
        addressed = unpack_records(parcels, self._addressed)
        order = np.argsort(addressed["source"], kind="stable")
        return addressed["record"].take(order), addressed["source"].take(order)

    @property
    def _addressed(self) -> np.dtype:
        return np.dtype([("record", self.dtype), ("group", "i4"), ("source", "i4")])

    def _repack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packets in _rebatch_packets(batches, RELAY_BATCH_SIZE):
            addressed = unpack_records(packets, self._addressed)
            yield _with_source(pack_records(addressed, addressed["group"]), 0)


def pack_records(
    records: np.ndarray, group_ids: np.ndarray, compressible: bool = True
) -> pa.RecordBatch:
    """Build one packet per distinct group, preserving record order within each group."""
    if (group_ids[1:] < group_ids[:-1]).any():
        order, _ = sort_pairs(group_ids, np.zeros(len(group_ids), np.int8))
        records = records.take(order)
        group_ids = group_ids[order]
    offsets = np.append(np.flatnonzero(run_start_mask(group_ids)), len(group_ids))
    sizes = np.diff(offsets)
    compressed = compressible and len(records) >= COMPRESSION_THRESHOLD * len(sizes)
    if compressed:
        codec = _fast_compressor()
        parts = np.split(records, offsets[1:])[:-1]
        payloads = pa.array([compress(part, codec) for part in parts], pa.binary())
    else:
        payloads = to_binary_array(records.tobytes(), offsets * records.itemsize)
    return pa.record_batch(
        {
            "group": group_ids[offsets[:-1]].astype(np.int64),
            "size": sizes,
            "compressed": np.full(len(sizes), compressed),
            "records": payloads,
        }
    )


def unpack_records(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack all packets into a single record array, in row order."""
    sizes = parcels["size"].to_numpy()
    compressed = parcels["compressed"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    payloads = parcels["records"].combine_chunks()
    if len(sizes) and not compressed.any():
        return from_binary_array(payloads.cast(pa.binary()))[0].copy().view(dtype)
    records = np.empty(offsets[-1], dtype)
    codec = zstandard.ZstdDecompressor()
    for i in np.flatnonzero(compressed).tolist():
        # Copy as raw bytes, since NumPy copies structured records field by field.
        data = decompress(payloads[i].as_buffer(), dtype, codec).view(np.uint8)
        records[offsets[i] : offsets[i + 1]].view(np.uint8)[:] = data
    if not compressed.all():
        uncompressed, _ = from_binary_array(
            payloads.filter(~compressed).cast(pa.binary())
        )
        records[np.repeat(~compressed, sizes)] = uncompressed.view(dtype)
    return records


def make_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def compress(
    records: np.ndarray, codec: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress records with XOR delta encoding and zstd, which works best on sorted input.

    The header holds the record count, the first record and one flag per byte column. Only the
    non-constant columns are stored after it.
    """
    if not len(records):
        return b""
    matrix = _as_integer_matrix(np.ascontiguousarray(records))
    byte_planes = (matrix[1:] ^ matrix[:-1]).view(np.uint8).T.copy()
    is_varying = byte_planes.max(axis=1, initial=0) > 0
    byte_planes = byte_planes[is_varying]
    writer = (codec or zstandard.ZstdCompressor(level=1)).compressobj(byte_planes.size)
    # Write one block per column, because each column has its own byte frequencies.
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        writer.compress(plane) + writer.flush(flush_mode) for plane in byte_planes
    ]
    header = [
        field.tobytes() for field in (np.int32(len(records)), matrix[0], is_varying)
    ]
    return b"".join([*header, *blocks, writer.flush()])


def decompress(
    data: bytes | pa.Buffer,
    dtype: np.dtype,
    codec: zstandard.ZstdDecompressor | None = None,
) -> np.ndarray:
    """Restore the records encoded by `compress`."""
    if not len(data):
        return np.empty(0, dtype)
    width = np.dtype(dtype).itemsize
    data = np.frombuffer(data, np.uint8)
    count = data[:4].view(np.int32)[0]
    first_record = data[4:][:width]
    is_varying = data[4 + width :][:width]
    deltas = (codec or zstandard.ZstdDecompressor()).decompress(data[4 + 2 * width :])
    byte_planes = np.zeros((width, count), np.uint8)
    byte_planes[:, 0] = first_record
    byte_planes[is_varying > 0, 1:] = np.frombuffer(deltas, np.uint8).reshape(
        is_varying.sum(), count - 1
    )
    records = byte_planes.T.copy().view(dtype).ravel()
    np.bitwise_xor.accumulate(
        _as_integer_matrix(records), out=_as_integer_matrix(records)
    )
    return records


def _fast_compressor() -> zstandard.ZstdCompressor:
    """Create a compressor with minimal match search, since packets gain mostly from entropy coding."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=6
    )
    return zstandard.ZstdCompressor(compression_params=parameters)


def _as_integer_matrix(records: np.ndarray) -> np.ndarray:
    """View each record as a row of the widest unsigned integers that evenly divide its size."""
    return records.view(f"u{math.gcd(records.itemsize, 8)}").reshape(len(records), -1)


def _rebatch_packets(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Yield tables of consecutive packets with about `size` records, regardless of Spark's batching."""
    buffer, num_records = [], 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for start, stop in split_by_weight(sizes, max(size // 4, 1)):
            buffer.append(batch.slice(start, stop - start))
            num_records += sizes[start:stop].sum()
            if num_records >= size:
                yield pa.Table.from_batches(buffer)
                buffer, num_records = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _with_source(parcels: pa.RecordBatch, source: int) -> pa.RecordBatch:
    return parcels.append_column("source", pa.array(np.full(len(parcels), source)))

"""Parquet tables with atomic writes, backed by a commit log.

A plain overwrite deletes the old rows before the new ones exist, and cannot read the table that
it replaces. Here each write goes to a new subfolder, and a numbered JSON commit file then lists
the folders that make up the table::

    <table>/rows-<id>/              Parquet data of an unpartitioned table
    <table>/rows-<id>/_part=603/    Parquet data of a partitioned table
    <table>/_commits/0000000007.json

A failure before the commit file is written leaves the table unchanged. The commit also stores the
writer's progress, so data and progress stay consistent. A table supports one writer at a time.
This module never deletes data; `Table.unused_folders` lists what a retention job may remove.

Changes confined to a few months overwrite those partitions. Changes to scattered keys would touch
every partition, so they are upserted into an unpartitioned table instead; see `Table.patch`.
"""

from __future__ import annotations

import dataclasses
import json
import math
import posixpath
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.versions import (
    DELETED_COL,
    VERSION_COL,
    find_compaction_start,
    drop_superseded,
)
from tallyworks.sources.files import Folder
from tallyworks.sources.layout import Layout

PARTITION_COLUMN = "_part"

# An append compacts a partition into one folder once it has this many folders.
MAX_FOLDERS_PER_PART = 16
COMPACTED_FILE_BYTES = 32 << 20

Progress = Mapping[str, int | str]
# A collection of partition ids, or `None` for all partitions.
PartitionIds = Collection[int] | None


def month_partition_expr(column: str) -> str:
    """Return a SQL expression that partitions a date or timestamp by months since January 1970."""
    return f"(year({column}) - 1970) * 12 + month({column}) - 1"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    partitioning: str | None = None
    key: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    weights: dict[str, int] = field(default_factory=dict)
    last_written: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)


class Table:
    """A transactional Parquet table stored as `name` in `folder`.

    `partitioning` is a SQL expression that maps each row to an integer partition id, so that an
    incremental job can read and overwrite only the partitions that a batch touches. It cannot be
    changed after the first write. An unpartitioned table may specify a `layout` for its files.

    Columns whose names start with an underscore are internal to the writing job and hidden from
    readers. Every write can checkpoint the job's `progress`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        partitioning: str | None = None,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.path = posixpath.join(folder, name)
        self._commits = Folder(spark, posixpath.join(self.path, "_commits"))
        latest_commit = self._commits.last_name("*.json")
        metadata = (
            json.loads(self._commits.read_text(latest_commit)) if latest_commit else {}
        )
        self._state = _Commit(**{"partitioning": partitioning} | metadata)

    @property
    def exists(self) -> bool:
        """Whether at least one write has been committed."""
        return self._state.number > 0

    @property
    def progress(self) -> Progress:
        """The job-defined progress checkpoint from the latest commit."""
        return self._state.progress

    def parts_of(self, rows: DataFrame) -> PartitionIds:
        """Return the partition ids of `rows`, or `None` (all) for a new or unpartitioned table."""
        if not (self.exists and self._state.partitioning):
            return None
        return {
            partition_id
            for (partition_id,) in self._with_part(rows)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        }

    def read(self, parts: PartitionIds = None, hidden: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        rows = self._current(_filter_partition_folders(self._state.folders, parts))
        if self._state.key:
            rows = rows.filter(f"{DELETED_COL} IS NOT TRUE").drop(
                VERSION_COL, DELETED_COL
            )
        return (
            rows
            if hidden
            else rows.select([name for name in rows.columns if name[0] != "_"])
        )

    def read_or_empty(self, like: DataFrame, parts: PartitionIds = None) -> DataFrame:
        """Read the table, or return an empty DataFrame with `like`'s schema if it doesn't exist."""
        return self.read(parts) if self.exists else like.limit(0)

    def last_written(self) -> DataFrame:
        """Return the rows of the latest write, for propagating to a downstream table."""
        return self._scan(self._state.last_written)

    def replace(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        parts: PartitionIds = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions in `parts`, with `rows`."""
        new_folders = self._write(rows if parts is None else self._checked(rows))
        if new_folders != _filter_partition_folders(new_folders, parts):
            raise ValueError(
                f"Some rows lie outside the partitions {sorted(parts)} of {self.path}"
            )
        self._commit(
            rows,
            new_folders,
            _filter_partition_folders(self._state.folders, parts),
            progress,
        )

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows. Existing data is rewritten only to compact accumulated folders."""
        if not self._state.partitioning:
            self._add_layer(self._checked(rows), self._state.key, progress)
            return
        partition_ids = list(map(_parse_partition_id, self._state.folders))
        ids_to_compact = {
            partition_id
            for partition_id in set(partition_ids)
            if partition_ids.count(partition_id) >= MAX_FOLDERS_PER_PART
        }
        if ids_to_compact:
            self.replace(self.read(ids_to_compact), self.progress, ids_to_compact)
        self._commit(rows, self._write(self._checked(rows)), [], progress)

    def patch(
        self, rows: DataFrame, key: Sequence[str], progress: Progress | None = None
    ) -> None:
        """Upsert `rows` by `key`, whose columns must not be null.

        This is merge-on-read: only `rows` are written, and readers skip superseded versions. A row
        with `DELETED_COL` set to true is a tombstone that deletes its key. Older patches are
        compacted once the newer ones exceed them in size, so amortized write volume scales with
        the changes rather than with the table size.
        """
        if self._state.partitioning or self._state.key not in ([], list(key)):
            raise ValueError(
                f"{self.path} has partitions, or another key than {list(key)}"
            )
        self._checked(rows.drop(DELETED_COL))
        version = F.lit(self._state.number + 1).cast("bigint")
        self._add_layer(rows.withColumn(VERSION_COL, version), list(key), progress)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes. Call only when no job is writing."""
        write_dirs = Folder(self.spark, self.path).names("rows-*")
        used = set(self._state.folders)
        unused = []
        for write_dir in write_dirs:
            folders = self._folders_of(write_dir)
            unused += (
                [write_dir] if used.isdisjoint(folders) else sorted(set(folders) - used)
            )
        return [posixpath.join(self.path, name) for name in unused]

    def _add_layer(
        self, rows: DataFrame, key: list[str], progress: Progress | None
    ) -> None:
        """Compact existing layers if needed, then write `rows` as the newest layer.

        A layer's weight is based on its row count, computed once and stored in the commit. Byte
        size would be misleading, since small Parquet files are mostly footer.
        """
        layers, weights = self._state.folders, self._state.weights
        if len(layers) > 1:
            weights = {
                name: weights.get(name) or self._scan([name]).count() + 1
                for name in layers
            }
            compaction_start = find_compaction_start(list(weights.values()))
            if compaction_start < len(layers):
                layers = layers[:compaction_start] + self._merge(
                    layers[compaction_start:], is_whole_table=compaction_start == 0
                )
        new_folders = self._write(rows)
        self._record(
            rows.drop(VERSION_COL, DELETED_COL),
            layers + new_folders,
            new_folders,
            progress,
            key,
            weights,
        )

    def _merge(self, names: Sequence[str], is_whole_table: bool) -> list[str]:
        merged = self._current(names)
        if self._state.key and is_whole_table:
            merged = merged.filter(f"{DELETED_COL} IS NOT TRUE")
        total_bytes = sum(
            Folder(self.spark, posixpath.join(self.path, name)).size() for name in names
        )
        return self._write(
            merged.coalesce(math.ceil(total_bytes / COMPACTED_FILE_BYTES))
        )

    def _current(self, names: Sequence[str]) -> DataFrame:
        """Read the given folders, dropping rows that are superseded by a later folder."""
        if not self._state.key or len(names) < 2:
            return self._scan(names)
        return drop_superseded(
            self._scan(names), self._scan(names[1:]), self._state.key
        )

    def _checked(self, rows: DataFrame) -> DataFrame:
        if self.exists:
            schema = StructType.fromJson(self._state.schema)
            expected_types = {
                column.name: column.dataType.simpleString() for column in schema
            }
            if dict(rows.dtypes) != expected_types:
                raise ValueError(
                    f"{self.path} holds {expected_types}, not {dict(rows.dtypes)}"
                )
        return rows

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            PARTITION_COLUMN, F.zeroifnull(F.expr(self._state.partitioning))
        )

    def _scan(self, names: Sequence[str]) -> DataFrame:
        paths = [posixpath.join(self.path, name) for name in names]
        schema = StructType.fromJson(self._state.schema)
        if self._state.key:
            schema = schema.add(VERSION_COL, "long").add(DELETED_COL, "boolean")
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"rows-{uuid.uuid4().hex}"
        writer = rows.write
        if self._state.partitioning:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            writer = (
                self._with_part(rows)
                .hint("rebalance", PARTITION_COLUMN)
                .write.partitionBy(PARTITION_COLUMN)
            )
        elif self.layout:
            writer = self.layout.arrange(rows).write.options(**self.layout.options())
        writer.parquet(posixpath.join(self.path, write_dir))
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self._state.partitioning:
            return [write_dir]
        partition_dirs = Folder(self.spark, posixpath.join(self.path, write_dir)).names(
            f"{PARTITION_COLUMN}=*"
        )
        return [
            posixpath.join(write_dir, partition_dir) for partition_dir in partition_dirs
        ]

    def _commit(
        self,
        rows: DataFrame,
        added: list[str],
        dropped: list[str],
        progress: Progress | None,
    ) -> None:
        dropped_set = set(dropped)
        retained = [
            folder for folder in self._state.folders if folder not in dropped_set
        ]
        self._record(rows, retained + added, added, progress, key=[], weights={})

    def _record(
        self,
        rows: DataFrame,
        folders: list[str],
        added: list[str],
        progress: Progress | None,
        key: list[str],
        weights: dict[str, int],
    ) -> None:
        state = dataclasses.replace(
            self._state,
            number=self._state.number + 1,
            schema=rows.schema.jsonValue(),
            key=key,
            folders=folders,
            weights=weights,
            last_written=added,
            progress=dict(progress or {}),
        )
        self._commits.publish_text(f"{state.number:010d}.json", json.dumps(vars(state)))
        self._state = state


def _parse_partition_id(folder: str) -> int:
    return int(folder.partition("=")[2] or 0)


def _filter_partition_folders(folders: Iterable[str], parts: PartitionIds) -> list[str]:
    return [
        folder
        for folder in folders
        if parts is None or _parse_partition_id(folder) in parts
    ]

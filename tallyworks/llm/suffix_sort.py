"""Suffix sorting over many passages using distributed prefix doubling (Manber and Myers, 1993).

Each position stores the rank of the fixed-length substring that starts there. Each pass pairs that
rank with the rank at a later offset, sorts all pairs in Spark, and uses the pair ranks as the new
ranks, doubling the prefix length. A position is discarded once no other document has its substring
(Dementiev, Kärkkäinen, Mehnert and Sanders, "Better external memory suffix array construction").

Positions never leave their block, and each block deduplicates its pairs before the shuffle. Similar
passages are colocated in one block, so a substring that occurs a billion times is sorted only a few
times. Once the sort shows that a substring occurs in a single block, the same holds for every string
containing it, so that block continues doubling them locally.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.batches import MIB, chunks, compute_group_count
from tallyworks.llm.parcels import compress, decompress
from tallyworks.sources.workspace import materialize, release

PASSAGE_SCHEMA = "doc long, text_hash long, start long, text binary, likeness long"
BLOCK_SCHEMA = (
    "block long, n_positions long, passages binary, symbols binary, ranks binary"
)
# Ascending ranks are delta-encoded (base `least`, deltas `rise`), as small integers are compact in Parquet.
RANK_SCHEMA = "block long, least long, rise array<int>, elsewhere array<boolean>, earlier array<boolean>"
REPEAT_SCHEMA = "doc long, text_hash long, start long, stop long"

PLACE = np.dtype(
    [("doc", "i8"), ("text_hash", "i8"), ("start", "i8"), ("length", "i8")]
)

# An 8-byte prefix interpreted as an integer serves as its own rank.
INITIAL_PREFIX_LENGTH = 8
# Sentinel rank for a substring that occurs in no other block.
BLOCK_LOCAL_RANK = -1
BLOCK_BYTES = MIB // 2
POSITIONS_PER_TASK = 4 * MIB
POSITIONS_PER_RANGE = 750_000
PAIRS_AT_ONCE = 1 << 19
# Past this limit each task gets more rows, which Spark spills to disk while sorting.
MAX_TASKS = 1 << 19


def make_passage_table(passages: Sequence[tuple[int, int, int, bytes]]) -> pa.Table:
    """Build a `PASSAGE_SCHEMA` table from (doc, text hash, start, text of at least 16 bytes) tuples.

    `likeness` is the MinHash over all 16-byte windows, which similar passages tend to share.
    """
    names = ["doc", "text_hash", "start", "text"]
    dtypes = [pa.int64()] * 3 + [pa.binary()]
    columns = [
        pa.array([row[i] for row in passages], dtype) for i, dtype in enumerate(dtypes)
    ]
    min_hashes = np.empty(0, np.int64)
    if passages:
        (data, offsets), width = (
            arrays.from_binary_array(columns[-1]),
            2 * INITIAL_PREFIX_LENGTH,
        )
        hashes = arrays.rolling_hashes(
            _encode_prefixes(data.tobytes()), width, covered=INITIAL_PREFIX_LENGTH
        )
        bounds = np.column_stack([offsets[:-1], offsets[1:] - width + 1]).ravel()
        min_hashes = np.minimum.reduceat(hashes, bounds)[::2].astype(np.int64)
    return pa.table([*columns, min_hashes], [*names, "likeness"])


def find_repeats(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Find byte ranges covered by substrings of `min_bytes` that also occur in a doc with a lower ID.

    Takes `PASSAGE_SCHEMA` rows and returns `REPEAT_SCHEMA` rows. `passages` is scanned several
    times, so it should be materialized.
    """
    state = materialize(_build_blocks(passages), "suffixes")
    length = INITIAL_PREFIX_LENGTH
    while length < min_bytes:
        previous_state = state
        state = run_doubling_pass(state, length, min_bytes)
        release(previous_state)
        length *= 2
    return state


def make_block(
    number: int, passages: Sequence[tuple[int, int, int, bytes]]
) -> pa.Table:
    """Build a `BLOCK_SCHEMA` row from (doc, text hash, start, text) tuples."""
    locations = np.array(
        [(*location, len(text)) for *location, text in passages], PLACE
    )
    text = np.frombuffer(b"".join(text + b"\0" for *_, text in passages), np.uint8)
    return _make_block_row(number, len(text), locations, text, ranks=None)


def run_doubling_pass(state: DataFrame, length: int, target_length: int) -> DataFrame:
    """Run one prefix-doubling pass over blocks ranked by their `length`-byte prefixes.

    Returns `BLOCK_SCHEMA` rows, or `REPEAT_SCHEMA` rows if the pass reaches `target_length`.
    """
    step = min(length, target_length - length)
    n_positions = state.agg(F.sum("n_positions")).first()[0]
    n_ranges, tasks = (
        _task_count(state, n_positions, n)
        for n in (POSITIONS_PER_RANGE, POSITIONS_PER_TASK)
    )
    pairs = sort_rank_pairs(
        state, step, n_ranges, with_docs=length + step == target_length
    )
    ranks = materialize(pairs.mapInArrow(_rank_pairs, RANK_SCHEMA), "ranks")
    reranked = materialize(
        _rerank(state, ranks, tasks, step, length + step, target_length), "suffixes"
    )
    release(ranks)
    return reranked


def sort_rank_pairs(
    state: DataFrame, step: int, tasks: int, with_docs: bool
) -> DataFrame:
    """Globally sort the (`first`, `second`) rank pairs emitted by each `block`.

    `with_docs` adds the lowest `doc` containing the pair in that block. Only the last pass needs it.
    """
    sort_cols = ["first", "second", "doc"] if with_docs else ["first", "second"]

    def emit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            pairs = block.pairs(step)
            docs = [pairs.least_doc[pairs.is_sent]] if with_docs else []
            block_ids = np.full(len(pairs.first), block.number)
            yield pa.record_batch(
                [pairs.first, pairs.second, *docs, block_ids], [*sort_cols, "block"]
            )

    pairs = state.mapInArrow(
        emit_pairs, ", ".join(f"{name} long" for name in [*sort_cols, "block"])
    )
    return pairs.repartitionByRange(tasks, "first", "second").sortWithinPartitions(
        sort_cols
    )


def _build_blocks(passages: DataFrame) -> DataFrame:
    """Pack passages into blocks in `likeness` order. A heavily duplicated passage spans several blocks."""

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunk in enumerate(
            chunks(batches, "text", BLOCK_BYTES), _first_number()
        ):
            yield from make_block(
                block_id, list(zip(*chunk.to_pydict().values()))
            ).to_batches()

    n_positions = passages.agg(F.sum(F.length("text"))).first()[0]
    tasks = _task_count(passages, n_positions, POSITIONS_PER_TASK)
    sort_cols = ["likeness", "doc", "text_hash", "start"]
    sorted_passages = passages.repartitionByRange(
        tasks, *sort_cols
    ).sortWithinPartitions(sort_cols)
    return sorted_passages.drop("likeness").mapInArrow(pack_blocks, BLOCK_SCHEMA)


def _rank_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a partition's sorted pairs and yield per-block lists as `RANK_SCHEMA` rows.

    `elsewhere` is false only if no other block has the pair. `earlier` is true if another block
    has it in a doc with a lower ID.
    """
    base_rank, carryover = _first_number(), []
    for group in _group_batches(batches):
        # A run of equal pairs can span batch groups, so prepend the first row of the previous run.
        pairs, new_rows = pa.Table.from_batches([*carryover, *group]), slice(
            len(carryover), None
        )
        is_run_start = arrays.run_start_mask(
            pairs["first"].to_numpy(), pairs["second"].to_numpy()
        )
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        in_other_block = ~(is_run_start & np.append(is_run_start[1:], False))
        docs = (
            pairs["doc"].to_numpy()
            if "doc" in pairs.column_names
            else np.zeros_like(is_run_start)
        )
        in_earlier_doc = docs.take(run_starts).take(run_ids) < docs
        columns = (
            pairs["block"].to_numpy(),
            base_rank + run_ids,
            in_other_block,
            in_earlier_doc,
        )
        yield _lists_by_block(*(column[new_rows] for column in columns))
        base_rank = base_rank + int(run_ids[-1])
        carryover = pairs.take(run_starts[-1:]).to_batches()


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, n_rows = [], 0
    for batch in batches:
        group.append(batch)
        n_rows += len(batch)
        if n_rows >= PAIRS_AT_ONCE:
            yield group
            group, n_rows = [], 0
    if n_rows:
        yield group


def _lists_by_block(block_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    order, block_ids = arrays.sort_integers(block_ids)
    ranks, *flags = (column.take(order) for column in columns)
    starts = np.flatnonzero(arrays.run_start_mask(block_ids))
    deltas = np.diff(ranks, prepend=0)
    deltas[starts] = 0
    offsets = np.append(starts, len(block_ids))
    list_arrays = [
        arrays.to_list_array(column, offsets)
        for column in (deltas.astype(np.int32), *flags)
    ]
    names = ["block", "least", "rise", "elsewhere", "earlier"]
    return pa.record_batch([block_ids[starts], ranks[starts], *list_arrays], names)


def _merge_rank_lists(
    rank_lists: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one block's ranks and both flags in rank order, which matches the order of its pairs."""
    rank_lists = rank_lists.sort_by("least")
    deltas, in_other_block, in_earlier_doc = (
        pc.list_flatten(rank_lists[name]).to_numpy()
        for name in ("rise", "elsewhere", "earlier")
    )
    lengths = pc.list_value_length(rank_lists["rise"]).to_numpy()
    delta_sums = deltas.cumsum(dtype=np.int64)
    shifts = (
        rank_lists["least"].to_numpy()
        - delta_sums[arrays.lengths_to_offsets(lengths)[:-1]]
    )
    return delta_sums + np.repeat(shifts, lengths), in_other_block, in_earlier_doc


def _rerank(
    state: DataFrame,
    ranks: DataFrame,
    tasks: int,
    step: int,
    length: int,
    target_length: int,
) -> DataFrame:
    """Update blocks with the ranks of `length`-byte prefixes, or return the repeats at `target_length`."""

    def apply_ranks(rows: pa.Table, rank_lists: pa.Table) -> pa.Table:
        (block,) = read_blocks(rows.to_batches())
        pairs, (pair_ranks, in_other_block, in_earlier_doc) = block.pairs(
            step
        ), _merge_rank_lists(rank_lists)
        if length == target_length:
            return block.repeats(pairs, in_earlier_doc, length)
        return block.reranked(
            pairs, pair_ranks, in_other_block, least_run=target_length - length + 1
        )

    state, ranks = (
        df.repartition(tasks, "block").groupBy("block") for df in (state, ranks)
    )
    return state.cogroup(ranks).applyInArrow(
        apply_ranks, REPEAT_SCHEMA if length == target_length else BLOCK_SCHEMA
    )


@dataclass(frozen=True)
class _RankPairs:
    """A block's `positions`, grouped by distinct rank pair in ascending order.

    `is_sent` marks the pairs that go to the global sort because both halves may occur in other
    blocks. `first` and `second` hold the ranks of those halves.
    """

    first: np.ndarray
    second: np.ndarray
    is_sent: np.ndarray
    positions: np.ndarray
    is_new: np.ndarray
    passages: np.ndarray

    @cached_property
    def which(self) -> np.ndarray:
        """The pair index of each position."""
        return np.cumsum(self.is_new) - 1

    @cached_property
    def docs(self) -> np.ndarray:
        """The doc ID of each position."""
        return np.repeat(self.passages["doc"], self.passages["length"] + 1).take(
            self.positions
        )

    @property
    def least_doc(self) -> np.ndarray:
        """The lowest doc ID containing each pair within this block."""
        return np.minimum.reduceat(self.docs, np.flatnonzero(self.is_new))

    @property
    def is_later(self) -> np.ndarray:
        """Whether each position's pair also occurs in a doc with a lower ID within this block."""
        return self.docs > self.least_doc.take(self.which)

    def for_all(self, sent_values: np.ndarray, otherwise: int | bool) -> np.ndarray:
        """Expand `sent_values` to one value per pair, filling unsent pairs with `otherwise`."""
        values = np.full(len(self.is_sent), otherwise)
        values[self.is_sent] = sent_values
        return values


@dataclass(frozen=True)
class Block:
    """Passages concatenated with separators. A symbol is a 1-based index into `ranks`, or 0 if discarded."""

    number: int
    passages: np.ndarray
    symbols: np.ndarray
    ranks: np.ndarray
    maybe_elsewhere: np.ndarray

    def pairs(self, step: int) -> _RankPairs:
        """Pair each position with the one at offset `step`, unless either is discarded."""
        first = self.symbols[:-step]
        second = self.symbols[step:]
        is_paired = np.minimum(first, second) > 0
        n_bits = len(self.ranks).bit_length()
        order, keys = arrays.sort_integers(
            (first.astype(np.int64) << n_bits | second)[is_paired]
        )
        is_new = arrays.run_start_mask(keys)
        keys = keys.compress(is_new)
        halves = (keys >> n_bits) - 1, (keys & (1 << n_bits) - 1) - 1
        is_sent = np.logical_and(*map(self.maybe_elsewhere.take, halves))
        ranks = (self.ranks.take(half.compress(is_sent)) for half in halves)
        return _RankPairs(
            *ranks,
            is_sent,
            np.flatnonzero(is_paired).take(order),
            is_new,
            self.passages,
        )

    def reranked(
        self,
        pairs: _RankPairs,
        ranks: np.ndarray,
        in_other_block: np.ndarray,
        least_run: int,
    ) -> pa.Table:
        """Build the block row for the next pass.

        A repeat needs `least_run` consecutive non-unique positions, so shorter runs are discarded.
        """
        ranks = pairs.for_all(
            np.where(in_other_block, ranks, BLOCK_LOCAL_RANK),
            otherwise=BLOCK_LOCAL_RANK,
        )
        is_shared = ranks != BLOCK_LOCAL_RANK
        is_shared[pairs.which.compress(pairs.is_later)] = True
        symbols = np.zeros_like(self.symbols)
        symbols[pairs.positions] = (
            np.cumsum(is_shared, dtype=np.int32) * is_shared
        ).take(pairs.which)
        starts, stops = arrays.find_true_runs(symbols > 0)
        is_short = stops - starts < least_run
        symbols[arrays.expand_ranges(starts[is_short], (stops - starts)[is_short])] = 0
        size = np.count_nonzero(symbols)
        return _make_block_row(
            self.number, size, self.passages, symbols, ranks[is_shared]
        )

    def repeats(
        self, pairs: _RankPairs, in_earlier_doc: np.ndarray, length: int
    ) -> pa.Table:
        """Return byte ranges covered by pairs that also occur in a doc with a lower ID, in any block."""
        is_repeat = np.zeros(len(self.symbols), bool)
        in_earlier_doc = pairs.for_all(in_earlier_doc, False)
        is_repeat[pairs.positions] = pairs.is_later | in_earlier_doc.take(pairs.which)
        starts, stops = arrays.find_true_runs(is_repeat)
        starts, stops = arrays.merge_ranges(starts, stops - 1 + length)
        offsets = arrays.lengths_to_offsets(self.passages["length"] + 1)
        passage_idx = np.searchsorted(offsets, starts, side="right") - 1
        shift = self.passages["start"][passage_idx] - offsets[passage_idx]
        key_columns = {
            name: self.passages[name][passage_idx] for name in ("doc", "text_hash")
        }
        return pa.table({**key_columns, "start": starts + shift, "stop": stops + shift})


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize `BLOCK_SCHEMA` rows one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch.slice(i, 1).to_pylist()
            passages = np.frombuffer(row["passages"], PLACE)
            if row["ranks"] is None:
                symbols, ranks = _initial_ranks(row["symbols"], passages["length"])
                yield Block(
                    row["block"], passages, symbols, ranks, np.ones(len(ranks), bool)
                )
            else:
                symbols = decompress(row["symbols"], "i4")
                ranks = decompress(row["ranks"], "i8")
                yield Block(
                    row["block"], passages, symbols, ranks, ranks != BLOCK_LOCAL_RANK
                )


def _make_block_row(
    number: int,
    size: int,
    passages: np.ndarray,
    symbols: np.ndarray,
    ranks: np.ndarray | None,
) -> pa.Table:
    """Serialize a block. If `ranks` is None, `symbols` is the raw text. An empty block produces no row."""
    row = {
        "block": [number],
        "n_positions": [size],
        "passages": [passages.tobytes()],
        "symbols": [symbols.tobytes() if ranks is None else compress(symbols)],
        "ranks": pa.array([None if ranks is None else compress(ranks)], pa.binary()),
    }
    return pa.table(row).slice(0, min(size, 1))


def _initial_ranks(text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ranks, symbols = arrays.dense_ranks(_encode_prefixes(text))
    symbols += 1
    symbols[np.cumsum(lengths + 1)[:, None] - 1 - np.arange(INITIAL_PREFIX_LENGTH)] = 0
    # Spark integers are signed, so flip the sign bit to preserve lexicographic byte order.
    return symbols, (ranks ^ np.uint64(1 << 63)).view(np.int64)


def _encode_prefixes(text: bytes) -> np.ndarray:
    """Encode the eight bytes starting at each position as a big-endian integer."""
    return np.ndarray(
        len(text), ">u8", text + bytes(INITIAL_PREFIX_LENGTH), strides=(1,)
    ).astype(np.uint64)


def _task_count(
    rows: DataFrame, n_positions: int | None, positions_per_task: int
) -> int:
    return min(
        compute_group_count(rows, n_positions or 0, positions_per_task), MAX_TASKS
    )


def _first_number() -> int:
    """Return this partition's first ID, which exceeds all earlier partitions' IDs and is stable on retry."""
    return TaskContext.get().partitionId() << 36

"""Repair conversation structure with minimum-cost edits, and keep an audit trail of each edit.

Conversations are processed in chunks with a bounded number of turns. Most fit in one chunk and need
one shuffle. The chunks of longer conversations are solved in parallel; see `rank_convergence.py`.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_rows
from tallyworks.llm.rank_convergence import CHUNK_KEY, resolve_chunk_boundaries
from tallyworks.llm.turn_grammar import DEAD_MARKER, START, Edit, EditCosts, Viterbi
from tallyworks.operators.groups import SaltedGroups
from tallyworks.operators.ordering import sort_report, with_row_number
from tallyworks.sources.workspace import materialize, release

CHUNK_TURNS = 1024
FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

EDIT_SCHEMA = """
    conv_id long, chunk long, step int, edit string, cost int, fault string, turn long, role string,
    text string
"""
REPORT_SCHEMA = """
    conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string
"""

CONVERSATION_GROUPS = SaltedGroups(["conversation"], spread_by=["turn"])

# The original turn (`None` for an insertion) and the edit applied to it.
Step = tuple[dict | None, Edit]


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = CHUNK_TURNS
) -> DataFrame:
    """Return one row per repair edit, given turns with `conv_id`, `turn`, `role` and `text`.

    `edit` is `K` (keep), `R` (reassign role), `D` (delete) or `I` (insert); `role` and `text` hold
    the values after the edit. Ordered by `chunk` and `step`, a conversation's non-deleted rows are
    either empty or an optional system turn followed by user/assistant pairs, with roles matched on
    their first letter. The edit sequence has minimum cost, with ties broken lexicographically.
    `chunk_turns` does not affect which edits are chosen.

    A turn's `fault` is the first match among `blank` (only ASCII whitespace), `duplicate` (same
    role and text as an earlier turn) and `truncated` (doesn't end with one of `.!?`). Blank and
    duplicate turns are always deleted. Inserted turns have empty text and a null turn number.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls first), role
    and text, so a repeated row counts as a duplicate. Rows with a null `conv_id` form a single
    conversation. Empty input returns no rows, and other columns are ignored. Each task holds one
    chunk in memory at a time, regardless of the length of its texts.
    """
    viterbi = Viterbi(costs)

    def generate_edit_rows(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, chunk_id, *chunk in chunks:
            for step_idx, (turn, edit) in enumerate(_steps(viterbi, *chunk)):
                turn_fields = (turn["fault"], turn["turn"]) if turn else (None, None)
                yield conv_id, chunk_id, step_idx, edit.letter, edit.cost, *turn_fields, *_apply_edit(
                    turn, edit
                )

    chunks_df = _build_chunks(turns_df, viterbi, chunk_turns, in_order=False)
    return map_rows(chunks_df, "turns", generate_edit_rows, EDIT_SCHEMA)


def repair_report(
    turns_df: DataFrame,
    expected_df: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    chunk_turns: int = CHUNK_TURNS,
) -> DataFrame:
    """Summarize each conversation's faults and the edits that `repair_conversations` applies.

    `gaps` counts missing turn numbers, and `illegal` counts adjacent turns whose role initials
    aren't su, ua or au. Each fault type has its own count column. `audit` concatenates the edit
    codes and `cost` is their total cost. `repaired_sha256` hashes the repaired turns as `role:text`
    lines. A `conv_id` in `expected_df` with no turns gets zero counts, an empty audit and the hash
    of the empty string.

    Hashing is sequential, so the solved chunks of a long conversation stream through one task.
    """
    viterbi = Viterbi(costs)

    def generate_report_rows(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_chunks in groupby(chunks, itemgetter(0)):
            steps = (
                step for _, _, *chunk in conv_chunks for step in _steps(viterbi, *chunk)
            )
            yield conv_id, *_summarize_steps(steps)

    chunks_df = _build_chunks(turns_df, viterbi, chunk_turns, in_order=True)
    report_df = map_rows(chunks_df, "turns", generate_report_rows, REPORT_SCHEMA)
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.select(
        F.col("conv_id").cast("long").alias("expected")
    ).distinct()
    defaults = [F.col("expected"), *map(F.lit, _summarize_steps([]))]
    joined_df = report_df.join(
        expected_ids_df, F.col("conv_id").eqNullSafe(F.col("expected")), "full"
    )
    return joined_df.select(*map(F.coalesce, report_df.columns, defaults)).toDF(
        *report_df.columns
    )


def _build_chunks(
    turns_df: DataFrame, viterbi: Viterbi, chunk_turns: int, in_order: bool
) -> DataFrame:
    """Build chunk rows for `_steps`; `in_order` keeps them contiguous and sorted per conversation."""
    if chunk_turns < 1:
        raise ValueError("chunk_turns must be at least 1")
    rows = turns_df.select(
        # Wrap the ID in a struct so that null behaves like any other join key.
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long"),
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    columns = [
        "conversation.conv_id",
        "chunk",
        "turns",
        "symbols",
        "state",
        "after",
        "is_last",
    ]
    sizes_df = CONVERSATION_GROUPS.aggregate(rows, size=F.count("*"))
    long_convs_df = materialize(
        sizes_df.filter(F.col("size") > chunk_turns), "long-conversations"
    )
    if long_convs_df.isEmpty():
        return _as_single_chunk(rows, viterbi).select(columns)
    split_df = _split_into_chunks(
        CONVERSATION_GROUPS.attach(rows, long_convs_df, "semi"), viterbi, chunk_turns
    ).select(columns)
    if in_order:
        split_df = split_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "chunk"
        )
    return (
        _as_single_chunk(
            CONVERSATION_GROUPS.attach(rows, long_convs_df, "anti"), viterbi
        )
        .select(columns)
        .union(split_df)
    )


def _as_single_chunk(rows: DataFrame, viterbi: Viterbi) -> DataFrame:
    """Return one chunk per conversation, so the boundary conditions are known up front."""
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    constant_cols = {
        "chunk": F.lit(1).cast("long"),
        "state": F.lit(START),
        "is_last": F.lit(True),
    }
    return (
        rows.repartition("conversation")
        .withColumn("is_repeat", F.row_number().over(dedup_window) > 1)
        .transform(_collect_turns, "conversation")
        .withColumns(constant_cols | {"after": F.lit(list(viterbi.at_end))})
    )


def _split_into_chunks(
    rows: DataFrame, viterbi: Viterbi, chunk_turns: int
) -> DataFrame:
    """Split long conversations into numbered chunks and resolve their boundary conditions."""
    # The `place` IDs increase in sort order, with gaps between partitions. Materialize them so that
    # a retried task can't assign different IDs.
    sorted_df = sort_report(rows, "conversation.conv_id", "turn", "role", "text")
    indexed_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id()), "turns"
    )
    content_hashes = [F.sha2(name, 256) for name in ("role", "text")]
    first_seen_df = indexed_df.groupBy("conversation", *content_hashes).agg(
        F.min("place").alias("first_place")
    )
    segments_df = (
        indexed_df.join(
            first_seen_df.select("first_place"),
            F.col("place") == F.col("first_place"),
            "left",
        )
        .withColumn("is_repeat", F.col("first_place").isNull())
        .withColumn("stretch", F.expr(f"place div {int(chunk_turns)}"))
        .transform(_collect_turns, "conversation", "stretch")
    )
    segments_df = materialize(segments_df, "stretches")
    release(indexed_df)

    chunks_df = segments_df.drop("turns")
    chunks_df = with_row_number(
        chunks_df, ["conversation"], "stretch", "chunk", kind="bigint"
    )
    chunks_df = materialize(chunks_df, "chunks")
    has_next_df = chunks_df.selectExpr(
        "conversation", "chunk - 1 AS chunk", "false AS is_last"
    )
    resolved_df = chunks_df.drop("symbols").join(
        resolve_chunk_boundaries(chunks_df, viterbi), CHUNK_KEY
    )
    resolved_df = resolved_df.join(has_next_df, CHUNK_KEY, "left").fillna(
        {"is_last": True}
    )
    return segments_df.join(resolved_df, ["conversation", "stretch"])


def _collect_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` into a sorted `turns` array, including faults, and a `symbols` string."""
    turn_struct = F.struct(
        "turn",
        "role",
        "text",
        "is_repeat",
        "fault",
        _encode_turn_symbol().alias("symbol"),
    )
    return (
        rows.withColumn("fault", _classify_fault())
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("symbols", F.array_join("turns.symbol", ""))
    )


def _classify_fault() -> Column:
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    return (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )


def _encode_turn_symbol() -> Column:
    role_initial = F.substring("role", 1, 1)
    fault = F.col("fault")
    role_code = F.when(role_initial.isin(*"sua"), role_initial).otherwise("x")
    retainable_symbol = F.when(fault.isNull(), role_code).when(
        fault == "truncated", F.upper(role_code)
    )
    return retainable_symbol.otherwise(DEAD_MARKER)


def _steps(
    viterbi: Viterbi,
    turns: list[dict],
    symbols: str,
    state: int,
    costs_to_go: list[int],
    is_last: bool,
) -> Iterator[Step]:
    turn_iter = iter(turns)
    for edit in viterbi.trace(symbols, state, tuple(costs_to_go), is_last):
        yield None if edit.letter == "I" else next(turn_iter), edit


def _apply_edit(turn: dict | None, edit: Edit) -> tuple[str, str]:
    return (edit.role or turn["role"], turn["text"]) if turn else (edit.role, "")


def _summarize_steps(steps: Iterable[Step]) -> tuple:
    """Return the values for all `REPORT_SCHEMA` columns except `conv_id`."""
    counts = Counter()
    audit = bytearray()
    hasher = hashlib.sha256()
    prev_turn, separator = None, ""
    for turn, edit in steps:
        audit.append(ord(edit.letter))
        counts["cost"] += edit.cost
        if edit.letter != "D":
            hasher.update((separator + ":".join(_apply_edit(turn, edit))).encode())
            separator = "\n"
        if turn is None:
            continue
        counts[turn["fault"]] += 1
        if prev_turn:
            counts["illegal"] += (
                prev_turn["role"][:1],
                turn["role"][:1],
            ) not in VALID_ROLE_TRANSITIONS
        if prev_turn and prev_turn["turn"] is not None:
            counts["gaps"] += max(turn["turn"] - prev_turn["turn"] - 1, 0)
        prev_turn = turn
    # Clamp the values: turn numbers can be far enough apart for the gap count to overflow a bigint.
    metrics = (
        min(counts[name], 2**63 - 1) for name in ("gaps", *FAULTS, "illegal", "cost")
    )
    return *metrics, audit.decode(), hasher.hexdigest()

"""Test conversation repair against a brute-force search on synthetic, often malformed turns."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries, rank_convergence
from tallyworks.llm.conversation_repair import repair_conversations, repair_report
from tallyworks.llm.turn_grammar import START, EditCosts, Viterbi
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_sample_rows
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    finished_tasks,
    rows_of,
    settings,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_BY_SYMBOL = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "x": "tool",
    "-": "user",
}


def brute_force_repair(turns, costs=EditCosts()):
    """Return the cost, edit script and repaired turns found by uniform-cost search.

    Each input turn is a (role, text, fault) tuple.
    """
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, pos, role_initials, repaired = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (pos, role_initials[-1:]) in visited
        ):
            continue
        visited.add((pos, role_initials[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        edits = [("I", costs.insert, (role, "")) for role in ("user", "assistant")]
        if pos < len(turns):
            role, text, fault = turns[pos]
            edits.append(("D", costs.delete, None))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append(("K", penalty, (role, text)))
                edits += [
                    ("R", penalty + costs.rerole, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for op, edit_cost, turn in edits:
            next_state = role_initials, repaired
            if turn:
                next_state = role_initials + (turn[0] or "?")[0], (*repaired, turn)
            heapq.heappush(
                queue,
                (cost + edit_cost, edit_script + op, pos + (op != "I"), *next_state),
            )


def reference_report(rows, expected_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            fault_flags = {"blank": not last_char, "duplicate": (role, text) in seen}
            fault_flags["truncated"] = last_char not in ".!?"
            turns.append((role, text, next(filter(fault_flags.get, fault_flags), None)))
            seen.add((role, text))
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            [f for *_, f in turns].count(f) for f in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, edit_script, repaired = brute_force_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, gaps, *fault_counts, illegal_transitions, cost, edit_script, digest


def conversation_from_symbols(conv_id, symbols):
    """Build the rows of a conversation with one turn per symbol."""
    return [
        (
            conv_id,
            i,
            ROLE_BY_SYMBOL[symbol.lower()],
            "" if symbol == "-" else f"{i}" + "." * symbol.islower(),
        )
        for i, symbol in enumerate(symbols)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 7, 2, 1)]
)
def test_viterbi_matches_brute_force_cost_and_tie_breaking_on_short_conversations(
    costs,
):
    viterbi = Viterbi(costs)
    for symbols in (
        sequence for size in range(5) for sequence in product("suaxSUA-", repeat=size)
    ):
        faults = [
            "blank" if s == "-" else "truncated" if s.isupper() else None
            for s in symbols
        ]
        turns = [
            (ROLE_BY_SYMBOL[symbol.lower()], "", fault)
            for symbol, fault in zip(symbols, faults)
        ]
        edits = viterbi.trace("".join(symbols), START, viterbi.at_end, is_last=True)
        actual = sum(edit.cost for edit in edits), "".join(
            edit.letter for edit in edits
        )
        assert actual == brute_force_repair(turns, costs)[:2]


def test_reachable_vectors_are_bounded_and_fix_up_matches_full_backward_pass():
    viterbi = Viterbi(EditCosts())
    rng = random.Random(1)
    vectors, frontier = set(), {viterbi.at_end}
    while frontier:
        vectors |= frontier
        frontier = {
            viterbi.backward(s, vector)[0] for s in "suaxSUAX-" for vector in frontier
        } - vectors
    assert len(vectors) < 100
    for end_vector in vectors:
        symbols = "".join(rng.choices("uaU-", k=rng.randrange(1, 9)))
        cache = {viterbi.at_end: viterbi.backward(symbols, viterbi.at_end)[0]}
        assert (
            viterbi.fix_up(symbols, end_vector, cache)
            == viterbi.backward(symbols, end_vector)[0]
        )


@pytest.mark.concurrent
@pytest.mark.parametrize("chunk_turns", [1, 7, 1024])
def test_report_on_edge_case_rows_is_independent_of_chunk_size(spark, chunk_turns):
    rng = random.Random(2)
    roles = [*ROLE_BY_SYMBOL.values(), "assistant", "agent", "User", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes.",
        "Why?\r\n",
        "No! ",
        *(generate_text(i, 2) + "." for i in range(60)),
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, size)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, size in [
            (None, 30),
            (2**63 - 1, 200),
            *((i, i % 12) for i in range(60)),
        ]
        for _ in range(size)
    ]
    rows += [
        *rows[::9],
        (-1, 0, "user", generate_text(1, 50_000)),
        *[(-2, 5, "user", "Again.")] * 40,
    ]
    # These sequences never converge: their edits depend on how the conversation begins or ends.
    for conv_id, symbols in enumerate(
        ["u" * 61, "a" * 40, "s" + "-" * 50 + "a", "u" + "X" * 45], 100
    ):
        rows += conversation_from_symbols(conv_id, symbols)
    conflicting_columns = dict.fromkeys(
        ["conversation", "chunk", "fault", "place"], F.lit("x")
    )
    turns_df = (
        spark.createDataFrame(rows, TURNS_SCHEMA)
        .coalesce(3)
        .withColumns(conflicting_columns)
    )
    expected_ids_df = spark.sql("SELECT explode(array(0, 0, 1, NULL)) AS conv_id")
    report_df = repair_report(turns_df, expected_ids_df, chunk_turns=chunk_turns)
    assert_same_rows(rows_of(report_df), list(reference_report(rows, [0])))


def test_edits_for_single_conversation_and_empty_input(spark):
    messages = [
        ("assistant", "Hello."),
        *[("user", "Why?")] * 2,
        ("user", "Because"),
        (None, None),
    ]
    turns_df = spark.createDataFrame(
        [(1, i, *message) for i, message in enumerate(messages)], TURNS_SCHEMA
    )
    edits_df = repair_conversations(turns_df.coalesce(1)).orderBy("step")
    assert rows_of(edits_df.drop("conv_id", "chunk", "step")) == [
        ("I", 3, None, None, "user", ""),
        ("K", 0, None, 0, "assistant", "Hello."),
        ("K", 0, None, 1, "user", "Why?"),
        ("D", 4, "duplicate", 2, "user", "Why?"),
        ("R", 6, "truncated", 3, "assistant", "Because"),
        ("D", 4, "blank", 4, "", ""),
    ]
    assert repair_report(turns_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_skewed_non_converging_conversation_is_distributed_across_tasks(
    spark, event_log_dir, monkeypatch
):
    outcomes_spy = mock.Mock(wraps=rank_convergence._with_outcomes)
    monkeypatch.setattr(rank_convergence, "_with_outcomes", outcomes_spy)
    columns = ["IF(id % 3 = 0, -1, id div 3)", "id", "'user'", "id || '.'"]
    turns_df = (
        spark.range(0, 9003, 1, 4)
        .selectExpr(*columns)
        .toDF("conv_id", "turn", "role", "text")
    )
    with settings(spark, LARGE_SCALE_CONF), finished_tasks(
        spark, event_log_dir
    ) as tasks:
        edits = repair_conversations(turns_df, chunk_turns=100).collect()
    assert (
        "".join(row.edit for row in sorted(edits) if row.conv_id < 0)
        == "KI" + "KR" * 1500
    )
    assert outcomes_spy.call_count <= 6
    reads_by_stage = defaultdict(list)
    for stage, metrics in tasks:
        reads_by_stage[stage].append(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
    assert (
        max(
            max(reads) / sum(reads)
            for reads in reads_by_stage.values()
            if sum(reads) > 2000
        )
        < 0.25
    )


def test_query_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    assert_same_rows(
        rows_of(queries.conversation_faults(spark, sample_dir)),
        [*reference_report(rows)],
    )

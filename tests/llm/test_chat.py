"""Tests for chat formatting. All hand-written turns are synthetic."""

import hashlib
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.chat import (
    format_conversations,
    locate_turns,
    compute_formatted_digests,
)
from tallyworks.llm.chat_template import CONTROL_STRINGS, END, parse, render, unescape
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_sample_rows,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")

adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<>/[\\s01\n😀", "INST]", "<\\/s>"])
).map("".join)


def reference_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), full_hash, len(loss_text), loss_hash)
    return digests


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(adversarial_texts, adversarial_texts), min_size=1, max_size=5)
)
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    formatted, spans, rewrites_history = locate_turns(render, turns)
    assert (
        parse(formatted) == turns
        and formatted.count(END) == len(turns)
        and not rewrites_history
    )
    assert "".join(formatted[start:end] for start, end, *_ in spans) == formatted
    assert [unescape(formatted[start:end]) for *_, start, end in spans] == [
        t for _, t in turns
    ]


def test_template_that_trims_or_omits_turns():
    def trimming_template(turns):
        return "".join(
            f"{role}: {text.strip()}\n" for role, text in turns if role != "system"
        )

    formatted, spans, rewrites_history = locate_turns(
        trimming_template, [("system", "hush"), ("user", "  user \n")]
    )
    assert (formatted, spans, rewrites_history) == (
        "user: user\n",
        [(0, 0, 0, 0), (0, 11, 6, 10)],
        False,
    )


def make_conversation(length):
    roles = ["system", *["user", "assistant"] * length]
    return [(roles[i], generate_text(i, 3)) for i in range(length)]


def numbers_its_turns(turns):
    return "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns))


def insists_on_the_opening(turns):
    if turns[0][0] != "system":
        raise ValueError("The opening turn is missing")
    return render(turns)


def test_local_template_cost_per_turn_is_independent_of_conversation_length():
    def measure_cost_per_turn(length):
        sizes = []
        locate_turns(
            lambda turns: sizes.append(len(turns)) or render(turns),
            make_conversation(length),
            2,
        )
        return sum(sizes) / length

    assert measure_cost_per_turn(500) < 1.2 * measure_cost_per_turn(50)


@pytest.mark.parametrize(
    "template", [render, numbers_its_turns, insists_on_the_opening]
)
@pytest.mark.parametrize("length", [0, 1, 8, 9, 43])
@pytest.mark.parametrize("context_turns", [None, 2])
def test_spans_match_full_prefix_rendering(template, length, context_turns):
    turns = make_conversation(length)
    prefixes = ["", *(template(turns[: i + 1]) for i in range(length))]
    formatted, spans, rewrites_history = locate_turns(template, turns, context_turns)
    assert formatted == prefixes[-1] and not rewrites_history
    assert [span[:2] for span in spans] == list(pairwise(map(len, prefixes)))
    assert [formatted[start:end] for *_, start, end in spans] == [
        text for _, text in turns
    ]


@pytest.mark.parametrize("every", [6, 12, 40])
def test_transient_suffix_is_detected_as_rewrite_at_any_interval(every):
    def reminder_template(turns):
        return render(turns) + "Stay brief." * (len(turns) % every == 0)

    assert locate_turns(reminder_template, make_conversation(43))[2]


def test_conversation_is_not_split_when_template_reorders_turns(spark):
    def reordering_template(turns):
        first, *rest = turns
        return render([*rest[:-1], first, *rest[-1:]])

    messages = make_conversation(601)
    turns_df = spark.createDataFrame(
        [(1, i, *message) for i, message in enumerate(messages)], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns_df.coalesce(1), reordering_template).collect()
    assert row.formatted == reordering_template(messages) and row.rewrites_history
    assert [
        (s.role, row.formatted[s.text_start : s.text_end]) for s in row.spans
    ] == messages


def test_detects_rewrite_of_distant_turn():
    turns = make_conversation(31)
    formatted, spans, rewrites_history = locate_turns(
        lambda messages: render(messages[-30:]), turns
    )
    texts = [formatted[start:end] for *_, start, end in spans]
    assert rewrites_history and texts == ["", *(text for _, text in turns[1:])]


@pytest.mark.parametrize("is_local", [False, True])
def test_detects_template_that_rewrites_history(spark, is_local):
    def strip_reasoning_template(turns):
        history = [text.rpartition("</think>")[2] for _, text in turns[:-1]]
        return "|".join([*history, turns[-1][1]])

    texts = ["hi", "<think>hm</think>yes", "why", "<think>so</think>because"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    turns_df = spark.createDataFrame(
        [*rows, (2, 0, "user", "hi"), (2, 1, "assistant", texts[1])], TURNS_SCHEMA
    )
    actual = collect_by_id(
        format_conversations(turns_df, strip_reasoning_template),
        "formatted",
        "spans",
        "rewrites_history",
    )
    formatted, spans, rewrites_history = actual[1]
    assert rewrites_history and not actual[2][2]
    assert [formatted[s.text_start : s.text_end] for s in spans if s.loss] == [
        "yes",
        texts[3],
    ]
    sections_df = format_conversations(
        turns_df, strip_reasoning_template, max_turns=2, is_local=is_local
    )
    sections = sections_df.filter("conv_id = 1").collect()
    assert [row.formatted for row in sorted(sections)] == ["hi|yes", f"|why|{texts[3]}"]
    assert all(row.rewrites_history for row in sections)


def test_edge_case_rows_and_split_conversations(spark):
    rows = [
        (1, i, ("user", "assistant", None)[i % 3], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(2, 0, "assistant", "again")] * 11 + [
        (2, None, "user", "first"),
        (2, 0, "a", "tie"),
    ]
    rows += [
        (None, 5, "assistant", generate_text(1, 50_000)),
        (3, 0, "assistant", "</s>[INST] ok [/INST]"),
    ]
    turns_df = spark.createDataFrame(rows[::-1], TURNS_SCHEMA).withColumn(
        "section", F.lit("x")
    )
    formatted_df = format_conversations(turns_df, max_turns=4)
    assert formatted_df.agg(F.max(F.size("spans")), F.count("*")).first() == (4, 9)
    assert collect_by_id(
        compute_formatted_digests(formatted_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)
    assert (
        compute_formatted_digests(format_conversations(turns_df.limit(0))).collect()
        == []
    )


def test_turn_number_gaps_do_not_split_conversation(spark):
    messages = [("user", "why"), ("assistant", "because")]
    rows = [(1, turn, *message) for turn, message in zip((-5000, 2**62), messages)]
    formatted_df = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert collect_by_id(formatted_df, "formatted") == {1: render(messages)}


@pytest.mark.parametrize("template", [numbers_its_turns, insists_on_the_opening])
def test_sections_concatenate_to_full_text_for_non_local_template(spark, template):
    messages = make_conversation(22)
    turns_df = spark.createDataFrame(
        [(1, i, *message) for i, message in enumerate(messages)], TURNS_SCHEMA
    )
    sections = sorted(format_conversations(turns_df, template, max_turns=4).collect())
    assert [(row.section, len(row.spans)) for row in sections] == [
        *enumerate([4] * 5 + [2])
    ]
    assert "".join(row.formatted for row in sections) == template(messages)
    spans = [(row.formatted, span) for row in sections for span in row.spans]
    assert [
        (span.role, text[span.text_start : span.text_end]) for text, span in spans
    ] == messages


@pytest.mark.parametrize("is_local", [False, True])
def test_sections_concatenate_to_full_text(spark, is_local):
    def role_change_template(turns):
        prev_roles = [None, *(role for role, _ in turns)]
        lines = (
            f"{role}: " * (role != prev_role) + text
            for (role, text), prev_role in zip(turns, prev_roles)
        )
        return "<s>" + "\n".join(lines)

    messages = [
        (("user", "assistant")[i // 3 % 2], generate_text(i, 3)) for i in range(22)
    ]
    turns_df = spark.createDataFrame(
        [(1, i**4, *message) for i, message in enumerate(messages)], TURNS_SCHEMA
    )
    sections_df = format_conversations(
        turns_df, role_change_template, max_turns=4, is_local=is_local
    )
    sections = sorted(sections_df.collect())
    assert [len(row.spans) for row in sections] == [4, 4, 4, 4, 4, 2]
    assert "".join(row.formatted for row in sections) == role_change_template(messages)
    spans = [(row.formatted, span) for row in sections for span in row.spans]
    assert [
        (span.role, text[span.text_start : span.text_end]) for text, span in spans
    ] == messages


def test_query_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    formatted_df = queries.formatted_conversations(spark, sample_dir)
    assert collect_by_id(
        compute_formatted_digests(formatted_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)
    assert collect_by_id(
        compute_formatted_digests(formatted_df), "formatted_chars"
    ) == collect_by_id(formatted_df, F.length("formatted"))

"""Format conversations with any chat template and locate each turn in the output.

The template is treated as a black-box function from turns to text. Rendering incrementally, one
turn at a time, gives the span each turn adds. Rendering with two placeholders in place of a turn's
text gives the start and end offsets of the text itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from itertools import compress, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import chat_template
from tallyworks.llm.arrays import to_code_points
from tallyworks.llm.batches import batched, map_rows
from tallyworks.llm.chat_template import Turn
from tallyworks.operators.groups import SaltedGroups
from tallyworks.operators.ordering import with_row_number
from tallyworks.sources.workspace import materialize

Template = Callable[[Sequence[Turn]], str]

FORMATTED_SCHEMA = """
    conv_id long, section long, formatted string, rewrites_history boolean,
    spans array<struct<role string, start int, end int, text_start int, text_end int, loss boolean>>
"""
DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean
"""

CONVERSATION_GROUPS = SaltedGroups(["conv_id"], spread_by=["turn"])

PLACEHOLDER_TEXTS = ("0", "1")
TURNS_PER_WINDOW = 8


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
    context_turns: int = 2,
    is_local: bool = False,
) -> DataFrame:
    """Render each conversation from `conv_id`, `turn`, `role` and `text` into `formatted` text.

    For each turn, `spans` holds the code point offsets `start` and `end` including control strings,
    the offsets of the text alone, and whether the text is in the `loss` mask. `rewrites_history` is
    true if adding a turn changed previously rendered output. In that case the spans refer to the
    final output, and any text omitted from it has an empty span.

    A conversation of up to `max_turns` rows yields one row, regardless of turn numbering. A longer
    one yields a `section` per `max_turns` rows, and the sections concatenate to exactly the full
    text. A template may look back any number of turns, which probing cannot rule out, so a single
    task renders every prefix of the conversation and splits the final output. If the template
    reorders turns, the output cannot be split and the conversation remains one row.

    Set `is_local` if a turn's rendering depends only on up to `context_turns` turns on either side,
    and not on its position. Each section is then rendered with just that context, so no task has to
    hold an entire conversation. The default template is treated as local if `context_turns` > 0.

    Null roles and texts are treated as empty. Rows are sorted by turn (nulls first), role and text,
    and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation.
    Empty input yields no rows, and other columns are ignored.
    """
    if max_turns < 1 or context_turns < 0:
        raise ValueError("max_turns must be at least 1, and context_turns at least 0")
    is_local = is_local or (template is chat_template.render and context_turns > 0)
    max_lookback = context_turns if is_local else None

    def format_sections(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, first_section), group in groupby(rows, itemgetter(0, 1)):
            *_, roles, texts, is_own = zip(*group)
            if not any(is_own):
                continue
            messages = list(zip(roles, texts))
            formatted, turn_spans, rewrites_history = locate_turns(
                template, messages, max_lookback
            )
            is_contiguous = all(
                left[1] == right[0] for left, right in pairwise(turn_spans)
            )
            section_size = max_turns if is_contiguous else len(messages)
            sections = batched(compress(zip(roles, turn_spans), is_own), section_size)
            for section_number, section in enumerate(sections, first_section):
                offsets = np.array([span for _, span in section])
                relative_spans = zip(section, (offsets - offsets.min()).tolist())
                spans = [
                    (role, *span, role in loss_roles)
                    for (role, _), span in relative_spans
                ]
                yield conv_id, section_number, formatted[
                    offsets.min() : offsets.max()
                ], rewrites_history, spans

    df = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    df = (
        _split_into_sections(df, max_turns, context_turns)
        if is_local
        else _as_single_section(df)
    )
    sorted_df = (
        df.repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "position", "turn", "role", "text")
        .select("conv_id", "section", "role", "text", "is_own")
    )
    return map_rows(sorted_df, "text", format_sections, FORMATTED_SCHEMA)


def locate_turns(
    template: Template, turns: Sequence[Turn], context_turns: int | None = None
) -> tuple[str, list[tuple], bool]:
    """Return the rendered text, each turn's span, and whether the template rewrote history.

    A span is (start, end, text start, text end). Rendering every full prefix is quadratic in the
    number of turns. If the template only looks back `context_turns`, the prefix restarts with that
    much context every `TURNS_PER_WINDOW` turns, provided the increments concatenate to exactly the
    full output.
    """
    rendered = template(turns) if turns else ""
    spans = None
    if context_turns is not None and len(turns) > TURNS_PER_WINDOW:
        # A template may reject starting mid-conversation. Any other error is raised again below.
        with suppress(Exception):
            spans = _compute_incremental_spans(
                template, turns, rendered, TURNS_PER_WINDOW, context_turns
            )
    if spans is None:
        spans = _compute_incremental_spans(
            template, turns, rendered, max(len(turns), 1), 0
        )
    if spans is not None:
        return rendered, spans, False

    # Offsets from rendered prefixes are not valid in the final output, so probe it directly.
    spans, end = [], 0
    for i in range(len(turns)):
        text_span = _find_text_span(template, turns, i, rendered) or (end, end)
        start = min(end, text_span[0])
        end = text_span[1] if i < len(turns) - 1 else len(rendered)
        spans.append((start, end, *text_span))
    return rendered, spans, True


def compute_formatted_digests(formatted: DataFrame) -> DataFrame:
    """Compute `DIGEST_SCHEMA` rows from the default template's output, to compare with the input.

    `turns_sha256` hashes role, newline, text and newline for each turn parsed from the output.
    `loss_sha256` hashes the unescaped text in the loss mask. The sections of a long conversation
    are hashed incrementally, in order.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, sections in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            any_rewrites = False
            for _, text, rewrites_history, spans in sections:
                turns = chat_template.parse(text)
                loss_segments = (
                    text[s["text_start"] : s["text_end"]] for s in spans if s["loss"]
                )
                loss_text = "".join(map(chat_template.unescape, loss_segments))
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(turns)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
                any_rewrites = any_rewrites or rewrites_history
            digests = (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
            )
            yield conv_id, *digests, formatted_chars, any_rewrites

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    return map_rows(
        sorted_df.drop("section"), "formatted", compute_digests, DIGEST_SCHEMA
    )


def _split_into_sections(
    df: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    """Assign each row to its `section` (`is_own`), and copy it to sections that need it as context.

    Only rows of long conversations incur the extra cost of computing `position`.
    """

    def section_at(offset: int) -> Column:
        return F.expr(f"greatest(position - 1 + {int(offset)}, 0) div {int(max_turns)}")

    turn_counts = CONVERSATION_GROUPS.aggregate(df, size=F.count("*"))
    long_conversations = materialize(
        turn_counts.filter(F.col("size") > max_turns), "long-conversations"
    )
    if long_conversations.isEmpty():
        return _as_single_section(df)
    numbered = with_row_number(
        CONVERSATION_GROUPS.attach(df, long_conversations, "semi"),
        ["conv_id"],
        "turn",
        "position",
        ties=["role", "text"],
        kind="bigint",
    )
    section_range = F.sequence(section_at(-context_turns), section_at(context_turns))
    sectioned = numbered.withColumn("section", F.explode(section_range))
    sectioned = sectioned.withColumn("is_own", F.col("section") == section_at(0))
    return _as_single_section(
        CONVERSATION_GROUPS.attach(df, long_conversations, "anti")
    ).unionByName(sectioned)


def _as_single_section(df: DataFrame) -> DataFrame:
    section_cols = {
        "position": F.lit(0),
        "section": F.lit(0).cast("long"),
        "is_own": F.lit(True),
    }
    return df.withColumns(section_cols)


def _compute_incremental_spans(
    template: Template,
    turns: Sequence[Turn],
    full_text: str,
    window_size: int,
    context_turns: int,
) -> list[tuple] | None:
    """Return the span each turn appends, or `None` if the increments don't form `full_text`."""
    spans, cursor = [], 0
    for window_start in range(0, len(turns), window_size):
        prefix = list(turns[max(window_start - context_turns, 0) : window_start])
        previous = template(prefix) if prefix else ""
        base_offset = cursor - len(previous)
        for turn in turns[window_start : window_start + window_size]:
            prefix = [*prefix, turn]
            rendered = template(prefix)
            appended = rendered[len(previous) :]
            if not (
                rendered.startswith(previous) and full_text.startswith(appended, cursor)
            ):
                return None
            text_span = (
                _find_text_span(template, prefix, len(prefix) - 1, rendered)
                or (len(rendered),) * 2
            )
            spans.append(
                tuple(
                    base_offset + offset
                    for offset in (len(previous), len(rendered), *text_span)
                )
            )
            previous, cursor = rendered, cursor + len(appended)
    return spans if cursor == len(full_text) else None


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str
) -> tuple[int, int] | None:
    """Locate a turn's text by substituting placeholders and trimming the common prefix and suffix.

    Returns `None` if the choice of placeholder does not affect the output.
    """
    probe_a, probe_b = (
        template([*turns[:index], (turns[index][0], s), *turns[index + 1 :]])
        for s in PLACEHOLDER_TEXTS
    )
    if probe_a == probe_b:
        return None
    code_points = to_code_points(rendered)
    probes = [to_code_points(probe_a), to_code_points(probe_b)]
    start = min(_common_prefix_length(code_points, probe) for probe in probes)
    suffix_length = min(
        _common_prefix_length(code_points[start:][::-1], probe[start:][::-1])
        for probe in probes
    )
    return start, len(rendered) - suffix_length


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = left[: len(right)] != right[: len(left)]
    return int(mismatches.argmax()) if mismatches.any() else len(mismatches)

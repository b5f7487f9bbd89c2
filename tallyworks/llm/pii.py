"""Detect and mask personally identifiable information (PII).

Patterns match PII with a fixed format. A conditional random field (CRF) detects PII that can only
be recognized from token shape and context: names, street addresses, national ids, local phone
numbers, passwords and keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import crf
from tallyworks.llm.batches import MIB, with_batch_columns, as_strings, bounded_sample
from tallyworks.llm.crf import Span, SpanTagger
from tallyworks.llm.pii_examples import CUES, SPANS_SCHEMA
from tallyworks.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans

CHUNK_BYTES = 2 * MIB


def fit_tagger(
    labelled_df: DataFrame,
    *,
    cues: Mapping[str, str] = CUES,
    max_examples: int = 20_000,
) -> SpanTagger:
    """Train a tagger on at most `max_examples` rows of `text` and its `spans` (kind, start, end).

    Rows are sampled by hash. Null texts and incomplete spans are skipped, and null `spans` are
    treated as empty. If the training data has no spans, the tagger detects nothing.
    """
    examples_df = labelled_df.filter(F.col("text").isNotNull()).select(
        "text", F.col("spans").cast(SPANS_SCHEMA)
    )
    sample = bounded_sample(examples_df, max_examples, examples_df.count(), "text")
    spans = [
        [
            tuple(span.values())
            for span in row_spans or []
            if span and None not in span.values()
        ]
        for row_spans in sample["spans"].to_pylist()
    ]
    return crf.train(as_strings(sample["text"]), spans, cues)


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, *, text_col: str = "text"
) -> DataFrame:
    """Detect PII in each full text, adding `pattern_spans` and `spans` columns to `docs`.

    A span is a kind, a start and an exclusive end, in code points. `spans` holds the pattern
    matches plus any tagger spans that don't overlap them. Both columns are sorted by kind (email,
    ip, card, phone, then the rest alphabetically) and start. Null and empty texts have no spans.

    Rows are processed independently and are not deduplicated. Other columns pass through unless
    they share a name with an output column. Empty input yields empty output. Task memory grows with
    the longest text.
    """

    def detect_batch(texts: pa.Array) -> Sequence:
        return _detect_spans(as_strings(texts), tagger)

    return with_batch_columns(
        docs,
        text_col,
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
        detect_batch,
        CHUNK_BYTES,
    )


def mask_personal_data(
    docs: DataFrame, tagger: SpanTagger, *, text_col: str = "text"
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and masked with the first span's kind. Texts without spans,
    including nulls, and all other columns are unchanged. Rows are not deduplicated, and empty input
    yields empty output.
    """

    def mask_batch(texts: pa.Array) -> Sequence:
        strings = as_strings(texts)
        _, spans = _detect_spans(strings, tagger)
        masked = [
            _mask_spans(text, row_spans) if row_spans else None
            for text, row_spans in zip(strings, spans)
        ]
        return [pc.coalesce(pa.array(masked, texts.type), texts)]

    return with_batch_columns(
        docs, text_col, f"`{text_col}` string", mask_batch, CHUNK_BYTES
    )


def _detect_spans(
    texts: Sequence[str], tagger: SpanTagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    pattern_spans_by_text, all_spans_by_text = [], []
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        pattern_spans = sorted(find_pattern_spans(text), key=_span_sort_key)
        if pattern_spans and tagger_spans:
            covered_positions = {
                pos for _, start, end in pattern_spans for pos in range(start, end)
            }
            tagger_spans = [
                span
                for span in tagger_spans
                if covered_positions.isdisjoint(range(*span[1:]))
            ]
        pattern_spans_by_text.append(pattern_spans)
        all_spans_by_text.append(
            sorted(pattern_spans + tagger_spans, key=_span_sort_key)
        )
    return pattern_spans_by_text, all_spans_by_text


def _span_sort_key(span: Span) -> tuple:
    return (*PATTERN_KINDS, span[0]).index(span[0]), *span


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import crf, queries
from tallyworks.llm.pii import find_personal_data, fit_tagger, mask_personal_data
from tallyworks.llm.pii_examples import (
    SENTENCE_TEMPLATES,
    SPANS_SCHEMA,
    generate_labelled_examples,
)
from tallyworks.llm.pii_patterns import find_pattern_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.llm.written_lines import parse_annotated_lines
from tests.support import rows_of


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(str(list(weighted)))) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_labelled_examples(spark))


FRAGMENTS = [
    *"a@._-+ (\n😀٣09",
    "b@c.d",
    "0255.",
    "1.2.",
    "256",
    "4111 1111 1111 1111",
    "+1 555 0100",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text)) == sorted(reference_spans(text))


def test_viterbi_and_gradients_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 2, 6, 7, 10])
    labels = rng.integers(0, 3, 10)
    best_labels = []
    emission_grad = -np.eye(3)[labels]
    transition_grad = np.zeros((3, 3))
    for line in map(np.arange, offsets[:-1], offsets[1:]):
        paths = np.array(list(itertools.product(range(3), repeat=len(line))))
        weights = np.exp(
            scores[line, paths].sum(1) + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        best_labels.extend(paths[weights.argmax()])
        np.add.at(transition_grad, (labels[line[:-1]], labels[line[1:]]), -1)
        for path, probability in zip(paths, weights / weights.sum()):
            emission_grad[line, path] += probability
            np.add.at(transition_grad, (path[:-1], path[1:]), probability)
    assert crf.viterbi(scores, transitions, offsets).tolist() == best_labels
    gradients = crf.compute_gradients(scores, transitions, offsets, labels)
    assert np.allclose(gradients[0], emission_grad) and np.allclose(
        gradients[1], transition_grad
    )


def reference_viterbi(scores, transitions):
    best_scores, paths = scores[0], [[label] for label in range(len(transitions))]
    for row in scores[1:]:
        candidates = best_scores[:, None] + transitions
        paths = [
            [*paths[prev_label], label]
            for label, prev_label in enumerate(candidates.argmax(axis=0))
        ]
        best_scores = candidates.max(axis=0) + row
    return paths[best_scores.argmax()]


@pytest.mark.parametrize("seed", range(10))
def test_splitting_long_lines_preserves_labels(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 31, 64, 97, 3000])
    scores = 2 * rng.normal(size=(3000, 4))
    transitions = rng.normal(size=(4, 4))
    scores[:, 0] += 2
    assert len(crf.independent_chains(scores, transitions, offsets)[1]) > len(offsets)
    expected = [
        reference_viterbi(line, transitions) for line in np.split(scores, offsets[1:-1])
    ]
    assert crf.viterbi(scores, transitions, offsets).tolist() == list(
        itertools.chain(*expected)
    )


def test_long_prose_line_is_split_into_short_chains(tagger, monkeypatch):
    original, lengths = crf.independent_chains, []

    def record_chain_lengths(*args):
        scores, offsets = original(*args)
        lengths.extend(np.diff(offsets))
        return scores, offsets

    monkeypatch.setattr(crf, "independent_chains", record_chain_lengths)
    assert tagger.spans([generate_text(1, 50_000)]) == [[]]
    assert max(lengths) < 1000


def test_tagger_accuracy_on_held_out_examples(spark, tagger):
    texts, spans = zip(*generate_labelled_examples(spark, size=1500, seed=1).collect())
    expected, predicted = (
        {(i, *span) for i, text_spans in enumerate(span_lists) for span in text_spans}
        for span_lists in (spans, tagger.spans(texts))
    )
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def precision_and_recall(tagger, examples):
    """Return (precision, recall) for each PII kind, counting only exact span matches."""
    texts, spans = zip(*examples)
    expected, predicted = (
        {(i, *span) for i, text_spans in enumerate(span_lists) for span in text_spans}
        for span_lists in (spans, tagger.spans(texts))
    )
    n_correct, n_predicted, n_expected = (
        Counter(span[1] for span in s)
        for s in (expected & predicted, predicted, expected)
    )
    return {
        k: (n_correct[k] / max(n_predicted[k], 1), n_correct[k] / n_expected[k])
        for k in n_expected
    }


def test_tagger_accuracy_on_hand_annotated_lines(tagger):
    metrics = precision_and_recall(tagger, parse_annotated_lines())
    assert len(metrics) == 5 and min(map(min, metrics.values())) >= 0.7, metrics


def test_tagger_generalizes_to_held_out_templates(spark):
    held_out = [
        "<Dial>: {dialled}",
        "is {phone}",
        "<Title> {name},",
        "<deed> by {full_name}",
    ]
    held_out += [
        "at {address}",
        "is {national_id}",
        "<lock>: {spoken}",
        "<LOCK>={password}",
    ]
    held_out += ["by {heading}", "the <lock> {word}", "{heading} {number}"]
    train_templates = [
        template for template in SENTENCE_TEMPLATES if template not in held_out
    ]
    assert set(held_out) < set(SENTENCE_TEMPLATES)
    tagger = fit_tagger(generate_labelled_examples(spark, sentences=train_templates))
    metrics = precision_and_recall(
        tagger, generate_labelled_examples(spark, 1000, 1, held_out).collect()
    )
    assert len(metrics) == 5 and min(map(min, metrics.values())) >= 0.8, metrics


def test_masks_pii_and_preserves_clean_text(spark, tagger):
    long_text = generate_text(1, 20_000) + " " + "a" * 200_000 + " " + "7" * 200_000
    masked_by_input = {
        "😀 ask Dr. Zoë Quill, or zq@mail.example.": "😀 ask Dr. [NAME], or [EMAIL].",
        "lives at 12 Alder Street\ncall 555-010-0199": "lives at [ADDRESS]\ncall [PHONE]",
        'set token = "0f3a9c1d77b2e4a68c5d" there': 'set token = "[SECRET]" there',
        "from 10.0.0.1@host.example on": "from [EMAIL] on",
        long_text + " pay 4111-1111-1111-1111": long_text + " pay [CARD]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "So. Then Again we saw Version 2.0 on 2019-04-09.",
        "4111 1111 1111 1112",
    ]
    actual = collect_by_id(
        mask_personal_data(
            make_documents_df(spark, [*masked_by_input, *clean_texts]), tagger
        ),
        "text",
    )
    assert actual == dict(enumerate([*masked_by_input.values(), *clean_texts]))


def test_duplicate_rows_conflicting_columns_and_no_usable_labels(spark):
    labelled = [
        ("plain words", None),
        (None, [("name", 0, 1)]),
        ("more", [None, (None, 0, 2)]),
    ]
    labelled = spark.createDataFrame(labelled, f"text string, spans {SPANS_SCHEMA}")
    docs = make_documents_df(spark, ["Mr. Quill a@b.example"]).withColumn(
        "spans", F.lit(1)
    )
    for examples in (labelled, labelled.limit(0)):
        result = find_personal_data(docs.union(docs), fit_tagger(examples))
        assert rows_of(result, "spans") == [([("email", 10, 21)],)] * 2
    masked = mask_personal_data(docs.union(docs), fit_tagger(labelled))
    assert rows_of(masked) == [(0, "Mr. Quill [EMAIL]", 1)] * 2
    assert mask_personal_data(docs.limit(0), fit_tagger(labelled)).collect() == []


def test_personal_data_on_sample_data_finds_only_patterns_and_secrets(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        pattern_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[doc_id])
        )
        assert counts == [pattern_spans.count(kind) for kind in PATTERNS]
        assert digest == hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert re.sub(r",?secret:\d+:\d+", "", spans) == pattern_spans
        assert spans.count("secret") == len(
            re.findall("(?i)AKIA|password=|token = ", texts[doc_id])
        )

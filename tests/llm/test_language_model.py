"""Test the distributed suffix tree against a dict-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyworks.llm import language_model, parcels, queries
from tallyworks.llm.context_tree import DISCOUNT, tokenize_and_hash
from tallyworks.llm.language_model import fit_and_score, fit_suffix_tree
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import finished_tasks


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b""]


class ReferenceContextTree:
    """In-memory context tree. Each context is a tuple of words, most recent first."""

    def __init__(self, texts, depth, min_frequency, min_divergence):
        self.depth = depth
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for length in range(depth + 1):
                    self.after[history[:length]][word] += 1
        self.retained = {()}
        for context, counts in self.after.items():
            if context and counts.total() >= min_frequency * self.after[()].total():
                gain = sum(
                    n
                    * math.log(
                        self.chance(context, word, 1)
                        / self.chance(context[:-1], word, 1)
                    )
                    for word, n in counts.items()
                )
                if gain >= min_divergence * counts.total():
                    self.retained |= {context[:length] for length in range(depth + 1)}

    def events(self, text):
        words = [b""] * self.depth + tokens_of(text)
        positions = range(self.depth, len(words))
        return [
            (tuple(reversed(words[i - self.depth : i])), words[i]) for i in positions
        ]

    def chance(self, context, word, leave_out=0):
        counts = self.after[context]
        count = counts[word] - leave_out
        total = counts.total() - leave_out
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        backoff_prob = self.chance(context[:-1], word, leave_out)
        num_distinct = len(counts) - (leave_out > count)
        return (
            (max(count - DISCOUNT, 0) + DISCOUNT * num_distinct * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text):
        n_known, base_score, score = 0, 0.0, 0.0
        for context, word in self.events(text):
            while context not in self.retained:
                context = context[:-1]
            n_known += word in self.after[()]
            base_score += math.log10(self.chance((), word))
            score += math.log10(self.chance(context, word))
        return len(tokens_of(text)), n_known, base_score, score


@pytest.mark.parametrize("destinations", [1000, 3])
def test_scores_match_reference_regardless_of_partitioning(
    spark, monkeypatch, destinations
):
    monkeypatch.setattr(parcels, "MAX_DESTINATIONS", destinations)
    for name, value in {
        "CHUNK_BYTES": 9000,
        "TOKENS_PER_GROUP": 900,
        "LOAD_SAMPLE": 0.5,
    }.items():
        monkeypatch.setattr(language_model, name, value)
    rng = random.Random(1)
    phrases = [
        generate_text(seed, rng.randint(1, 5), ("a", "b")) for seed in range(25)
    ] + ["The"] * 25
    texts = [
        " ".join(rng.choices(phrases, k=30)) for _ in range(200)
    ] + EDGE_CASE_TEXTS * 2
    eval_texts = [
        *texts[::9],
        *EDGE_CASE_TEXTS,
        "never seen before",
        " ".join(texts[:200]) * 2,
    ]

    model = fit_suffix_tree(
        make_documents_df(spark, texts), max_depth=3, min_frequency=0.002
    )
    reference = ReferenceContextTree(texts, 3, 0.002, 0.01)
    assert model.train_tokens == reference.after[()].total()
    assert model.tree.retained.sum() == len(reference.retained) < len(model.tree.keys)
    assert {len(context) for context in reference.retained} == {0, 1, 2, 3}
    actual = collect_by_id(
        model.score(make_documents_df(spark, eval_texts)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert actual == {
        i: pytest.approx(reference.score(text)) for i, text in enumerate(eval_texts)
    }

    for context in list(reference.retained)[:20]:
        vocabulary = [*reference.after[()], b"any unseen word"]
        assert sum(
            reference.chance(context, word) for word in vocabulary
        ) == pytest.approx(1)


def test_learns_rare_context_in_large_corpus(spark):
    texts = ["x " * 2000] * 200 + ["rare pair"] * 3
    actual = collect_by_id(
        fit_suffix_tree(make_documents_df(spark, texts)).score(
            make_documents_df(spark, texts)
        ),
        "score",
    )
    assert actual[200] == pytest.approx(
        ReferenceContextTree(texts, 4, 0, 0.01).score("rare pair")[-1]
    )


@pytest.mark.parametrize(
    "trunk_frequency, destinations", [(0.01, 1000), (0.01, 3), (3, 1000)]
)
def test_scores_are_independent_of_trunk_frequency(
    spark, monkeypatch, trunk_frequency, destinations
):
    monkeypatch.setattr(parcels, "MAX_DESTINATIONS", destinations)
    overrides = {"TOKENS_PER_PASS": 8000, "TOKENS_PER_GROUP": 900, "LOAD_SAMPLE": 0.5}
    for name, value in {**overrides, "TRUNK_FREQUENCY": trunk_frequency}.items():
        monkeypatch.setattr(language_model, name, value)
    rng = random.Random(2)
    phrases = [
        generate_text(seed, rng.randint(1, 5), ("a", "b")) for seed in range(25)
    ] + ["The"] * 25
    texts = [
        " ".join(rng.choices(phrases, k=30)) for _ in range(220)
    ] + EDGE_CASE_TEXTS * 2
    eval_texts = [*texts, "never seen before " * 500]

    model = fit_suffix_tree(make_documents_df(spark, texts[20:]))
    reference = ReferenceContextTree(texts[20:], 4, 0, 0.01)
    assert len(model.tree.keys) < len(reference.retained)
    actual = collect_by_id(
        model.score(make_documents_df(spark, eval_texts)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert actual == {
        i: pytest.approx(reference.score(text)) for i, text in enumerate(eval_texts)
    }


def test_fit_and_score_matches_reference(spark, monkeypatch):
    for name, value in {"TOKENS_PER_PASS": 5000, "TRUNK_FREQUENCY": 0.002}.items():
        monkeypatch.setattr(language_model, name, value)
    texts = [
        generate_text(seed % 150, 50, ("a", "b")) for seed in range(200)
    ] + EDGE_CASE_TEXTS
    reference = ReferenceContextTree(
        [text for i, text in enumerate(texts) if i % 4], 4, 0, 0.01
    )
    scores_df = fit_and_score(make_documents_df(spark, texts), F.col("doc_id") % 4 != 0)
    actual = collect_by_id(scores_df, "n_tokens", "n_known", "base_score", "score")
    assert actual == {
        i: pytest.approx(reference.score(text)) for i, text in enumerate(texts)
    }


def test_tokenization_matches_reference_on_sliced_batches():
    texts = [" A b  a ", *EDGE_CASE_TEXTS[1:], None, "B"]
    for batch in (pa.array(texts), pa.array(texts[:-2])):
        for batch_slice in (
            batch.slice(offset, size) for offset in range(len(batch)) for size in (1, 4)
        ):
            vocabulary, token_ids, lengths = tokenize_and_hash(batch_slice)
            expected_tokens = list(map(tokens_of, batch_slice.to_pylist()))
            hashes = [
                xxhash.xxh3_64_digest(word)
                for words in expected_tokens
                for word in words
            ]
            assert vocabulary[token_ids].tobytes() == b"".join(hashes)
            assert lengths.tolist() == list(map(len, expected_tokens))


def test_shuffle_bytes_per_token_are_bounded(spark, monkeypatch, event_log_dir):
    monkeypatch.setattr(language_model, "TRUNK_FREQUENCY", 0.1)
    docs_df = make_documents_df(
        spark, [generate_text(seed, 199) for seed in range(1000)]
    )
    with finished_tasks(spark, event_log_dir) as tasks:
        token_counts = collect_by_id(fit_and_score(docs_df, F.lit(True)), "n_tokens")
    shuffle_bytes = [
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for _, metrics in tasks
    ]
    assert token_counts == dict.fromkeys(range(1000), 200)
    assert sum(shuffle_bytes) / 200_000 < 65


def test_scores_match_reference_with_int64_codes(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TRUNK_FREQUENCY", 0.05)
    monkeypatch.setattr(language_model, "_integers_up_to", lambda _: np.dtype(np.int64))
    texts = [
        generate_text(seed % 40, 50, ("a", "b")) for seed in range(60)
    ] + EDGE_CASE_TEXTS
    reference = ReferenceContextTree(texts[:55], 4, 0, 0.01)
    scores_df = fit_and_score(make_documents_df(spark, texts), F.col("doc_id") < 55)
    actual = collect_by_id(scores_df, "n_tokens", "n_known", "base_score", "score")
    assert actual == {
        i: pytest.approx(reference.score(text)) for i, text in enumerate(texts)
    }


def test_chunk_vocabulary_can_exceed_16_bit_range(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TRUNK_FREQUENCY", 0.05)
    words = [f"w{i}" for i in range(70_000)]
    docs_df = make_documents_df(spark, [" ".join(words[::2]), " ".join(words)])
    actual = collect_by_id(
        fit_and_score(docs_df, F.col("doc_id") == 0), "n_tokens", "n_known", "score"
    )
    expected_score = 35_001 * math.log10(2) - 70_001 * math.log10(70_003)
    assert actual[1] == pytest.approx((70_001, 35_001, expected_score))


def test_scores_use_native_spark_aggregation(spark):
    docs_df = make_documents_df(spark, ["a b", "a c"])
    plan = get_executed_plan(fit_suffix_tree(docs_df).score(docs_df))
    assert "partial_sum(score" in plan and "FlatMapGroupsInArrow" not in plan


def test_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "a b c"), (-(2**63), None), (None, "c")]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    docs_df = docs_df.withColumns(
        {"id": F.lit(9), "row": F.lit(9), "score": F.lit("high")}
    )
    empty_model_scores = Counter(
        map(tuple, fit_suffix_tree(docs_df.limit(0)).score(docs_df).collect())
    )
    assert empty_model_scores == Counter(
        (doc_id, len(tokens_of(text)), 0, 0.0, 0.0) for doc_id, text in rows
    )

    model = fit_suffix_tree(docs_df)
    reference = ReferenceContextTree([text for _, text in rows], 4, 2e-5, 0.01)
    rows_by_length = sorted(rows, key=lambda row: len(row[1] or ""))
    actual = list(map(tuple, model.score(docs_df).orderBy("n_tokens").collect()))
    assert actual == [
        pytest.approx((doc_id, *reference.score(text)))
        for doc_id, text in rows_by_length
    ]
    assert model.score(docs_df.limit(0)).collect() == []


def test_query_on_sample_data_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    tokens = {
        row["doc_id"]: tokens_of(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        word for doc_id in tokens.keys() - held_out_ids for word in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(tokens)
    for doc_id, *metrics, _ in rows:
        base_score = sum(
            math.log10((counts[word] + 1) / (total + len(counts) + 1))
            for word in tokens[doc_id]
        )
        n_known = sum(word in counts for word in tokens[doc_id])
        assert metrics == [
            doc_id in held_out_ids,
            len(tokens[doc_id]),
            n_known,
            total,
            pytest.approx(base_score),
        ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0

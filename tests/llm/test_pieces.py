"""Tests for SentencePiece encoding against the sentencepiece library, and for round-trip decoding."""

import os
import random
from functools import cache

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyworks.llm import arrays, queries
from tallyworks.llm.piece_vocabulary import DEFAULT_MODEL, load_vocabulary
from tallyworks.llm.pieces import decode, encode, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def library():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_suffix_array_is_sorted_to_requested_depth():
    text = "".join(random.Random(1).choices("ab😀", k=2000))
    prefixes = [
        text[i : i + 7] for i in build_suffix_array(arrays.to_code_points(text), 7)
    ]
    assert prefixes == sorted(text[i : i + 7] for i in range(len(text)))


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, library, vocabulary):
    rng = random.Random(1)
    fragments = [*vocabulary.pieces.tolist(), *" \n\0龘" * 1000]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *(" " * n + "x" + " " * n for n in range(40)),
        "<s> <0x41> </s>",
    ]
    texts += [
        generate_text(1, 60_000),
        generate_text(2, 60_000).replace(" ", ""),
        "a" * 5000,
    ]
    encoded = encode(
        make_documents_df(spark, texts).withColumn("token_ids", F.lit("old")),
        vocabulary,
    )
    expected = [None if text is None else library.encode(text) for text in texts]
    assert collect_by_id(encoded, "token_ids", "n_tokens", "round_trip") == {
        doc_id: (ids, len(ids or []), True) for doc_id, ids in enumerate(expected)
    }
    assert collect_by_id(decode(encoded.drop("text"), vocabulary), "text") == dict(
        enumerate(texts)
    )


def test_encode_flags_failed_round_trip_and_handles_null_and_empty_input(
    spark, library, vocabulary
):
    docs = make_documents_df(spark, ["a\u2581b"])
    encoded = encode(docs.union(docs), vocabulary)
    assert (
        rows_of(encoded, "token_ids", "round_trip")
        == [(library.encode("a b"), False)] * 2
    )
    assert rows_of(
        encode(make_documents_df(spark, [None]), vocabulary), "token_ids"
    ) == [(None,)]
    assert encode(docs.limit(0), vocabulary).collect() == []


def test_decode_handles_control_ids_unknown_ids_and_invalid_utf8(
    spark, library, vocabulary
):
    id_lists = [
        [1, *library.encode("so"), 2],
        [None, -5, 10**6],
        [library.piece_to_id("<0xFF>")],
        [],
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(id_lists)), "id long, token_ids array<int>"
    )
    texts = collect_by_id(decode(tokens_df, vocabulary), "text")
    assert (texts[0], texts[1].split(), texts[2], texts[3]) == (
        "so",
        ["⁇"] * 3,
        "\ufffd",
        "",
    )


def test_unigram_encoding_finds_highest_scoring_segmentation(spark):
    vocabulary = load_vocabulary(unigram=True)
    scores = dict(
        zip(
            vocabulary.pieces.tolist(), vocabulary.scores[vocabulary.piece_ids].tolist()
        )
    )

    @cache
    def best_score(text):
        piece_ends = [end for end in range(1, len(text) + 1) if text[:end] in scores]
        return max(
            (scores[text[:end]] + best_score(text[end:]) for end in piece_ends),
            default=0,
        )

    texts = [generate_text(seed, 12) for seed in range(50)]
    actual = collect_by_id(
        encode(make_documents_df(spark, texts), vocabulary), "token_ids", "round_trip"
    )
    for doc_id, (ids, round_trip) in actual.items():
        assert round_trip and vocabulary.scores[ids].sum(
            dtype=np.float64
        ) == best_score(" " + texts[doc_id])


def test_piece_encodings_reads_model_type_from_file(spark, library, tmp_path):
    # A later protobuf field overrides an earlier one, so this sets the trainer's model type to unigram.
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(library.serialized_model_proto() + bytes([0x12, 2, 0x18, 1]))
    unigram = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    texts = [generate_text(seed, 40) for seed in range(200)]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(
        queries.piece_encodings(spark, str(tmp_path), str(model_file)), "token_ids"
    )
    expected = unigram.encode(texts)
    near_ties = [(ids, expected[i]) for i, ids in actual.items() if ids != expected[i]]
    assert len(near_ties) <= 1 and all(
        actual[i] != library.encode(texts[i]) for i in actual
    )
    for actual_ids, expected_ids in near_ties:
        assert (
            0
            <= sum(unigram.get_score(actual_ids)) - sum(unigram.get_score(expected_ids))
            < 5
        )


def test_piece_encodings_on_sample_data(spark, library, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    assert collect_by_id(
        queries.piece_encodings(spark, sample_dir), "token_ids", "round_trip"
    ) == {row["doc_id"]: (library.encode(row["text"]), True) for row in rows}

"""Tests for suffix-array substring deduplication against a brute-force sliding-window reference."""

import hashlib
import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import parcels, queries, substring_dedup, suffix_sort
from tallyworks.llm.substring_dedup import remove_repeated_substrings
from tallyworks.llm.suffix_sort import (
    run_doubling_pass,
    make_block,
    read_blocks,
    sort_rank_pairs,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows, width):
    """Yield (id, size in bytes, removed spans, kept bytes) for each (id, text) row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for i in range(len(text) - width + 1):
            first_doc_by_window.setdefault(text[i : i + width], doc_id)
    for doc_id, text in texts:
        spans = []
        for i in range(len(text) - width + 1) if doc_id is not None else ():
            if first_doc_by_window[text[i : i + width]] < doc_id:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + width))
        bounds = [0, *itertools.chain(*spans), len(text)]
        yield doc_id, len(text), spans, b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )


def assert_matches_brute_force(spark, rows, width):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {"doc": F.lit(1), "kept": F.lit("")}
    )
    result = remove_repeated_substrings(docs, min_bytes=width).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(kept))
        for doc_id, size, spans, kept in result
    ]
    assert_same_rows(actual, list(brute_force_dedup(rows, width)))


def test_edge_case_rows_and_match_boundaries(spark):
    shared = "".join(random.Random(1).choices("abcdefgh", k=200))
    long_text = generate_text(2, 30_000)
    texts = [
        shared,
        f"<{shared[:49]}>",
        f"<{shared[:50]}>",
        shared[100:150] + shared[:50],
        shared[150:175],
        shared[175:],
        generate_text(3, 30) * 3,
        "é" * 24 + "äx",
        "é" * 24 + "öx",
        "x" + "é" * 24 + "ä",
        "x" + "é" * 24 + "ö",
        "\0" * 60,
        "\0" * 55 + "\x7f",
        long_text,
        long_text[:70_000] + "!" + long_text[70_000:],
        *EDGE_CASE_TEXTS * 2,
    ]
    duplicate_id_rows = [
        (40, shared[20:90]),
        (40, shared[20:90]),
        (40, generate_text(4, 30)),
        (40, generate_text(4, 31)),
    ]
    extreme_id_rows = [
        (None, shared),
        (None, generate_text(5, 20)),
        (2**63 - 1, generate_text(5, 20)),
        (-(2**63), "a" * 50),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_id_rows, *extreme_id_rows], 50
    )


@pytest.mark.parametrize("width, destinations", [(16, 1000), (67, 1000), (30, 3)])
def test_highly_repetitive_corpus_across_many_chunks(
    spark, monkeypatch, width, destinations
):
    monkeypatch.setattr(parcels, "MAX_DESTINATIONS", destinations)
    monkeypatch.setattr(substring_dedup, "SIEVED_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "HASHED_BYTES", 700)
    rng = random.Random(width)
    phrases = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(30)]
    rows = [
        (rng.randrange(10**9) * 64, "".join(rng.choices(phrases, k=9)))
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, rows, width)


def test_ranks_follow_suffix_order_across_blocks(spark):
    texts = [
        generate_text(doc_id // 2, 80, ("a", "é")).encode() for doc_id in range(12)
    ]
    blocks = [
        make_block(doc_id, [(doc_id, 0, 0, text)]) for doc_id, text in enumerate(texts)
    ]
    state = run_doubling_pass(
        run_doubling_pass(spark.createDataFrame(pa.concat_tables(blocks)), 8, 50),
        16,
        50,
    )
    ranked_prefixes = {
        (block.ranks[symbol - 1], texts[block.number][i : i + 32])
        for block in read_blocks(state.toArrow().to_batches())
        for i, symbol in enumerate(block.symbols)
        if symbol
    }
    prefixes = {text[i : i + 32] for text in texts for i in range(len(text) - 31)}
    assert [prefix for _, prefix in sorted(dict(ranked_prefixes).items())] == sorted(
        prefixes
    )


def test_rank_pairs_are_deduplicated_per_block_and_sorted_by_spark(spark):
    text = generate_text(1, 60).encode()
    state = spark.createDataFrame(
        make_block(0, [(doc_id, 0, 0, text) for doc_id in (7, 3, 5)])
    )
    pairs = sort_rank_pairs(state, 8, tasks=4, with_docs=True)
    assert "Exchange rangepartitioning(first" in get_executed_plan(
        pairs
    ) and "Sort [first" in get_executed_plan(pairs)
    rows = pairs.collect()
    assert rows == sorted(rows) and {row.doc for row in rows} == {3}
    assert len(rows) == len({text[i : i + 16] for i in range(len(text) - 15)})


def test_block_local_substrings_are_not_sorted_again(spark):
    local_text = b"abcdefghijklmnopqrstuvwxyz0123456789"
    shared_text = generate_text(1, 9).encode()
    blocks = [
        make_block(
            0, [(0, 0, 0, local_text), (1, 0, 0, local_text), (2, 0, 0, shared_text)]
        ),
        make_block(1, [(3, 0, 0, shared_text)]),
    ]
    state = run_doubling_pass(spark.createDataFrame(pa.concat_tables(blocks)), 8, 50)
    assert sort_rank_pairs(state, 16, tasks=2, with_docs=False).count() == 2 * (
        len(shared_text) - 31
    )


def test_common_passage_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(suffix_sort, "BLOCK_BYTES", 500)
    shared_text = generate_text(0, 25)
    texts = [
        generate_text(i, 12) + shared_text[i % 9 :] + generate_text(i // 2 + 500, 14)
        for i in range(200)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50)


@pytest.mark.parametrize("portion", [1, 2, 3, 100])
def test_equal_pairs_share_rank_across_batches(monkeypatch, portion):
    monkeypatch.setattr(suffix_sort, "PAIRS_AT_ONCE", portion)
    monkeypatch.setattr(suffix_sort, "_first_number", lambda: 10)
    pairs = {
        "first": [1, 1, 1, 1, 2, 2],
        "second": [4, 5, 5, 5, 5, 5],
        "doc": [9, 2, 2, 3, 1, 8],
    }
    batches = pa.table({**pairs, "block": range(6)}).to_batches(max_chunksize=1)
    actual = pa.Table.from_batches(suffix_sort._rank_pairs(batches)).to_pydict()
    assert actual["least"] == [10, 11, 11, 11, 12, 12] and actual["rise"] == [[0]] * 6
    assert actual["earlier"] == [[False], [False], [False], [True], [False], [True]]
    assert actual["elsewhere"][1:] == [[True]] * 5


def test_empty_input_and_invalid_min_bytes(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_substrings(make_documents_df(spark, []), min_bytes=8)


def test_repeated_substrings_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    result = queries.repeated_substrings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256") == {
        doc_id: (size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, spans, kept in brute_force_dedup(rows, 50)
    }

"""Test decontamination against a full alignment on synthetic, deliberately corrupted passages."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import decontamination, queries
from tallyworks.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import rows_of

ITEMS_SCHEMA = "item_id long, text string"


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower())


def substring_edit_distance(window, text):
    """Return the minimum edit distance between the window and any substring of the text."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(window, 1):
        costs = np.append(row, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1))
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def is_contaminated(text, item, window_chars, error_rate):
    text, item = normalize_text(text), normalize_text(item).strip()
    windows = [
        item,
        *(
            item[start : start + window_chars]
            for start in range(len(item) - window_chars + 1)
        ),
    ]
    return any(window in text for window in windows) or any(
        substring_edit_distance(window, text) <= len(window) * error_rate
        for window in windows
    )


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("rate, windows_per_pass", [(0.08, 1000), (0.2, 6)])
def test_filter_matches_full_alignment(spark, monkeypatch, rate, windows_per_pass):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 200)
    rng = random.Random(1)
    items = [
        generate_text(seed, num_words) for seed, num_words in enumerate([5, 7, 9, 16])
    ]
    texts = []
    for i in range(160):
        item = rng.choice(items)
        passage = apply_random_edits(
            item, int(len(item) * rate * rng.uniform(0.5, 2.5)), rng
        )
        texts.append(
            generate_text(i + 100, i % 3 * 4)
            + passage
            + generate_text(i + 900, i % 2 * 6)
        )
    options = {"window_chars": 40, "windows_per_pass": windows_per_pass}
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, error_rate=rate, **options
    )
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if is_contaminated(t, item, 40, rate)
        ]
        for t in texts
    ]
    assert 20 < sum(map(bool, expected)) < 140
    assert collect_by_id(result_df, "item_ids") == dict(enumerate(expected))


def test_detects_excerpt_at_any_offset(spark):
    item = generate_text(1, 150).replace(" ", "")
    texts = [
        item[start : start + size]
        for size in (58, 59)
        for start in range(len(item) - size + 1)
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        spark.createDataFrame([(1, item)], ITEMS_SCHEMA),
    )
    assert len(item) > 2 * decontamination.WINDOWS_PER_PASSAGE
    assert collect_by_id(result_df, "contaminated") == {
        i: len(t) == 59 for i, t in enumerate(texts)
    }


def test_full_item_match_has_separate_edit_budget(spark):
    item = generate_text(1, 40).replace(" ", "")[:100]
    texts = [
        item[:46] + "q" * num_edits + item[46 + num_edits :] for num_edits in (8, 9)
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        spark.createDataFrame([(1, item)], ITEMS_SCHEMA),
    )
    assert collect_by_id(result_df, "item_ids") == {0: [1], 1: []}


def test_handles_edge_case_rows_and_never_matches_across_documents(spark):
    item = generate_text(1, 40)
    short_item = generate_text(2, 9)
    items = [
        (5, item),
        (5, item),
        (3, item.upper()),
        (None, short_item),
        (8, None),
        (9, "x"),
        (7, ""),
    ]
    texts = [
        short_item[:25],
        short_item[25:],
        short_item,
        generate_text(3, 50_000) + item[50:140].replace(" ", ",\n "),
    ]
    docs_df = (
        make_documents_df(spark, texts + EDGE_CASE_TEXTS)
        .coalesce(1)
        .withColumn("contaminated", F.lit("no"))
    )
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df)
    assert collect_by_id(result_df.filter("contaminated"), "item_ids") == {
        2: [None],
        3: [3, 5],
    }
    assert "Exchange" not in get_executed_plan(result_df)
    clean_rows = rows_of(drop_contaminated(docs_df.union(docs_df), benchmark_df))
    assert clean_rows == rows_of(docs_df.filter("doc_id NOT IN (2, 3)")) * 2
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


@pytest.mark.concurrent
@pytest.mark.parametrize("windows_per_pass", [99, 2])
def test_short_items_require_exact_whole_word_match(spark, windows_per_pass):
    chinese = "十七乘以二十三等于多少呢请问"
    items = [
        (1, "What is 17*23?"),
        (2, chinese),
        (3, "Yes"),
        (4, "?!"),
        (5, generate_text(1, 9)),
    ]
    expected = {
        "What is 17*23?": ([1], [1]),
        f"So, WHAT is 17 * 23? Yes! {generate_text(1, 9)}": ([1, 5], [1, 3]),
        "somewhat is 17*23 or what is 17*234, yesterday?!": ([], []),
        f"问题{chinese}答案what is 17 23": ([1, 2], [1, 2]),
        chinese[1:]: ([], []),
        "yes": ([], [3]),
        None: ([], []),
    }
    docs_df = make_documents_df(spark, expected)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df.coalesce(1), windows_per_pass=windows_per_pass
    )
    assert collect_by_id(result_df, "contaminated", "item_ids", "short_item_ids") == {
        i: (bool(matches[0]), *matches) for i, matches in enumerate(expected.values())
    }


def test_multi_pass_matches_single_pass_with_skewed_texts_and_unusual_columns(spark):
    item_a = generate_text(1, 12)
    item_b = generate_text(2, 12)
    benchmark_df = spark.createDataFrame(
        [(5, item_a), (4, item_b), (None, item_b)], ITEMS_SCHEMA
    )
    docs_df = make_documents_df(
        spark, [item_a] * 3000 + [f"{item_b} {item_a}", *EDGE_CASE_TEXTS]
    ).select(
        *(
            F.lit("no").alias(name)
            for name in ("item_ids", "digest", "found", "a.b", "a.b")
        ),
        F.create_map(F.lit("id"), "doc_id").alias("tags"),
        "*",
    )
    single_pass_df, multi_pass_df = (
        find_contamination(docs_df, benchmark_df, windows_per_pass=n) for n in (99, 3)
    )
    assert multi_pass_df.dtypes == single_pass_df.dtypes
    rows = multi_pass_df.orderBy("doc_id").collect()
    assert rows == single_pass_df.orderBy("doc_id").collect()
    assert [row.item_ids for row in rows if row.contaminated] == [[5]] * 3000 + [
        [None, 4, 5]
    ]


def test_query_on_sample_data(spark, sample_dir):
    items = {
        row["item_id"]: normalize_text(row["text"]).strip()
        for row in read_sample_rows(sample_dir, "benchmark")
    }
    item_ids_by_doc = collect_by_id(
        queries.benchmark_leaks(spark, sample_dir), "item_ids"
    )
    assert any(item_ids_by_doc.values())
    for row in read_sample_rows(sample_dir, "documents"):
        text, matched_ids = normalize_text(row["text"]), item_ids_by_doc[row["doc_id"]]
        assert {item_id for item_id, item in items.items() if item in text} <= set(
            matched_ids
        )
        assert all(
            is_contaminated(text, items[item_id], 64, 0.08) for item_id in matched_ids
        )

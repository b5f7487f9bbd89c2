"""Tests for source mixing against iteratively redistributed targets and rates solved by bisection."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.mixing import mix_sources, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import LARGE_SCALE_CONF, finished_tasks, rows_of, settings

SCHEMA = "doc_id long, source string, text string"


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights, share, cap):
    if not isinstance(weights, dict):
        names = sorted(sizes, key=lambda name: (name is None, name))
        weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets = {name: 0 for name in sizes if not weights.get(name)}
    while remaining := sizes.keys() - targets.keys():
        scale = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining)
        )
        limits = {name: cap * sizes[name] for name in remaining}
        capped = {
            name: limits[name]
            for name in remaining
            if weights[name] * scale > limits[name]
        }
        targets |= capped or {name: weights[name] * scale for name in remaining}
    return targets


def reference_rates(sizes, target, cap):
    low, high = -50.0, 50.0
    for _ in range(200):
        tilt = (low + high) / 2
        rates = np.exp(np.minimum(tilt * sizes, np.log(cap)))
        low, high = (tilt, high) if rates @ sizes < target else (low, tilt)
    return rates


def assert_balanced(plan, rows, weights, share=1.0, cap=3):
    """Check the plan against the reference and return each source's absolute error in words."""
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        (doc_id, source, count_words(text)) for doc_id, source, text in rows
    )
    rows_by_source, errors = defaultdict(list), {}
    for row in plan:
        rows_by_source[row.source].append(row)
    totals = {
        name: sum(row.size for row in docs) for name, docs in rows_by_source.items()
    }
    for name, target in reference_targets(totals, weights, share, cap).items():
        sizes = np.array([row.size for row in rows_by_source[name]])
        for row, rate in zip(rows_by_source[name], reference_rates(sizes, target, cap)):
            assert (row.source_size, row.target) == (
                totals[name],
                pytest.approx(target),
            )
            assert row.rate == pytest.approx(rate, abs=1e-6)
            assert abs(row.copies - row.rate) < 1 and row.taken == row.copies * row.size
        errors[name] = abs(sum(row.taken for row in rows_by_source[name]) - target)
        assert errors[name] <= sizes.max() / 2 + 1e-3
    return errors


def make_edge_case_rows():
    """Build rows for large, small, blank and all-duplicate sources, and one with a very long text."""
    rng = random.Random(1)
    texts_by_source = {
        "big": ["w " * int(rng.lognormvariate(5, 1)) for _ in range(400)],
        "Small": ["one", "two words"],
        "": [None, " \t"],
        "😀": ["the same three"] * 300,
        "ｚ": ["w " * 60_000, *EDGE_CASE_TEXTS],
        None: ["w " * rng.randrange(200) for _ in range(90)],
    }
    pairs = [
        (source, text) for source, texts in texts_by_source.items() for text in texts
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return [*rows, rows[0], rows[0], (None, "big", "no id")]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("weights", "share", "cap"),
    [
        ([5, 2, 1], 1.0, 3),
        ([1], 0.001, 1),
        ([1, 0], 9.0, 2),
        ({"big": 3, None: 0.25, "ｚ": 1, "absent": 9}, 1.5, 4),
    ],
)
def test_plan_matches_reference_on_edge_cases(spark, weights, share, cap):
    rows = make_edge_case_rows()
    conflicting_columns = dict.fromkeys(["id", "size", "draw", "rate"], F.lit("x"))
    docs = (
        spark.createDataFrame(rows, SCHEMA).coalesce(3).withColumns(conflicting_columns)
    )
    plan = plan_mix(docs, weights, share=share, max_copies=cap).collect()
    assert_balanced(plan, rows, weights, share, cap)


def test_mix_preserves_schema_and_is_independent_of_partitioning(spark):
    rows = [(i, "ab"[i < 10], "two words") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).select(
        "*", F.create_map(F.lit(1), "doc_id").alias("key"), F.lit(7).alias("times")
    )
    mixed, repartitioned = (
        mix_sources(docs.repartition(n), {"a": 3, "b": 5}) for n in (1, 3)
    )
    copies = Counter(rows_of(mixed, "doc_id", "source"))
    assert mixed.dtypes == docs.dtypes and copies == Counter(
        rows_of(repartitioned, "doc_id", "source")
    )
    assert Counter((source, n) for (_, source), n in copies.items()) == {
        ("a", 1): 15,
        ("b", 2): 5,
        ("b", 3): 5,
    }


def test_hot_key_does_not_skew_shuffle(spark, event_log_dir):
    columns = [
        "id",
        "IF(id % 3 = 0, -1, id % 7)",
        "repeat('w ', IF(id % 3 = 0, 5, int(id % 11)))",
    ]
    docs = (
        spark.range(0, 6000, 1, 4).selectExpr(*columns).toDF("doc_id", "source", "text")
    )
    with settings(spark, LARGE_SCALE_CONF), finished_tasks(
        spark, event_log_dir
    ) as tasks:
        assert len(plan_mix(docs, [1]).toArrow()) == 6000
    reads_by_stage = defaultdict(list)
    for stage, metrics in tasks:
        reads_by_stage[stage].append(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
    assert (
        max(
            max(reads) / sum(reads)
            for reads in reads_by_stage.values()
            if sum(reads) >= 6000
        )
        < 0.25
    )


def test_empty_input_and_invalid_options(spark):
    docs = spark.createDataFrame([], SCHEMA).coalesce(1)
    assert plan_mix(docs, [1]).collect() == []
    for weights, options in [
        ([], {}),
        ([-1], {}),
        ([1], {"share": -1}),
        ([1], {"max_copies": 0}),
    ]:
        with pytest.raises(ValueError, match="at least"):
            plan_mix(docs, weights, **options)


def test_source_mix_on_sample_data(spark, sample_dir):
    rows = [
        (d["doc_id"], d["source"], d["text"])
        for d in read_sample_rows(sample_dir, "documents")
    ]
    sources = queries.read_table(spark, sample_dir, "documents", "doc_id", "source")
    plan = queries.source_mix(spark, sample_dir).join(sources, "doc_id").collect()
    errors = assert_balanced(plan, rows, [5, 2, 1])
    assert all(errors[row.source] < 0.01 * row.target for row in plan)

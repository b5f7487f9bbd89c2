"""Tests for the permutation index against brute-force nearest-neighbour search."""

import dataclasses
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.permutation_index import (
    build_index,
    exact_neighbours,
    footrule_distance,
    measure_recall,
)
from tests.llm.support import read_sample_rows
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_footrule_distance_matches_definition():
    permutations = np.array(
        [np.random.default_rng(seed).permutation(40)[:12] for seed in range(9)]
    )
    ranks = np.full((9, 40), 12)
    np.put_along_axis(ranks, permutations, np.arange(12), axis=1)
    assert np.array_equal(
        footrule_distance(permutations[:4], permutations, 40),
        abs(ranks[:4, None] - ranks).sum(2),
    )


def test_nearest_embeddings_on_sample_data(spark, large_dir):
    rows = sorted(
        read_sample_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    result = queries.nearest_embeddings(spark, large_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    results_by_query = result.toPandas().sort_values("rank").groupby("query_id")
    recalls = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[query]
        actual = results_by_query.get_group(ids[query])
        scores[query] = -np.inf
        assert (
            list(actual["rank"]) == list(range(1, 21))
            and actual.score.is_monotonic_decreasing
        )
        assert np.allclose(
            actual.score,
            scores[np.searchsorted(ids, actual.vec_id)],
            rtol=1e-12,
            atol=0,
        )
        recalls.append(np.isin(ids[np.argsort(-scores)[:20]], actual.vec_id).mean())
    assert np.mean(recalls) >= 0.9


def test_recall_with_varying_norms_hot_vector_and_small_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 24)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (2000, 24)
    )
    vectors *= rng.lognormal(0, 0.3, (2000, 1))
    vectors = np.vstack([vectors, vectors[0] + rng.normal(0, 1e-3, (1000, 24))])
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = build_index(vectors_df)
    query_df = vectors_df.where("vec_id % 20 = 0")
    assert index.probes < len(index.file_sizes) / 4
    result = index.search(query_df, tile_rows=40)
    assert (
        result.count()
        == result.select("query_id", "vec_id").distinct().count()
        == 150 * 20
    )
    assert measure_recall(result, exact_neighbours(vectors_df, query_df)) >= 0.9


def test_exhaustive_search_matches_brute_force_including_ties(spark):
    vectors = np.random.default_rng(2).integers(1, 5, (600, 6)) * np.array(
        [1, -1, 1, 8, 1, 0.5]
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = dataclasses.replace(build_index(vectors_df, pivots=8), probes=8, radius=72)
    expected = [
        (query, rank, int(neighbour), float(vectors[neighbour] @ vectors[query]))
        for query in range(0, 600, 20)
        for order in [np.argsort(-(vectors @ vectors[query]), kind="stable")]
        for rank, neighbour in enumerate(order[order != query][:20], 1)
    ]
    assert (
        sorted(rows_of(index.search(vectors_df.where("vec_id % 20 = 0")))) == expected
    )


def test_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(0, [1.0, 2.0]), (3, [0.0, 1.0]), (2, [2.0]), (2, [2.0]), (1, [-1.0, 0.0])]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 20)], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.withColumns({"id": F.lit(5), "score": F.lit("high")})
    result = build_index(vectors_df).search(vectors_df.where("vec_id % 20 = 0"))
    assert sorted(rows_of(result)) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_empty_index_returns_no_results(spark):
    query_df = spark.createDataFrame([(0, [1.0, 2.0])], VECTORS_SCHEMA)
    assert build_index(query_df.limit(0)).search(query_df).collect() == []


@pytest.mark.parametrize("copies", [1, 30])
def test_duplicate_vectors_are_ranked_by_id(spark, copies):
    vectors_df = spark.createDataFrame(
        [(i, [0.1, 0.7, 0.3]) for i in range(copies)], VECTORS_SCHEMA
    )
    result = build_index(vectors_df).search(vectors_df.where("vec_id = 0"))
    assert sorted(rows_of(result, "rank", "vec_id")) == [
        (i, i) for i in range(1, min(copies, 21))
    ]

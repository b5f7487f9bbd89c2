"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    near_duplicate_groups,
)
from tallyworks.llm.vantage_tree import link_fingerprints
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows_of


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def brute_force_close_pairs(points, distance):
    bits = np.array([point % 2**64 for point in points], np.uint64)
    index_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= distance)
    return [(points[i], points[j]) for i, j in index_pairs]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c a b c", "A b c D", generate_text(1, 20_000)],
    ids=id,
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(
        (text or "").encode(), 3
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("words", [0, 1, 2, 3, 4, 7])
@pytest.mark.parametrize(
    "word, gap", [("Ab", " " * 100_000), ("Ab" * 50_000, "\n")], ids=len
)
def test_shingles_span_long_whitespace_and_long_words(words, word, gap):
    text = gap + "".join(f"{word}{i}{gap}" for i in range(words))
    assert compute_fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_fingerprint_peak_memory_is_below_input_size():
    text = f"{generate_text(1, 1000)} ".encode() * 1000
    tracemalloc.start()
    compute_fingerprint(text, 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text)


@pytest.mark.parametrize("distance, shard_size", [(3, 150), (3, 100_000), (4, 700)])
def test_link_fingerprints_preserves_components_across_shards(
    spark, distance, shard_size
):
    rng, points = random.Random(distance), set()

    def flip_random_bits(point, num_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(900):
        point = rng.getrandbits(64)
        for _ in range(3):
            points.add(point := flip_random_bits(point, rng.randint(2, 5)))
    points |= {flip_random_bits(2**64 - 1, rng.randint(2, 7)) for _ in range(1000)}
    points |= {rng.getrandbits(16) << 40 for _ in range(500)}
    points = [point - 2**63 for point in points]

    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points], "fingerprint long"
    )
    links = rows_of(link_fingerprints(fingerprints_df, distance, shard_size))
    actual, expected = (
        reference_components(points, edges)
        for edges in (links, brute_force_close_pairs(points, distance))
    )
    assert {point: min(component) for point, component in actual.items()} == {
        point: min(component) for point, component in expected.items()
    }


def test_near_duplicates_blank_texts_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (5, text.upper().replace("É", "é")),
        (9, text + " more"),
        (5, text),
        (3, other_text),
    ]
    rows += [
        (3, other_text),
        (1, None),
        (2, ""),
        (4, " \n"),
        (None, other_text),
        (None, "all alone"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {"id": F.lit(0), "row": F.lit("r")}
    )
    groups = rows_of(near_duplicate_groups(docs), "doc_id", "component_id")
    assert_same_rows(
        groups,
        list(zip([doc_id for doc_id, _ in rows], [5] * 4 + [3, 3, 1, 1, 1, 3, None])),
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        rows_of(deduplicated, "doc_id", "row"),
        [(doc_id, "r") for doc_id in (1, 3, 5, None, None)],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_simhash_groups_on_sample_data(spark, sample_dir):
    fingerprints = {
        r["doc_id"]: reference_fingerprint(r["text"])
        for r in read_sample_rows(sample_dir, "documents")
    }
    components = reference_components(
        fingerprints.values(), brute_force_close_pairs(list(fingerprints.values()), 3)
    )
    assert collect_by_id(
        queries.simhash_groups(spark, sample_dir), "fingerprint", "component_id"
    ) == {
        doc_id: (
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    }

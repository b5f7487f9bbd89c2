"""Check the skew-tolerant operators against plain window functions and brute-force searches."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyworks.operators.components import connected_components
from tallyworks.operators.copies import deduplicate_with_counts, repeat_rows
from tallyworks.operators.groups import SaltedGroups
from tallyworks.operators.increments import merge_totals
from tallyworks.operators.lookups import find_hot_keys, salted_left_join
from tallyworks.operators.ordering import (
    aggregate_with_median,
    with_lag,
    with_row_number,
)
from tallyworks.operators.similarity import find_min_id_neighbours
from tallyworks.operators.spelling import with_spelling_corrections, with_ngram_support
from tests.support import assert_same_rows, edit_distance, rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with 50% of rows on one key, 10% on a null key, and very uneven IDs."""
    return spark.range(0, 6000, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -id * 99991 ELSE shiftleft(1L, 62) + id END AS id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 997 END AS key",
        "CAST(pmod(hash(id), 400) - 100 AS DOUBLE) / 4 AS value",
    )


def test_salted_aggregation_matches_window(skewed):
    groups = SaltedGroups(["key"], spread_by=["id"])
    result_df = groups.attach(skewed, groups.aggregate(skewed, low=F.min("value")))
    expected_df = skewed.withColumn(
        "low", F.min("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(rows_of(result_df), rows_of(expected_df))


def test_salted_pairs_match_self_join(skewed):
    is_partner = F.col("value") == 0
    result_df = SaltedGroups(["key"], spread_by=["id"]).pair(
        skewed, is_partner, "partner", F.col("id")
    )
    partners = rows_of(skewed.filter(is_partner))
    expected = [
        (*row, partner_id)
        for row in rows_of(skewed)
        for partner_id, key, _ in partners
        if key == row[1]
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_salted_left_join_matches_plain_left_join(spark, skewed):
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "string(id) AS name")
    hot_keys = find_hot_keys(skewed, ["key"])
    assert hot_keys[0] == spark.range(1).select(F.xxhash64("id")).first()[0]
    expected_df = skewed.join(lookup_df, "key", "left")
    assert_same_rows(
        rows_of(salted_left_join(skewed, lookup_df, ["key"], hot_keys)),
        rows_of(expected_df),
    )


def test_row_number_matches_window(skewed):
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        rows_of(with_row_number(skewed, ["key"], "id", "n")), rows_of(expected_df)
    )


def test_row_number_sorts_nulls_first_and_breaks_ties(skewed):
    df = skewed.withColumn("value", F.expr("nullif(value, 7)"))
    window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = df.withColumn("n", F.row_number().over(window))
    result_df = with_row_number(df, ["key"], "value", "n", ties=["id"], kind="bigint")
    assert_same_rows(rows_of(result_df), rows_of(expected_df))


def test_lag_matches_window(skewed):
    order_cols = ["value", "id"]
    result_df = with_lag(
        skewed, ["key"], F.floor(F.col("value") / 7), order_cols, "id", "before"
    )
    expected_df = skewed.select(
        "*", F.lag("id").over(Window.partitionBy("key").orderBy(order_cols))
    )
    assert_same_rows(rows_of(result_df), rows_of(expected_df))


def test_median_matches_builtin(skewed):
    counts_df = skewed.groupBy("key", "value").count()
    result_df = aggregate_with_median(counts_df, ["key"], "value", "count", "median")
    expected_df = skewed.groupBy("key").agg(F.count("*"), F.median("value"))
    assert_same_rows(rows_of(result_df), rows_of(expected_df))


@pytest.mark.parametrize("piece_size", [1, 7, 3000])
def test_repeat_rows_restores_deduplicated_rows(skewed, piece_size):
    keys_df = skewed.select("key")
    restored_df = repeat_rows(
        deduplicate_with_counts(keys_df), F.col("n_copies"), piece_size
    )
    assert Counter(rows_of(restored_df, "key")) == Counter(rows_of(keys_df))


def test_merge_totals_ignores_null_values(spark):
    schema = "key string, total long, latest long"
    new_df = spark.createDataFrame(
        [("a", 1, 5), (None, None, 1), ("b", None, 2), ("c", 4, 4)], schema
    )
    stored_df = spark.createDataFrame(
        [("a", 2, 3), (None, 7, 9), ("b", None, 1), ("d", 1, 1)], schema
    )
    assert_same_rows(
        rows_of(merge_totals(new_df, stored_df, ["key"], greatest=["latest"])),
        [("a", 3, 5), (None, 7, 9), ("b", None, 2), ("c", 4, 4), ("d", 1, 1)],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(1500)] + [(2000, i) for i in range(2001, 3000)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(500)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))

    result_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    actual = rows_of(result_df.groupBy("component").agg(F.collect_list("node")))
    assert all(component_id in nodes for component_id, nodes in actual)
    assert sorted(tuple(sorted(nodes)) for _, nodes in actual) == sorted(
        {tuple(sorted(nodes)) for nodes in components.values() if len(nodes) > 1}
    )


@pytest.mark.parametrize(
    "alphabet, length", [("ab", 3), ("ab", 9), ("a😀é\0 ", 6), ("abc", 300)]
)
def test_min_id_neighbours_match_brute_force(spark, alphabet, length):
    rng = random.Random(length)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    rows, expected = [], []
    for block in range(3000 // (length + 10)):
        base_text = "".join(rng.choices(alphabet, k=length))
        variants = dict.fromkeys(
            apply_random_edits(base_text) for _ in range(2 + block % 9)
        )
        texts = dict(enumerate(variants, len(rows)))
        rows += [(block, text, text_id) for text_id, text in texts.items()]
        for text_id, text in texts.items():
            distances = (
                (text_id, other_id, edit_distance(text, texts[other_id]))
                for other_id in texts
            )
            expected += [row for row in distances if 0 < row[2] <= 2][:1]

    texts = spark.createDataFrame(rows, "block int, text string, id long")
    assert_same_rows(
        rows_of(find_min_id_neighbours(texts, ["block"], "text", "id")), expected
    )


def test_corrects_typos_but_preserves_rare_valid_names(spark):
    # Synthetic names and their misspellings.
    support = {
        "MAPLE": 60,
        "MAPEL": 1,
        "MPLE": 2,
        "MAPPLE": 1,
        "MAPLA": 1,
        "MAPLES": 30,
    }
    support |= {
        "HILLTOP": 20,
        "MILLTOP": 1,
        "HILTOPS": 1,
        "OAK": 90,
        "OAKS": 1,
        None: 5,
    }
    support |= {"ROSEDALE": 20, "ROSEDAL": 1, "MEDAL": 9, "21ST": 90, "121ST": 1}
    vocabulary_df = spark.createDataFrame(support.items(), "word string, support long")
    corrections_df = with_spelling_corrections(
        with_ngram_support(vocabulary_df)
    ).filter("repaired IS NOT NULL")
    expected = dict.fromkeys(["MAPEL", "MPLE", "MAPPLE", "MAPLA"], "MAPLE")
    assert dict(rows_of(corrections_df, "word", "repaired")) == expected


def test_corrects_typos_at_any_position_in_long_text(spark):
    correct_text = "".join(random.Random(1).choices(["AB", "CD", "EFG"], k=300))
    typos = set()
    for pos in (0, 254, 255, 256, 511, len(correct_text) - 2):
        prefix, pair, suffix = (
            correct_text[:pos],
            correct_text[pos : pos + 2],
            correct_text[pos + 2 :],
        )
        typos |= {
            prefix + middle + suffix
            for middle in (pair[1], "Z" + pair, pair[::-1], "Z" + pair[1])
        }
    words = [(correct_text, 99), *((typo, 1) for typo in typos)]
    vocabulary_df = with_ngram_support(
        spark.createDataFrame(words, "word string, support long")
    )
    corrections = dict(
        rows_of(with_spelling_corrections(vocabulary_df), "word", "repaired")
    )
    assert corrections == {correct_text: None} | dict.fromkeys(typos, correct_text)


def test_detects_hot_key_in_small_sample(spark):
    assert (
        len(find_hot_keys(spark.range(0, 600, 1, 1).selectExpr("0 AS key"), ["key"]))
        == 1
    )

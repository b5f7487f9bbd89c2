"""Tests for URL filtering against a linear scan of all rules. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.url_filter import BlockedBloomFilter, canonical_url, filter_urls
from tests.llm.support import collect_by_id, get_executed_plan, read_sample_rows
from tests.support import assert_same_rows, rows_of

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
ALLOW = ["org/", "com/fr/"]
BLOCK = ["example.org/es/", "example.org/en/1", "com/de/"]


def reference_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in ALLOW + BLOCK
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.find("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, "block" if rule in BLOCK else "allow"


def test_edge_case_urls_and_duplicate_rows(spark):
    rng = random.Random(1)
    url_parts = [
        ["https://", "://", "HTTP://", "", "a://b://"],
        [
            "org",
            "EXAMPLE.org",
            "a.b.example.org",
            "badexample.org",
            "x.com",
            "org:80",
            "É.Org",
            "",
        ],
        [
            "",
            "/",
            "/es/",
            "/ES/",
            "/es",
            "/en/12",
            "/en/2",
            "/fr/x",
            "/de/",
            "/de/\n" + "x" * 9000,
        ],
        ["", "?to=http://example.org/es/", "#/es/"],
    ]
    rows = [(page_id, "".join(map(rng.choice, url_parts))) for page_id in range(1500)]
    rows += [
        *rows[:9],
        (1, "http://x.com/de/"),
        (2, None),
        (None, "http://org/"),
        (None, None),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"host": F.lit("h"), "id": F.lit(0)}
    )
    result = filter_urls(pages, queries.build_url_rules(spark, ALLOW, BLOCK))
    assert_same_rows(
        rows_of(result),
        [(page_id, *reference_verdict(url), False) for page_id, url in rows],
    )


def test_precedence_between_rules_and_blocklist(spark):
    rules = [
        ("A.test", "/x", "allow"),
        ("test", "/x/y", "block"),
        ("b.test", None, "allow"),
    ]
    rules += [("b.test", "", "block"), (None, "/", "block"), ("test", "/", "maybe")]
    urls = [
        "http://a.test/x/y",
        "http://b.test",
        "https://www.c.test/p/?utm_x=1",
        "http://c.test/q",
    ]
    blocklist = spark.createDataFrame(
        [(urls[0],), ("http://c.test/p",), (None,), ("",)] * 2, "url string"
    )
    pages = spark.createDataFrame(list(enumerate([*urls, None])), PAGES_SCHEMA)
    result = filter_urls(pages, spark.createDataFrame(rules, RULES_SCHEMA), blocklist)
    assert collect_by_id(result, "rule", "verdict", "listed") == {
        0: ("a.test/x", "allow", True),
        1: ("b.test", "block", False),
        2: (None, "block", True),
        3: (None, "allow", False),
        4: (None, "allow", False),
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result)
    )
    assert filter_urls(
        pages.limit(0), spark.createDataFrame([], RULES_SCHEMA), blocklist.limit(0)
    ).isEmpty()


def test_url_canonicalization(spark):
    expected_by_url = {
        "HTTPS://me@WWW.Shop.test.:443//a/?z=1&UTM_term=x&&a=2#top": (
            "shop.test",
            "/a?a=2&z=1",
        ),
        "http://shop.test:8080/A?gclid=5": ("shop.test:8080", "/A"),
        "http://wwww.test/": ("wwww.test", ""),
    }
    urls = spark.createDataFrame([(url,) for url in expected_by_url], "url string")
    assert rows_of(urls.select(*canonical_url(F.col("url")))) == list(
        expected_by_url.values()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates = BlockedBloomFilter.of(spark.range(20_000), ["id"]).possible_hits(
        spark.range(220_000)
    )
    true_positives, false_positives = candidates.agg(
        F.count_if(F.col("id") < 20_000), F.count("*") - 20_000
    ).first()
    assert true_positives == 20_000 and false_positives < 600


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_join_removes_false_positives_even_with_saturated_filter(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(BlockedBloomFilter, "MAX_BLOCKS", max_blocks)
    pages = spark.range(9000).selectExpr(
        "id AS page_id", "'http://a.test/' || least(id, 6000) AS url"
    )
    result = filter_urls(
        pages, spark.createDataFrame([], RULES_SCHEMA), pages.where("page_id % 2 = 0")
    )
    blocked_ids = {
        page_id
        for page_id, verdict in collect_by_id(result, "verdict").items()
        if verdict == "block"
    }
    assert blocked_ids == {*range(0, 6000, 2), *range(6000, 9000)}


def test_url_verdicts_on_sample_data(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir, ALLOW, BLOCK)
    expected = {
        row["page_id"]: reference_verdict(row["url"])
        for row in read_sample_rows(sample_dir, "pages")
    }
    assert collect_by_id(result, "host", "path", "rule", "verdict") == expected

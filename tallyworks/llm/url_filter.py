"""Filter URLs against allowlists and blocklists of any size, using only DataFrame functions.

Each URL is expanded into the few lookup keys that a list entry could match. A blocked Bloom filter
of the listed keys eliminates nearly all of them map-side. Only the remaining candidates are shuffled
into an exact hash join with the list, which removes the false positives.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import bit_mask
from tallyworks.operators.groups import join_null_safe
from tallyworks.operators.lookups import find_hot_keys, salted_left_join
from tallyworks.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters that identify the traffic source and don't affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid)(=|$)"

LOOKUP_KEY = ["is_rule", "key_host", "key_path"]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with cache-line-sized blocks. Each key sets one bit in every word of one block.

    The filter has at most `MAX_BLOCKS` rows of 64 bytes, so it can always be broadcast. The false
    positive rate rises beyond about 16 million keys (Putze, Sanders and Singler, 2007).
    """

    blocks: DataFrame
    size: int
    keys: Sequence[str]

    WORDS = 8
    KEYS_PER_BLOCK = 32
    MAX_BLOCKS = 1 << 19

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BlockedBloomFilter:
        """Build a filter from the `keys` columns of `df`."""
        n_blocks = min(
            max(math.ceil(df.count() / cls.KEYS_PER_BLOCK), 1), cls.MAX_BLOCKS
        )
        words = [F.bit_or(bit_mask(cls._bit(i))) for i in range(cls.WORDS)]
        blocks = (
            cls._hashed(df, keys, n_blocks)
            .groupBy("_block")
            .agg(F.array(words).alias("_words"))
        )
        return cls(materialize(blocks, "bloom"), n_blocks, keys)

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return all rows whose keys are in the filter, with a false positive rate of about 0.1%."""
        words = F.col("_words")
        bit_checks = (F.bit_get(words[i], self._bit(i)) == 1 for i in range(self.WORDS))
        probed = self._hashed(df, self.keys, self.size).join(
            F.broadcast(self.blocks), "_block"
        )
        return probed.filter(reduce(operator.and_, bit_checks)).select(df.columns)

    @staticmethod
    def _hashed(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(*keys))
        return hashed.withColumn("_block", F.pmod(F.xxhash64("_hash"), F.lit(n_blocks)))

    @staticmethod
    def _bit(word_index: int) -> Column:
        return F.shiftright("_hash", 6 * word_index).bitwiseAND(63).cast("int")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's ID, its URL's `host` and `path`, the matching `rule`, and a `verdict`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence; ties go to the longer host, then to the
    blocking rule. If no rule matches, `rule` is null and the URL is blocked only if it is `listed`,
    meaning `blocked_urls` has a `url` with the same `canonical_url`.

    A URL that is null or has no `://` gets an empty host and path, and is allowed. Entries without a
    host and rules that neither allow nor block are ignored; a null rule path is treated as empty.
    Duplicate pages are preserved, while list entries are deduplicated. Empty input returns no rows,
    and no other columns are read.
    """
    entries = materialize(
        _build_filter_entries(rules, blocked_urls).distinct(), "url-entries"
    )
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    candidates = BlockedBloomFilter.of(entries, LOOKUP_KEY).possible_hits(
        _lookup_keys(urls, entries)
    )
    hits = salted_left_join(
        candidates,
        entries.hint("shuffle_hash"),
        LOOKUP_KEY,
        find_hot_keys(candidates, LOOKUP_KEY),
    )

    rule = F.concat("key_host", "key_path").alias("rule")
    precedence = F.struct(F.length(rule), F.length("key_host"), "verdict", rule)
    best_matches = (
        hits.filter("verdict IS NOT NULL")
        .groupBy("id", "url")
        .agg(
            F.max(F.when(F.col("is_rule"), precedence)).alias("best"),
            F.bool_or(~F.col("is_rule")).alias("listed"),
        )
    )
    is_listed = F.coalesce("listed", F.lit(False))
    return join_null_safe(urls, best_matches, ["id", "url"], "left").select(
        F.col("id").alias(id_col),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "best.rule",
        F.coalesce("best.verdict", F.when(is_listed, BLOCK), F.lit(ALLOW)).alias(
            "verdict"
        ),
        is_listed.alias("listed"),
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase its ASCII letters."""
    return _ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _part(url, 2)


def canonical_url(url: Column) -> tuple[Column, Column]:
    """Normalize a URL into its host and its path with the query string.

    Strips the scheme, user info, `www.`, default ports, trailing dots in the host, duplicate and
    trailing slashes, tracking parameters and the fragment, and sorts the remaining parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(.*@)?(www\.)?|(?<!\.)\.*(:(80|443)?)?$", ""
    )
    path = F.rtrim(F.regexp_replace(url_path(url), "/+", "/"), F.lit("/"))
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return host, F.concat_ws("?", path, query)


def _build_filter_entries(
    rules: DataFrame, blocked_urls: DataFrame | None
) -> DataFrame:
    entries = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.lit(True),
        _ascii_lower(F.col("host")),
        F.coalesce("path", F.lit("")),
        "verdict",
    )
    if blocked_urls is not None:
        blocklist_entries = blocked_urls.select(
            F.lit(False), *canonical_url(F.col("url")), F.lit(BLOCK)
        )
        entries = entries.union(blocklist_entries)
    return entries.toDF(*LOOKUP_KEY, "verdict").filter("key_host <> ''")


def _lookup_keys(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Expand each URL into its canonical form and the host suffixes and path prefixes a rule could match.

    Only suffix and prefix lengths that occur in the rules are generated.
    """
    lengths = (F.size(F.split("key_host", r"\.")), F.length("key_path"))
    label_counts, path_lengths = (
        entries.filter("is_rule").agg(*map(F.collect_set, lengths)).first()
    )
    url = F.col("url")
    rule_keys = (
        urls.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("length", F.explode(F.lit(path_lengths).cast("array<int>")))
        .filter(F.col("length") <= F.length("path"))
        .withColumn("labels", F.explode(F.lit(label_counts).cast("array<int>")))
        .withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        .select("id", "url", F.lit(True), "suffix", F.left("path", "length"))
    )
    canonical_keys = urls.select("id", "url", F.lit(False), *canonical_url(url))
    return rule_keys.union(canonical_keys).toDF("id", "url", *LOOKUP_KEY)


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group_index)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())

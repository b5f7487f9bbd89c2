"""Typo detection and correction for names, using only the dataset's own vocabulary.

Every threshold is a ratio of two counts, so replicating the input yields the same corrections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import SaltedGroups, disable_broadcast

GRAM_LENGTH = 4

# A word is a typo if a candidate correction has this many times its n-gram support ...
FAMILIARITY_RATIO = 8
# ... or this many times its word support.
SUPPORT_RATIO = 50

# Long strings are edited in blocks of this many characters, so the cost of a key depends on the
# block size rather than the string length.
BLOCK_SIZE = 256


def with_ngram_support(vocabulary_df: DataFrame) -> DataFrame:
    """Add `familiarity`, the total `support` of each `word`'s rarest character 4-gram.

    Rare but valid names share n-grams with other names, while typos tend to create unseen ones.
    """
    words_df = vocabulary_df.filter(F.col("word").isNotNull()).withColumn(
        "word_id", F.xxhash64("word")
    )
    padded = F.concat(F.lit("^"), "word", F.lit("$"))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{GRAM_LENGTH}}}|\\A.+))"))
    ngrams_df = words_df.select("word_id", "support", F.explode(ngrams).alias("gram"))
    by_ngram = SaltedGroups(["gram"], spread_by=["word_id"])
    ngram_support_df = (
        by_ngram.attach(
            disable_broadcast(ngrams_df),
            by_ngram.aggregate(ngrams_df, uses=F.sum("support")),
        )
        .groupBy("word_id")
        .agg(F.min("uses").alias("familiarity"))
    )
    return disable_broadcast(words_df).join(ngram_support_df, "word_id")


def with_spelling_corrections(
    vocabulary_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each word's correction, if any, as `repaired` to the output of `with_ngram_support`.

    Only words with equal `scope` columns are compared. A typo is a single deletion, insertion,
    substitution or adjacent transposition. Each edit type yields a join key shared by the two
    words. Only the most frequent word per key is kept, so a word has one candidate per key.

    Valid names often differ by one letter (HILL, MILL), so a substitution is only corrected to a
    much more frequent name. Plurals are not treated as typos, nor are words containing digits, such
    as `121ST` versus `21ST`.
    """
    vocabulary_df = vocabulary_df.withColumn("entry", F.xxhash64(*scope, "word"))
    block, position, support, candidate = map(F.col, ["block", "at", "support", "best"])
    deleted = F.overlay(block, F.lit(""), position, 1)
    transposed = F.overlay(
        block, F.reverse(F.substring(block, position, 2)), position, 2
    )
    masked = F.overlay(block, F.lit("?"), position, 1)
    ranking_columns = ["support", "familiarity", "entry"]
    positions_df = _explode_letter_positions(
        vocabulary_df.filter(~F.col("word").rlike(r"\d")), scope
    )

    def unpivot_keys(**keys: Column) -> DataFrame:
        key_cols = [key.alias(edit_type) for edit_type, key in keys.items()]
        return positions_df.unpivot(ranking_columns, key_cols, "kind", "key")

    def hash_edit(edited_block: Column) -> Column:
        return F.xxhash64("around", edited_block)

    # Join key for the shorter word of an insertion or deletion pair.
    unedited_key = F.xxhash64("around_shorter", F.left(block, F.lit(BLOCK_SIZE)))
    candidates_df = (
        unpivot_keys(
            dropped=hash_edit(deleted),
            extra=unedited_key,
            swap=hash_edit(block),
            wrong=hash_edit(masked),
        )
        .groupBy("kind", "key")
        .agg(F.max(F.struct(*ranking_columns)).alias("best"))
    )
    is_likely_typo = (F.col("kind") != "wrong") & (
        candidate.familiarity >= FAMILIARITY_RATIO * F.col("familiarity")
    )
    word_lookup_df = vocabulary_df.select(
        F.col("entry").alias("meant"), F.col("word").alias("repaired")
    )
    corrections_df = (
        unpivot_keys(
            dropped=unedited_key,
            extra=hash_edit(deleted),
            swap=hash_edit(transposed),
            wrong=hash_edit(masked),
        )
        .join(disable_broadcast(candidates_df), ["kind", "key"])
        .filter(
            candidate.support
            >= F.when(is_likely_typo, support).otherwise(SUPPORT_RATIO * support)
        )
        .groupBy("entry")
        .agg(F.max(candidate)["entry"].alias("meant"))
        .join(disable_broadcast(word_lookup_df), "meant")
    )
    is_plural = F.col("word") == F.concat("repaired", F.lit("S"))
    corrected_df = vocabulary_df.join(corrections_df, "entry", "left").drop(
        "entry", "meant", "word_id"
    )
    return corrected_df.withColumn("repaired", F.when(~is_plural, F.col("repaired")))


def _explode_letter_positions(words_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Explode each word into one row per character position.

    Each row has its `block` (including the next block's first character), its position `at` within
    the block, and hashes of the text outside the block.
    """
    word, start = F.col("word"), F.col("start")

    def hash_context(length: int) -> Column:
        return F.xxhash64(
            *scope, F.left(word, start), F.substr(word, start + length + 1)
        )

    return (
        words_df.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length(word), F.lit(BLOCK_SIZE)))
        )
        .withColumn("block", F.substring(word, start + 1, BLOCK_SIZE + 1))
        .withColumns(
            {
                "around": hash_context(BLOCK_SIZE + 1),
                "around_shorter": hash_context(BLOCK_SIZE),
            }
        )
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(1), F.greatest(F.length("block"), F.lit(1)))),
        )
    )

"""Tests for language identification on unseen texts."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import language_id, queries
from tallyworks.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import rows_of

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": ("ka", "lo", "mi", "ne", "ru"), "bb": ("да", "ро", "ви", "ну", "же")}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (i, generate_text(i, 60, SYLLABLES[lang]), lang)
        for i in range(60)
        for lang in SYLLABLES
    ]
    rows += [
        (1, None, "cc"),
        (2, "123", "cc"),
        (3, "no label", None),
        (None, "kalo", "aa"),
    ]
    return fit_dictionaries(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_predictions_and_scores_match_reference_implementation(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    fitted_dictionaries = fit_dictionaries(
        docs_df.filter("crc32(string(doc_id)) % 4 <> 2")
    )
    compressors = {
        lang: language_id._build_compressor(content)
        for lang, content in fitted_dictionaries.items()
    }
    actual = collect_by_id(
        queries.document_languages(spark, sample_dir), "lang_pred", "score"
    )
    for row in read_sample_rows(sample_dir, "documents"):
        normalized = re.sub(
            rb"[\s!-@\[-`{-~]+", b" ", f" {row['text']} ".lower().encode()
        )
        compressed_sizes = dict.fromkeys(fitted_dictionaries, 0)
        for offset in range(0, len(normalized), 2048):
            for lang, compressor in compressors.items():
                compressed_sizes[lang] += len(
                    compressor.compress(normalized[offset : offset + 2048] + bytes(64))
                )
        best, second_best = sorted(
            compressed_sizes, key=lambda lang: (compressed_sizes[lang], lang)
        )[:2]
        has_letter = any(map(str.isalpha, row["text"]))
        expected = (
            (best, 1 - compressed_sizes[best] / compressed_sizes[second_best])
            if has_letter
            else ("und", 0)
        )
        assert actual[row["doc_id"]] == expected


def test_scores_full_text_and_rejects_ambiguous_texts(spark, dictionaries):
    assert sorted(dictionaries) == ["aa", "bb"]
    mixed_language_text = (
        generate_text(99, 3000, SYLLABLES["aa"])
        + " "
        + generate_text(99, 30_000, SYLLABLES["bb"])
    )
    texts = [
        mixed_language_text,
        "KALOMI NERU!",
        "漢字 " * 9,
        None,
        "",
        "12 ... 34",
        *EDGE_CASE_TEXTS,
    ]
    result_df = identify_language(make_documents_df(spark, texts), dictionaries)
    actual = collect_by_id(result_df, "lang_pred", "rejected")
    assert [actual[i] for i in range(3)] == [("bb", False), ("aa", False), ("aa", True)]
    assert [actual[i] for i in range(3, 6)] == [("und", True)] * 3
    assert all(0 <= score <= 1 for score in collect_by_id(result_df, "score").values())
    assert "Exchange" not in get_executed_plan(result_df)


def test_drop_unidentified_preserves_duplicate_rows_and_conflicting_columns(
    spark, dictionaries
):
    docs_df = make_documents_df(spark, ["kalomi neru", None]).withColumn(
        "rejected", F.lit("no")
    )
    filtered_df = drop_unidentified(docs_df.union(docs_df), dictionaries)
    assert rows_of(filtered_df) == [(0, "kalomi neru", "no")] * 2


def test_handles_zero_one_or_too_many_languages(spark, dictionaries):
    docs_df = make_documents_df(spark, ["kalomi neru", "漢字"])
    assert collect_by_id(
        identify_language(docs_df, {"aa": dictionaries["aa"]}), "rejected"
    ) == {0: False, 1: True}
    assert fit_dictionaries(spark.createDataFrame([], LABELLED_SCHEMA)) == {}
    assert collect_by_id(identify_language(docs_df, {}), "lang_pred") == {
        0: "und",
        1: "und",
    }
    assert identify_language(docs_df.limit(0), dictionaries).collect() == []
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(docs_df.withColumn("lang", F.col("text")), max_languages=1)

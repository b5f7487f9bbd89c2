"""Tests for the corpus pipeline, with synthetic cases injected into the sample documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.llm.piece_vocabulary import load_vocabulary
from tallyworks.llm.pieces import decode
from tallyworks.sources.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows_of


def test_each_stage_handles_its_target_rows_and_preserves_others(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")[:300]
    english_text = " ".join(row["text"] for row in rows if row["lang"] == "en")
    words = list(
        dict.fromkeys(
            word for word in english_text.split() if word.isalpha() and word.islower()
        )
    )
    text_a, text_b, text_c = (" ".join(words[offset:6000:3]) for offset in range(3))
    injected_texts = {
        -1: None,
        -2: "12345 ...",
        -3: text_a,
        -4: text_a + " again",
        -5: text_a,
        -6: text_b + " " + read_sample_rows(sample_dir, "benchmark")[0]["text"],
        -7: text_c + " write to nobody@mail.example",
    }
    rows += [
        dict(rows[0], doc_id=doc_id, text=text, lang=None)
        for doc_id, text in injected_texts.items()
    ]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(rows))

    input_dtypes, texts, dropped_ids = (
        docs_df.dtypes,
        collect_by_id(docs_df, "text"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        prev_texts, texts = texts, collect_by_id(docs_df, "text")
        dropped_ids.append(
            {doc_id for doc_id in prev_texts.keys() - texts.keys() if doc_id < 0}
        )
        assert sum(
            prev_texts[doc_id] == text for doc_id, text in texts.items()
        ) > 0.85 * len(prev_texts)
    assert dropped_ids == [{-1, -2}, {-3, -4}, {-6}, set(), set()]
    assert texts[-7] == text_c + " write to [EMAIL]"
    assert collect_by_id(docs_df, "n_chars") == {
        doc_id: len(text) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(decode(docs_df.drop("text"), load_vocabulary()), "text") == texts
    )


# IDs each stage keeps when run on its own against the full set of synthetic rows below.
EXPECTED_KEPT_IDS = {
    "language_id": [3, 4, 4, 5, 6, None],
    "simhash_near_dedup": [1, 3, 4, 6, None],
    "decontamination": [1, 2, 3, 4, 4, 5, 6, None],
    "pii": [1, 2, 3, 4, 4, 5, 6, None],
    "sentencepiece": [1, 2, 3, 4, 4, 5, 6, None],
}


@pytest.mark.concurrent
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_long_texts_duplicates_ties_and_conflicting_columns(
    spark, sample_dir, name, stage
):
    texts = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 90_000)),
        *((doc_id, generate_text(2, 80)) for doc_id in (4, 4, 5)),
    ]
    rows = [
        (*doc, "aa", None, None)
        for doc in [*texts, (6, generate_text(3, 80)), (None, generate_text(4, 80))]
    ]
    conflicting_columns = [
        "id",
        "row",
        "stays",
        "score",
        "rejected",
        "contaminated",
        "spans",
        "token_ids",
    ]
    docs_df = spark.createDataFrame(
        rows, f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars long"
    )
    docs_df = docs_df.coalesce(2).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )
    result_df = materialize(stage(spark, docs_df, sample_dir), name)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    input_by_id = {row[0]: (*row[:4], *["mine"] * 7) for row in rows}
    actual = rows_of(result_df, *docs_df.columns[:4], *conflicting_columns[:-1])
    assert_same_rows(
        actual, [input_by_id[doc_id] for doc_id in EXPECTED_KEPT_IDS[name]]
    )


def test_unlabelled_corpus_keeps_all_texts_containing_letters(spark, sample_dir):
    docs_df = make_documents_df(spark, ["kalomi neru", "漢字", "12 ...", None])
    unlabelled_df = docs_df.withColumn("lang", F.lit(None).cast("string"))
    filtered_df = corpus_pipeline.keep_clear_languages(spark, unlabelled_df, sample_dir)
    assert collect_by_id(filtered_df, "text") == {0: "kalomi neru", 1: "漢字"}


def test_near_dedup_avoids_window_and_shuffle_over_texts(spark, sample_dir):
    docs_df = make_documents_df(spark, ["one text", "one text", "another"])
    deduplicated_df = corpus_pipeline.keep_one_of_near_duplicates(
        spark, docs_df, sample_dir
    )
    assert collect_by_id(deduplicated_df, "text").keys() == {0, 2}
    assert "Window" not in get_executed_plan(
        deduplicated_df
    ) and "hashpartitioning" not in get_executed_plan(deduplicated_df)


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}").slice(0, 0), tmp_path / table
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.collect() == []

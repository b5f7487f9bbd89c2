"""Five-stage pipeline that turns raw documents into training-ready token ids.

Each stage takes a Spark session, the previous stage's output and the input directory. All but the
last preserve the input columns, whatever their names. Every stage loads whole texts, so task memory
scales with the longest document. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import pieces
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.language_id import drop_unidentified, fit_dictionaries
from tallyworks.llm.piece_vocabulary import load_vocabulary
from tallyworks.llm.pii import fit_tagger, mask_personal_data
from tallyworks.llm.pii_examples import generate_labelled_examples
from tallyworks.llm.queries import read_table
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.sources.workspace import materialize, release


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop unidentified documents.

    Drops texts that are null, contain no letters or tie between two languages. If no document is
    labelled, all other texts are kept. Duplicate rows get the same result. A corpus with more than
    400 distinct labels is rejected.
    """
    return drop_unidentified(docs, fit_dictionaries(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster of near-duplicates.

    Null, empty and blank texts form one cluster. Rows that share an id are reduced to one, and rows
    with a null id are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item.

    Null and empty texts are kept, and duplicate rows get the same result. Benchmark items of one or
    two words are ignored.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates. A null text stays null and gets a null `n_chars`.
    """
    masked = mask_personal_data(docs, fit_tagger(generate_labelled_examples(spark)))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify the token ids with a round-trip decode.

    All rows are kept, including duplicates. An empty text yields no ids; a null text yields null.
    Existing `token_ids`, `n_tokens` and `round_trip` columns are overwritten.
    """
    return pieces.encode(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", hide_personal_data),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*materialized)
        materialized = [docs]
    return docs

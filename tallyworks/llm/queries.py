"""Corpus processing jobs. Each applies one operator to full tables from an input directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import chat, pieces
from tallyworks.llm.conversation_repair import repair_conversations, repair_report
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.language_id import fit_dictionaries, identify_language
from tallyworks.llm.language_model import fit_and_score
from tallyworks.llm.merkle import Manifest, build_manifest, proof_digest
from tallyworks.llm.mixing import plan_mix
from tallyworks.llm.permutation_index import build_index
from tallyworks.llm.piece_vocabulary import load_vocabulary
from tallyworks.llm.pii import find_personal_data, fit_tagger
from tallyworks.llm.pii_examples import generate_labelled_examples
from tallyworks.llm.pii_patterns import PATTERN_KINDS
from tallyworks.llm.simhash import SHARD_SIZE, near_duplicate_groups
from tallyworks.llm.substring_dedup import remove_repeated_substrings
from tallyworks.llm.url_filter import ALLOW, BLOCK, filter_urls
from tallyworks.sources.inputs import input_path


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of an input table, or all columns if none are given."""
    return spark.read.parquet(input_path(data_dir, name)).select(*columns or "*")


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_substrings(docs, min_bytes=min_bytes).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors, k=k).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        shard_size=shard_size,
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, folds: int = 7
) -> DataFrame:
    """Score each document with a suffix tree language model trained on all but one fold."""
    docs = read_table(spark, data_dir, "documents")
    return fit_and_score(docs, ~_is_held_out(folds)).select(
        "doc_id",
        _is_held_out(folds),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    blocked_urls: str = "",
) -> DataFrame:
    """Whether each page is allowed, by rules like `example.org/es/` and a Parquet table of URLs."""
    blocklist = spark.read.parquet(blocked_urls) if blocked_urls else None
    return filter_urls(
        read_table(spark, data_dir, "pages"),
        build_url_rules(spark, allow, block),
        blocklist,
    )


def build_url_rules(
    spark: SparkSession, allow: Sequence[str], block: Sequence[str]
) -> DataFrame:
    """Build a rules DataFrame from `host/path` strings."""
    rules = F.lit([*allow, *block]).cast("array<string>")
    return (
        spark.range(0, 1, 1, 1)
        .select(F.posexplode(rules))
        .select(
            F.substring_index("col", "/", 1).alias("host"),
            F.regexp_extract("col", "/.*", 0).alias("path"),
            F.when(F.col("pos") < len(allow), ALLOW).otherwise(BLOCK).alias("verdict"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Predict each document's language using dictionaries trained on all but one fold."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(docs.filter(~_is_held_out(folds)))
    predictions = identify_language(docs.select("doc_id", "text"), dictionaries)
    return predictions.select(
        "doc_id", _is_held_out(folds), "lang_pred", "score", "rejected"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""

    def format_spans(spans_col: str) -> Column:
        texts = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(texts, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return find_personal_data(
        docs, fit_tagger(generate_labelled_examples(spark))
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, max_turns: int = 512
) -> DataFrame:
    """Format each conversation as a single training text with turn spans and a loss mask."""
    turns = read_table(spark, data_dir, "conversations")
    return chat.format_conversations(turns, max_turns=max_turns)


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str = ""
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that the encoding round-trips."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return pieces.encode(docs, load_vocabulary(model_file)).drop("text")


def benchmark_leaks(
    spark: SparkSession, data_dir: str, error_rate: float = 0.08
) -> DataFrame:
    """Flag documents with exact or fuzzy benchmark matches and list the matching items."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = find_contamination(docs, benchmark, error_rate=error_rate)
    return flagged.select("doc_id", "contaminated", "item_ids")


def document_manifest(
    spark: SparkSession, data_dir: str, audited_dir: str = ""
) -> DataFrame:
    """Build a Merkle tree of the documents and verify their copies in `audited_dir` against it."""
    manifest = build_manifest(read_table(spark, data_dir, "documents"))
    return audit_digests(
        manifest, read_table(spark, audited_dir or data_dir, "documents")
    )


def audit_digests(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Audit `docs` against the manifest, replacing each Merkle proof with its digest."""
    return manifest.audit(docs).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Compute each document's copy count in a mix, cycling `weights` over the sources in order."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, list(map(float, weights)), share=share, max_copies=max_copies)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def conversation_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-cost per-turn edits that make every conversation well formed."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors and repair cost."""
    return repair_report(read_table(spark, data_dir, "conversations"))


def _is_held_out(folds: int) -> Column:
    """Flag rows in the third fold, which is held out from training. Folds use the id's CRC32."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return fold.eqNullSafe(2).alias("held_out")

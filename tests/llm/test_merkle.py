"""Tests for the distributed Merkle tree against an in-memory reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows_of

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and, for each leaf, the sibling hashes on its path to the root."""
    positions, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        chunks = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for path, pos in zip(siblings, positions):
            path += [
                node
                for i, node in enumerate(chunks[pos // fanout])
                if i != pos % fanout
            ]
        nodes, positions = [sha256_hex(*chunk) for chunk in chunks], [
            pos // fanout for pos in positions
        ]
    return nodes[0], siblings


def reference_manifest(rows, fanout=8):
    """Return (id, leaf, subroot, root, proof digest) for each row matching `SCHEMA`."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2] is not None, (row[2] or "").encode()].append(
            (row[0], reference_leaf_hash(row))
        )
    leaves_by_group = [
        sorted(
            groups[key],
            key=lambda entry: (entry[0] is not None, entry[0] or 0, entry[1]),
        )
        for key in sorted(groups)
    ]
    subtrees = [
        reference_merkle_tree([leaf for _, leaf in leaves], fanout)
        for leaves in leaves_by_group
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, sha256_hex(*path, *subroot_path))
        for leaves, (subroot, paths), subroot_path in zip(
            leaves_by_group, subtrees, subroot_paths
        )
        for (doc_id, leaf), path in zip(leaves, paths)
    ]


def summarize_proofs(proofs):
    return rows_of(
        proofs, "id", "leaf", "subroot", "root", proof_digest(F.col("proof"))
    )


def make_edge_case_rows(sizes):
    """Build groups of the given sizes with edge-case keys and texts, and duplicate, null and extreme IDs."""
    langs = [
        "en",
        None,
        "",
        "😀",
        "ｚ",
        "Z",
        "longer than six a",
        "longer than six",
        "é",
        "e\0",
    ]
    rows = [
        (
            i * 7919 % 1009 - 500,
            [None, "", "é"][i % 3],
            lang,
            i or None,
            EDGE_CASE_TEXTS[i % 10],
        )
        for lang, size in zip(langs, sizes)
        for i in range(size)
    ]
    if len(sizes) > 1:
        rows += [
            rows[0],
            rows[0],
            (rows[0][0], "other", "en", 1, generate_text(1, 50_000)),
        ]
        rows += [
            (doc_id, None, "en", None, None)
            for doc_id in (None, None, 2**63 - 1, 2**63 - 2)
        ]
    return rows


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("fanout", "per_partition", "sizes"),
    [
        (8, 512, [1]),
        (8, 8, [507, 1, 8, 9, 64, 65, 2, 1, 7, 73]),
        (3, 1, [21, 1, 3, 4, 9, 10, 2, 1, 7, 13]),
        (2, 3, [26, 4, 5]),
    ],
)
def test_manifest_matches_reference_across_tree_shapes(
    spark, fanout, per_partition, sizes
):
    rows = make_edge_case_rows(sizes)
    conflicting_columns = dict.fromkeys(["id", "group", "leaf", "position"], F.lit("x"))
    docs = (
        spark.createDataFrame(rows, SCHEMA).coalesce(3).withColumns(conflicting_columns)
    )
    manifest = build_manifest(docs, fanout=fanout, leaves_per_partition=per_partition)
    expected = reference_manifest(rows, fanout)
    proofs = manifest.proofs()
    assert_same_rows(summarize_proofs(proofs), expected)
    assert set(
        rows_of(proofs, compute_root_from_proof(F.col("leaf"), F.col("proof")))
    ) == {(expected[0][3],)}
    assert manifest.root() == expected[0][3]


def test_audit_detects_modified_and_missing_rows(spark):
    rows = [(doc_id, "s", "en", 1, "Text") for doc_id in (None, 1, 2, 3, 4)] + [
        (5, "s", "de", 0, None)
    ]
    current_rows = [*rows[:2], (1, "s", "en", 1, "a twin"), (2, "s", "en", 1, "text")]
    current_rows += [
        (3, "s", "de", 1, "Text"),
        (5, "s", "de", 0, ""),
        (6, "s", "en", 1, "unlisted"),
    ]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    audit = manifest.audit(spark.createDataFrame(current_rows, SCHEMA).coalesce(1))
    actual = collect_by_id(audit, "verified", F.col("folded_root").isNull())
    modified = dict.fromkeys([2, 3, 5], (False, False))
    assert actual == {
        None: (True, False),
        1: (True, False),
        4: (False, True),
        **modified,
    }


def test_empty_input_and_invalid_fanout(spark):
    docs = spark.createDataFrame([], SCHEMA).coalesce(1)
    manifest = build_manifest(docs)
    assert manifest.root() is None and manifest.audit(docs).collect() == []
    with pytest.raises(ValueError, match="fanout"):
        build_manifest(docs, fanout=1)


def test_document_manifest_on_sample_data(spark, sample_dir):
    rows = [
        [row[name] for name in DOCUMENT_FIELDS]
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [(*row, row[3], True) for row in reference_manifest(rows)]
    assert_same_rows(rows_of(queries.document_manifest(spark, sample_dir)), expected)

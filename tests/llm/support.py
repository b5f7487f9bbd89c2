"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "\0\0 nul \0",
    "ÄÖÜ äöü İ ß 漢字 😀 \U0010ffff",
    "no\u00a0break\u2003em\x1cfile\x0bvertical\x0cfeed\r\nend ",
    "a" * 300,
    "1234567890 ...",
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zi", "pu"),
):
    """Generate a text of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(spark, texts):
    """Create a documents DataFrame from `texts`, with IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(3)


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

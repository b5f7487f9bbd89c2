"""Data skew tests that use the Spark event log to check that no task receives an entire hot key.

A third of each synthetic table shares one text (or a near-duplicate), word, vector, host or conversation.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.llm import queries
from tests.llm.support import generate_text
from tests.support import LARGE_SCALE_CONF, finished_tasks, settings

ROW_COUNT = 3000
HOT_TEXT = generate_text(0, 150)

# Job name -> (options, expected output row count).
JOBS = {
    "repeated_substrings": ({}, ROW_COUNT),
    "simhash_groups": ({"shard_size": 100}, ROW_COUNT),
    "language_model_scores": ({}, ROW_COUNT),
    "nearest_embeddings": ({}, ROW_COUNT),
    "url_verdicts": ({"block": ["test/"]}, ROW_COUNT),
    "formatted_conversations": (
        {"max_turns": 60},
        2 * ROW_COUNT // 3 + math.ceil(ROW_COUNT / 3 / 60),
    ),
    "document_manifest": ({}, ROW_COUNT),
}


def made_up_row(number):
    is_hot = number % 3 == 0
    regular_text = generate_text(number, 100).replace(" ", " the ", 50)
    return {
        **dict.fromkeys(["doc_id", "vec_id", "page_id", "turn"], number),
        "text": HOT_TEXT + f" {number}" * (number % 2) if is_hot else regular_text,
        "embedding": np.random.default_rng(0 if is_hot else number).normal(size=16),
        "url": f"http://{'hot' if is_hot else number}.test/{number}",
        "conv_id": 0 if is_hot else number,
        "role": "user",
        **dict.fromkeys(["lang", "source"], "hot" if is_hot else str(number % 97)),
        "n_chars": 0,
    }


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    rows = list(map(made_up_row, range(ROW_COUNT)))
    for table_name in ("documents", "embeddings", "pages", "conversations"):
        (data_dir / f"{table_name}.parquet").mkdir()
        for part in range(4):
            path = data_dir / f"{table_name}.parquet" / f"{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::4]), path)
    return str(data_dir)


@pytest.fixture(autouse=True)
def small_groups(monkeypatch):
    monkeypatch.setattr("tallyworks.llm.substring_dedup.TEXT_BYTES_PER_BLOCK", 30_000)
    monkeypatch.setattr("tallyworks.llm.suffix_sort.POSITIONS_PER_TASK", 6000)
    monkeypatch.setattr("tallyworks.llm.suffix_sort.POSITIONS_PER_RANGE", 6000)
    monkeypatch.setattr("tallyworks.llm.language_model.TOKENS_PER_GROUP", 5000)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", JOBS)
def test_hot_keys_do_not_skew_shuffle(spark, hot_dir, event_log_dir, name):
    (options, expected_count), bytes_by_stage = JOBS[name], defaultdict(list)
    with settings(spark, LARGE_SCALE_CONF), finished_tasks(
        spark, event_log_dir
    ) as tasks:
        assert (
            len(getattr(queries, name)(spark, hot_dir, **options).toArrow())
            == expected_count
        )
    for stage, metrics in tasks:
        bytes_by_stage[stage].append(
            metrics["Shuffle Read Metrics"]["Local Bytes Read"]
        )
    parallel_stages = [sizes for sizes in bytes_by_stage.values() if len(sizes) >= 12]
    large_stages = [
        sizes
        for sizes in parallel_stages
        if sum(sizes) > max(map(sum, parallel_stages)) / 10
    ]
    assert max(max(sizes) / sum(sizes) for sizes in large_stages) < 0.25

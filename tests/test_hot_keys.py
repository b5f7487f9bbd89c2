"""Data skew tests that use the Spark event log to verify no task reads all rows of a hot key.

The sample tables are skewed so that a third of their rows share one key or duplicate one row.
Broadcast joins and partition coalescing are disabled, as they effectively are for large tables.
"""

from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyworks.catalog import discover_jobs
from tallyworks.sources.schemas import SCHEMAS
from tests.support import (
    LARGE_SCALE_CONF,
    SQL,
    assert_matches_sql,
    finished_tasks,
    settings,
    write_inputs,
)

HOT_LOCATION_DATE = {
    "continent": "Cendrath",
    "location": "Poland",
    "date": datetime(2022, 1, 1),
}
HOT_KEYS = {
    "daily_cases": HOT_LOCATION_DATE,
    "daily_vaccinations": HOT_LOCATION_DATE,
    "property_sales": {
        "parcel_id": "tower",
        "legal_reference": "one deed",
        "sale_date": datetime(2018, 5, 5),
        "sale_price": 5000.0,
    },
    "installment_plan": {"client_id": 7},
    "payments": {"merchant_id": 11, "contract_number": 2222},
}
# Column overrides that turn hot-key rows into duplicates, as far as each table's unique key allows.
DUPLICATED_VALUES = {
    "daily_cases": dict.fromkeys(SCHEMAS["daily_cases"].names),
    "daily_vaccinations": dict.fromkeys(SCHEMAS["daily_vaccinations"].names, "5"),
    "property_sales": {"property_address": "1 VEX RD, X"},
    "installment_plan": {},
    "payments": {
        "date_payment": date(2020, 4, 1),
        "payment": 9,
        "booked_at": datetime(2020, 4, 1),
    },
}

SKEW_PRONE_JOBS = {
    "key": """
        country_rows first_dose_deltas load_daily_cases merge_case_revisions rolling_incidence
        clean_property_sales address_fill_candidates near_duplicate_sales repeat_sales
        standardize_addresses contract_details payment_ledger payment_allocation debt_aging_summary
        validate_payments stream_double_booking_alerts stream_first_payment_match
        orphan_payment_matches monthly_receivables_close case_version_history
        parcel_price_shares address_fill_choices property_change_feed buyer_standing_at_purchase
        comparable_sales archive_settled_contracts update_contract_index""",
    "copies": """
        first_dose_deltas load_daily_cases rank_duplicates cleaning_change_log city_monthly_prices
        payment_ledger validate_payments stream_daily_collections stream_clean_property_sales""",
}


@pytest.fixture(scope="module")
def hot_dirs(sample_dir, tmp_path_factory):
    def make_skewed_rows(name, kind):
        rows = pq.read_table(Path(sample_dir) / f"{name}.parquet").to_pylist()
        if "location" in SCHEMAS[name].names:
            # The sample has too few locations to hash-partition evenly, even without a hot key.
            rows = [
                row | {"location": f"{row['location']} {row['date']:%m}"}
                for row in rows
            ]
        overrides = (
            DUPLICATED_VALUES.get(name, {}) if kind == "copies" else {}
        ) | HOT_KEYS.get(name, {})
        return [row | overrides if i % 3 == 0 else row for i, row in enumerate(rows)]

    return {
        kind: write_inputs(
            tmp_path_factory.mktemp(kind),
            files=8,
            **{name: make_skewed_rows(name, kind) for name in SCHEMAS},
        )
        for kind in SKEW_PRONE_JOBS
    }


def max_task_share(tasks):
    """Return the largest fraction of a stage's shuffle records read by a single task.

    Stages with too few tasks or records to measure skew are ignored.
    """
    records_by_stage = defaultdict(list)
    for stage_id, metrics in tasks:
        records_by_stage[stage_id].append(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
    large_stages = [
        counts
        for counts in records_by_stage.values()
        if len(counts) >= 12 and sum(counts) >= 1400
    ]
    return max(max(counts) / sum(counts) for counts in large_stages)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (kind, name)
        for kind in SKEW_PRONE_JOBS
        for name in SKEW_PRONE_JOBS[kind].split()
    ],
)
def test_hot_keys_are_distributed_with_correct_results(
    spark, hot_dirs, event_log_dir, kind, name
):
    with settings(spark, LARGE_SCALE_CONF), finished_tasks(
        spark, event_log_dir
    ) as tasks:
        result = discover_jobs()[name](spark, hot_dirs[kind])
        if name in SQL:
            assert_matches_sql(result, hot_dirs[kind], name)
        else:
            result.collect()
    assert max_task_share(tasks) < 0.25


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name", ["stream_double_booking_alerts", "stream_clean_property_sales"]
)
def test_hot_keys_are_distributed_in_later_micro_batches(
    spark, hot_dirs, event_log_dir, name
):
    with settings(spark, LARGE_SCALE_CONF), finished_tasks(
        spark, event_log_dir
    ) as tasks:
        result = discover_jobs()[name](spark, hot_dirs["key"], files_per_batch=4)
    assert_matches_sql(result, hot_dirs["key"], name)
    assert max_task_share(tasks) < 0.25


def test_hot_contract_key_is_distributed_without_aqe(spark, hot_dirs, event_log_dir):
    no_aqe_conf = LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}
    with settings(spark, no_aqe_conf), finished_tasks(spark, event_log_dir) as tasks:
        discover_jobs()["validate_payments"](spark, hot_dirs["key"])
    assert max_task_share(tasks) < 0.25


def test_skew_check_detects_naive_window(spark, hot_dirs, event_log_dir):
    sales_df = spark.read.parquet(f"{hot_dirs['key']}/property_sales.parquet")
    with settings(spark, LARGE_SCALE_CONF), finished_tasks(
        spark, event_log_dir
    ) as tasks:
        sales_df.selectExpr(
            "min(property_address) OVER (PARTITION BY parcel_id)"
        ).collect()
    assert max_task_share(tasks) > 0.33

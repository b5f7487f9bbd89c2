"""Tests for profiling functional dependencies between columns. All sales are synthetic."""

import random
from datetime import datetime, timedelta

from tallyworks.properties.queries import property_column_dependencies
from tests.support import assert_matches_sql, finished_tasks, write_inputs


def made_up_sale(number):
    rng = random.Random(number)
    parcel = rng.choice([0, rng.randrange(4000), rng.randrange(4000)])
    return {
        "unique_id": number,
        "parcel_id": f"P{parcel}",
        "property_address": rng.choice([None, *[f"{parcel} VEX RD, VEXTON"] * 9]),
        "sale_date": datetime(2013, 1, 1) + timedelta(days=rng.randrange(2000)),
        "sale_price": 100.0 * rng.randrange(5000),
        "legal_reference": f"D{rng.randrange(10**6)}",
        "sold_as_vacant": rng.choice(["Yes", "No"]),
        "owner_address": f"{rng.randrange(9000)} ELM ST, VEXTON, QX",
        "land_use": "HOUSE",
        "acreage": rng.choice([None, 0.0, -0.0, rng.random()]),
        "year_built": rng.randrange(1900, 2020),
        "bedrooms": parcel % 5,
    }


def test_counts_all_values_with_bounded_shuffle(spark, tmp_path, event_log_dir):
    sales = list(map(made_up_sale, range(8000)))
    data_dir = write_inputs(tmp_path, files=2, property_sales=sales)
    with finished_tasks(spark, event_log_dir) as tasks:
        result = property_column_dependencies(spark, data_dir)
        assert_matches_sql(result, data_dir, "property_column_dependencies")
    shuffled = [
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for _, metrics in tasks
    ]
    # Shuffling every pair of column values would write 78 records per sale.
    assert sum(shuffled) < 30 * len(sales)

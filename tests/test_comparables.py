"""Tests for comparable sales against a brute-force, all-pairs reference query."""

import random
from datetime import datetime, timedelta

import pytest

from tallyworks.properties.queries import comparable_sales
from tests.support import SQL, run_sql, write_inputs

# All candidate pairs, built from the same cleaned-sales CTEs as `city_monthly_prices`.
ALL_CANDIDATES_SQL = SQL["city_monthly_prices"].partition("\nSELECT ")[0] + r""",
used AS (
    SELECT *, nullif(trim(regexp_replace(upper(regexp_extract(property_address, ',([^,]*)$', 1)),
                                         ' +', ' ', 'g'), ' '), '') AS city
    FROM kept
    WHERE sale_price > 0 AND acreage > 0 AND year_built IS NOT NULL AND bedrooms IS NOT NULL
)
SELECT a.unique_id, b.unique_id, b.sale_price,
       abs(log2(a.acreage / b.acreage)) + abs(a.year_built::BIGINT - b.year_built) / 25
           + abs(a.bedrooms::BIGINT - b.bedrooms)
FROM used a
JOIN used b USING (city, land_use)
WHERE a.parcel_id <> b.parcel_id AND a.sale_date::DATE - b.sale_date::DATE BETWEEN 1 AND 365
"""


def write_dense_market_sales(data_dir):
    """Write synthetic sales: identical units on one or many parcels, varied houses and outliers."""
    rng = random.Random(1)

    def make_sale(sale_id):
        kind = rng.choice(["tower", "estate", "house", "house", "odd"])
        acreage_by_kind = {
            "house": rng.uniform(0.2, 0.6),
            "odd": 2 ** rng.uniform(-40, 40),
        }
        return {
            "unique_id": sale_id,
            "parcel_id": kind if kind == "tower" else f"P{rng.randrange(400)}",
            "property_address": "1 ELM ST, Vexton",
            "sale_date": datetime(2018, 1, 1)
            + timedelta(hours=rng.randrange(24 * 800)),
            "sale_price": 1000.0 + sale_id,
            "land_use": "HOME",
            "acreage": acreage_by_kind.get(kind, 0.25),
            "year_built": rng.randrange(1700, 2020) if kind == "odd" else 1990,
            "bedrooms": rng.randrange(9) if kind == "odd" else 3,
        }

    return write_inputs(
        data_dir, files=3, property_sales=list(map(make_sale, range(900)))
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty", "crowded"])
def test_returns_exact_nearest_neighbors(
    spark, sample_dir, awkward_dir, empty_dir, tmp_path, inputs
):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    data_dir = data_dirs.get(inputs) or write_dense_market_sales(tmp_path)
    candidates, actual = {}, {}
    for sale_id, comp_id, price, distance in run_sql(data_dir, ALL_CANDIDATES_SQL)[1]:
        candidates.setdefault(sale_id, {})[comp_id] = (price, distance)
    for sale_id, rank, comp_id, price, distance in sorted(
        comparable_sales(spark, data_dir).collect()
    ):
        assert candidates[sale_id][comp_id] == (price, pytest.approx(distance))
        actual.setdefault(sale_id, {})[comp_id] = distance
        assert rank == len(actual[sale_id])

    assert actual.keys() == candidates.keys()
    for sale_id, sale_candidates in candidates.items():
        nearest_distances = sorted(
            distance for _, distance in sale_candidates.values()
        )[:5]
        assert list(actual[sale_id].values()) == pytest.approx(nearest_distances)

"""Find comparable recent sales with an exact k-nearest-neighbour search that avoids a cross join.

Each building is a point in three dimensions: size, year built and bedrooms. Each pass buckets the
points into a grid and joins every sale to the cells within a search radius. A sale with enough
matches is complete, since nothing outside the radius can be nearer. The rest are retried with a
larger radius, so dense regions use a fine grid and only outliers need a wide search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import epoch_day
from tallyworks.operators.groups import SaltedGroups, top_per_group
from tallyworks.properties.cleaning import fill_missing_address, remove_duplicates
from tallyworks.properties.prices import property_city
from tallyworks.sources.workspace import materialize, release

MARKET_KEYS = ["city", "land_use"]
MARKET_DAY_GROUPS = SaltedGroups([*MARKET_KEYS, "day"], spread_by=["unique_id"])

# The difference in each feature that equals a distance of 1. `size` is log2 of the acreage.
FEATURE_SCALES = {"size": 1, "year_built": 25, "bedrooms": 1}
INTEGER_FEATURES = {"year_built", "bedrooms"}

RADIUS_GROWTH_FACTOR = 4
MAX_GRID_RADIUS = 4
ROUNDING_TOLERANCE = 1e-9


def find_comparable_sales(
    sales: DataFrame, count: int = 5, days: int = 365
) -> DataFrame:
    """For each sale, return the `count` most similar sales made 1 to `days` days earlier.

    Comparables have the same city and land use but a different parcel. `distance` is the Manhattan
    distance over log2 acreage, year built divided by 25, and bedrooms. `place` ranks comparables
    from nearest to farthest, with ties broken arbitrarily. Addresses are filled and duplicates
    removed first. Sales are excluded unless they have a positive price and acreage and non-null
    values for all of these fields.
    """
    if count < 1 or days < 1:
        raise ValueError("count and days must be at least 1")
    features = materialize(_prepare_sale_features(sales, days), "buildings")
    candidates = materialize(_build_candidates(features, count), "offers")
    pending = _filter_with_recent_sales(features, days)
    results = []
    for radius in _iter_search_radii(candidates):
        nearest = materialize(
            _find_nearest_within_radius(pending, candidates, radius, count, days),
            "nearest",
        )
        is_complete = (F.col("n_found") == count) | F.lit(math.isinf(radius))
        results.append(nearest.filter(is_complete & F.col("comparable_id").isNotNull()))
        pending = nearest.filter(~is_complete & (F.col("place") == 1)).select(
            pending.columns
        )
    release(features, candidates)
    output_cols = [
        "unique_id",
        "place",
        "comparable_id",
        "comparable_price",
        "distance",
    ]
    return reduce(DataFrame.union, results).select(output_cols)


def _prepare_sale_features(sales: DataFrame, days: int) -> DataFrame:
    valid_sales = fill_missing_address(sales).filter(
        "sale_date IS NOT NULL AND sale_price > 0"
    )
    return (
        remove_duplicates(valid_sales)
        .filter("acreage > 0")
        .select(
            "unique_id",
            "parcel_id",
            "sale_price",
            property_city().alias("city"),
            "land_use",
            epoch_day("sale_date").alias("day"),
            F.floor(epoch_day("sale_date") / days).alias("period"),
            F.log2("acreage").alias("size"),
            *(F.col(name).cast("bigint") for name in sorted(INTEGER_FEATURES)),
        )
        .dropna()
    )


def _filter_with_recent_sales(features: DataFrame, days: int) -> DataFrame:
    """Drop sales with no prior sale in the lookback window, to avoid a futile full-market search."""
    gap = F.col("day") - F.lag("day").over(
        Window.partitionBy(*MARKET_KEYS).orderBy("day")
    )
    eligible_days = (
        MARKET_DAY_GROUPS.aggregate(features)
        .withColumn("gap", gap)
        .filter(F.col("gap") <= days)
    )
    return MARKET_DAY_GROUPS.attach(features.drop("sale_price"), eligible_days, "semi")


def _build_candidates(features: DataFrame, count: int) -> DataFrame:
    """Build the candidate comparables for each `period`, pruning sales with identical features.

    A sale's lookback window covers the start of its own period and the end of the previous one.
    Among sales with identical features, it is therefore enough to keep the earliest of the current
    period and the latest of the previous one. Keeping `2 * count` of them, at most `count` per
    parcel, leaves enough candidates whichever parcel is excluded.
    """
    group_cols = [*MARKET_KEYS, "period", "ahead", *FEATURE_SCALES]
    order_by = [
        F.when(F.col("ahead") == 1, -F.col("day")).otherwise(F.col("day")),
        "unique_id",
    ]
    replicated = features.withColumn("ahead", F.explode(F.lit([0, 1])))
    top_per_parcel = top_per_group(
        replicated, [*group_cols, "parcel_id"], order_by, count, "rank"
    )
    pruned = top_per_group(top_per_parcel, group_cols, order_by, 2 * count, "rank")
    candidate = F.struct("unique_id", "parcel_id", "sale_price", "day", *FEATURE_SCALES)
    period = F.col("period") + F.col("ahead")
    return pruned.select(*MARKET_KEYS, period.alias("period"), candidate.alias("offer"))


def _iter_search_radii(candidates: DataFrame) -> Iterator[float]:
    """Yield increasing search radii, ending with infinity.

    The first radius is chosen to split the largest group of candidates that differ only in size.
    """
    group_sizes = candidates.groupBy(
        *MARKET_KEYS, "period", *(f"offer.{name}" for name in INTEGER_FEATURES)
    ).count()
    max_group_size = group_sizes.agg(F.max("count")).first()[0] or 1
    radius = MAX_GRID_RADIUS / RADIUS_GROWTH_FACTOR ** int(
        math.log(max_group_size, RADIUS_GROWTH_FACTOR)
    )
    while radius <= MAX_GRID_RADIUS:
        yield radius
        radius *= RADIUS_GROWTH_FACTOR
    yield math.inf


def _find_nearest_within_radius(
    sales: DataFrame, candidates: DataFrame, radius: float, count: int, days: int
) -> DataFrame:
    """Return each sale's nearest candidates within `radius`, with the match count in `n_found`.

    Unmatched rows from the left join have null comparables and may follow the matches.
    """
    sale_cols = sales.columns
    join_keys = [*MARKET_KEYS, "period"]
    candidate = F.col("offer")
    if math.isfinite(radius):
        for name in FEATURE_SCALES:
            search_cells, candidate_cell = _grid_cell_columns(name, radius)
            join_keys.append(f"{name}_cell")
            sales = sales.withColumn(join_keys[-1], search_cells)
            candidates = candidates.withColumn(join_keys[-1], candidate_cell)
    distance = sum(
        F.abs(F.col(name) - candidate[name]) / scale
        for name, scale in FEATURE_SCALES.items()
    )
    join_conditions = [
        *(F.col(f"sale.{key}") == F.col(f"other.{key}") for key in join_keys),
        (F.col("day") - candidate.day).between(1, days),
        distance <= radius,
        F.col("parcel_id") != candidate.parcel_id,
    ]
    joined = sales.alias("sale").join(
        candidates.alias("other"), join_conditions, "left"
    )
    pairs = joined.select(
        *(f"sale.{name}" for name in sale_cols),
        candidate.unique_id.alias("comparable_id"),
        candidate.sale_price.alias("comparable_price"),
        distance.alias("distance"),
    )
    order_by = [F.asc_nulls_last("distance"), "comparable_id"]
    n_found = F.count("comparable_id").over(Window.partitionBy("unique_id"))
    return top_per_group(pairs, ["unique_id"], order_by, count, "place").withColumn(
        "n_found", n_found
    )


def _grid_cell_columns(feature: str, radius: float) -> tuple[Column, Column]:
    """Return the exploded grid cells near a sale and the cell of a candidate, for one feature."""
    max_offset = radius * FEATURE_SCALES[feature] + ROUNDING_TOLERANCE
    if feature in INTEGER_FEATURES:
        max_offset = math.floor(max_offset)
    cell_width = 2 * max_offset or 1
    first_cell, last_cell = (
        F.floor((F.col(feature) + offset) / cell_width)
        for offset in (-max_offset, max_offset)
    )
    return F.explode(F.sequence(first_cell, last_cell)), F.floor(
        F.col("offer")[feature] / cell_width
    )

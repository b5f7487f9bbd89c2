"""Cluster matured contracts by repayment behavior."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import day_literal, month_index_of
from tallyworks.functions.numbers import clamp
from tallyworks.installments import terms
from tallyworks.installments.payments import (
    count_months_through,
    collect_month_bitmaps,
    aggregate_payment_periods,
    join_payment_aggregates,
)
from tallyworks.sources.workspace import materialize

FEATURE_COLUMNS = ["regularity", "paid_share", "largest_share"]
# K-means converges when no center moves by more than this fraction of the largest feature stddev.
TOLERANCE = 1e-3


def build_repayment_features(
    plans: DataFrame, payments: DataFrame, report_date: date
) -> DataFrame:
    """Compute three features in [0, 1] for each contract whose term ended before the report month.

    `regularity` is the share of due months with a payment. `paid_share` and `largest_share` are
    the total and maximum payment divided by the contract value. Only positive payments dated on or
    before the report date are included.
    """
    first_month = terms.purchase_month()
    last_month = terms.last_due_month()
    matured_contracts = terms.filter_usable_contracts(plans).filter(
        last_month < month_index_of(report_date)
    )
    paid_by_report_date = F.col("date_payment") <= day_literal(report_date)
    count_before_term, count_through_term = (
        count_months_through("months", cutoff)
        for cutoff in (first_month - 1, last_month)
    )
    return join_payment_aggregates(
        matured_contracts,
        aggregate_payment_periods(
            payments.filter(paid_by_report_date & (F.col("payment") > 0))
        ),
        months=collect_month_bitmaps(),
        paid=F.sum("paid"),
        largest=F.max("largest"),
    ).select(
        *terms.CONTRACT_KEY,
        clamp((count_through_term - count_before_term) / F.col("qu_inst"), 0, 1).alias(
            "regularity"
        ),
        clamp(F.col("paid") / terms.contract_amount(), 0, 1).alias("paid_share"),
        clamp(F.col("largest") / terms.contract_amount(), 0, 1).alias("largest_share"),
    )


def payer_segments(
    features_df: DataFrame, n_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add a k-means `segment` to `build_repayment_features` output, most regular payers first.

    K-means is fitted to the distinct feature vectors, weighted by contract count, and each
    contract is assigned to its nearest center. With at most `n_segments` distinct vectors, each
    becomes its own segment.
    """
    features_df = materialize(features_df, "repayment-traits")
    points = materialize(
        features_df.groupBy(*FEATURE_COLUMNS).count(), "repayment-points"
    )
    points = points.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    centers = [point.features.toArray() for point in points.take(n_segments + 1)]
    if len(centers) > n_segments:
        max_stddev = max(features_df.agg(*map(F.stddev_pop, FEATURE_COLUMNS)).first())
        kmeans = KMeans(
            k=n_segments,
            weightCol="count",
            seed=seed,
            initSteps=n_segments,
            maxIter=100,
        )
        centers = kmeans.setTol(TOLERANCE * max_stddev).fit(points).clusterCenters()
    sorted_centers = sorted((center.tolist() for center in centers), reverse=True)
    distances = F.array(*map(_squared_distance, sorted_centers)).cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return features_df.withColumn("segment", nearest_index.cast("int"))


def _squared_distance(center: list[float]) -> Column:
    diffs = [
        F.col(name) - value for name, value in zip(FEATURE_COLUMNS, center, strict=True)
    ]
    return sum(diff * diff for diff in diffs)

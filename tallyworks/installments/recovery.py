"""Forecast the share of each open balance that will be collected in the next three months."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_index, month_index_of
from tallyworks.functions.numbers import clamp
from tallyworks.installments import terms
from tallyworks.installments.payments import join_payment_aggregates
from tallyworks.operators.features import LinearFeatures
from tallyworks.sources.workspace import materialize

HORIZON_MONTHS = 3
# Lookback windows, in months, for the recent-payment features.
RECENT_MONTHS = (1, 2, 3, 6)
# Ridge (L2) penalty as a pseudo-count of contracts. Its effect shrinks as the training set grows.
PRIOR_WEIGHT = 1.0


def recovery_forecast(
    plans: DataFrame, payments: DataFrame, report_date: date
) -> DataFrame:
    """Return each `balance` open at report month end, with its actual and forecast recovery rate.

    Payments are counted by booking date. A ridge regression is fitted to the residual between
    actual and scheduled collections on the balances from three months earlier, so no bookings or
    purchases after the report month leak into training. With no training data, the forecast falls
    back to the schedule.
    """
    report_month = month_index_of(report_date)
    booking_month = month_index("booked_at")
    training_month = report_month - HORIZON_MONTHS
    cutoffs = {
        month - lag
        for month in (training_month, report_month)
        for lag in (-HORIZON_MONTHS, 0, *RECENT_MONTHS)
    }
    cumulative_sums = {
        f"paid_by_{cutoff}": F.sum(F.when(booking_month <= cutoff, F.col("payment")))
        for cutoff in cutoffs
    }
    contracts = plans.select(*terms.CONTRACT_KEY, "date_purch", "qu_inst", "inst")
    histories = join_payment_aggregates(
        terms.filter_usable_contracts(contracts), payments, **cumulative_sums
    )
    histories = materialize(histories, "collections")

    training_df = _build_balance_features(histories, training_month)
    scoring_df = _build_balance_features(histories, report_month)
    forecast = F.col("scheduled")
    if training_count := training_df.count():
        features = LinearFeatures(
            {}, [name for name in training_df.columns if name.startswith("x_")]
        )
        regression = LinearRegression(
            regParam=PRIOR_WEIGHT / training_count, standardization=False
        )
        residuals_df = training_df.withColumn(
            "label", F.col("actual_share") - F.col("scheduled")
        )
        forecast += features.margin(regression.fit(features.with_vector(residuals_df)))
    forecast_share = clamp(forecast, 0.0, 1.0).alias("forecast_share")
    return scoring_df.select(
        *terms.CONTRACT_KEY, "balance", "actual_share", forecast_share
    )


def _build_balance_features(histories: DataFrame, month: int) -> DataFrame:
    """Return open month-end balances with actual and scheduled recovery and `x_...` features."""

    def cumulative_paid(month_offset: int) -> Column:
        return F.zeroifnull(f"paid_by_{month + month_offset}")

    def cumulative_due(month_offset: int) -> Column:
        months_due = clamp(
            month + month_offset + 1 - F.col("first_month"), 0, F.col("qu_inst")
        )
        return months_due * terms.monthly_amount()

    def clamped_ratio(numerator: Column, denominator: Column | str) -> Column:
        return clamp(F.try_divide(numerator, denominator), 0.0, 1.0)

    installments_behind = (cumulative_due(0) - cumulative_paid(0)) / F.col("inst")
    behavior_features = {
        "any": F.lit(1.0),
        "kept_up": clamped_ratio(cumulative_paid(0), cumulative_due(0)),
        "behind": clamp(installments_behind, -1.0, 1.0),
        "far_behind": clamped_ratio(installments_behind, F.lit(6)),
        "new": F.col("inst") / cumulative_due(0),
    }
    for lookback in RECENT_MONTHS:
        expected = (
            F.least(F.lit(lookback), month + 1 - F.col("first_month"))
            * terms.monthly_amount()
        )
        behavior_features[f"paid_{lookback}"] = clamped_ratio(
            cumulative_paid(0) - cumulative_paid(-lookback), expected
        )
        behavior_features[f"active_{lookback}"] = (
            cumulative_paid(0) > cumulative_paid(-lookback)
        ).cast("double")
    scale_factors = {
        "balance": F.lit(1.0),
        "scheduled": F.col("scheduled"),
        "installments": clamped_ratio(
            HORIZON_MONTHS * terms.monthly_amount(), "balance"
        ),
    }
    return (
        histories.withColumn("first_month", terms.purchase_month())
        .withColumn("balance", terms.contract_amount() - cumulative_paid(0))
        .filter((F.col("first_month") <= month) & (F.col("balance") > 0))
        .withColumn(
            "actual_share",
            clamped_ratio(
                cumulative_paid(HORIZON_MONTHS) - cumulative_paid(0), "balance"
            ),
        )
        .withColumns(
            {
                "scheduled": clamped_ratio(
                    cumulative_due(HORIZON_MONTHS) - cumulative_due(0), "balance"
                ),
                **behavior_features,
            }
        )
        .withColumns(
            {
                f"x_{feature}_{scale}": F.col(feature) * scale_factors[scale]
                for feature, scale in product(behavior_features, scale_factors)
            }
        )
    )

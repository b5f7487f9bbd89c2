"""Predict from a contract's first two months whether it will be in default after six."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import day_literal, month_end_date
from tallyworks.functions.numbers import clamp
from tallyworks.installments.arrears import (
    due_through,
    paid_through,
    build_payment_histories,
)
from tallyworks.installments.terms import CONTRACT_KEY, monthly_amount
from tallyworks.operators.features import LinearFeatures
from tallyworks.sources.workspace import materialize

# A contract is in default if it is at least this many installments behind after this many months.
DEFAULT_INSTALLMENTS = 2
DEFAULT_AFTER_MONTHS = 6

SCORED_PURCHASES = (date(2019, 5, 1), date(2019, 11, 30))

# Number of hash buckets for each categorical feature.
CATEGORICAL_FEATURE_SIZES = {"merchant_id": 1024, "brand_id": 256}
# Ridge (L2) penalty as a pseudo-count of contracts. It shrinks small merchants toward the mean, and
# its effect decreases as the training set grows.
PRIOR_WEIGHT = 10.0


def default_risk_scores(
    plans: DataFrame,
    payments: DataFrame,
    phones: DataFrame,
    purchase_range: tuple[date, date] = SCORED_PURCHASES,
) -> DataFrame:
    """Return the default `risk` and `defaulted` label of each contract purchased in a date range.

    A logistic regression is fitted to the usable contracts purchased before the range. Features
    cover a contract's terms, merchant and brand, and its payments through the month after the
    purchase. If the training set is empty or has only one class, every contract gets the
    Laplace-smoothed default rate.
    """
    first_day, last_day = map(day_literal, purchase_range)
    histories = build_payment_histories(
        plans, payments, month_end_date(purchase_range[1], DEFAULT_AFTER_MONTHS)
    )
    eligible_df = histories.filter(F.col("date_purch") <= last_day)
    features_df = materialize(
        _build_contract_features(eligible_df.join(phones, "phone_id", "left")),
        "risk-features",
    )
    training_df = features_df.filter(F.col("date_purch") < first_day)
    scoring_df = features_df.filter(F.col("date_purch") >= first_day)

    training_count, default_count = training_df.select(
        F.count("*"), F.count_if(F.col("defaulted") == 1)
    ).first()
    if default_count in (0, training_count):
        risk = F.lit((default_count + 1) / (training_count + 2))
    else:
        regression = LogisticRegression(
            labelCol="defaulted",
            regParam=PRIOR_WEIGHT / training_count,
            standardization=False,
            tol=1e-4,
        )
        features = LinearFeatures(
            CATEGORICAL_FEATURE_SIZES,
            [name for name in features_df.columns if name.startswith("x_")],
        )
        model = regression.fit(features.with_vector(training_df))
        risk = 1 / (1 + F.exp(-features.margin(model)))
    return scoring_df.select(*CONTRACT_KEY, "defaulted", risk.alias("risk"))


def _build_contract_features(histories: DataFrame) -> DataFrame:
    """Return each contract's label, categorical features and numeric `x_...` features."""
    first_month = F.col("first_month")
    amount = monthly_amount()
    label_month = first_month + DEFAULT_AFTER_MONTHS - 1
    defaulted = (
        due_through(label_month) - paid_through(label_month)
        >= DEFAULT_INSTALLMENTS * amount
    )
    first_paid = F.col("first_paid")
    early_paid = F.col("early_paid")
    remaining_installments = (
        F.least("qu_inst", F.lit(DEFAULT_AFTER_MONTHS)) - early_paid
    )
    features = {
        "first_shortfall": clamp(1 - first_paid, 0, 1),
        "second_shortfall": clamp(1 - (early_paid - first_paid), 0, 1),
        "behind": clamp(F.least("qu_inst", F.lit(2)) - early_paid, 0, 2),
        "never_paid": early_paid <= 0,
        "to_pay": clamp(remaining_installments, 0, DEFAULT_AFTER_MONTHS),
        "out_of_reach": remaining_installments < DEFAULT_INSTALLMENTS,
        "term": F.log("qu_inst"),
        "installment": F.log("inst"),
    }
    return histories.withColumns(
        {
            "first_paid": paid_through(first_month) / amount,
            "early_paid": paid_through(first_month + 1) / amount,
        }
    ).select(
        *CONTRACT_KEY,
        "brand_id",
        "date_purch",
        defaulted.cast("int").alias("defaulted"),
        *(value.cast("double").alias(f"x_{name}") for name, value in features.items()),
    )

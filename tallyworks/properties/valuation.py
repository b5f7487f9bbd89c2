"""Estimate sale prices from earlier sales, to validate recorded prices and impute missing ones."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import day_literal
from tallyworks.functions.numbers import clamp
from tallyworks.operators.features import LinearFeatures
from tallyworks.properties.ownership import with_deed_size
from tallyworks.properties.prices import MIN_MARKET_PRICE, property_city
from tallyworks.sources.workspace import materialize

DEFAULT_ESTIMATE_START_DATE = date(2019, 1, 1)

# Number of hash buckets for each categorical feature.
CATEGORICAL_FEATURE_SIZES = {"city": 512, "land_use": 256, "tax_district": 64}
RIDGE_PENALTY = 0.01


def sale_price_estimates(
    sales: DataFrame, first_day: date = DEFAULT_ESTIMATE_START_DATE
) -> DataFrame:
    """Return an `estimated_price` for each sale from `first_day` on, training on earlier sales.

    The model is a ridge regression of log price on location, land use, date, size, age and the
    number of parcels on the deed, since the price covers all of them. It is fitted in one pass.
    Estimates are clamped to the price range of the training data, and default to
    `MIN_MARKET_PRICE` if there is no training data.
    """
    features_df = materialize(_build_features(sales, first_day), "sale-features")
    in_scoring_period = F.col("sale_date").cast("date") >= day_literal(first_day)
    training_df = features_df.filter(
        ~in_scoring_period & (F.col("sale_price") >= MIN_MARKET_PRICE)
    )
    training_df = training_df.withColumn("label", F.log("sale_price"))
    min_label, max_label = training_df.select(F.min("label"), F.max("label")).first()

    scoring_df = features_df.filter(in_scoring_period)
    if min_label == max_label:
        estimate = (
            F.lit(MIN_MARKET_PRICE) if min_label is None else F.exp(F.lit(min_label))
        )
    else:
        features = LinearFeatures(
            CATEGORICAL_FEATURE_SIZES,
            [name for name in features_df.columns if name.startswith("x_")],
        )
        regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
        model = regression.fit(features.with_vector(training_df))
        estimate = F.exp(clamp(features.margin(model), min_label, max_label))
    return scoring_df.select(
        "unique_id", "sale_price", estimate.alias("estimated_price")
    )


def _build_features(sales: DataFrame, first_day: date) -> DataFrame:
    """Build categorical features and numeric `x_*` features for sales with a non-null date."""
    # Clamp each feature to a plausible range so that data entry errors cannot distort the fit.
    feature_specs = {
        "years": (F.datediff("sale_date", day_literal(first_day)) / 365.25, -100, 100),
        "parcels": (F.log("n_parcels"), 0, 10),
        "acreage": (F.log("acreage"), -7, 10),
        "age": (F.year("sale_date") - F.col("year_built").cast("double"), 0, 300),
        "bedrooms": (F.col("bedrooms"), 0, 20),
    }
    features = []
    for name, (value, low, high) in feature_specs.items():
        features.append(
            clamp(F.zeroifnull(value), low, high).cast("double").alias(f"x_{name}")
        )
        features.append(value.isNull().cast("double").alias(f"x_{name}_unknown"))
    return (
        with_deed_size(sales)
        .filter("sale_date IS NOT NULL")
        .withColumn("city", property_city())
        .select(
            "unique_id",
            "sale_date",
            "sale_price",
            *CATEGORICAL_FEATURE_SIZES,
            *features,
        )
    )

"""Monthly receipts: scheduled versus received amounts per brand, and paying buyer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start
from tallyworks.installments import terms
from tallyworks.installments.payments import monthly_payments
from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.operators.summaries import rollup_level

# 2 ** 13 HyperLogLog registers: a standard error of about 1.2%.
SKETCH_PRECISION = 13


def monthly_collections_by_brand(
    plans: DataFrame, payments: DataFrame, phones: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return scheduled and received amounts per brand and month, including future installments.

    `shortfall_to_date` is the brand's running sum of scheduled minus received. Contracts with a
    null or unknown phone are grouped under a null brand. Contracts with the same brand and due
    months are aggregated before the month range is exploded.
    """
    contracts_with_brand = terms.filter_usable_contracts(plans).join(
        phones, "phone_id", "left"
    )
    scheduled = (
        contracts_with_brand.groupBy(
            "brand_id",
            terms.purchase_month().alias("first"),
            terms.last_due_month().cast("int").alias("last"),
        )
        .agg(F.sum("inst").alias("scheduled"))
        .select(
            "brand_id",
            F.explode(F.sequence("first", "last")).alias("month"),
            "scheduled",
        )
    )
    received = monthly_payments(payments).join(contracts_with_brand, CONTRACT_KEY)
    monthly_totals = (
        received.select("brand_id", "month", "paid")
        .unionByName(scheduled, allowMissingColumns=True)
        .groupBy("brand_id", "month")
        .agg(
            F.zeroifnull(F.sum("scheduled")).alias("scheduled"),
            F.zeroifnull(F.sum("paid")).alias("received"),
        )
    )
    brand_window = Window.partitionBy("brand_id").orderBy("month")
    return monthly_totals.join(brands, "brand_id", "left").select(
        "brand_id",
        month_start(F.col("month")).alias("month_start"),
        "brand_name",
        "scheduled",
        "received",
        F.try_divide("received", "scheduled").alias("collection_rate"),
        F.sum(F.col("scheduled") - F.col("received"))
        .over(brand_window)
        .alias("shortfall_to_date"),
    )


def approx_paying_clients(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Count positive payments and estimate distinct paying buyers per merchant and month.

    Merchant and grand totals merge the monthly HyperLogLog sketches, which avoids both
    double-counting buyers and a second pass over the data.
    """
    plans_with_client = plans.filter(F.col("client_id").isNotNull())
    totals = (
        monthly_payments(payments.filter("payment > 0"))
        .join(plans_with_client, CONTRACT_KEY)
        .groupBy("merchant_id", "month")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            F.hll_sketch_agg("client_id", SKETCH_PRECISION).alias("clients"),
        )
        .rollup("merchant_id", "month")
        .agg(
            rollup_level("month", "merchant", "total").alias("level"),
            F.sum("n_payments").alias("n_payments"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n_clients"),
        )
    )
    first_day = month_start(F.col("month")).alias("month_start")
    return totals.select("level", "merchant_id", first_day, "n_payments", "n_clients")

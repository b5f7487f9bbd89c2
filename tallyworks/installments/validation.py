"""Data quality checks to run on contracts and payments before reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.installments.dimensions import Dimensions
from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.operators.copies import deduplicate_with_counts, repeat_rows
from tallyworks.operators.lookups import find_hot_keys, salted_left_join


def find_contract_violations(plans: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per contract and failed check, with the invalid value in `bad_value`.

    `merchant`, `client`, `phone` and `color` flag a null or unmatched foreign key; `brand` does the
    same for the brand of a matched phone. `term` and `amount` must be positive, and
    `purchase_date` must not be null.
    """

    def is_unmatched(key: str) -> Column:
        return F.col(f"{key}_found").isNull()

    def is_not_positive(column: str) -> Column:
        return F.zeroifnull(column) <= 0

    checks = {
        "merchant": (is_unmatched("merchant_id"), F.col("merchant_id")),
        "client": (is_unmatched("client_id"), F.col("client_id")),
        "phone": (is_unmatched("phone_id"), F.col("phone_id")),
        "color": (is_unmatched("color_id"), F.col("color_id")),
        "brand": (
            ~is_unmatched("phone_id") & is_unmatched("brand_id"),
            F.col("brand_id"),
        ),
        "term": (is_not_positive("qu_inst"), F.col("qu_inst")),
        "amount": (is_not_positive("inst"), F.col("inst")),
        "purchase_date": (F.col("date_purch").isNull(), F.lit(None)),
    }
    violations = [
        F.when(failed, F.struct(F.lit(name), value.cast("bigint").alias("value")))
        for name, (failed, value) in checks.items()
    ]
    return (
        dimensions.join_to(plans)
        .select(
            *CONTRACT_KEY, F.inline(F.array(*violations)).alias("problem", "bad_value")
        )
        .filter(F.col("problem").isNotNull())
    )


def check_payments(payments: DataFrame, plans: DataFrame) -> DataFrame:
    """Deduplicate and validate payments, adding `n_copies` and `reason`.

    `reason` is the first failed check, or null if all pass. Zero and negative amounts are valid.
    """
    reason = (
        F.when(
            F.col("merchant_id").isNull() | F.col("contract_number").isNull(),
            "missing_key",
        )
        .when(F.col("known").isNull(), "unknown_contract")
        .when(F.col("date_payment").isNull(), "missing_date")
        .when(F.col("payment").isNull(), "missing_amount")
        .when(F.col("date_payment") < F.col("date_purch"), "before_purchase")
    )
    contracts = plans.select(*CONTRACT_KEY, "date_purch", F.lit(True).alias("known"))
    joined = salted_left_join(
        deduplicate_with_counts(payments),
        contracts,
        CONTRACT_KEY,
        find_hot_keys(payments, CONTRACT_KEY),
    )
    return joined.select(*payments.columns, "n_copies", reason.alias("reason"))


def accepted_payments(checked_payments: DataFrame) -> DataFrame:
    """Return the deduplicated payments that passed `check_payments`."""
    return checked_payments.filter(F.col("reason").isNull()).drop("n_copies", "reason")


def get_rejected_payments(checked_payments: DataFrame) -> DataFrame:
    """Return all invalid input rows, plus duplicates of valid payments with reason `repeat`."""
    rejected = checked_payments.withColumns(
        {
            "n_copies": F.col("n_copies") - F.col("reason").isNull().cast("int"),
            "reason": F.coalesce("reason", F.lit("repeat")),
        }
    )
    return repeat_rows(rejected, F.col("n_copies")).drop("n_copies")

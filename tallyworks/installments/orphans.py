"""Match orphan payments, whose ids are missing or wrong, to their most likely contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_index
from tallyworks.installments.payments import (
    has_month,
    collect_month_bitmaps,
    aggregate_payment_periods,
    join_payment_aggregates,
)
from tallyworks.installments.terms import (
    CONTRACT_KEY,
    last_due_month,
    purchase_month,
    filter_usable_contracts,
)
from tallyworks.operators.copies import deduplicate_with_counts
from tallyworks.operators.groups import SaltedGroups
from tallyworks.operators.lookups import find_hot_keys, salted_left_join
from tallyworks.sources.workspace import materialize

# Join key between orphans and candidates: which id is present, its value, the amount and the month.
MATCH_KEY = ["by_merchant", "known_id", "amount", "month"]
MATCH_KEY_GROUPS = SaltedGroups(
    MATCH_KEY, spread_by=["contract_number", "date_payment", "booked_at"]
)


def orphan_payment_matches(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Suggest a contract for each distinct positive, dated payment that matches none.

    Candidates match on merchant id, or on contract number if the merchant id is null. They must
    have an installment of the same amount due in the payment month, and no payment in that month.
    The candidate whose purchase day of month is closest to the payment's is suggested, with ties
    broken by the lowest contract key.

    To avoid a many-to-many join, the candidates for each match key are first reduced to one per
    day of the month.
    """
    valid_payments = payments.filter("date_payment IS NOT NULL AND payment > 0")
    known_keys = plans.select(*CONTRACT_KEY, F.lit(True).alias("is_known"))
    unmatched = salted_left_join(
        valid_payments, known_keys, CONTRACT_KEY, find_hot_keys(payments, CONTRACT_KEY)
    ).filter("is_known IS NULL")
    orphans = materialize(
        deduplicate_with_counts(unmatched.select(payments.columns)), "orphans"
    ).withColumns(
        {
            "by_merchant": F.col("merchant_id").isNotNull(),
            "known_id": F.coalesce(*CONTRACT_KEY),
            "amount": F.col("payment"),
            "month": month_index("date_payment").cast("bigint"),
        }
    )
    candidates = MATCH_KEY_GROUPS.aggregate(orphans).join(
        _find_match_candidates(plans, valid_payments, orphans), MATCH_KEY
    )

    def build_sort_key(candidate: Column) -> Column:
        distance = F.abs(candidate.bought_on - F.dayofmonth("date_payment"))
        return F.struct(distance, candidate.lowest.alias("lowest"))

    best_match = F.array_min(F.transform("days", build_sort_key)).lowest
    return MATCH_KEY_GROUPS.attach(orphans, candidates, "left").select(
        *payments.columns,
        "n_copies",
        F.zeroifnull("n_candidates").alias("n_candidates"),
        *(best_match[name].alias(f"suggested_{name}") for name in CONTRACT_KEY),
    )


def _find_match_candidates(
    plans: DataFrame, payments: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Per `MATCH_KEY`, count unpaid installments and find each purchase day's lowest contract key."""
    min_month, max_month = orphans.agg(F.min("month"), F.max("month")).fillna(0).first()
    first_month = F.greatest(purchase_month(), F.lit(min_month))
    last_month = F.least(last_due_month(), F.lit(max_month))
    by_merchant = F.col("by_merchant")
    known_id = F.when(by_merchant, F.col("merchant_id")).otherwise(
        F.col("contract_number")
    )
    return (
        join_payment_aggregates(
            filter_usable_contracts(plans),
            aggregate_payment_periods(payments),
            months=collect_month_bitmaps(),
        )
        .filter(first_month <= last_month)
        .withColumn("month", F.explode(F.sequence(first_month, last_month)))
        .filter(~has_month("months", F.col("month")))
        .withColumn("by_merchant", F.explode(F.lit([True, False])))
        .groupBy(
            by_merchant,
            known_id.alias("known_id"),
            F.col("inst").alias("amount"),
            "month",
            F.dayofmonth("date_purch").alias("bought_on"),
        )
        .agg(F.count("*").alias("n"), F.min(F.struct(*CONTRACT_KEY)).alias("lowest"))
        .groupBy(*MATCH_KEY)
        .agg(
            F.sum("n").alias("n_candidates"),
            F.collect_list(F.struct("bought_on", "lowest")).alias("days"),
        )
    )

"""Monthly installment schedules and the ledger that matches payments to them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import (
    add_months_stepwise,
    format_report_date,
    month_index,
    month_start,
)
from tallyworks.installments.payments import join_payment_aggregates
from tallyworks.installments.terms import CONTRACT_KEY, last_due_date, monthly_amount
from tallyworks.operators.copies import deduplicate_with_counts, repeat_rows
from tallyworks.operators.groups import SaltedGroups, get_shuffle_partitions
from tallyworks.operators.lookups import find_hot_keys, apply_with_skew_handling
from tallyworks.sources.workspace import materialize

# `lane` is a salt column that defaults to 0. For hot contracts, payments after the first of each
# month get a nonzero salt so that they don't all end up in one task.
LANE_KEY = [*CONTRACT_KEY, "month", "lane"]
CONTRACT_MONTH_GROUPS = SaltedGroups(
    [*CONTRACT_KEY, "month"], spread_by=["date_payment", "amount"]
)


def contract_horizon(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the date range that each contract's ledger must cover.

    The range runs from the purchase date to `horizon`: the later of the last due date and the
    latest payment date, ignoring nulls.
    """
    return join_payment_aggregates(
        plans, payments, latest_payment=F.max("date_payment")
    ).select(
        *CONTRACT_KEY,
        F.col("date_purch").alias("begin_date"),
        last_due_date().alias("last_due"),
        F.greatest(last_due_date(), "latest_payment").alias("horizon"),
        monthly_amount().alias("monthly_amount"),
    )


def compute_ledger_spans(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return `contract_horizon` for contracts with a schedule, adding its first and last month."""
    return _with_month_range(
        contract_horizon(plans, payments).filter("begin_date <= horizon")
    )


def installment_schedule(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per contract and month up to its horizon; the amount is 0 after the term.

    Each date is one month after the previous one, so a day clamped by a short month stays clamped.
    """
    month_offset = F.col("month") - F.col("first_month")
    return _explode_schedule_months(compute_ledger_spans(plans, payments)).select(
        *CONTRACT_KEY,
        add_months_stepwise(F.col("begin_date"), month_offset).alias("schedule_date"),
        F.col("amount").alias("scheduled_amount"),
    )


def payment_ledger(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Match payments to the schedule by calendar month, sorted by contract and month.

    Each month has one row per payment, including duplicates, with the installment amount on the
    first row. A month without payments has one row with a null date. Payments outside the schedule
    are excluded, although they count toward the balance; see `ledger_omissions`.
    """
    # Materialize the spans (one row per contract), as a range shuffle reads its input repeatedly.
    return build_ledger_from_spans(
        materialize(compute_ledger_spans(plans, payments), "ledger-spans"), payments
    )


def build_ledger_from_spans(spans: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the `payment_ledger` from the output of `compute_ledger_spans`.

    Schedule and payment rows are unioned and range-partitioned by contract and month, so one
    shuffle handles both matching and output ordering. Only hot contracts need additional shuffles.
    """
    # A month's schedule row has a null payment date, so it sorts before the month's payments.
    month_window = Window.partitionBy(*LANE_KEY).orderBy("date_payment", "amount")
    running_frame = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_schedule = F.col("date_payment").isNull()
    amount = F.col("amount")
    installment = F.when(is_schedule, amount).otherwise(0)
    is_unpaid = F.lead("date_payment").over(month_window).isNull()
    is_matched = F.first(is_schedule).over(running_frame) | (F.col("lane") > 0)
    first_day = month_start(F.col("month"))
    return (
        _union_schedule_and_payments(spans, payments)
        .repartitionByRange(get_shuffle_partitions(payments), *LANE_KEY)
        .withColumns(
            {
                "is_line": F.when(is_schedule, is_unpaid).otherwise(is_matched),
                "handed_on": F.lag(installment, 1, 0).over(month_window),
            }
        )
        .filter("is_line")
        .orderBy(*LANE_KEY, "date_payment", "amount")
        .select(
            *CONTRACT_KEY,
            F.year(first_day).alias("due_year"),
            F.month(first_day).alias("due_month"),
            (installment + F.col("handed_on")).alias("installment_amount"),
            format_report_date("date_payment").alias("payment_date"),
            F.when(is_schedule, 0).otherwise(amount).alias("paid_amount"),
        )
    )


def ledger_omissions(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments included in the balance but not the ledger, by contract and `reason`.

    The reason is `undated`, `no_schedule`, `before_purchase_month` or `after_last_schedule_date`.
    A contract's ledger payments plus its `omitted` amounts equal its total paid.
    """
    month = F.col("month")
    reason = (
        F.when(month.isNull(), "undated")
        .when(F.col("first_month").isNull(), "no_schedule")
        .when(month < F.col("first_month"), "before_purchase_month")
        .when(month > F.col("last_month"), "after_last_schedule_date")
    )
    monthly = payments.groupBy(
        *CONTRACT_KEY, month_index("date_payment").alias("month")
    ).agg(
        F.count("payment").alias("n_payments"),
        F.sum("payment").alias("paid"),
        F.max("date_payment").alias("last_day"),
    )
    horizon = F.greatest(
        last_due_date(), F.max("last_day").over(Window.partitionBy(CONTRACT_KEY))
    )
    return (
        monthly.join(plans, CONTRACT_KEY)
        .withColumns({"begin_date": F.col("date_purch"), "horizon": horizon})
        .transform(_with_month_range)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL AND n_payments > 0")
        .groupBy(*CONTRACT_KEY, "reason")
        .agg(F.sum("n_payments").alias("n_payments"), F.sum("paid").alias("omitted"))
    )


def _with_month_range(horizons: DataFrame) -> DataFrame:
    """Add the schedule's `first_month` (null if there is no schedule) and `last_month`.

    The horizon's month is included only if its schedule date is on or before the horizon.
    """
    begin_date = F.col("begin_date")
    horizon = F.col("horizon")
    last_month = F.col("last_month")
    exceeds_horizon = (
        add_months_stepwise(begin_date, last_month - F.col("first_month")) > horizon
    )
    return (
        horizons.withColumn(
            "first_month", F.when(begin_date <= horizon, month_index(begin_date))
        )
        .withColumn("last_month", month_index(horizon))
        .withColumn("last_month", last_month - exceeds_horizon.cast("int"))
    )


def _explode_schedule_months(spans: DataFrame) -> DataFrame:
    is_after_term = F.col("month") > F.col("last_due_month")
    return (
        spans.withColumn("last_due_month", month_index("last_due"))
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .withColumn(
            "amount", F.when(is_after_term, 0).otherwise(F.col("monthly_amount"))
        )
    )


def _union_schedule_and_payments(spans: DataFrame, payments: DataFrame) -> DataFrame:
    """Union schedule months and dated payments as rows of `LANE_KEY`, `date_payment`, `amount`."""
    dated_payments = payments.select(
        *CONTRACT_KEY,
        month_index("date_payment").alias("month"),
        "date_payment",
        F.zeroifnull("payment").cast("bigint").alias("amount"),
    ).filter(
        "merchant_id IS NOT NULL AND contract_number IS NOT NULL AND month IS NOT NULL"
    )
    schedule = _explode_schedule_months(spans).select(*CONTRACT_KEY, "month", "amount")
    hot_keys = find_hot_keys(payments, CONTRACT_KEY)
    salted = apply_with_skew_handling(
        dated_payments,
        CONTRACT_KEY,
        hot_keys,
        _assign_main_lane,
        partial(_assign_salted_lanes, spans),
    )
    return salted.unionByName(_assign_main_lane(schedule), allowMissingColumns=True)


def _assign_main_lane(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lane", F.lit(0))


def _assign_salted_lanes(spans: DataFrame, dated: DataFrame) -> DataFrame:
    """Keep each month's first payment in lane 0 to match its installment, and salt the rest."""
    deduplicated = deduplicate_with_counts(dated)
    sort_key = F.struct("date_payment", "amount")
    # Salted rows have no schedule row to match against, so filter to the schedule's range here.
    first_payments = (
        CONTRACT_MONTH_GROUPS.aggregate(deduplicated, first=F.min(sort_key))
        .join(spans.select(*CONTRACT_KEY, "first_month", "last_month"), CONTRACT_KEY)
        .filter("month BETWEEN first_month AND last_month")
    )
    n_remaining = F.col("n_copies") - (sort_key == F.col("first")).cast("int")
    remaining = CONTRACT_MONTH_GROUPS.attach(deduplicated, first_payments).select(
        *dated.columns, n_remaining.alias("n_others")
    )
    expanded = repeat_rows(remaining, F.col("n_others"))
    return _assign_main_lane(
        first_payments.select(*CONTRACT_MONTH_GROUPS.keys, "first.*")
    ).unionByName(
        expanded.select(*dated.columns, (F.spark_partition_id() + 1).alias("lane"))
    )

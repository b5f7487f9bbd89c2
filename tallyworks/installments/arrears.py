"""Point-in-time arrears at each month end, using only payments dated on or before it.

All jobs start from `build_payment_histories`, which nests each contract's monthly totals in a
single row. Any number of month ends can then be computed without reshuffling contracts or payments.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import (
    day_literal,
    month_end_date,
    month_index,
    month_index_of,
    month_start,
)
from tallyworks.installments import terms
from tallyworks.installments.payments import (
    filter_dated_payments,
    join_payment_aggregates,
)

# Months in arrears are capped at this value.
MAX_MONTHS_BEHIND = 4
SERIOUS_ARREARS_MONTHS = 3


def build_payment_histories(
    plans: DataFrame, payments: DataFrame, last_month: date
) -> DataFrame:
    """Return usable contracts with their `first_month` and the `history` used by `paid_through`.

    Purchases and payments after `last_month` are filtered out. The history has one struct per
    calendar year with payments, regardless of payment count: `january` is the year's first month
    index, and `totals` holds the year-to-date amount paid at each of its twelve month ends.
    """
    cutoff_date = day_literal(month_end_date(last_month))
    month = F.col("month")
    month_offset = F.pmod(F.col("month"), F.lit(12))
    ytd_totals = F.array(
        *(F.expr(f"sum(if(place <= {offset}, payment, 0))") for offset in range(12))
    )
    yearly = (
        filter_dated_payments(payments)
        .filter(F.col("date_payment") <= cutoff_date)
        .withColumn("month", month_index("date_payment"))
        .withColumns({"january": month - month_offset, "place": month_offset})
        .groupBy(*terms.CONTRACT_KEY, "january")
        .agg(ytd_totals.alias("totals"))
    )
    eligible_plans = terms.filter_usable_contracts(plans).filter(
        F.col("date_purch") <= cutoff_date
    )
    contracts = eligible_plans.withColumn("first_month", terms.purchase_month())
    return join_payment_aggregates(
        contracts, yearly, history=F.collect_list(F.struct("january", "totals"))
    )


def paid_through(month: Column) -> Column:
    """Return the total paid by the end of `month`, or 0, for a `build_payment_histories` row."""

    def add_year(acc: Column, year: Column) -> Column:
        return acc + F.zeroifnull(
            F.get(year.totals, F.least(month - year.january, F.lit(11)))
        )

    return F.zeroifnull(F.aggregate("history", F.lit(0).cast("bigint"), add_year))


def due_through(month: Column) -> Column:
    """Return the total due by the end of `month` for a `build_payment_histories` row."""
    return F.least(month - F.col("first_month") + 1, "qu_inst") * terms.monthly_amount()


def months_behind(debt: Column) -> Column:
    """Convert a debt to installments, rounded up and clamped to [0, `MAX_MONTHS_BEHIND`]."""
    installments = F.greatest(F.ceil(debt / F.col("inst")), F.lit(0))
    return F.least(installments, F.lit(MAX_MONTHS_BEHIND)).cast("int")


def month_end_snapshot(histories: DataFrame, report_date: date) -> DataFrame:
    """Return arrears for all contracts purchased by the report month's end, even finished ones."""
    month = F.lit(month_index_of(report_date))
    debt = F.greatest(F.col("due_amount") - F.col("paid"), F.lit(0))
    return (
        histories.filter(F.col("first_month") <= month)
        .select(
            F.last_day(month_start(month)).alias("report_date"),
            *terms.CONTRACT_KEY,
            "inst",
            due_through(month).alias("due_amount"),
            paid_through(month).alias("paid"),
        )
        .withColumns({"debt": debt, "months_behind": months_behind(debt)})
        .drop("inst")
    )


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Aggregate `month_end_snapshot` rows by report date and months behind."""
    return snapshots.groupBy("report_date", "months_behind").agg(
        F.count("*").alias("n_contracts"),
        F.sum("due_amount").alias("due_amount"),
        F.sum("debt").alias("debt"),
    )


def compute_arrears_transitions(histories: DataFrame, report_date: date) -> DataFrame:
    """Return one row per contract and due `month` after its first, up to the report month.

    `from_behind` and `to_behind` are the months in arrears at the previous and current month end.
    """
    last_month = F.least(
        terms.last_due_month(), F.lit(month_index_of(report_date))
    ).cast("int")
    states = F.transform(
        F.sequence("first_month", last_month),
        lambda month: months_behind(due_through(month) - paid_through(month)),
    )
    n_transitions = F.array_size("path") - 1
    transitions = F.arrays_zip(
        F.slice("path", 1, n_transitions), F.slice("path", 2, n_transitions)
    )
    return (
        histories.filter(last_month > F.col("first_month"))
        .select("first_month", states.alias("path"))
        .select("first_month", F.posexplode(transitions).alias("step", "move"))
        .select((F.col("first_month") + F.col("step") + 1).alias("month"), "move.*")
        .toDF("month", "from_behind", "to_behind")
    )


def arrears_roll_rates(histories: DataFrame, report_date: date) -> DataFrame:
    """Count contracts per month and transition, along with their share of the source bucket."""
    source_window = Window.partitionBy("month", "from_behind")
    return (
        compute_arrears_transitions(histories, report_date)
        .groupBy("month", "from_behind", "to_behind")
        .agg(F.count("*").alias("n_contracts"))
        .select(
            month_start(F.col("month")).alias("month_start"),
            "from_behind",
            "to_behind",
            "n_contracts",
            (F.col("n_contracts") / F.sum("n_contracts").over(source_window)).alias(
                "share"
            ),
        )
    )


def arrears_projection(
    histories: DataFrame, report_date: date, months: int = 12
) -> DataFrame:
    """Project transition probabilities between arrears buckets for 1 to `months` months ahead.

    All observed transitions are pooled into one Markov chain; a bucket with no outgoing transitions
    is an absorbing state. Spark does the counting, and at most 25 rows are collected to the driver
    to compute the matrix powers.
    """
    n_states = MAX_MONTHS_BEHIND + 1
    counts = np.zeros((n_states, n_states))
    transitions = (
        compute_arrears_transitions(histories, report_date)
        .groupBy("from_behind", "to_behind")
        .count()
    )
    for from_state, to_state, count in transitions.collect():
        counts[from_state, to_state] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)

    probabilities = np.stack(
        [np.linalg.matrix_power(transition_matrix, step + 1) for step in range(months)]
    )
    step, from_state, to_state = np.indices(
        probabilities.shape, dtype=np.int32
    ).reshape(3, -1)
    projection = {
        "from_behind": from_state,
        "to_behind": to_state,
        "months_ahead": step + 1,
        "probability": probabilities.ravel(),
    }
    return histories.sparkSession.createDataFrame(pa.table(projection))


def vintage_curves(histories: DataFrame, report_date: date) -> DataFrame:
    """Compute repayment and delinquency by purchase-month cohort and age, up to the report month.

    `n_behind_3plus` counts the contracts in serious arrears at that age. `repaid_share` is the
    cumulative amount paid divided by the cohort's total contract value.
    """
    report_month = F.lit(month_index_of(report_date))
    month = F.col("month")
    first_month = F.col("first_month")
    paid_by_month = F.transform(
        F.sequence(first_month, report_month),
        lambda m: F.struct(m.alias("month"), paid_through(m).alias("paid")),
    )
    arrears_months = months_behind(due_through(month) - F.col("paid"))
    return (
        histories.filter(first_month <= report_month)
        .select("first_month", "qu_inst", "inst", F.inline(paid_by_month))
        .groupBy(first_month.alias("cohort"), (month - first_month).alias("age"))
        .agg(
            F.count("*").alias("n_contracts"),
            F.count_if(arrears_months >= SERIOUS_ARREARS_MONTHS).alias(
                "n_behind_3plus"
            ),
            F.sum("paid").alias("paid"),
            (F.sum("paid") / F.sum(terms.contract_amount())).alias("repaid_share"),
        )
        .withColumn("cohort", month_start(F.col("cohort")))
    )

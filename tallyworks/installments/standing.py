"""Point-in-time credit standing: what a buyer owed at the start of each purchase day.

Joining each purchase to every earlier contract would be quadratic in a buyer's contract count.
However, a contract's metrics change on only a few days: after the purchase, at the start of a
month, and after a booking. These deltas are summed per buyer and day, and a running sum by date
gives the standing on any day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_index, month_start
from tallyworks.functions.numbers import clip_negative_to_zero
from tallyworks.installments import terms
from tallyworks.installments.payments import join_payment_aggregates
from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.operators.groups import SaltedGroups

METRIC_COLUMNS = ["n_earlier", "n_open", "n_behind", "balance", "debt"]

BUYER_GROUPS = SaltedGroups(["client_id"], spread_by=CONTRACT_KEY)
PURCHASE_DAY_GROUPS = SaltedGroups(["client_id", "date_purch"], spread_by=CONTRACT_KEY)


def standing_at_purchase(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """For each usable contract with a buyer, compute `METRIC_COLUMNS` over their earlier contracts.

    Earlier contracts are those purchased on an earlier day, at any merchant. Only payments booked
    before the purchase day are included, and only installments from earlier months are due.
    Overpaying one contract does not offset another. Later bookings and purchases never change a row.
    """
    purchases = terms.filter_usable_contracts(plans).filter(
        F.col("client_id").isNotNull()
    )
    purchase_ranges = BUYER_GROUPS.aggregate(
        purchases, first_day=F.min("date_purch"), last_day=F.max("date_purch")
    )
    repeat_buyer_contracts = BUYER_GROUPS.attach(
        purchases, purchase_ranges.filter("first_day < last_day")
    )
    daily_deltas = _compute_daily_deltas(
        _build_contract_events(
            repeat_buyer_contracts.filter("date_purch < last_day"), payments
        )
    )

    buyer_window = Window.partitionBy("client_id").orderBy("date_purch")
    standings = (
        PURCHASE_DAY_GROUPS.aggregate(purchases, is_purchase=F.lit(True))
        .unionByName(
            daily_deltas.withColumnRenamed("day", "date_purch"),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(buyer_window))
                for name in METRIC_COLUMNS
            }
        )
        .filter("is_purchase")
    )
    purchase_keys = purchases.select(*CONTRACT_KEY, *PURCHASE_DAY_GROUPS.keys)
    return PURCHASE_DAY_GROUPS.attach(purchase_keys, standings).select(
        *purchase_keys.columns, *METRIC_COLUMNS
    )


def _build_contract_events(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the events that change a contract's metrics: effective `day` and booked `amount`."""
    first_effective_day = F.date_add("date_purch", 1)

    def make_event(day: Column, amount: Column) -> Column:
        return F.struct(day.alias("day"), amount.cast("bigint").alias("amount"))

    daily_bookings = payments.groupBy(
        *CONTRACT_KEY, F.date_add(F.to_date("booked_at"), 1).alias("day")
    ).agg(F.zeroifnull(F.sum("payment")).alias("amount"))
    booking_events = F.collect_list(make_event(F.col("day"), F.col("amount")))
    last_month = F.least(terms.last_due_month() + 1, month_index("last_day"))
    months = F.sequence(terms.purchase_month(), last_month)
    month_start_events = F.transform(
        months, lambda month: make_event(month_start(month), F.lit(0))
    )
    return (
        join_payment_aggregates(contracts, daily_bookings, bookings=booking_events)
        .select(
            "*",
            F.inline(F.concat(month_start_events, F.coalesce("bookings", F.array()))),
        )
        .drop("bookings")
        .withColumn("day", F.greatest("day", first_effective_day))
        .filter("day <= last_day")
    )


def _compute_daily_deltas(events: DataFrame) -> DataFrame:
    """Compute the day-over-day change in each buyer's `METRIC_COLUMNS`."""
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("day")
    months_due = F.least(month_index("day") - terms.purchase_month(), "qu_inst")
    balance = clip_negative_to_zero(terms.contract_amount() - F.col("paid"))
    debt = clip_negative_to_zero(months_due * terms.monthly_amount() - F.col("paid"))
    metrics = dict(
        zip(
            METRIC_COLUMNS,
            [F.lit(1), balance > 0, debt > 0, balance, debt],
            strict=True,
        )
    )
    return (
        events.withColumn("paid", F.sum("amount").over(contract_window))
        .withColumns({name: metric.cast("bigint") for name, metric in metrics.items()})
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(contract_window)
                for name in METRIC_COLUMNS
            }
        )
        .groupBy("client_id", "day")
        .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
    )

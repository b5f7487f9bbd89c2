"""Contracts and payment aggregates, bucketed on the same key for reuse across reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyworks.installments.aging import positions_from_periods, summarize_positions
from tallyworks.installments.ledger import compute_ledger_spans
from tallyworks.installments.payments import aggregate_payment_periods
from tallyworks.installments.statements import contract_balance
from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.sources.workspace import materialize_bucketed, release


@dataclass(frozen=True)
class Accounts:
    """Contract terms and `aggregate_payment_periods` output, both bucketed by contract key.

    The balance, aging and ledger reports all need payment totals. Payments are read and shuffled
    once for all three, which then use bucketed aggregations and joins. The buckets store aggregates
    rather than raw payments, so contracts with many payments don't cause skew.
    """

    plans: DataFrame
    periods: DataFrame

    @classmethod
    def of(cls, plans: DataFrame, payments: DataFrame) -> Accounts:
        """Materialize both bucketed tables in the shared workspace directory."""
        terms = plans.select(*CONTRACT_KEY, "qu_inst", "inst", "date_purch")
        periods = aggregate_payment_periods(payments.dropna(subset=CONTRACT_KEY)).drop(
            "largest"
        )
        return cls(
            materialize_bucketed(terms, CONTRACT_KEY, "terms"),
            materialize_bucketed(periods, CONTRACT_KEY, "periods"),
        )

    def balances(self, report_date: date) -> DataFrame:
        """Compute `contract_balance` from the bucketed tables."""
        return contract_balance(self.plans, self._as_payments(), report_date)

    def aging_summary(self, report_date: date) -> DataFrame:
        """Compute `debt_aging_summary` from the bucketed tables."""
        return summarize_positions(
            positions_from_periods(self.plans, self.periods, report_date)
        )

    def spans(self) -> DataFrame:
        """Run `compute_ledger_spans` on the bucketed tables."""
        return compute_ledger_spans(self.plans, self._as_payments())

    def close(self) -> None:
        """Release the disk space used by both tables."""
        release(self.plans, self.periods)

    def _as_payments(self) -> DataFrame:
        """Represent each period as one payment of its total, dated at its latest payment."""
        return self.periods.withColumnsRenamed(
            {"paid": "payment", "latest": "date_payment"}
        )

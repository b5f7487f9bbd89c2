"""Column expressions derived from the contract terms in `installment_plan`.

A contract consists of `qu_inst` monthly installments of `inst`, the first due on `date_purch`.
Report dates have month granularity. Monetary amounts are cast to bigint before any arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_index, month_index_of

# Contract numbers are only unique within a merchant, so the key is composite.
CONTRACT_KEY = ["merchant_id", "contract_number"]

DEFAULT_REPORT_DATE = date(2020, 4, 30)


def monthly_amount() -> Column:
    """Return the amount of one installment."""
    return F.col("inst").cast("bigint")


def contract_amount() -> Column:
    """Return the total amount of all installments."""
    return F.col("qu_inst") * monthly_amount()


def purchase_month() -> Column:
    """Return the `month_index` of the first installment."""
    return month_index("date_purch")


def last_due_month() -> Column:
    """Return the `month_index` of the last installment."""
    return purchase_month() + F.col("qu_inst").cast("bigint") - 1


def last_due_date() -> Column:
    """Return the due date of the last installment, clamped to the end of its month."""
    return F.add_months("date_purch", F.col("qu_inst") - 1)


def due_count(report_date: date) -> Column:
    """Return the number of installments due by the end of the report month.

    The result is 0 or negative for later purchases, and null if the term or purchase date is null.
    """
    months = month_index_of(report_date) + 1 - purchase_month()
    term = F.col("qu_inst")
    return F.when(months < term, months).when(months >= term, term)


def due_amount(report_date: date) -> Column:
    """Return the total amount of `due_count` installments."""
    return due_count(report_date) * monthly_amount()


def filter_usable_contracts(plans: DataFrame) -> DataFrame:
    """Keep contracts with a purchase date, a positive term and a positive installment amount."""
    return plans.filter("date_purch IS NOT NULL AND qu_inst > 0 AND inst > 0")


def filter_by_contract(df: DataFrame, contract_key: Sequence[int]) -> DataFrame:
    """Filter by a (merchant id, contract number) key, or return all rows if the key is empty."""
    if not contract_key:
        return df
    merchant_id, contract_number = map(int, contract_key)
    return df.filter(
        (F.col("merchant_id") == merchant_id)
        & (F.col("contract_number") == contract_number)
    )

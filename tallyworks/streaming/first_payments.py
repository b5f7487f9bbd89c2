"""Stateful matching of the contract stream against the payment stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.sources.inputs import stream_input
from tallyworks.streaming import match_state
from tallyworks.streaming.match_state import (
    STATE_KEY,
    EVENT_COLUMNS,
    MATCH_COLUMNS,
    SLOT_BITS,
    SLOTS,
    STATE_COLUMNS,
)
from tallyworks.streaming.runner import FILES_PER_BATCH, StreamJob


def stream_first_payment_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track whether each contract's first installment is `paid`, `partial` or `unpaid`.

    Spark's state store holds four values per contract. Payments for known contracts are applied
    immediately, and only those that arrive before their contract are buffered, whereas a
    stream-stream join would retain all payments indefinitely. Each batch upserts only the contracts
    whose match changed.
    """
    contracts = stream_input(spark, data_dir, "installment_plan", files_per_batch)
    payments = stream_input(spark, data_dir, "payments", files_per_batch)
    payment_events = _to_events(payments, "date_payment", "payment", is_contract=False)
    updated_matches = (
        _to_events(contracts, "date_purch", "inst", is_contract=True)
        .union(
            payment_events.mapInArrow(
                match_state.combine, _build_ddl_schema(EVENT_COLUMNS)
            )
        )
        .groupBy(*STATE_KEY)
        .applyInPandasWithState(
            match_state.update,
            _build_ddl_schema(MATCH_COLUMNS),
            _build_ddl_schema(STATE_COLUMNS, "array<bigint>"),
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    job = StreamJob(spark, output_dir, "first_payments")
    return job.keep_patched(
        _decode_matches(updated_matches), job.table("matches"), CONTRACT_KEY
    )


def _to_events(rows: DataFrame, day: str, amount: str, is_contract: bool) -> DataFrame:
    """Convert the rows with a contract key, a date and a positive amount to `EVENT_COLUMNS`."""
    contract_number = F.col("contract_number")
    columns = [
        F.col("merchant_id"),
        F.shiftright(contract_number, SLOT_BITS),
        F.lit(is_contract),
        contract_number.bitwiseAND(SLOTS - 1),
        F.unix_date(day),
        F.col(amount),
    ]
    valid_df = rows.dropna(subset=[*CONTRACT_KEY, day]).where(F.col(amount) > 0)
    return valid_df.select(*(column.cast("bigint") for column in columns)).toDF(
        *EVENT_COLUMNS
    )


def _decode_matches(matches: DataFrame) -> DataFrame:
    paid = F.col("paid")
    status = (
        F.when(paid >= F.col("inst"), "paid")
        .when(paid == 0, "unpaid")
        .otherwise("partial")
    )
    first_date = F.date_from_unix_date(F.col("first_day").cast("int"))
    return matches.select(
        "merchant_id",
        (F.shiftleft("block", SLOT_BITS) + F.col("slot")).alias("contract_number"),
        F.when(paid > 0, first_date).alias("first_payment_date"),
        paid,
        status.alias("status"),
    )


def _build_ddl_schema(names: Sequence[str], kind: str = "bigint") -> str:
    return ", ".join(f"{name} {kind}" for name in names)

"""State schema and update logic for matching payments to each contract's first installment.

Each state store entry holds `SLOTS` contracts with consecutive numbers, because Spark calls Python
once per entry and the call overhead far exceeds the cost of matching.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Payments within this many days before or after the purchase count towards the first installment.
GRACE_DAYS = 30

SLOT_BITS = 5
SLOTS = 1 << SLOT_BITS
STATE_KEY = ["merchant_id", "block"]

# An event is a contract's purchase day and installment, or a payment's day and amount.
EVENT_COLUMNS = [*STATE_KEY, "is_contract", "slot", "day", "amount"]
MATCH_COLUMNS = [*STATE_KEY, "slot", "inst", "first_day", "paid"]
# The first four arrays hold one value per slot; `inst` is 0 until the contract arrives. The rest
# buffer payments for contracts that haven't arrived yet, summed per slot and day.
STATE_COLUMNS = [
    "inst",
    "first_day",
    "paid",
    "bought",
    "waiting_slot",
    "waiting_day",
    "waiting_amount",
]

# Bounds memory use: grouping needs several times the input size, and Python workers don't release
# memory once allocated.
ROWS_PER_CHUNK = 50_000

# Pickle this module by value so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's payments per contract and day to shuffle fewer rows for hot keys."""
    for chunk in _rechunk_batches(batches, ROWS_PER_CHUNK):
        grouped = chunk.group_by(EVENT_COLUMNS[:-1], use_threads=False)
        daily_sums = grouped.aggregate([("amount", "sum")]).select(
            [*EVENT_COLUMNS[:-1], "amount_sum"]
        )
        yield from daily_sums.rename_columns(EVENT_COLUMNS).to_batches()


def update(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply one key's events to its state and yield the changed contracts as `MATCH_COLUMNS`."""
    if state.exists:
        slots = np.array(state.get[:4], np.int64)
        pending = np.array(state.get[4:], np.int64)
    else:
        slots = np.zeros((4, SLOTS), np.int64)
        pending = np.zeros((3, 0), np.int64)
    previous_slots = slots.copy()
    previous_pending = pending

    for pdf in frames:
        events = pdf.to_numpy(np.int64).T[len(STATE_KEY) :]
        is_contract, events = events[0] == 1, events[1:]
        _register_contracts(slots, events[:, is_contract])
        pending = _apply_payments(slots, np.hstack([pending, events[:, ~is_contract]]))

    changed_slots = np.flatnonzero((slots != previous_slots).any(axis=0))
    if len(changed_slots) or not np.array_equal(pending, previous_pending):
        state.update((*slots.tolist(), *pending.tolist()))
    if len(changed_slots):
        columns = np.broadcast_arrays(*key, changed_slots, *slots[:3, changed_slots])
        yield pd.DataFrame(np.column_stack(columns), columns=MATCH_COLUMNS)


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `chunk_size` rows; the last may have fewer."""
    buffer, remaining = [], chunk_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = chunk_size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < chunk_size:
        yield pa.Table.from_batches(buffer)


def _register_contracts(slots: np.ndarray, contracts: np.ndarray) -> None:
    """Add new contracts to `slots` in place. A redelivered contract keeps its existing state."""
    installment, first_day, _, purchase_day = slots
    slot, day, amount = contracts[:, installment[contracts[0]] == 0]
    installment[slot], first_day[slot], purchase_day[slot] = (
        amount,
        day + GRACE_DAYS,
        day,
    )


def _apply_payments(slots: np.ndarray, payments: np.ndarray) -> np.ndarray:
    """Apply payments within the grace period and return the daily sums for unknown contracts."""
    installment, first_day, paid, purchase_day = slots
    slot, day, amount = payments
    is_known = installment[slot] > 0
    in_grace_period = is_known & (np.abs(day - purchase_day[slot]) <= GRACE_DAYS)
    np.add.at(paid, slot[in_grace_period], amount[in_grace_period])
    np.minimum.at(first_day, slot[in_grace_period], day[in_grace_period])
    if is_known.all():
        return payments[:, :0]
    slot_days, group_indices = np.unique(
        payments[:2, ~is_known], axis=1, return_inverse=True
    )
    daily_sums = np.zeros(slot_days.shape[1], np.int64)
    np.add.at(daily_sums, group_indices.ravel(), amount[~is_known])
    return np.vstack([slot_days, daily_sums])

"""Sampling rates by entropy balancing (Hainmueller, "Entropy balancing for causal effects", 2012).

Among all rates that meet each source's target word count, find those closest to sampling every
document once: minimize the sum of r log r - r, subject to a cap on r. The dual problem is convex
and has one variable per source, the tilt t. A document of x words gets the rate min(exp(t x), cap).
The dual's gradient is the source's expected word count minus its target, and its Hessian is
diagonal, so one aggregation computes the Newton step for all sources.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import SaltedGroups
from tallyworks.sources.workspace import materialize, release

SOURCE_GROUPS = SaltedGroups(["source"], spread_by=["size"])

TOLERANCE = 1e-9
# Bisection alone would converge in fewer iterations for any document sizes.
MAX_ITERATIONS = 100


def compute_source_totals(size_counts: DataFrame) -> DataFrame:
    """Compute each source's total `source_size` and its `shortest` and `longest` nonzero size.

    `size_counts` holds the document `count` for each `source` and `size`.
    """
    size = F.col("size")
    return SOURCE_GROUPS.aggregate(
        size_counts,
        source_size=F.sum(size * F.col("count")),
        shortest=F.min(F.nullifzero(size)),
        longest=F.max(F.nullifzero(size)),
    )


def solve_sampling_rates(
    size_counts: DataFrame, sources: DataFrame, cap: int
) -> DataFrame:
    """Return `size_counts` with `source_size`, `target`, `tilt` and `rate` columns added.

    `sources` is the output of `compute_source_totals` plus a `target` between 0 and `cap` times the
    source size. The tilt is infinite at either bound. Documents with no words always get rate 1.
    """
    duals = materialize(
        _newton_step(size_counts, _with_tilt_bounds(sources, cap), cap), "duals"
    )
    for _ in range(MAX_ITERATIONS):
        if duals.filter("NOT is_met").isEmpty():
            rates = SOURCE_GROUPS.attach(size_counts, duals).withColumn(
                "rate", _sampling_rate(cap)
            )
            return rates.select(
                *size_counts.columns, "source_size", "target", "tilt", "rate"
            )
        prev_duals = duals
        duals = materialize(_newton_step(size_counts, duals, cap), "duals")
        release(prev_duals)
    raise RuntimeError(f"The rates did not converge in {MAX_ITERATIONS} iterations")


def _sampling_rate(cap: int) -> Column:
    exponent = F.when(F.col("size") > 0, F.col("tilt") * F.col("size")).otherwise(0.0)
    return F.least(F.exp(exponent), F.lit(float(cap)))


def _with_tilt_bounds(sources: DataFrame, cap: int) -> DataFrame:
    """Bracket the tilt by the values that give the longest and shortest documents the mean rate."""
    target = F.col("target")
    source_size = F.col("source_size")

    def tilt_for(length_col: str) -> Column:
        return (
            F.when(source_size == 0, 0.0)
            .when(target <= 0, -math.inf)
            .when(target >= cap * source_size, math.inf)
            .otherwise(F.log(target / source_size) / F.col(length_col))
        )

    bounds = tilt_for("longest"), tilt_for("shortest")
    return sources.withColumns(
        {"tilt": bounds[0], "low": F.least(*bounds), "high": F.greatest(*bounds)}
    )


def _newton_step(size_counts: DataFrame, duals: DataFrame, cap: int) -> DataFrame:
    """Return the updated `duals`, with `is_met` set where the input tilt already meets the target.

    The step uses the log of the expected word count, which is nearly linear in the tilt. The cap
    makes that function non-smooth, so a step that would leave the bracket falls back to bisection.
    """
    size, words, tilt, target = map(F.col, ["size", "words", "tilt", "target"])
    expected_words = F.col("count") * size * _sampling_rate(cap)
    passthrough_cols = ["source_size", "target", "tilt", "low", "high"]
    totals = SOURCE_GROUPS.aggregate(
        SOURCE_GROUPS.attach(size_counts, duals),
        words=F.sum(expected_words),
        slope=F.sum(F.when(_sampling_rate(cap) < cap, expected_words * size)),
        **{name: F.first(name) for name in passthrough_cols},
    )
    low, high = F.col("low"), F.col("high")
    newton_tilt = tilt + F.try_divide(
        F.log(F.try_divide(target, words)) * words, "slope"
    )
    bounded_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    state_updates = {
        "is_met": F.abs(words - target) <= TOLERANCE * target,
        "low": F.when(words < target, tilt).otherwise(low),
        "high": F.when(words > target, tilt).otherwise(high),
    }
    next_tilt = F.when(F.col("is_met"), tilt).otherwise(bounded_tilt)
    return (
        totals.withColumns(state_updates)
        .withColumn("tilt", next_tilt)
        .drop("words", "slope")
    )

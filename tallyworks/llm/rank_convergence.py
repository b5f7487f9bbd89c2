"""Parallel Viterbi decoding over the chunks of long conversations.

Each chunk depends on the cost vector produced by the next chunk, so all chunks start from an
initial guess. Products of tropical matrices quickly converge to rank one, so a chunk's output
rarely depends on the guess by more than a constant (Maleki, Musuvathi and Mytkowicz, "Parallelizing
dynamic programming through rank convergence", 2014). Fix-up passes rerun the chunks from the
resulting output vectors, stopping each rerun once it converges with the chunk's first run.

Some chunks never converge: a run of deleted turns propagates any input vector. Fixing up from the
adjacent chunk alone would then take one pass per chunk. Instead, each pass evaluates every vector
that any chunk has output. There are few distinct vectors, so few passes are needed, and the results
are combined by pointer jumping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.turn_grammar import START, STATES, CostVector, Viterbi
from tallyworks.sources.workspace import materialize, release

CHUNK_KEY = ["conversation", "chunk"]

# Maps each candidate input of a chunk to its output. States are encoded as one-element vectors.
Outcomes = dict[CostVector, CostVector]
OUTCOMES_TYPE = pa.map_(pa.list_(pa.int32()), pa.list_(pa.int32()))


def resolve_chunk_boundaries(chunks: DataFrame, viterbi: Viterbi) -> DataFrame:
    """Return the cost vector `after` each chunk and its entry `state` on the optimal path.

    `chunks` holds the `symbols` for each `CHUNK_KEY`. Chunk numbers must be consecutive.
    """
    end_costs = _propagate_outcomes(
        _compute_backward_outcomes(chunks, viterbi), step=1, outermost=viterbi.at_end
    )
    end_costs = end_costs.withColumnRenamed("handed", "after")

    def compute_exit_states(row: dict) -> Outcomes:
        symbols = row["symbols"]
        costs = tuple(row["after"])
        return {
            (state,): (viterbi.trace(symbols, state, costs, False)[-1].state,)
            for state in STATES
        }

    entry_states = _propagate_outcomes(
        _with_outcomes(chunks.join(end_costs, CHUNK_KEY), compute_exit_states),
        step=-1,
        outermost=(START,),
    )
    return end_costs.join(
        entry_states.select(*CHUNK_KEY, F.col("handed")[0].alias("state")), CHUNK_KEY
    )


def _compute_backward_outcomes(chunks: DataFrame, viterbi: Viterbi) -> DataFrame:
    """Run the speculative pass, then fix-up passes until no chunk outputs a new cost vector."""
    initial_guess = viterbi.at_end

    def speculate(row: dict) -> Outcomes:
        return {initial_guess: viterbi.backward(row["symbols"], initial_guess)[0]}

    def fix_up(row: dict) -> Outcomes:
        known = {tuple(after): tuple(before) for after, before in row["outcomes"]}
        return known | {
            after: viterbi.fix_up(row["symbols"], after, known) for after in pending
        }

    outcomes_df = _with_outcomes(chunks, speculate)
    seen = {initial_guess}
    while True:
        outputs = (
            outcomes_df.select(F.explode(F.map_values("outcomes"))).distinct().collect()
        )
        pending = {tuple(vector) for (vector,) in outputs} - seen
        if not pending:
            return outcomes_df
        previous_df = outcomes_df
        outcomes_df = _with_outcomes(outcomes_df, fix_up)
        seen = seen | pending
        release(previous_df)


def _propagate_outcomes(
    outcomes_df: DataFrame, step: int, outermost: CostVector
) -> DataFrame:
    """Resolve each chunk's input (`handed`) from the chunk at offset `step`, or use `outermost`.

    Uses pointer jumping: each round composes a chunk's outcomes with those of a neighbour twice as
    far away as in the previous round. A chunk is resolved once all its outputs are equal, which
    holds from the start for chunks that converged.
    """
    outcomes = F.col("outcomes")
    neighbour_outcomes = F.col("other")
    boundary = F.lit(list(outermost))

    def join_neighbour(df: DataFrame, offset: int) -> DataFrame:
        shifted = df.select("conversation", F.col("chunk") - offset, outcomes).toDF(
            *CHUNK_KEY, "other"
        )
        return df.select(*CHUNK_KEY, outcomes).join(shifted, CHUNK_KEY, "left")

    stride = step
    while not outcomes_df.filter(
        F.size(F.array_distinct(F.map_values(outcomes))) > 1
    ).isEmpty():
        upstream = F.coalesce(neighbour_outcomes, F.create_map(boundary, boundary))
        composed = F.transform_values(
            upstream, lambda _, vector: outcomes[vector]
        ).alias("outcomes")
        composed_df = materialize(
            join_neighbour(outcomes_df, stride).select(*CHUNK_KEY, composed), "outcomes"
        )
        release(outcomes_df)
        outcomes_df, stride = composed_df, 2 * stride
    chunk_input = F.coalesce(
        F.get(F.map_values(neighbour_outcomes), 0), boundary
    ).alias("handed")
    resolved_df = materialize(
        join_neighbour(outcomes_df, step).select(*CHUNK_KEY, chunk_input), "stitched"
    )
    release(outcomes_df)
    return resolved_df


def _with_outcomes(chunks: DataFrame, solve: Callable[[dict], Outcomes]) -> DataFrame:
    """Compute the `outcomes` column by applying `solve` to each chunk, and materialize it."""
    base_df = chunks.select(*CHUNK_KEY, "symbols")
    base_columns = base_df.columns

    def solve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [list(solve(row).items()) for row in batch.to_pylist()]
            yield batch.select(base_columns).append_column(
                "outcomes", pa.array(outcomes, OUTCOMES_TYPE)
            )

    base_schema = ", ".join(f"{name} {dtype}" for name, dtype in base_df.dtypes)
    outcomes_df = chunks.mapInArrow(
        solve_batches, f"{base_schema}, outcomes map<array<int>, array<int>>"
    )
    return materialize(outcomes_df, "outcomes")

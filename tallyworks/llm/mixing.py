"""Mix the sources of a corpus to target weights by upsampling and downsampling documents.

Documents with the same source and size are interchangeable, so targets, rates and rounding are
computed per size class. A source with n words has fewer than sqrt(2n + 1) such classes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.entropy_balancing import solve_sampling_rates, compute_source_totals
from tallyworks.operators.copies import repeat_rows
from tallyworks.operators.groups import SaltedGroups, first_per_group, join_null_safe
from tallyworks.operators.ordering import with_row_number, with_text_rank
from tallyworks.sources.workspace import materialize, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SIZE_CLASS_GROUPS = SaltedGroups(["source", "size"], spread_by=["draw"])

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, `source`, `size`, `source_size`, `target`, `rate`, `copies`, `taken`.

    Sizes are word counts, with words delimited by ASCII whitespace. A budget of `share` times the
    total word count is split across sources by `weights`: either a mapping by name, where unlisted
    sources get 0, or a list that is cycled over the sources in code point order, null last. Each
    `target` is capped at `max_copies` times the source size. The excess is redistributed to the
    other sources by weight, or dropped if all of them are capped.

    A document's sampling `rate` comes from entropy balancing, so upsampling or downsampling a
    source affects its long documents most. `copies` is the rate rounded up or down so that the
    words `taken` from a source differ from its target by at most half its longest document, and
    usually by only a few words. A hash of the id and `seed` selects among documents of equal size,
    so the result is deterministic regardless of row order or partitioning.

    Null, empty and blank texts have size 0 and one copy. Null is treated as a separate source.
    Every row counts as a document, including duplicates and rows with a null id. Empty input
    returns no rows, and no other columns are read.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if max_copies < 1 or share < 0 or min(weight_values, default=-1) < 0:
        raise ValueError(
            "Give weights and a share of at least 0, and allow at least one copy"
        )
    word_count = F.regexp_count(
        F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    doc_sizes = docs.select(id_col, F.col(source_col).cast("string"), word_count).toDF(
        "id", "source", "size"
    )
    rows = materialize(
        doc_sizes.withColumn("draw", F.xxhash64("id", F.lit(seed))), "sizes"
    )
    size_classes = materialize(
        SIZE_CLASS_GROUPS.aggregate(rows, count=F.count("*")), "classes"
    )
    counts = size_classes.select(*SIZE_CLASS_GROUPS.keys, "count")
    sources = materialize(
        _with_weights(compute_source_totals(counts), weights), "sources"
    )

    class_rates = solve_sampling_rates(
        counts, _with_targets(sources, share, max_copies), max_copies
    )
    quotas = join_null_safe(
        size_classes.drop("count"),
        _with_round_up_counts(class_rates),
        SIZE_CLASS_GROUPS.keys,
        "inner",
    )
    quotas = materialize(quotas, "quotas")
    release(size_classes, sources)

    ranked = with_row_number(
        rows, SIZE_CLASS_GROUPS.keys, "draw", "place", ties=["id"], kind="bigint"
    )
    copies = (F.floor("rate") + (F.col("place") <= F.col("n_up")).cast("int")).cast(
        "int"
    )
    return SIZE_CLASS_GROUPS.attach(ranked, quotas).select(
        F.col("id").alias(id_col),
        *SIZE_CLASS_GROUPS.keys,
        "source_size",
        "target",
        "rate",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Return the mixed corpus: the rows of `docs`, unchanged, repeated according to `plan_mix`.

    Rows with the same id, source and text are duplicates, and one of them supplies all the copies.
    """
    doc_key = F.struct(F.col(id_col), F.col(source_col), F.sha2(text_col, 256))
    keyed = docs.select(doc_key, source_col, text_col, F.struct("*"))
    keyed = keyed.toDF("key", "source", "text", "row")
    plan = plan_mix(keyed, weights, id_col="key", **options)
    copy_counts = plan.groupBy("key").agg(F.sum("copies").alias("times"))
    deduplicated = first_per_group(keyed.select("key", "row"), ["key"], ["key"]).join(
        copy_counts, "key"
    )
    return repeat_rows(deduplicated, F.col("times"), spread_by=["key"]).select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = F.array(
            *(F.struct(F.lit(name).cast("string").alias("source")) for name in weights)
        )
        index = F.array_position(names, F.struct("source")) - 1
        values = weights.values()
    else:
        sources = with_text_rank(sources, "source", "rank", nulls_last=True)
        index = F.col("rank") % len(weights)
        values = weights
    weight = F.get(F.lit(list(map(float, values))), index.cast("int"))
    return sources.withColumn("weight", F.zeroifnull(weight)).drop("rank")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's `target`, redistributing the excess of capped sources by water-filling."""
    size = F.col("source_size")
    weight = F.col("weight")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_copies * size
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum(size),
            sum_if(size, is_capped),
            sum_if(weight, ~is_capped),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_copies * size)
            )
        words_per_weight = max(
            (share * total_size - max_copies * capped_size) / uncapped_weight,
            words_per_weight,
        )
        prev_n_capped = n_capped


def _with_round_up_counts(class_rates: DataFrame) -> DataFrame:
    """Add `n_up`, the number of documents in each size class whose rate is rounded up.

    A source's classes are rounded in descending size order, carrying the rounding error (in words)
    forward to the next class. Short documents thus offset the coarse rounding of long ones.
    """

    def round_source(size_classes: pa.Table) -> pa.Table:
        size_classes = size_classes.sort_by([("size", "descending")])
        sizes, counts, rates = (
            size_classes[name].to_pylist() for name in ("size", "count", "rate")
        )
        n_up = np.zeros(len(size_classes), np.int64)
        residual = 0.0
        for i, (size, count, rate) in enumerate(zip(sizes, counts, rates)):
            if rate % 1:
                residual += rate % 1 * count * size
                n_up[i] = min(max(round(residual / size), 0), count)
                residual -= n_up[i] * size
        return size_classes.append_column("n_up", [n_up])

    input_ddl = ", ".join(f"{name} {dtype}" for name, dtype in class_rates.dtypes)
    return class_rates.groupBy("source").applyInArrow(
        round_source, f"{input_ddl}, n_up long"
    )

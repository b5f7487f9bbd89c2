"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

The tree keeps as many preceding words as help to predict the next one, and grows with the corpus.
The frequent contexts form the trunk. They are few, so every task receives all of them, and their
successor counts are sharded by word. All other contexts form branches, which are sharded by their
shortest context. Each token is shuffled first by word and then by branch. The boundary between
trunk and branches does not affect the results.

The branches would take more space than the tokens they are built from. The tokens are therefore
materialized instead, and each branch is built in the same task that scores with it.

Shuffling tokens dominates the cost. Each chunk is therefore dictionary-encoded first: it looks up
a short code for each distinct word, and tokens are shuffled with these codes instead of hashes.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.batches import MIB
from tallyworks.llm.context_branches import (
    IS_SCORED,
    TEACHES,
    compute_branch_probabilities,
    make_token_dtype,
)
from tallyworks.llm.context_tree import (
    COUNT_DTYPE,
    ROOT,
    ContextTree,
    SmoothedDistributions,
    Tokens,
    aggregate_counts,
    extend_context_keys,
)
from tallyworks.llm.parcels import (
    PACKET_SCHEMA,
    SOURCED_PACKET_SCHEMA,
    ShuffleRouter,
    make_records,
    pack_records,
    unpack_records,
)
from tallyworks.llm.token_chunks import (
    CHUNK_SCHEMA,
    Chunk,
    read_chunks,
    read_samples,
    iter_rows,
    store_chunks,
)
from tallyworks.sources.workspace import materialize, release

ENCODED_CHUNK_SCHEMA = f"{CHUNK_SCHEMA}, first_row long, codes binary, n_known array<long>, base_score array<double>"
ENTRY_DTYPE = np.dtype([("code", "i8"), ("seen", "i8")])
PARTIAL_SUM_SCHEMA = "row long, node long, score double"
NO_ROW = -1

CHUNK_BYTES = 6 * MIB
TOKENS_PER_GROUP = 400_000
MAX_SHARDS = 1 << 18
LOAD_SAMPLE = 0.02
# Contexts at least this frequent are in the trunk, which caps each branch's share of the tokens.
TRUNK_FREQUENCY = 2e-5
# Tokens with their contexts are many times larger than the text, so they are shuffled in passes.
# A token's pass is determined by the hash bucket (word class) of the preceding word.
TOKENS_PER_PASS = 3_000_000
MAX_PASSES = 8
WORD_CLASSES = 1 << 12
# Joining chunks to their codes needs a shuffle. Split it into up to this many parts to save disk.
ENCODING_PARTS = 3


@dataclass(frozen=True)
class SuffixTreeModel:
    """The trunk `tree`, its `counts` by shard and pass, and the `corpus` to build branches from."""

    tree: ContextTree
    counts: DataFrame
    corpus: DataFrame
    passes: _PassPlan
    max_depth: int
    min_count: float
    min_divergence: float

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return int(self.tree.totals[ROOT])

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, `n_tokens`, `n_known`, `base_score` and `score`.

        Both scores are log10 probabilities. `score` predicts each token from its longest retained
        context, while `base_score` uses no context. `n_known` counts the tokens seen in training.
        The end of a text counts as a token, so a null or empty text has one. Every call rebuilds
        the branches, so score all texts in a single call.

        Rows are scored independently, even with null or duplicate ids. Empty input returns no rows,
        and no other columns are read. Task memory grows with the longest text.
        """
        scoring_corpus = _store_corpus(docs, F.col(id_col), text_col, F.lit(IS_SCORED))
        encoded = self._coded(self.corpus.union(scoring_corpus))
        release(scoring_corpus)
        return self._scores(encoded).withColumnRenamed("id", id_col)

    def _coded(self, corpus: DataFrame) -> _EncodedCorpus:
        """Assign row numbers to the texts and materialize each chunk with its word codes.

        A code is the word's index within its shard, times the shard count, plus the shard id.
        Out-of-vocabulary words get code 0, since no context containing one can be retained.
        """
        tree = self.tree
        passes = self.passes
        n_shards = self.passes.shards
        unigrams = self.counts.filter(F.col("pass") == passes.count).drop("pass")
        (max_shard_size,) = (
            unigrams.groupBy("group").sum("size").agg(F.max("sum(size)")).first()
        )
        code_type = _integers_up_to(((max_shard_size or 0) + 1) * n_shards)
        denominator = tree.totals[ROOT] + tree.successors[ROOT] + 1

        # Safe to collect: one small row per few megabytes of text.
        keys, text_counts, word_bytes = corpus.select(
            "key", F.size("role"), F.length("words")
        ).toArrow()
        first_rows = arrays.lengths_to_offsets(text_counts.to_numpy())
        row_type = _integers_up_to(first_rows[-1])
        index_columns = {
            "key": keys,
            "group": np.arange(len(keys)),
            "first_row": first_rows[:-1],
        }
        chunk_index = F.broadcast(
            corpus.sparkSession.createDataFrame(pa.table(index_columns))
        )
        word_groups = _SaltedShards.of(
            np.full(n_shards, word_bytes.to_numpy().sum() / 8 / n_shards)
        )
        word_router = ShuffleRouter.to(
            word_groups.count, np.dtype("u8"), compressible=False
        )
        chunk_router = ShuffleRouter.to(len(keys), ENTRY_DTYPE, compressible=False)

        def request_codes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                words = np.frombuffer(row["words"][0].as_py(), "u8")
                chunk_id = row["group"].to_numpy()
                yield word_router.send(
                    words, word_groups.choose(words, salts=chunk_id), source=chunk_id[0]
                )

        def lookup_codes(parcels: pa.Table) -> pa.Table:
            smoothed = SmoothedDistributions(tree, _extract_stored_counts(parcels))
            if not (request_packets := parcels.drop_null()).num_rows:
                return request_packets
            words, chunk_ids = word_router.receive_by_source(request_packets)
            word_ids = smoothed.numbers(words)
            shard = _word_shards(words[:1], n_shards)[0]
            codes = (word_ids * n_shards + shard) * (word_ids > 0)
            entries = make_records(ENTRY_DTYPE, codes, smoothed.seen(word_ids))
            return pa.table(chunk_router.send(entries, chunk_ids, source=shard))

        def attach_codes(row: pa.Table, parcels: pa.Table) -> pa.Table:
            # Shard ids increase with word hashes, so responses match the chunk's vocabulary order.
            chunk, (entries, _) = Chunk.of(row), chunk_router.receive_by_source(parcels)
            codes = entries["code"].astype(code_type)
            word_counts = entries["seen"]
            row = row.drop_columns("group").append_column(
                "codes", pa.array([codes.tobytes()])
            )
            metrics = {
                "n_known": word_counts > 0,
                "base_score": np.log10((word_counts + 1) / denominator),
            }
            for name, sums in zip(metrics, map(chunk.sum_by_text, metrics.values())):
                row = row.append_column(
                    name, arrays.to_list_array(sums, [0, len(sums)])
                )
            return row

        indexed_chunks = corpus.join(chunk_index, "key").drop("key", "sample")
        parts = []
        n_parts = min(passes.count, ENCODING_PARTS)
        for part_id in range(n_parts):
            part = indexed_chunks.filter(F.col("group") % n_parts == part_id)
            requests = (
                part.select("group", "words")
                .coalesce(n_shards // 2)
                .mapInArrow(request_codes, SOURCED_PACKET_SCHEMA)
            )
            responses = word_router.deliver(
                requests, word_groups.hand_out(unigrams)
            ).applyInArrow(lookup_codes, SOURCED_PACKET_SCHEMA)
            cogrouped = part.groupBy("group").cogroup(chunk_router.deliver(responses))
            parts.append(
                materialize(
                    cogrouped.applyInArrow(attach_codes, ENCODED_CHUNK_SCHEMA), "tokens"
                )
            )
        loads = _estimate_bin_loads(
            corpus, passes.count * n_shards, passes.with_shard
        ).reshape(-1, n_shards)
        return _EncodedCorpus(
            reduce(DataFrame.union, parts), code_type, row_type, loads
        )

    def _scores(self, corpus: _EncodedCorpus) -> DataFrame:
        """Compute the metrics for the texts that are flagged for scoring.

        Each pass assumes that every trunk node is retained, and separately emits the backoff
        correction a row needs if an undecided node is later pruned. Pruning is only known once all
        branches have reported the nodes they require.
        """
        chunks = corpus.chunks
        groups_by_pass = enumerate(map(_SaltedShards.of, corpus.loads))
        partial_sums = reduce(
            DataFrame.union,
            (self._sums_of_pass(corpus, *args) for args in groups_by_pass),
        )

        required_nodes = (
            partial_sums.filter(F.col("row") == NO_ROW)
            .select("node")
            .distinct()
            .toArrow()["node"]
        )
        pruned_nodes = np.flatnonzero(
            ~self.tree.retaining(required_nodes.to_numpy()).retained
        )
        included_nodes = chunks.sparkSession.createDataFrame(
            pa.table({"node": [ROOT, *pruned_nodes]})
        )
        # Safe to broadcast: no larger than the trunk, which every task has already received.
        included_sums = partial_sums.join(F.broadcast(included_nodes), "node", "semi")
        totals = included_sums.groupBy("row").agg(F.sum("score").alias("score"))
        metrics = F.posexplode(F.arrays_zip("id", "length", "n_known", "base_score"))
        texts = chunks.select("first_row", metrics).selectExpr(
            "first_row + pos AS row", "col.*"
        )
        return (
            texts.withColumnRenamed("length", "n_tokens")
            .join(totals, "row")
            .drop("row")
        )

    def _sums_of_pass(
        self, corpus: _EncodedCorpus, number: int, words: _SaltedShards
    ) -> DataFrame:
        """Score one pass's tokens on the trunk, then the branches, and materialize partial sums."""
        tree = self.tree
        passes = self.passes
        max_depth = self.max_depth
        thresholds = (self.min_count, self.min_divergence)
        depths = tree.depths()
        dtype_args = (max_depth, corpus.code_type, corpus.row_type)
        n_shards = passes.shards
        sum_type = np.dtype([("row", corpus.row_type), ("node", "i4"), ("score", "f8")])
        word_router = ShuffleRouter.to(
            words.count, make_token_dtype(*dtype_args, False), compressible=False
        )
        branch_router = ShuffleRouter.to(
            n_shards, make_token_dtype(*dtype_args, True), compressible=False
        )
        row_router = ShuffleRouter.to(n_shards, sum_type, compressible=False)

        def emit_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                chunk = Chunk.of(row)
                next_in_pass = (passes.after(chunk.vocabulary) == number).take(
                    chunk.stream
                )
                tokens = chunk.tokens(np.flatnonzero(np.roll(next_in_pass, 1)))
                records = np.empty(len(tokens), word_router.dtype)
                text_indices = chunk.texts_of(tokens)
                codes = np.frombuffer(
                    row["codes"][0].as_buffer(), word_router.dtype["word"]
                )
                records["word"], records["node"] = codes.take(
                    tokens.numbers()
                ), tree.states(tokens)
                records["row"] = text_indices + row["first_row"][0].as_py()
                records["role"] = chunk.role.take(text_indices)
                _fill_context_paths(records, tokens, codes, depths, max_depth)
                yield word_router.send(
                    records, words.choose(tokens.words(), salts=tokens.places)
                )

        def lookup_trunk(parcels: pa.Table) -> pa.Table:
            smoothed = SmoothedDistributions(tree, _extract_stored_counts(parcels))
            received = word_router.receive(parcels.drop_null())
            tokens = _lookup_trunk_predictions(
                received, smoothed, n_shards, branch_router.dtype
            )
            parts = [
                tokens,
                *_build_backoff_corrections(tokens, tree, smoothed, n_shards),
            ]
            packets = [
                branch_router.send(part, _assign_branch_shards(part, n_shards))
                for part in parts
            ]
            return pa.Table.from_batches(packets)

        def score_branches(parcels: pa.Table) -> pa.Table:
            tokens = branch_router.receive(parcels)
            tokens["path"][tokens["role"] == 0] = 0
            sums = _compute_partial_sums(
                tokens, *compute_branch_probabilities(tokens, *thresholds), sum_type
            )
            return pa.table(
                row_router.send(sums, _pair_shards(sums["node"], sums["row"], n_shards))
            )

        def merge_partial_sums(parcels: pa.Table) -> pa.Table:
            # In a large corpus, a branch has about as many partial sums as tokens.
            sums = row_router.receive(parcels)
            order, is_new = arrays.sort_pairs(sums["node"], sums["row"] - NO_ROW)
            totals = np.add.reduceat(sums["score"].take(order), np.flatnonzero(is_new))
            keys = {
                name: sums[name].take(order[is_new]).astype("i8")
                for name in ("row", "node")
            }
            return pa.table(keys | {"score": totals})

        counts = self.counts.filter(F.col("pass").isin(number, passes.count)).drop(
            "pass"
        )
        # A pass uses only a small part of each chunk, so coalesce to read many chunks per task.
        chunks = corpus.chunks.drop("id", "n_known", "base_score").coalesce(
            n_shards // 2
        )
        grouped = word_router.deliver(
            chunks.mapInArrow(emit_tokens, SOURCED_PACKET_SCHEMA),
            beside=words.hand_out(counts),
        )
        sums = branch_router.deliver(
            grouped.applyInArrow(lookup_trunk, SOURCED_PACKET_SCHEMA)
        ).applyInArrow(score_branches, SOURCED_PACKET_SCHEMA)
        return materialize(
            row_router.deliver(sums).applyInArrow(
                merge_partial_sums, PARTIAL_SUM_SCHEMA
            ),
            "sums",
        )


def fit_suffix_tree(
    docs: DataFrame, *, text_col: str = "text", **options
) -> SuffixTreeModel:
    """Fit a suffix tree on every token of every text.

    Every context of up to `max_depth` words (default 4) is tested, however rare, unless
    `min_frequency` sets a minimum fraction of all tokens that must follow it. A context is
    retained, along with its suffixes, if its distribution diverges from its parent's by at least
    `min_divergence` nats (default 0.01). The Kullback-Leibler divergence is a leave-one-out
    estimate; otherwise every rare context would appear to diverge over a word-level vocabulary.

    Null texts are treated as empty, and duplicate rows are counted each time. A model fitted on no
    data assigns probability 1 to every token. No other columns are read.
    """
    return _fit(_store_corpus(docs, F.lit(None), text_col, F.lit(TEACHES)), **options)


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Fit on the rows where `is_training` is true, then score all rows and add `train_tokens`.

    Equivalent to `fit_suffix_tree` followed by `score`, but shuffles each token once, not twice.
    """
    role = F.when(is_training, TEACHES | IS_SCORED).otherwise(IS_SCORED)
    corpus = _store_corpus(docs, F.col(id_col), text_col, role)
    model = _fit(corpus, **options)
    encoded = model._coded(corpus)
    release(corpus)
    scores = model._scores(encoded).withColumnRenamed("id", id_col)
    release(model.counts)
    return scores.withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))


def _store_corpus(
    docs: DataFrame, row_id: Column, text_col: str, role: Column
) -> DataFrame:
    texts = docs.select(row_id.cast("long"), F.col(text_col), role).toDF(
        "id", "text", "role"
    )
    return store_chunks(texts, CHUNK_BYTES, LOAD_SAMPLE)


def _fit(
    corpus: DataFrame,
    max_depth: int = 4,
    min_frequency: float = 0.0,
    min_divergence: float = 0.01,
) -> SuffixTreeModel:
    tree, total_tokens = _find_frequent_contexts(corpus, max_depth, TRUNK_FREQUENCY)
    passes = _PassPlan.over(corpus)
    counts = materialize(
        _count_successors(corpus, tree, passes.count * passes.shards), "counts"
    )

    totals, successors = _sum_by_node(counts, tree, lambda shard: shard["count"])
    tree = dataclasses.replace(tree, totals=totals, successors=successors)

    def weighted_log_ratios(shard: np.ndarray) -> np.ndarray:
        smoothed = SmoothedDistributions(tree, shard)
        word_ids = smoothed.numbers(shard["word"])
        node_probs = smoothed.after(shard["node"], word_ids).left_out
        parent_probs = smoothed.after(tree.parents[shard["node"]], word_ids).left_out
        return shard["count"] * np.log(node_probs / parent_probs)

    divergences, _ = _sum_by_node(counts, tree, weighted_log_ratios)
    min_count = max(min_frequency * total_tokens, 1)
    retained_nodes = np.flatnonzero(
        (totals >= min_count) & (divergences >= min_divergence * totals)
    )
    counts_by_pass = materialize(passes.split(counts, tree), "counts")
    release(counts)
    trunk = tree.retaining(retained_nodes)
    return SuffixTreeModel(
        trunk, counts_by_pass, corpus, passes, max_depth, min_count, min_divergence
    )


def _find_frequent_contexts(
    corpus: DataFrame, max_depth: int, frequency: float
) -> tuple[ContextTree, int]:
    """Return a tree containing every context that reaches `frequency`, and the total token count.

    Each chunk emits the contexts that reach half that frequency locally. The omitted counts cannot
    add up to the other half, so no frequent context is missed, and at most 2 * depth / frequency
    contexts are collected.
    """

    def emit_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(Chunk.teaching, read_chunks(batches)):
            n_tokens = len(tokens)
            yield pa.record_batch({"key": [0], "parent": [0], "n": [n_tokens]})
            positions = np.arange(n_tokens)
            context_ids = np.zeros(n_tokens, np.int64)
            keys, words = np.zeros(1, np.uint64), tokens.vocabulary
            for prev_word_ids in islice(tokens.earlier_numbers(), max_depth):
                distinct, context_ids = arrays.dense_ranks(
                    context_ids * len(words) + prev_word_ids.take(positions)
                )
                counts = np.bincount(context_ids)
                is_frequent = counts >= n_tokens * frequency / 2
                parent_ids, word_ids = np.divmod(distinct[is_frequent], len(words))
                parents = keys.take(parent_ids)
                keys = extend_context_keys(parents, words.take(word_ids))
                columns = [
                    column.view(np.int64)
                    for column in (keys, parents, counts[is_frequent])
                ]
                yield pa.record_batch(columns, ["key", "parent", "n"])
                active = np.flatnonzero(is_frequent.take(context_ids))
                positions = positions.take(active)
                context_ids = (np.cumsum(is_frequent) - 1).take(
                    context_ids.take(active)
                )

    candidates = corpus.mapInArrow(emit_candidates, "key long, parent long, n long")
    context_counts = materialize(
        candidates.groupBy("key", "parent").agg(F.sum("n").alias("n")), "contexts"
    )
    total_tokens = sum(row.n for row in context_counts.filter("key = 0").collect())
    frequent = context_counts.filter(
        (F.col("key") != 0) & (F.col("n") >= total_tokens * frequency / 2)
    ).toArrow()
    release(context_counts)
    keys, parents = (
        np.insert(frequent[name], 0, 0).view(np.uint64) for name in ("key", "parent")
    )
    order = np.argsort(keys)
    parents = (
        np.searchsorted(keys[order], parents[order])
        .clip(max=len(keys) - 1)
        .astype(np.int32)
    )
    placeholder = np.zeros(len(keys))
    return (
        ContextTree(keys[order], parents, keys[order] == 0, placeholder, placeholder),
        total_tokens,
    )


def _count_successors(corpus: DataFrame, tree: ContextTree, n_shards: int) -> DataFrame:
    """Count the words following each context, as one packet of `COUNT_DTYPE` records per shard."""
    word_groups = _SaltedShards.of(
        _estimate_bin_loads(
            corpus, n_shards, lambda tokens: _word_shards(tokens.words(), n_shards)
        )
    )
    word_router = ShuffleRouter.to(word_groups.count, COUNT_DTYPE)

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(Chunk.teaching, read_chunks(batches)):
            counts = tree.counts_of(tokens)
            yield word_router.send(
                counts, word_groups.choose(counts["word"], salts=counts["node"])
            )

    def count_group(parcels: pa.Table) -> pa.Table:
        counts = word_router.receive(parcels)
        counts = aggregate_counts(counts["word"], counts["node"], counts["count"])
        return pa.table(pack_records(counts, _word_shards(counts["word"], n_shards)))

    def count_shard(parcels: pa.Table) -> pa.Table:
        counts = tree.with_suffixes(unpack_records(parcels, COUNT_DTYPE))
        return pa.table(pack_records(counts, _word_shards(counts["word"], n_shards)))

    chunk_counts = corpus.mapInArrow(count_chunks, SOURCED_PACKET_SCHEMA)
    group_counts = word_router.deliver(chunk_counts).applyInArrow(
        count_group, PACKET_SCHEMA
    )
    return group_counts.groupBy("group").applyInArrow(count_shard, PACKET_SCHEMA)


def _sum_by_node(
    counts: DataFrame, tree: ContextTree, weight_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and the number of `COUNT_DTYPE` records for each node."""
    n_nodes = len(tree.keys)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(n_nodes)
        record_counts = np.zeros(n_nodes)
        for packet in iter_rows(batches):
            shard = unpack_records(pa.table(packet), COUNT_DTYPE)
            weights += np.bincount(shard["node"], weight_fn(shard), n_nodes)
            record_counts += np.bincount(shard["node"], minlength=n_nodes)
        nodes = np.flatnonzero(record_counts)
        yield pa.record_batch(
            {"node": nodes, "weight": weights[nodes], "number": record_counts[nodes]}
        )

    partial_sums = counts.mapInArrow(
        sum_partition, "node long, weight double, number double"
    )
    nodes, *columns = (
        partial_sums.groupBy("node").sum("weight", "number").toArrow().columns
    )
    return tuple(
        np.bincount(nodes.to_numpy(), column.to_numpy(), n_nodes) for column in columns
    )


def _extract_stored_counts(parcels: pa.Table) -> np.ndarray:
    """Unpack a group's stored `COUNT_DTYPE` records from the packets with a null `source`."""
    return unpack_records(parcels.filter(parcels["source"].is_null()), COUNT_DTYPE)


def _fill_context_paths(
    records: np.ndarray,
    tokens: Tokens,
    codes: np.ndarray,
    depths: np.ndarray,
    max_depth: int,
) -> None:
    """Fill each record's `path` with the codes of the words before its node, padded with zeros."""
    context_codes = np.zeros((max_depth + 1, len(tokens)), codes.dtype)
    for row, word_ids in zip(
        context_codes, islice(tokens.earlier_numbers(), max_depth)
    ):
        row[:] = codes.take(word_ids)
    path_starts = depths.take(records["node"]) * len(tokens) + np.arange(len(tokens))
    for step, column in enumerate(records["path"].T):
        column[:] = context_codes.take(path_starts + step * len(tokens), mode="clip")


def _lookup_trunk_predictions(
    tokens: np.ndarray, smoothed: SmoothedDistributions, n_shards: int, dtype: np.dtype
) -> np.ndarray:
    """Return the tokens sorted by word and node, with their trunk probabilities attached."""
    word_ids = tokens["word"].copy() // n_shards
    nodes = tokens["node"].copy()
    order, is_new = arrays.sort_pairs(word_ids, nodes)
    first_indices = order.compress(is_new)
    pair_ids = np.cumsum(is_new) - 1
    probs, leave_one_out = smoothed.after(
        nodes.take(first_indices), word_ids.take(first_indices)
    )
    # View as raw bytes, since NumPy copies structured records field by field.
    raw_tokens = tokens.view(f"V{tokens.itemsize}").take(order)
    packed_dtype = np.dtype(
        [("chance", "f8"), ("left_out", "f8"), ("known", raw_tokens.dtype)]
    )
    return make_records(
        packed_dtype, probs.take(pair_ids), leave_one_out.take(pair_ids), raw_tokens
    ).view(dtype)


def _build_backoff_corrections(
    tokens: np.ndarray,
    tree: ContextTree,
    smoothed: SmoothedDistributions,
    n_shards: int,
) -> Iterator[np.ndarray]:
    """Yield a correction record (role 0) for each undecided node in a scored token's context.

    Its `chance` field is the factor that converts the node's probability into its parent's.
    """
    undecided = tokens.compress(
        (tokens["role"] & IS_SCORED > 0) & ~tree.retained[tokens["node"]]
    )
    while len(undecided):
        parents = tree.parents[undecided["node"]]
        corrections = undecided.copy()
        parent_probs = smoothed.after(parents, undecided["word"] // n_shards).chances
        corrections["role"], corrections["chance"] = (
            0,
            parent_probs / undecided["chance"],
        )
        yield corrections
        undecided["node"], undecided["chance"] = parents, parent_probs
        undecided = undecided[~tree.retained[parents]]


def _assign_branch_shards(tokens: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard tokens by their first context beyond the trunk. Any shard works for those with none."""
    first_codes = tokens["path"][:, 0].copy()
    return _pair_shards(
        tokens["node"], np.where(first_codes != 0, first_codes, tokens["row"]), n_shards
    )


def _compute_partial_sums(
    tokens: np.ndarray, probs: np.ndarray, needed: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Return a group's row sums (at the root), per-node corrections and `needed` node markers."""
    scored_indices = np.flatnonzero(tokens["role"] & IS_SCORED > 0)
    rows, row_ranks = arrays.dense_ranks(tokens["row"].take(scored_indices))
    corrections = tokens.compress(tokens["role"] == 0)
    corrections = corrections[~np.isin(corrections["node"], needed)]
    parts = [
        (
            rows,
            ROOT,
            np.bincount(row_ranks, np.log10(probs.take(scored_indices)), len(rows)),
        ),
        (corrections["row"], corrections["node"], np.log10(corrections["chance"])),
        (NO_ROW, needed, 0),
    ]
    columns = map(np.concatenate, zip(*(np.broadcast_arrays(*part) for part in parts)))
    return make_records(dtype, *columns)


def _estimate_bin_loads(
    corpus: DataFrame, n_bins: int, bin_fn: Callable[[Tokens], np.ndarray]
) -> np.ndarray:
    """Estimate the tokens per bin from a sample. This affects load balancing only, not results."""

    def count_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in read_samples(batches):
            histogram = np.unique(bin_fn(tokens), return_counts=True)
            yield pa.record_batch(list(histogram), ["bin", "n"])

    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    counts = (
        corpus.select("sample")
        .coalesce(2 * n_cores)
        .mapInArrow(count_bins, "bin long, n long")
    )
    bin_ids, loads = (
        column.to_numpy() for column in counts.groupBy("bin").sum("n").toArrow()
    )
    return np.bincount(bin_ids, loads, n_bins) / LOAD_SAMPLE


@dataclass(frozen=True)
class _EncodedCorpus:
    """`ENCODED_CHUNK_SCHEMA` rows, the code and row dtypes, and token loads by pass and shard."""

    chunks: DataFrame
    code_type: np.dtype
    row_type: np.dtype
    loads: np.ndarray


@dataclass(frozen=True)
class _PassPlan:
    """A split of the tokens into `count` equal passes, each with `shards` shards."""

    count: int
    shards: int
    by_class: np.ndarray

    @classmethod
    def over(cls, corpus: DataFrame) -> _PassPlan:
        """Plan the passes for a corpus, with at least two shards per core in each pass."""
        loads = _estimate_bin_loads(
            corpus, WORD_CLASSES, lambda tokens: _word_classes(tokens.words())
        )
        total = loads.sum() + 1
        n_cores = corpus.sparkSession.sparkContext.defaultParallelism
        n_passes = min(math.ceil(total / TOKENS_PER_PASS), MAX_PASSES)
        n_shards = min(
            max(math.ceil(total / n_passes / TOKENS_PER_GROUP), 2 * n_cores), MAX_SHARDS
        )
        return cls(
            n_passes,
            n_shards,
            ((loads.cumsum() - loads / 2) * n_passes // total).astype(np.uint8),
        )

    def after(self, words: np.ndarray) -> np.ndarray:
        """Return the pass that processes the tokens following each word."""
        return self.by_class.take(_word_classes(words))

    def with_shard(self, tokens: Tokens) -> np.ndarray:
        """Combine each token's pass and word shard into a single index."""
        pass_ids = self.after(tokens.words(1)).astype(np.int64)
        return pass_ids * self.shards + _word_shards(tokens.words(), self.shards)

    def split(self, counts: DataFrame, tree: ContextTree) -> DataFrame:
        """Split count packets by `pass`. Root counts, needed by all, get an extra final index."""
        pass_by_node = self.after(tree.last_words())
        pass_by_node[ROOT] = self.count

        def split_packets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packet in iter_rows(batches):
                records = unpack_records(pa.table(packet), COUNT_DTYPE)
                parts = pack_records(records, pass_by_node[records["node"]])
                shard = pa.repeat(packet["group"][0].as_py() // self.count, len(parts))
                yield parts.set_column(0, "group", shard).append_column(
                    "pass", parts["group"]
                )

        return counts.mapInArrow(split_packets, f"{PACKET_SCHEMA}, pass long")


@dataclass(frozen=True)
class _SaltedShards:
    """Shards salted into groups in proportion to their load, so hot keys span many groups."""

    offsets: np.ndarray

    @classmethod
    def of(cls, loads: np.ndarray) -> _SaltedShards:
        """Allocate groups to shards based on their token counts."""
        groups_per_shard = np.maximum(np.rint(loads / TOKENS_PER_GROUP), 1)
        return cls(arrays.lengths_to_offsets(groups_per_shard.astype(np.int64)))

    @property
    def shards(self) -> int:
        """The number of shards."""
        return len(self.offsets) - 1

    @property
    def count(self) -> int:
        """The total number of groups across all shards."""
        return int(self.offsets[-1])

    def choose(self, keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Assign each key to one of its shard's groups, based on its salt."""
        shards = _word_shards(keys, self.shards)
        salts = (arrays.mix64(salts) >> np.uint64(33)).view(np.int64)
        return self.offsets[shards] + (salts * np.diff(self.offsets)[shards] >> 31)

    def hand_out(self, parcels: DataFrame) -> DataFrame:
        """Replicate each shard's packets to all of its groups."""
        offsets = F.split(F.lit(" ".join(map(str, self.offsets))), " ").cast(
            "array<long>"
        )
        shard = F.col("group").cast("int")
        groups = F.sequence(F.get(offsets, shard), F.get(offsets, shard + 1) - 1)
        return parcels.withColumn("group", F.explode(groups))


def _word_shards(words: np.ndarray, n_shards: int) -> np.ndarray:
    return (words >> np.uint64(32)).view(np.int64) * n_shards >> 32


def _pair_shards(first: np.ndarray, second: np.ndarray, n_shards: int) -> np.ndarray:
    return _word_shards(
        arrays.mix64(arrays.mix64(first) + second.astype(np.uint64)), n_shards
    )


def _integers_up_to(limit: int) -> np.dtype:
    return np.dtype(np.int32 if limit < 1 << 31 else np.int64)


def _word_classes(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & WORD_CLASSES - 1

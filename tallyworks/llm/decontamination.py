"""Benchmark decontamination: find benchmark passages in documents by approximate string matching.

By the q-gram lemma, a string within k edits of a pattern of m characters shares at least
m + 1 - q(k + 1) of its q-grams with it, on k + 1 adjacent diagonals. Counting shared q-grams in
every such band therefore has no false negatives and leaves few regions to align (Rasmussen, Stoye
and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006).
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.batches import (
    MIB,
    with_batch_columns,
    as_strings,
    drop_flagged_rows,
)
from tallyworks.llm.short_items import ShortItemMatcher
from tallyworks.operators.lookups import find_hot_keys, salted_left_join
from tallyworks.sources.workspace import materialize, release

MATCH_COLUMNS = ["item_ids", "short_item_ids"]

SPACE = ord(" ")
# There are no letters or digits above this code point.
MAX_LETTER_CODE_POINT = 0x33FFF

MAX_QGRAM_LENGTH = 9
HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 1 << 12
# Long items are indexed as overlapping passages, so the cost per band is independent of item size.
WINDOWS_PER_PASSAGE = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    window_chars: int = 64,
    error_rate: float = 0.08,
    min_item_chars: int = 16,
    windows_per_pass: int = 50_000,
) -> DataFrame:
    """Return `docs` with a `contaminated` flag and the sorted `item_ids` of matching items.

    Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to
    one space. The windows of a benchmark item (`item_id`, `text`) are all its substrings of length
    `window_chars`, plus the whole item. A document matches an item if it has a substring within
    floor(`error_rate` * length) edits of one of the item's windows. The defaults therefore detect
    every verbatim excerpt of 59 characters.

    Items shorter than `min_item_chars` would match by chance if edits were allowed, so they must
    match exactly and on word boundaries. All such matches are listed in `short_item_ids`, and those
    of three or more words also count as contamination. Items with no letters or digits never match.

    Each pass sends the executors about `windows_per_pass` non-overlapping windows of benchmark text
    and searches the corpus without shuffling it. A larger benchmark takes several passes, with the
    same result: each pass reads only the text column and materializes only its matches, and a
    single join attaches all matches to the documents.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Duplicate items
    are listed once, and an item without an id is listed as null. Duplicate documents are preserved.
    Other columns pass through unless their names collide with the output columns. Empty input
    returns no rows. Task memory grows with the longest text.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and under 0.5")
    norm_table = _build_normalization_table()
    passages = _split_into_passages(
        benchmark, norm_table, window_chars, error_rate, max(min_item_chars, 1)
    )
    passages = materialize(passages, "passages")
    num_windows = (
        passages.agg(F.sum(F.ceil(F.length("passage") / window_chars))).first()[0] or 0
    )
    num_passes = max(math.ceil(num_windows / windows_per_pass), 1)

    def run_pass(df: DataFrame, pass_idx: int) -> DataFrame:
        shard = passages.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_passes)) == pass_idx
        )
        return _match_passages(df, text_col, shard.toArrow(), norm_table, error_rate)

    def materialize_matches(pass_idx: int) -> DataFrame:
        matches = run_pass(docs.select(text_col), pass_idx).filter(
            F.size(F.concat(*MATCH_COLUMNS)) > 0
        )
        return materialize(
            matches.select(_text_digest(text_col), *MATCH_COLUMNS).distinct(),
            "findings",
        )

    if num_passes == 1:
        annotated = run_pass(docs, 0)
    else:
        annotated = _join_matches(
            docs, text_col, [materialize_matches(i) for i in range(num_passes)]
        )
    release(passages)
    return annotated.withColumn("contaminated", F.size("item_ids") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, unchanged."""
    return drop_flagged_rows(
        docs,
        text_col,
        "contaminated",
        lambda df: find_contamination(df, benchmark, **options),
    )


def _match_passages(
    docs: DataFrame,
    text_col: str,
    passages: pa.Table,
    norm_table: np.ndarray,
    error_rate: float,
) -> DataFrame:
    """Search each document for `passages` and add the matching item ids as `MATCH_COLUMNS`."""
    if not len(passages):
        return _with_empty_matches(docs)
    is_short = pc.equal(passages["length"], 0)
    long_passages = passages.filter(pc.invert(is_short))
    short_items = passages.filter(is_short).to_pydict()
    index = _QGramIndex.of(long_passages, error_rate) if len(long_passages) else None
    exact_matcher = (
        ShortItemMatcher(zip(short_items["item_id"], short_items["passage"]))
        if short_items["passage"]
        else None
    )

    def match_batch(texts: pa.Array) -> Sequence:
        strings = as_strings(texts)
        fuzzy_ids = multiword_ids = short_ids = [[]] * len(strings)
        if index:
            fuzzy_ids = index.quoted_items(
                *_normalize_to_code_points(strings, norm_table, gap=index.band)
            ).to_pylist()
        if exact_matcher:
            multiword_ids, short_ids = zip(
                *map(exact_matcher.hits, _normalize_texts(strings, norm_table))
            )
        return [
            fuzzy + exact for fuzzy, exact in zip(fuzzy_ids, multiword_ids)
        ], short_ids

    output_schema = ", ".join(f"{name} array<long>" for name in MATCH_COLUMNS)
    annotated = with_batch_columns(
        docs, text_col, output_schema, match_batch, chunk_bytes=MIB // 2
    )
    return annotated.withColumns(
        {name: _sorted_distinct(F.col(name)) for name in MATCH_COLUMNS}
    )


def _join_matches(
    docs: DataFrame, text_col: str, pass_matches: Sequence[DataFrame]
) -> DataFrame:
    """Join the `MATCH_COLUMNS` of all passes to `docs`. Each pass has at most one row per text."""
    merged_ids = F.struct(
        *(
            _sorted_distinct(F.flatten(F.collect_list(n))).alias(n)
            for n in MATCH_COLUMNS
        )
    )
    matches = (
        reduce(DataFrame.union, pass_matches)
        .groupBy("digest")
        .agg(merged_ids.alias("found"))
    )
    matches = materialize(matches, "found")
    release(*pass_matches)
    base_df = _with_empty_matches(docs)
    temp_names = [
        name if name in MATCH_COLUMNS else f"c{i}"
        for i, name in enumerate(base_df.columns)
    ]
    keyed = base_df.select("*", _text_digest(text_col)).toDF(*temp_names, "digest")
    joined = salted_left_join(
        keyed, matches, ["digest"], find_hot_keys(keyed, ["digest"])
    )
    annotated = joined.withColumns(
        {name: F.coalesce(f"found.{name}", name) for name in MATCH_COLUMNS}
    )
    return annotated.select(temp_names).toDF(*base_df.columns)


def _text_digest(text_col: str) -> Column:
    return F.sha2(text_col, 256).alias("digest")


def _sorted_distinct(item_ids: Column) -> Column:
    return F.sort_array(F.array_distinct(item_ids))


def _with_empty_matches(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(MATCH_COLUMNS, F.array().cast("array<long>")))


def _split_into_passages(
    benchmark: DataFrame,
    norm_table: np.ndarray,
    window_chars: int,
    error_rate: float,
    min_chars: int,
) -> DataFrame:
    """Split benchmark items into rows of `item_id`, `passage` and window `length`.

    Every substring of that length is a window. Items under `min_chars` have none and get length 0.
    """

    def max_edits(length: Column) -> Column:
        return F.floor(length * error_rate + 1e-9)

    def normalize_batch(texts: pa.Array) -> Sequence:
        return [_normalize_texts(as_strings(texts), norm_table)]

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    items = with_batch_columns(items, "text", "text string", normalize_batch).filter(
        F.length("text") > 0
    )
    size = F.length("text")
    passage_chars = WINDOWS_PER_PASSAGE + window_chars - 1
    short_items = items.filter(size < min_chars).select("item_id", "text", F.lit(0))
    items = items.filter(size >= min_chars)
    starts = F.sequence(
        F.lit(0), F.greatest(size - window_chars, F.lit(0)), F.lit(WINDOWS_PER_PASSAGE)
    )
    passage = F.explode(
        F.transform(starts, lambda start: F.substring("text", start + 1, passage_chars))
    )
    passages = items.select(
        "item_id", passage.alias("passage"), F.least(size, F.lit(window_chars))
    )
    # The whole item only adds matches if its edits can push every disjoint window over budget.
    needs_whole_item = max_edits(size) >= F.floor(size / window_chars) * (
        max_edits(F.lit(window_chars)) + 1
    )
    whole_items = items.filter((size > window_chars) & needs_whole_item).select(
        "item_id", "text", size
    )
    return (
        passages.union(whole_items)
        .union(short_items)
        .toDF("item_id", "passage", "length")
        .distinct()
    )


@cache
def _build_normalization_table() -> np.ndarray:
    """Map letters, marks and digits to lowercase, and all other code points to a space."""
    characters = map(chr, range(MAX_LETTER_CODE_POINT + 2))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in characters
    )
    return arrays.to_code_points("".join(normalized))


def _normalize_to_code_points(
    texts: Sequence[str], norm_table: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as one array with `gap` zeros around each, and the gap starts."""
    gap_starts = arrays.lengths_to_offsets([len(text) + gap for text in texts])
    code_points = norm_table.take(
        arrays.to_code_points((" " * gap).join(["", *texts, ""])), mode="clip"
    )
    code_points[gap_starts[:, None] + np.arange(gap)] = 0
    code_points = code_points[
        (code_points != SPACE) | arrays.run_start_mask(code_points)
    ]
    return code_points, np.flatnonzero(code_points == 0)[::gap]


def _normalize_texts(texts: Sequence[str], norm_table: np.ndarray) -> list[str]:
    code_points, _ = _normalize_to_code_points(texts, norm_table, gap=1)
    return [
        text.strip() for text in arrays.from_code_points(code_points).split("\0")[1:-1]
    ]


@dataclass(frozen=True)
class _QGramIndex:
    """Inverted index from q-gram hashes to their positions in the benchmark passages.

    `sizes` holds the passage lengths, `lengths` their window lengths and `budgets` the edits
    allowed per window. A hit is encoded as `passage * 2**32 + diagonal`, where the diagonal is the
    text position at which the passage would start, plus `width` to keep it positive. Hash
    collisions only inflate the hit counts. `items` maps each passage to its index in the distinct
    `item_ids`.
    """

    item_ids: pa.Array
    items: np.ndarray
    characters: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    q: int
    slot_bits: int
    slot_offsets: np.ndarray
    hits_at_zero: np.ndarray

    @classmethod
    def of(cls, passages: pa.Table, error_rate: float) -> _QGramIndex:
        texts = np.array(passages["passage"].to_pylist())
        characters = texts.view(np.uint32).reshape(len(texts), -1)
        width = characters.shape[1]
        sizes = np.char.str_len(texts)
        lengths = passages["length"].to_numpy().astype(np.int64)
        budgets = np.floor(lengths * error_rate + 1e-9).astype(np.int64)
        # Use the largest q for which the lemma still guarantees a shared q-gram in every window.
        q = min(MAX_QGRAM_LENGTH, int((lengths // (budgets + 1)).min()))

        positions = arrays.expand_ranges(np.arange(len(texts)) * width, sizes - q + 1)
        slot_bits = min(len(positions).bit_length() + 3, 23)
        slots = _qgram_hash_slots(characters.ravel(), q, slot_bits)[positions]
        passage, start = np.divmod(positions[np.argsort(slots)], width)
        offsets = arrays.lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype(np.int32)
        ids = (
            passages["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        item_fields = (ids.dictionary, ids.indices.to_numpy())
        hits = (passage << 32) + width - start
        return cls(
            *item_fields,
            characters,
            sizes,
            lengths,
            budgets,
            q,
            slot_bits,
            offsets,
            hits,
        )

    @property
    def width(self) -> int:
        """The length of the longest passage."""
        return self.characters.shape[1]

    @property
    def band(self) -> int:
        """The most diagonals a match can span. No match can cross a gap of this many zeros."""
        return int(self.budgets.max()) + 1

    def quoted_items(self, code_points: np.ndarray, gap_starts: np.ndarray) -> pa.Array:
        """Return, for each gap-delimited text, the ids of the items with a matching window."""
        matches = np.empty(0, np.int64)
        for bands in self._candidate_bands(code_points):
            # Verify short windows first: they align faster and leave little for long ones to find.
            length_buckets = np.ceil(np.log2(self.lengths[bands >> 32]))
            for group in (
                bands[length_buckets == bucket] for bucket in np.unique(length_buckets)
            ):
                for i in range(0, len(group), BANDS_PER_BATCH):
                    matches = self._verify(
                        code_points, gap_starts, group[i : i + BANDS_PER_BATCH], matches
                    )
        text_idx, item_idx = np.divmod(matches, 1 << 32)
        offsets = np.searchsorted(text_idx, np.arange(len(gap_starts)))
        return arrays.to_list_array(self.item_ids.take(item_idx), offsets)

    def _verify(
        self,
        code_points: np.ndarray,
        gap_starts: np.ndarray,
        bands: np.ndarray,
        found: np.ndarray,
    ) -> np.ndarray:
        """Return the union of `found` and the matches in `bands`, as `text * 2**32 + item` keys."""

        def encode_keys(passage: np.ndarray, positions: np.ndarray) -> np.ndarray:
            text_idx = (np.searchsorted(gap_starts, positions, side="right") - 1).clip(
                0, len(gap_starts) - 2
            )
            return (text_idx << 32) + self.items[passage]

        windows, is_best = self._candidate_windows(code_points, bands)
        # One match per item is enough, so trying each band's best window first skips most others.
        for pending in (windows[is_best], windows[~is_best]):
            for i in range(0, len(pending), BANDS_PER_BATCH):
                batch = pending[i : i + BANDS_PER_BATCH]
                passage, _, position = batch.T
                midpoint = position + self.lengths[passage] // 2
                band = self.budgets[passage] + 1
                first_key = encode_keys(passage, midpoint - band)
                last_key = encode_keys(passage, midpoint + 2 * band)
                batch = batch[(first_key != last_key) | ~np.isin(first_key, found)]
                if len(batch):
                    found = np.union1d(
                        found, encode_keys(*self._align(code_points, *batch.T))
                    )
        return found

    def _candidate_bands(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bands with enough hits, keyed by first diagonal rounded down to a band boundary."""
        slots = _qgram_hash_slots(code_points, self.q, self.slot_bits)
        slot_starts = self.slot_offsets.take(slots)
        counts = self.slot_offsets[1:].take(slots) - slot_starts
        positions = np.flatnonzero(counts)
        slot_starts = slot_starts[positions]
        counts = counts[positions]
        min_hits = self.lengths + 1 - self.q * (self.budgets + 1)

        for start, stop in arrays.split_by_weight(counts, HITS_AT_ONCE):
            chunk = slice(start, stop + self.width + self.band)
            hits = self.hits_at_zero.take(
                arrays.expand_ranges(slot_starts[chunk], counts[chunk])
            )
            hits += np.repeat(positions[chunk], counts[chunk])
            hits.sort()
            # Every hit starts a band, which qualifies if the last required hit falls inside it.
            lag = int(min_hits.min()) - 1
            first_idx = np.flatnonzero(
                hits[lag:] - hits[: max(len(hits) - lag, 0)] < self.band
            )
            passage = hits[first_idx] >> 32
            last_idx = first_idx + min_hits[passage] - 1
            span = hits.take(last_idx, mode="clip") - hits[first_idx]
            bands = hits[
                first_idx[(last_idx < len(hits)) & (span <= self.budgets[passage])]
            ]
            yield np.unique(
                bands - (bands & 0xFFFFFFFF) % (self.budgets[bands >> 32] + 1)
            )

    def _candidate_windows(
        self, code_points: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows with enough shared q-grams, using a sliding count along each band.

        Each window is a row of (passage index, offset in the passage, position in the text). The
        second return value is a mask of the best window in each band.
        """
        passage, diagonal = np.divmod(bands, 1 << 32)
        sizes = self.sizes[passage]
        lengths = self.lengths[passage]
        budgets = self.budgets[passage]
        max_size = sizes.max()
        margin = budgets.max() + 1
        position = diagonal - self.width
        pattern = self.characters[passage, :max_size].T.copy()
        # A match can drift to either side of its hits, so pad the band as `_align` does.
        num_diagonals = 3 * margin
        region = code_points.take(
            position - margin + np.arange(max_size + num_diagonals)[:, None],
            mode="clip",
        )
        # The lemma holds for any q, and a smaller q requires more shared q-grams.
        q = max(self.q // 2, 1)
        char_matches = (
            region[d : d + max_size] == pattern for d in range(num_diagonals)
        )
        is_shared = reduce(
            np.logical_or,
            (arrays.reduce_windows(m, q, np.logical_and) for m in char_matches),
        )

        prefix_sums = np.pad(
            np.cumsum(is_shared, axis=0, dtype=np.int32), ((1, 0), (0, 0))
        )
        starts = np.arange((sizes - lengths).max() + 1)[:, None]
        stops = np.minimum(starts + lengths - q + 1, len(is_shared))
        counts = (
            np.take_along_axis(prefix_sums, stops, axis=0) - prefix_sums[: len(starts)]
        )
        counts[starts > sizes - lengths] = 0
        start, band_idx = np.nonzero(counts >= lengths + 1 - q * (budgets + 1))
        windows = np.column_stack(
            [passage[band_idx], start, position[band_idx] + start]
        )
        return windows, start == counts.argmax(axis=0)[band_idx]

    def _align(
        self,
        code_points: np.ndarray,
        passage: np.ndarray,
        first: np.ndarray,
        place: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and midpoint of each match with banded edit distance within budget."""
        lengths = self.lengths[passage]
        band = int(self.budgets[passage].max()) + 1
        rows = np.arange(lengths.max())
        pattern = self.characters.take(
            passage * self.width + first + rows[:, None], mode="clip"
        )
        start = place - band
        diagonals = np.arange(3 * band, dtype=np.int32)[:, None]
        region = code_points.take(
            start + np.arange(len(rows) + len(diagonals))[:, None], mode="clip"
        )

        edits = np.zeros((len(diagonals), len(passage)), np.int32)
        for row in rows:
            next_edits = edits + (region[row : row + len(diagonals)] != pattern[row])
            np.minimum(next_edits[:-1], edits[1:] + 1, out=next_edits[:-1])
            next_edits = np.minimum.accumulate(next_edits - diagonals) + diagonals
            edits = np.where(row < lengths, next_edits, edits)
        diagonal, match_idx = np.nonzero(edits <= self.budgets[passage])
        return passage[match_idx], start[match_idx] + diagonal + lengths[match_idx] // 2


def _qgram_hash_slots(code_points: np.ndarray, q: int, bits: int) -> np.ndarray:
    return (arrays.rolling_hashes(code_points, q) >> np.uint64(64 - bits)).view(
        np.int64
    )

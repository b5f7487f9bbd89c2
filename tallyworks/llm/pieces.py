"""SentencePiece encoding and decoding, using suffix-array matching to encode.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary search for
each piece gives the range of its occurrences, which form the edges of a lattice. The edges are
sorted by position and relaxed from left to right, vectorized across all words.

For a unigram model, relaxation keeps the highest-scoring path (Viterbi). For byte-pair encoding
(BPE), it keeps the one edge that would not merge with the preceding piece: a sequence of pieces is
the encoding of its text if and only if that holds for every adjacent pair (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm import arrays
from tallyworks.llm.batches import MIB, with_batch_columns, as_bytes, as_strings
from tallyworks.llm.piece_vocabulary import (
    NO_MERGE_SCORE,
    SPACE_MARK,
    MergeHistories,
    Vocabulary,
)

CHUNK_BYTES = 4 * MIB
INDEXED_BYTES = MIB // 4
PAIR_CACHE_BITS = 21

Edges = tuple[np.ndarray, np.ndarray]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text, adding `token_ids`, `n_tokens` and a `round_trip` flag to `docs`.

    The ids match the SentencePiece library's, without BOS/EOS tokens; control strings such as `<s>`
    are treated as plain text. An empty text yields an empty list and a null text yields null.
    Decoding restores every text, except that U+2581, the model's whitespace marker, becomes a
    space. For a unigram model, the highest-scoring encoding is returned; on a near tie, the library
    may return a slightly worse one.

    Rows are encoded independently and are not deduplicated. Other columns pass through unless they
    share a name with an output column. Empty input yields empty output. Task memory grows with the
    longest text, and a run with no piece boundary takes one iteration per character.
    """
    boundary_cache = _PieceBoundaryCache(vocabulary.histories)

    def encode_and_verify(texts: pa.Array) -> Sequence:
        ids = _encode_texts(texts, vocabulary, boundary_cache)
        round_trip = [
            a == b for a, b in zip(as_bytes(texts), _decode_ids(ids, vocabulary))
        ]
        return ids, ids.value_lengths().fill_null(0), round_trip

    added_schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_batch_columns(
        docs, text_col, added_schema, encode_and_verify, CHUNK_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a `text` column; a null list yields null.

    Control ids decode to nothing, null and out-of-vocabulary ids to the model's unknown symbol, and
    invalid UTF-8 bytes to U+FFFD. Other columns pass through unless they are named `text`.
    """

    def decode_batch(ids: pa.Array) -> Sequence:
        texts = [text.decode(errors="replace") for text in _decode_ids(ids, vocabulary)]
        return [pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)]

    return with_batch_columns(df, ids_col, "text string", decode_batch)


def build_suffix_array(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` characters, using prefix doubling."""
    _, ranks = arrays.dense_ranks(np.pad(code_points, (0, depth)))
    length = 1
    while True:
        order, is_new_rank = arrays.sort_pairs(
            ranks[: len(code_points)], ranks[length:][: len(code_points)]
        )
        length *= 2
        if length >= depth:
            return order
        ranks[order] = np.cumsum(is_new_rank, dtype=np.int32)


class _PieceBoundaryCache:
    """A fixed-size, direct-mapped cache of recent `MergeHistories.stay_apart` results."""

    def __init__(self, histories: MergeHistories | None):
        self._histories = histories
        self._answers: np.ndarray | None = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._answers is None:
            self._answers = np.full(1 << PAIR_CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) << 30 | right
        slots = (arrays.mix64(pair_keys) >> np.uint64(64 - PAIR_CACHE_BITS)).view(
            np.int64
        )
        entries = self._answers.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = arrays.dense_ranks(pair_keys[misses])
            is_separate = self._histories.stay_apart(*np.divmod(new_keys, 1 << 30))
            self._answers[slots[misses]] = entries[misses] = (
                new_keys << 1 | is_separate
            )[inverse]
        return (entries & 1).astype(bool)


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, boundary_cache: _PieceBoundaryCache
) -> pa.Array:
    prefixed_texts = [
        (text and " " + text.replace(SPACE_MARK, " ")).encode()
        for text in as_strings(texts)
    ]
    text_offsets = arrays.lengths_to_offsets([len(text) for text in prefixed_texts])
    data = b"".join(prefixed_texts)
    is_space = np.frombuffer(data + b" ", np.uint8) == ord(" ")
    is_word_start = is_space & arrays.run_start_mask(is_space)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = arrays.to_binary_array(data, word_offsets).dictionary_encode()

    distinct_words = words.dictionary.cast(pa.string())
    encoded = [pa.array([], pa.list_(pa.int32()))]
    for start, stop in arrays.split_by_weight(
        pc.binary_length(distinct_words).to_numpy(), INDEXED_BYTES
    ):
        encoded.append(
            _encode_words(distinct_words[start:stop], vocabulary, boundary_cache)
        )
    ids_by_word = pa.concat_arrays(encoded).take(words.indices)
    offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
    return pa.ListArray.from_arrays(offsets, ids_by_word.values, mask=texts.is_null())


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, boundary_cache: _PieceBoundaryCache
) -> pa.Array:
    code_points = arrays.to_code_points(
        arrays.from_binary_array(words)[0].tobytes().decode()
    )
    word_offsets = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
    edges = _match_pieces(code_points, word_offsets, vocabulary)
    offsets = _segment_offsets(edges, len(code_points), vocabulary)
    last_pieces = _relax_edges(
        _iter_edges_by_position(edges, offsets),
        len(code_points),
        vocabulary,
        boundary_cache,
    )

    is_end = np.zeros(len(code_points), bool)
    ends = offsets[1:] - 1
    starts = offsets[:-1]
    while len(ends):
        is_end[ends] = True
        ends = ends - vocabulary.lengths[last_pieces[ends]]
        ends, starts = ends[ends >= starts], starts[ends >= starts]

    ends = np.flatnonzero(is_end)
    ids, token_counts = _apply_byte_fallback(
        last_pieces[ends], code_points[ends], vocabulary
    )
    return arrays.to_list_array(
        ids,
        arrays.lengths_to_offsets(token_counts)[np.searchsorted(ends, word_offsets)],
    )


def _match_pieces(
    code_points: np.ndarray, word_offsets: np.ndarray, vocabulary: Vocabulary
) -> Edges:
    """Return the start and id of every piece within a word; unmatched characters get the unknown id."""
    pieces = vocabulary.pieces
    depth = pieces.itemsize // 4
    suffixes = np.ndarray(
        len(code_points), pieces.dtype, np.pad(code_points, (0, depth)), strides=(4,)
    )
    suffix_array = build_suffix_array(code_points, depth)
    is_candidate = np.isin(
        pieces.view(np.uint32)[::depth], np.flatnonzero(np.bincount(code_points))
    )
    pieces = pieces[is_candidate]
    ids = vocabulary.piece_ids[is_candidate]
    upper_bounds = np.where(
        pieces.view(np.uint32), pieces.view(np.uint32), sys.maxunicode
    )
    low = np.searchsorted(suffixes, pieces, "left", suffix_array)
    high = np.searchsorted(
        suffixes, upper_bounds.view(pieces.dtype), "right", suffix_array
    )
    starts = suffix_array.astype(np.int32).take(arrays.expand_ranges(low, high - low))
    ids = np.repeat(ids, high - low)

    word_stops = np.repeat(word_offsets[1:].astype(np.int32), np.diff(word_offsets))
    is_within_word = starts + vocabulary.lengths.take(ids) <= word_stops.take(starts)
    unknown_starts = np.flatnonzero(
        np.bincount(starts, minlength=len(code_points)) == 0
    ).astype(np.int32)
    unknown_ids = np.full_like(unknown_starts, vocabulary.unknown_id)
    return np.append(starts[is_within_word], unknown_starts), np.append(
        ids[is_within_word], unknown_ids
    )


def _segment_offsets(
    edges: Edges, num_chars: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the offsets that no edge crosses, which split the lattice into independent segments."""
    starts, ids = edges
    max_ends = np.zeros(num_chars + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, starts + vocabulary.lengths.take(ids))
    return np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(num_chars + 1))


def _iter_edges_by_position(edges: Edges, offsets: np.ndarray) -> Iterator[Edges]:
    """Yield edges grouped by their start position within a segment, in ascending order."""
    starts, ids = edges
    lengths = np.diff(offsets)
    positions = arrays.expand_ranges(np.zeros_like(lengths), lengths)
    positions = positions.astype(np.min_scalar_type(lengths.max())).take(starts)
    order = np.argsort(positions, kind="stable")
    starts, ids = starts.take(order), ids.take(order)
    bounds = arrays.lengths_to_offsets(np.bincount(positions)).tolist()
    return ((starts[low:high], ids[low:high]) for low, high in zip(bounds, bounds[1:]))


def _relax_edges(
    edge_groups: Iterator[Edges],
    num_chars: int,
    vocabulary: Vocabulary,
    boundary_cache: _PieceBoundaryCache,
) -> np.ndarray:
    """Return, for each character, the last piece in the encoding of the segment prefix ending there."""
    last_pieces = np.zeros(num_chars, np.int32)
    best_scores = np.full(num_chars, NO_MERGE_SCORE)
    for position, (starts, ids) in enumerate(edge_groups):
        ends = starts + vocabulary.lengths.take(ids) - 1
        if vocabulary.histories is None:
            path_scores = vocabulary.scores.take(ids) + (
                best_scores.take(starts - 1) if position else 0.0
            )
            selected = path_scores > best_scores.take(ends)
            best_scores[ends[selected]] = path_scores[selected]
        elif position:
            selected = np.flatnonzero(
                boundary_cache.stay_apart(last_pieces.take(starts - 1), ids)
            )
        else:
            selected = slice(None)
        last_pieces[ends[selected]] = ids[selected]
    return last_pieces


def _apply_byte_fallback(
    ids: np.ndarray, code_points: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Replace unknown characters with UTF-8 byte tokens. Also return the token count per input id."""
    is_unknown = ids == vocabulary.unknown_id
    token_counts = np.ones(len(ids), np.int64)
    token_counts[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_unknown], side="right"
    )
    utf8_bytes = np.frombuffer(
        arrays.from_code_points(code_points[is_unknown]).encode(), np.uint8
    )
    ids = np.repeat(ids, token_counts)
    ids[ids == vocabulary.unknown_id] = vocabulary.byte_ids[utf8_bytes]
    return ids, token_counts


def _decode_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> list[bytes]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, offsets = arrays.from_binary_array(vocabulary.surfaces.take(ids))
    token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = arrays.to_binary_array(
        data, offsets[arrays.lengths_to_offsets(token_counts)]
    ).to_pylist()
    return [text.removeprefix(b" ") for text in texts]

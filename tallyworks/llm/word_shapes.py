"""Tokenize texts and describe each token with word-shape features instead of its literal text."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm import arrays

# Token delimiters. A period directly before one of these is also a delimiter.
SEPARATORS = string.whitespace + "=\"',;:<>[]{}|!?"
MAX_FEATURE_LENGTH = 40

_SHAPE_TABLE = bytes.maketrans(
    (
        string.ascii_uppercase + string.ascii_lowercase + string.digits + SEPARATORS
    ).encode(),
    b"X" * 26 + b"x" * 26 + b"9" * 10 + b" " * len(SEPARATORS),
)


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of texts, with code point offsets computed as if a newline preceded each text.

    Tokens with the same shape attributes share a type, so features are computed once per type.
    """

    starts: np.ndarray
    stops: np.ndarray
    types: np.ndarray
    type_features: list[tuple[str, ...]]
    line_offsets: np.ndarray
    text_starts: np.ndarray


def tokenize(texts: Sequence[str], cues: Mapping[str, str]) -> Tokens:
    """Tokenize `texts`. `cues` maps a small set of lowercase cue words to their class names."""
    text = _to_ascii("\n".join(["", *texts, ""]))
    characters = np.frombuffer(text.lower(), np.uint8)
    char_classes = np.frombuffer(
        text.translate(_SHAPE_TABLE).replace(b". ", b"  "), np.uint8
    )
    in_token = char_classes != ord(" ")
    starts, stops = arrays.find_true_runs(in_token)

    is_run_start = in_token & arrays.run_start_mask(char_classes)
    n_runs = np.add.reduceat(is_run_start, starts, dtype=np.int32)
    shapes = arrays.to_binary_array(
        char_classes[is_run_start], arrays.lengths_to_offsets(n_runs)
    ).dictionary_encode()
    words = arrays.to_binary_array(
        characters[in_token], arrays.lengths_to_offsets(stops - starts)
    )
    cue_ids = pc.index_in(words, pa.array(list(cues), pa.binary())).fill_null(len(cues))
    n_digits = np.add.reduceat(char_classes == ord("9"), starts, dtype=np.int32)

    token_attrs = (
        shapes.indices.to_numpy(),
        cue_ids.to_numpy(),
        np.minimum(stops - starts, MAX_FEATURE_LENGTH),
        np.minimum(n_digits, MAX_FEATURE_LENGTH),
        characters[stops],
    )
    count_dim = MAX_FEATURE_LENGTH + 1
    dims = (len(shapes.dictionary) + 1, len(cues) + 1, count_dim, count_dim, 128)
    type_keys, type_ids = arrays.dense_ranks(np.ravel_multi_index(token_attrs, dims))
    shape_names = shapes.dictionary.cast(pa.string()).to_pylist()
    cue_names = [*cues.values(), ""]
    type_attrs = np.column_stack(np.unravel_index(type_keys, dims)).tolist()
    features = [
        _token_features(shape_names[s], cue_names[c], *rest)
        for s, c, *rest in type_attrs
    ]

    line_offsets = np.unique(
        np.searchsorted(starts, np.flatnonzero(characters == ord("\n")))
    )
    text_starts = arrays.lengths_to_offsets([len(text) + 1 for text in texts])[:-1] + 1
    return Tokens(starts, stops, type_ids, features, line_offsets, text_starts)


def _token_features(
    shape: str, cue: str, length: int, n_digits: int, next_char: int
) -> tuple[str, ...]:
    """Build the feature strings for a token type.

    `shape` has one symbol per run of uppercase letters, lowercase letters, digits or another character.
    """
    symbols = "".join(sorted(set(shape)))
    short_shape = shape if len(shape) <= 7 else "long"
    return (
        f"shape={short_shape}",
        f"symbols={symbols}",
        f"runs={min(len(shape) // 4, 3)}/{min(length // 10, 3)}",
        f"length={symbols}/{min(length // 4, 4)}",
        f"digits={short_shape}/{n_digits}",
        f"cue={cue}",
        f"cue+case={cue}/{shape[0]}",
        f"follower={chr(next_char)}",
        f"cue+follower={cue}{chr(next_char)}",
    )


def _to_ascii(text: str) -> bytes:
    """Encode one byte per code point, replacing non-ASCII characters with a placeholder for their class."""
    code_points = arrays.to_code_points(text)
    characters = code_points.astype(np.uint8)
    non_ascii_idx = np.flatnonzero(code_points > 127)
    non_ascii = code_points[non_ascii_idx].view("U1")
    class_masks = [
        np.char.isupper(non_ascii),
        np.char.isalpha(non_ascii),
        np.char.isspace(non_ascii),
    ]
    characters[non_ascii_idx] = np.select(class_masks, list(b"Qq "), ord("~"))
    return characters.tobytes()

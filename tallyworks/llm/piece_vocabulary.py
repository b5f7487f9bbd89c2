"""Load a SentencePiece vocabulary and determine which pieces can be adjacent in an encoding."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"
NO_MERGE_SCORE = -np.inf


@dataclass(frozen=True)
class MergeHistories:
    """The BPE merges that build each piece from its characters, indexed by piece id and step.

    `scores` holds each step's merge score, and `firsts` and `lasts` hold the first and last symbols
    before that merge. `pairs` lists the mergeable symbol pairs, encoded as `left * vocab_size +
    right`, with their scores in `pair_scores`.
    """

    scores: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's text encodes to the same two pieces, with no cross-boundary merge."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        vocab_size, num_steps = self.scores.shape
        left, right = left * num_steps, right * num_steps
        while len(pending):
            boundary_pairs = self.lasts.take(left).astype(
                np.int64
            ) * vocab_size + self.firsts.take(right)
            pair_idx = np.searchsorted(self.pairs, boundary_pairs)
            boundary_scores = np.where(
                self.pairs[pair_idx] == boundary_pairs,
                self.pair_scores[pair_idx],
                NO_MERGE_SCORE,
            )
            left_scores = self.scores.take(left)
            right_scores = self.scores.take(right)
            # The highest-scoring merge is applied next; ties go to the leftmost.
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[pending[is_merged]] = False
            is_active = ~is_merged & (
                np.maximum(left_scores, right_scores) > NO_MERGE_SCORE
            )
            advance_left = left_scores >= right_scores
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
            pending = pending[is_active]
        return is_separate


@dataclass(frozen=True)
class Vocabulary:
    """A model's regular `pieces`, sorted and with literal spaces, and the matching `piece_ids`.

    `lengths`, `scores` and `surfaces` (the bytes that an id decodes to) are indexed by id.
    """

    pieces: np.ndarray
    piece_ids: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    histories: MergeHistories | None


def load_vocabulary(
    model_file: str | None = None, *, unigram: bool | None = None
) -> Vocabulary:
    """Load a model's vocabulary, by default from `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    Scores are BPE merge priorities or unigram log-probabilities. The model type is detected from
    the file unless `unigram` overrides it. The model must be lossless: it needs byte fallback and a
    leading space, no normalization, and no piece that spans two words.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    all_ids = list(range(model.get_piece_size()))
    scores = np.array(model.get_score(all_ids), np.float32)
    piece_to_id, byte_ids, surfaces = {}, {}, []
    for piece_id, raw_piece in enumerate(model.id_to_piece(all_ids)):
        if model.is_byte(piece_id):
            surfaces.append(bytes([int(raw_piece[1:-1], 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            piece_to_id[raw_piece.replace(SPACE_MARK, " ")] = piece_id
            surfaces.append(raw_piece.replace(SPACE_MARK, " ").encode())

    probe_text = "\ufb01  A "
    if (
        len(byte_ids) < 256
        or model.normalize(probe_text).replace(SPACE_MARK, " ") != " " + probe_text
        or any(re.search("[^ ] ", piece) for piece in piece_to_id)
        or not piece_to_id.keys() >= set("".join(piece_to_id))
    ):
        raise ValueError(f"{model_file} is not a lossless model with byte fallback")

    lengths = np.ones(len(scores), np.int32)
    lengths[list(piece_to_id.values())] = list(map(len, piece_to_id))
    unigram = _is_unigram(model) if unigram is None else unigram
    histories, reachable_pieces = (
        (None, list(piece_to_id))
        if unigram
        else _replay_merges(piece_to_id, scores.tolist())
    )
    reachable_pieces.sort()
    return Vocabulary(
        pieces=np.array(reachable_pieces),
        piece_ids=np.array(
            [piece_to_id[piece] for piece in reachable_pieces], np.int32
        ),
        lengths=lengths,
        scores=scores,
        surfaces=pa.array(surfaces, pa.binary()),
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        unknown_id=model.unk_id(),
        histories=histories,
    )


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _replay_merges(
    piece_to_id: dict[str, int], scores: list[float]
) -> tuple[MergeHistories, list[str]]:
    """Run BPE on each piece. Return the merge histories and the pieces that encode to one token."""
    vocab_size = len(scores)
    priority = {piece: scores[piece_id] for piece, piece_id in piece_to_id.items()}
    merge_scores = np.full(
        (vocab_size, max(map(len, piece_to_id))), NO_MERGE_SCORE, np.float32
    )
    first_symbols = np.repeat(
        np.arange(vocab_size, dtype=np.int32)[:, None], merge_scores.shape[1], axis=1
    )
    last_symbols = first_symbols.copy()
    reachable_pieces = []
    pairs = {vocab_size * vocab_size: NO_MERGE_SCORE}
    for piece, piece_id in piece_to_id.items():
        for split in range(1, len(piece)):
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                pairs[
                    piece_to_id[piece[:split]] * vocab_size + piece_to_id[piece[split:]]
                ] = scores[piece_id]
        symbols = list(piece)
        for step in range(len(piece)):
            first_symbols[piece_id, step], last_symbols[piece_id, step] = (
                piece_to_id[symbols[0]],
                piece_to_id[symbols[-1]],
            )
            candidate_scores = [
                priority.get(left + right, NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            if (
                best_score := max(candidate_scores, default=NO_MERGE_SCORE)
            ) == NO_MERGE_SCORE:
                break
            pos, merge_scores[piece_id, step] = (
                candidate_scores.index(best_score),
                best_score,
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable_pieces.append(piece)
    pair_keys = sorted(pairs)
    pair_scores = np.array([pairs[key] for key in pair_keys], np.float32)
    return (
        MergeHistories(
            merge_scores, first_symbols, last_symbols, np.array(pair_keys), pair_scores
        ),
        reachable_pieces,
    )

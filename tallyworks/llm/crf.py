"""A linear-chain conditional random field (CRF) that tags spans using word-shape features.

Each line of text is one chain. Tokens use BIO labels: `O` outside a span, `B-kind` at the start of
a span and `I-kind` inside one (Lafferty, McCallum and Pereira, ICML 2001).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tallyworks.llm.word_shapes import Tokens, tokenize

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

# A token's labels are scored using the features of the tokens at these relative offsets.
WINDOW_OFFSETS = (-2, -1, 0, 1, 2)
UNSEEN, LINE_EDGE = 0, 1
CHAINS_PER_BATCH = 4096
# Number of tokens between candidate points for splitting a line.
CUT_SPACING = 32


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF span tagger.

    `weights` is indexed by (window position, feature, label) and `transitions` by (previous label,
    next label).
    """

    cues: Mapping[str, str]
    labels: Sequence[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans from the most probable label sequence of each text."""
        tokens = tokenize(texts, self.cues)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if not len(tokens.types):
            return spans_by_text
        scores = _scores(
            self.weights,
            _build_feature_matrix(tokens, self.features),
            _neighbor_token_types(tokens),
        )
        path = viterbi(scores, self.transitions, tokens.line_offsets)

        prev_labels = np.roll(path, 1)
        prev_labels[tokens.line_offsets[:-1]] = 0
        tagged_indices = np.flatnonzero(path)
        text_indices = (
            np.searchsorted(
                tokens.text_starts, tokens.starts[tagged_indices], side="right"
            )
            - 1
        )
        for token_idx, text_idx in zip(tagged_indices, text_indices):
            prefix, kind = self.labels[path[token_idx]].split("-", 1)
            start, end = (
                np.array([tokens.starts[token_idx], tokens.stops[token_idx]])
                - tokens.text_starts[text_idx]
            )
            if prefix == "I" and self.labels[prev_labels[token_idx]][2:] == kind:
                start = spans_by_text[text_idx].pop()[1]
            spans_by_text[text_idx].append((kind, int(start), int(end)))
        return spans_by_text


def train(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    cues: Mapping[str, str],
    num_steps: int = 60,
    l2_penalty: float = 0.03,
) -> SpanTagger:
    """Train a CRF with AdaGrad on the L2-regularized conditional log-likelihood."""
    tokens = tokenize(texts, cues)
    if not len(tokens.types):
        return SpanTagger(
            cues, ["O"], {}, np.zeros((len(WINDOW_OFFSETS), 2, 1)), np.zeros((1, 1))
        )
    labels, gold_labels = _encode_gold_labels(tokens, spans)
    feature_names = sorted({name for names in tokens.type_features for name in names})
    features = {
        name: feature_id for feature_id, name in enumerate(feature_names, LINE_EDGE + 1)
    }
    rows = _build_feature_matrix(tokens, features)
    neighbor_types = _neighbor_token_types(tokens)

    weights = np.zeros(
        (len(WINDOW_OFFSETS), len(feature_names) + 2, len(labels)), np.float32
    )
    transitions = np.zeros((len(labels), len(labels)), np.float32)
    squared_grad_sums = [np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)]
    for _ in range(num_steps):
        scores = _scores(weights, rows, neighbor_types)
        score_grad, transition_grad = compute_gradients(
            scores, transitions, tokens.line_offsets, gold_labels
        )
        type_grads = (
            _sum_by_group(types, score_grad, len(rows)) for types in neighbor_types
        )
        weight_grad = np.stack(
            [
                _sum_by_group(rows, type_grad[:, None], weights.shape[1])
                for type_grad in type_grads
            ]
        )
        grads = (weight_grad, transition_grad)
        for param, grad, squared_grad_sum in zip(
            (weights, transitions), grads, squared_grad_sums
        ):
            grad += l2_penalty * param
            squared_grad_sum += grad**2
            param -= 0.5 * grad / np.sqrt(squared_grad_sum)
    return SpanTagger(cues, labels, features, weights, transitions)


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, line_offsets: np.ndarray
) -> np.ndarray:
    """Decode the best label sequence for every line, vectorized across batches of chains."""
    scores, offsets = independent_chains(scores, transitions, line_offsets)
    path = np.zeros(len(scores), np.intp)
    for batch_start in range(0, len(offsets) - 1, CHAINS_PER_BATCH):
        indices_by_pos = _token_indices_by_position(
            offsets[batch_start : batch_start + CHAINS_PER_BATCH + 1]
        )
        trellis = [scores.take(indices_by_pos[0], axis=0).T.copy()]
        for indices in indices_by_pos[1:]:
            candidate_scores = (
                trellis[-1][:, None, : len(indices)] + transitions[:, :, None]
            )
            trellis.append(
                candidate_scores.max(axis=0) + scores.take(indices, axis=0).T
            )
        best_labels = np.empty(0, np.intp)
        for indices, path_scores in zip(reversed(indices_by_pos), reversed(trellis)):
            path_scores[:, : len(best_labels)] += transitions.take(best_labels, axis=1)
            path[indices] = best_labels = path_scores.argmax(axis=0)
    return path


def independent_chains(
    scores: np.ndarray, transitions: np.ndarray, line_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split lines into shorter chains with the same best labels; return their scores and offsets.

    A token is guaranteed to be `O` if that label outscores every other by more than the incoming
    and outgoing transitions could offset. Splitting after such tokens lets the segments of a long
    line be decoded in parallel.
    """
    max_incoming_gain = (transitions - transitions[:, :1]).max(axis=0, initial=0)
    max_outgoing_gain = (transitions - transitions[:1]).max(axis=1, initial=0)
    split_points = np.setdiff1d(
        np.arange(CUT_SPACING, len(scores), CUT_SPACING), line_offsets
    )
    upper_bounds = scores[split_points - 1] + max_incoming_gain + max_outgoing_gain
    split_points = split_points[(upper_bounds[:, 1:] < upper_bounds[:, :1]).all(axis=1)]
    scores = scores.copy()
    scores[split_points - 1, 1:] = -np.inf
    scores[split_points] += transitions[0]
    return scores, np.union1d(line_offsets, split_points)


def compute_gradients(
    scores: np.ndarray,
    transitions: np.ndarray,
    line_offsets: np.ndarray,
    gold_labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative log-likelihood gradients for scores and transitions by forward-backward."""
    indices_by_pos = _token_indices_by_position(line_offsets)
    exp_transitions = np.exp(transitions.astype(float))
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    forward = []
    messages = [np.ones((len(indices_by_pos[0]), 1))]
    for indices in indices_by_pos:
        belief = messages[-1][: len(indices)] * exp_scores[indices]
        forward.append(belief / belief.sum(axis=1, keepdims=True))
        messages.append(forward[-1] @ exp_transitions)

    score_grad = np.empty_like(exp_scores)
    transition_grad = np.zeros_like(exp_transitions)
    score_grad[indices_by_pos[-1]] = forward[-1]
    for pos in range(len(indices_by_pos) - 1, 0, -1):
        num_lines = len(indices_by_pos[pos])
        posterior_ratio = score_grad[indices_by_pos[pos]] / messages[pos][:num_lines]
        transition_grad += exp_transitions * (
            forward[pos - 1][:num_lines].T @ posterior_ratio
        )
        forward[pos - 1][:num_lines] *= posterior_ratio @ exp_transitions.T
        score_grad[indices_by_pos[pos - 1]] = forward[pos - 1]
        np.subtract.at(
            transition_grad,
            (gold_labels[indices_by_pos[pos] - 1], gold_labels[indices_by_pos[pos]]),
            1,
        )
    score_grad[np.arange(len(gold_labels)), gold_labels] -= 1
    return score_grad, transition_grad


def _token_indices_by_position(line_offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by their position within the line, with the longest lines first."""
    lengths = np.diff(line_offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = line_offsets[order]
    active_line_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return [starts[:count] + pos for pos, count in enumerate(active_line_counts[:-1])]


def _build_feature_matrix(tokens: Tokens, features: dict[str, int]) -> np.ndarray:
    """Return one row of feature IDs per token type, plus a final padding row for line edges."""
    rows = [
        [features.get(name, UNSEEN) for name in names] for names in tokens.type_features
    ]
    return np.array([*rows, [LINE_EDGE] * len(rows[0])])


def _neighbor_token_types(tokens: Tokens) -> list[np.ndarray]:
    """Return the type of every token's same-line neighbor at each of the `WINDOW_OFFSETS`."""
    lengths = np.diff(tokens.line_offsets)
    radius = max(map(abs, WINDOW_OFFSETS))
    edge_type = len(tokens.type_features)
    line_ids = np.repeat(np.arange(1, len(lengths) + 1, dtype=np.int32), lengths)
    padded_line_ids = np.pad(line_ids, radius)
    padded_types = np.pad(tokens.types, radius)
    shifts = (
        slice(radius + offset, radius + offset + len(line_ids))
        for offset in WINDOW_OFFSETS
    )
    return [
        np.where(padded_line_ids[shift] == line_ids, padded_types[shift], edge_type)
        for shift in shifts
    ]


def _scores(
    weights: np.ndarray, rows: np.ndarray, neighbor_types: Sequence[np.ndarray]
) -> np.ndarray:
    scores = np.zeros((len(neighbor_types[0]), weights.shape[2]), np.float32)
    for feature_weights, types in zip(weights, neighbor_types):
        scores += feature_weights.take(rows.T, axis=0).sum(axis=0).take(types, axis=0)
    return scores


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of `values` (one column per label) by group ID into `size` groups."""
    num_labels = values.shape[-1]
    flat_indices, values = np.broadcast_arrays(
        group_ids[..., None] * num_labels + np.arange(num_labels), values
    )
    return np.bincount(flat_indices.ravel(), values.ravel(), size * num_labels).reshape(
        size, num_labels
    )


def _encode_gold_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]]
) -> tuple[list[str], np.ndarray]:
    tags = ["O"] * len(tokens.types)
    for text_start, text_spans in zip(tokens.text_starts, spans):
        for kind, start, end in text_spans:
            first_idx = np.searchsorted(tokens.stops, text_start + start, side="right")
            for token_idx in range(
                first_idx, np.searchsorted(tokens.starts, text_start + end)
            ):
                tags[token_idx] = f"{'B' if token_idx == first_idx else 'I'}-{kind}"
    labels = ["O", *sorted(set(tags) - {"O"})]
    return labels, np.array([labels.index(tag) for tag in tags])

"""Semi-Markov conditional random field (semi-CRF) inference over a single token sequence.

See Sarawagi and Cohen, "Semi-Markov conditional random fields for information extraction" (2004). A labeling splits the
tokens into segments: entities, which are scored with segment-level features, and single non-entity tokens, which
score zero. Each pair of adjacent labels adds a transition score.

Weights are stored in one matrix with a column per label, where label 0 is the outside label. For ``i < num_labels``,
row ``i`` holds the transition weights from label ``i``. The remaining rows hold feature weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

OUTSIDE_LABEL = 0

# Candidate entities ending at a given token, as (start token index, feature row indices).
Candidates = Sequence[tuple[int, Sequence[int]]]
# (start token index, exclusive end token index, label).
Segment = tuple[int, int, int]


def viterbi_decode(lattice: Iterable[Candidates], weights: np.ndarray) -> list[Segment]:
    """Return the entity segments of the highest-scoring labeling, decoding boundaries and labels jointly."""
    num_labels = weights.shape[1]
    transitions = weights[:num_labels]
    end_scores = np.where(np.arange(num_labels) == OUTSIDE_LABEL, 0.0, -np.inf)
    start_scores = []
    label_backpointers = []
    start_backpointers = []
    for token_index, candidates in enumerate(lattice):
        transition_scores = end_scores[:, None] + transitions
        start_scores.append(transition_scores.max(axis=0))
        label_backpointers.append(transition_scores.argmax(axis=0))
        starts, scores = _score_segments(token_index, candidates, weights)
        path_scores = scores + [start_scores[start] for start in starts]
        end_scores = path_scores.max(axis=0)
        start_backpointers.append(starts[path_scores.argmax(axis=0)])

    segments = []
    end = len(start_scores)
    label = int(end_scores.argmax())
    while end:
        start = int(start_backpointers[end - 1][label])
        if label != OUTSIDE_LABEL:
            segments.append((start, end, label))
        end = start
        label = int(label_backpointers[start][label])
    return segments[::-1]


def compute_log_likelihood_gradient(
    lattice: Sequence[Candidates], gold_segments: Sequence[Segment], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse log-likelihood gradient of ``gold_segments`` as ``(weight row indices, gradient rows)``.

    The gradient is each weight's observed count minus its expected count. Every gold segment must be in the lattice.
    """
    num_labels = weights.shape[1]
    transitions = weights[:num_labels]
    scored_segments = [
        _score_segments(token_index, candidates, weights)
        for token_index, candidates in enumerate(lattice)
    ]

    # Forward (alpha) and backward (beta) log scores at each boundary, indexed by the label that ends or starts there.
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, len(lattice) + 1, num_labels), -np.inf
    )
    alpha_end[0, OUTSIDE_LABEL], beta_end[-1] = 0.0, 0.0
    for token_index, (starts, scores) in enumerate(scored_segments):
        alpha_start[token_index] = np.logaddexp.reduce(
            alpha_end[token_index][:, None] + transitions
        )
        alpha_end[token_index + 1] = np.logaddexp.reduce(alpha_start[starts] + scores)
    for token_index, (starts, scores) in reversed(list(enumerate(scored_segments))):
        np.logaddexp.at(beta_start, starts, scores + beta_end[token_index + 1])
        beta_end[token_index] = np.logaddexp.reduce(
            transitions + beta_start[token_index], axis=1
        )
    log_normalizer = np.logaddexp.reduce(alpha_end[-1])

    transition_grad = -np.exp(
        alpha_end[:-1, :, None] + transitions + beta_start[:-1, None] - log_normalizer
    ).sum(axis=0)
    label_sequence = _build_label_sequence(gold_segments, len(lattice))
    np.add.at(transition_grad, (label_sequence[:-1], label_sequence[1:]), 1)

    row_indices = list(range(num_labels))
    row_grads = [transition_grad]
    gold_labels = {(start, end): label for start, end, label in gold_segments}
    for token_index, (starts, scores) in enumerate(scored_segments):
        segment_grads = -np.exp(
            alpha_start[starts] + scores + beta_end[token_index + 1] - log_normalizer
        )
        for (start, features), segment_grad in zip(lattice[token_index], segment_grads):
            if (start, token_index + 1) in gold_labels:
                segment_grad[gold_labels[start, token_index + 1]] += 1
            row_indices += features
            row_grads.append(np.repeat(segment_grad[None], len(features), axis=0))
    unique_rows, inverse_indices = np.unique(row_indices, return_inverse=True)
    gradient = np.zeros((len(unique_rows), num_labels))
    np.add.at(gradient, inverse_indices, np.concatenate(row_grads))
    return unique_rows, gradient


def _score_segments(
    token_index: int, candidates: Candidates, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and per-label scores of segments ending at ``token_index``, with the outside segment last."""
    scores = np.full((len(candidates) + 1, weights.shape[1]), -np.inf)
    for row, (_, features) in zip(scores, candidates):
        row[1:] = weights[features, 1:].sum(axis=0)
    scores[-1, OUTSIDE_LABEL] = 0.0
    return np.array([*(start for start, _ in candidates), token_index]), scores


def _build_label_sequence(entities: Sequence[Segment], num_tokens: int) -> np.ndarray:
    """Return the labels of all segments in order, prefixed with the outside label as the initial state."""
    label_sequence, prev_end = [OUTSIDE_LABEL], 0
    for start, end, label in sorted(entities):
        label_sequence = [*label_sequence, *[OUTSIDE_LABEL] * (start - prev_end), label]
        prev_end = end
    return np.array(label_sequence + [OUTSIDE_LABEL] * (num_tokens - prev_end))

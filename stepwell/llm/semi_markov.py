"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation of a token sequence is a set of non-overlapping candidate segments, each with an entity label. Its score
is the sum of each segment's feature weights for its label, plus a transition weight for each pair of adjacent segments.
Tokens outside all segments score zero. This loses no generality, since segment length can be a feature.

Sequences are processed in batches. They are concatenated, each followed by a separator position that no segment covers.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

_LEARNING_RATE = 0.3
# Fraction of features dropped during training, so that segments are still recognized among unseen words.
_DROPOUT_RATE = 0.15
_PRUNING_THRESHOLD = 1e-3


@dataclass(frozen=True)
class CandidateSegments:
    """Distinct candidate segments, each with a token range [start, end) and a row of feature keys."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class TrainingBatch:
    """Labelled sequences: their offsets (`bounds`), candidates, and gold labels (`kinds`, -1 for a non-entity)."""

    bounds: np.ndarray
    segments: CandidateSegments
    kinds: np.ndarray


@dataclass(frozen=True, eq=False)
class SemiMarkovCRF:
    """A CRF whose `weights` have a column per label, a row per feature key, and a final zero row for unknown keys."""

    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(features.ravel()).reshape(features.shape)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each segment's score for each label, given the weight row indices from `rows_of`."""
        return sum(self.weights.take(column, axis=0) for column in rows.T)

    def decode(
        self, candidates: Iterable[CandidateSegments]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, label) for each segment of the best segmentation. Candidates may arrive in batches.

        Dropping a segment loses at most two transition weights. A segment whose score cannot be offset by those is
        never part of a best segmentation, so it is pruned before the search.
        """
        min_score = -2 * max(self.transitions.max(), 0)
        scored_segments = []
        for batch in candidates:
            scores = self.scores(self.rows_of(batch.features))
            idx, labels = np.nonzero(scores > min_score)
            scored_segments += zip(
                *(
                    values.tolist()
                    for values in (
                        batch.ends[idx],
                        batch.starts[idx],
                        labels,
                        scores[idx, labels],
                    )
                )
            )
        return _viterbi_decode(sorted(scored_segments), self.transitions.tolist())

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


def train(
    batches: Sequence[TrainingBatch], n_labels: int, epochs: int = 3
) -> SemiMarkovCRF:
    """Maximize the conditional likelihood of the gold segmentations with AdaGrad, one batch per step."""
    keys = np.sort(
        pd.unique(
            np.concatenate([batch.segments.features.ravel() for batch in batches])
        )
    )
    crf = SemiMarkovCRF(
        keys,
        np.zeros((len(keys) + 1, n_labels), np.float32),
        np.zeros((n_labels, n_labels)),
    )
    weight_sq_sum = np.ones(crf.weights.size, np.float32)
    transition_sq_sum = np.ones_like(crf.transitions)
    feature_rows = [crf.rows_of(batch.segments.features) for batch in batches]
    rng = np.random.default_rng(0)
    for batch_idx in np.concatenate(
        [rng.permutation(len(batches)) for _ in range(epochs)]
    ):
        rows = np.where(
            rng.random(feature_rows[batch_idx].shape) < _DROPOUT_RATE,
            -1,
            feature_rows[batch_idx],
        )
        score_grad, transition_grad = compute_gradient(
            batches[batch_idx], crf.scores(rows), crf.transitions
        )
        transition_sq_sum += transition_grad**2
        crf.transitions[:] += (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_sum)
        )

        segment_idx, labels = np.nonzero(np.abs(score_grad) > _PRUNING_THRESHOLD)
        entry, column = np.nonzero(rows[segment_idx] >= 0)
        codes, weight_idx = pd.factorize(
            rows[segment_idx[entry], column] * n_labels + labels[entry]
        )
        weight_grad = np.bincount(codes, score_grad[segment_idx, labels][entry])
        weight_sq_sum[weight_idx] += weight_grad**2
        crf.weights.ravel()[weight_idx] += (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_sum[weight_idx])
        )
    return SemiMarkovCRF(keys, crf.weights, crf.transitions)


def compute_gradient(
    batch: TrainingBatch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients with respect to scores and transitions: observed minus expected counts."""
    starts = batch.segments.starts
    ends = batch.segments.ends
    bounds = batch.bounds
    last = bounds[-1] - 1
    alpha_end, alpha_start, alpha_total = _forward_pass(
        starts, ends, scores, transitions, bounds
    )
    backward = _forward_pass(
        last - ends, last - starts, scores, transitions.T, bounds[-1] - bounds[::-1]
    )
    beta_start = backward[0][::-1]
    beta_end = backward[1][::-1]
    log_z = np.repeat(alpha_total[bounds[1:] - 1], np.diff(bounds))[:, None]

    score_grad = -np.exp(alpha_start[starts] + scores + beta_end[ends] - log_z[starts])
    transition_grad = -np.exp(
        (alpha_end - log_z)[:, :, None] + transitions + beta_start[:, None, :]
    ).sum(axis=0)
    gold_idx = np.flatnonzero(batch.kinds >= 0)
    score_grad[gold_idx, batch.kinds[gold_idx]] += 1
    _, prev_idx, next_idx = np.intersect1d(
        ends[gold_idx], starts[gold_idx], return_indices=True
    )
    np.add.at(
        transition_grad,
        (batch.kinds[gold_idx[prev_idx]], batch.kinds[gold_idx[next_idx]]),
        1,
    )
    return score_grad, transition_grad


def _forward_pass(
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute log-space forward sums over the segmentations before each position, vectorized across sequences.

    Returns the sums for a segment of each label ending there, for one starting there, and over all segmentations.
    """
    positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
    alpha_end, alpha_start = np.full((2, len(positions), len(transitions)), -np.inf)
    alpha_total = np.zeros(len(positions))
    exp_transitions = np.exp(transitions)
    start_positions = positions[starts]
    for position in range(positions.max() + 1):
        token_idx = np.flatnonzero(positions == position)
        segment_idx = np.flatnonzero(start_positions == position)
        outside = (
            alpha_total[token_idx - 1, None]
            if position
            else np.zeros((len(token_idx), 1))
        )
        log_max = np.maximum(outside, alpha_end[token_idx].max(axis=1, keepdims=True))
        outside = np.exp(outside - log_max)
        inside = np.exp(alpha_end[token_idx] - log_max)
        alpha_start[token_idx] = log_max + np.log(outside + inside @ exp_transitions)
        alpha_total[token_idx] = log_max[:, 0] + np.log(
            outside[:, 0] + inside.sum(axis=1)
        )
        alpha_end[ends[segment_idx]] = np.logaddexp(
            alpha_end[ends[segment_idx]],
            alpha_start[starts[segment_idx]] + scores[segment_idx],
        )
    return alpha_end, alpha_start, alpha_total


def _viterbi_decode(
    scored_segments: list[tuple[int, int, int, float]], transitions: list[list[float]]
) -> list[tuple[int, int, int]]:
    """Run a Viterbi search over sorted (end, start, label, score) tuples. Ties go to the earlier segment."""
    # A path is (score, index of its last segment). `best_paths` holds each path that outscored all earlier ones.
    best_paths = [(0.0, -1)]
    best_path_ends = [-1]
    backpointers = []
    paths_by_end: dict[int, dict[int, tuple[float, int]]] = {}
    for idx, (end, start, label, score) in enumerate(scored_segments):
        prefix_score, prev_idx = best_paths[bisect_left(best_path_ends, start) - 1]
        for adjacent_label, (adjacent_score, adjacent_idx) in paths_by_end.get(
            start, {}
        ).items():
            if (
                candidate_score := adjacent_score + transitions[adjacent_label][label]
            ) > prefix_score:
                prefix_score = candidate_score
                prev_idx = adjacent_idx
        backpointers.append(prev_idx)
        path = (prefix_score + score, idx)
        best_by_label = paths_by_end.setdefault(end, {})
        if label not in best_by_label or path[0] > best_by_label[label][0]:
            best_by_label[label] = path
        if path[0] > best_paths[-1][0]:
            best_paths.append(path)
            best_path_ends.append(end)
    segmentation, idx = [], best_paths[-1][1]
    while idx >= 0:
        end, start, label, _ = scored_segments[idx]
        segmentation.append((start, end, label))
        idx = backpointers[idx]
    return segmentation[::-1]

"""Semi-Markov conditional random fields (CRFs) for segment-level sequence labeling.

A path splits the sequence into labeled segments. Its score is the sum of each segment's feature
weights for its label and the transition weights between labels (Sarawagi and Cohen, NIPS 2004).
If every segment has length 1, this reduces to a linear-chain CRF.

Label 0 is the background label. It is the start and end state of every sequence, applies only to
segments of length 1, and is the only label allowed for a segment without features.
"""

from collections import Counter, deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sluicebox.llm.arrays import lengths_to_offsets

BACKGROUND_LABEL = 0
IMPOSSIBLE_SCORE = -1e9
MIN_FEATURE_COUNT = 3


class Segment(NamedTuple):
    """A candidate span ``[start, end)`` and its features."""

    start: int
    end: int
    features: Sequence[str]


class Example(NamedTuple):
    """A training example: candidate segments and non-background labels keyed by ``(start, end)``."""

    segments: Sequence[Segment]
    labels: dict[tuple[int, int], int]


@dataclass(frozen=True)
class CRFModel:
    """A trained CRF whose ``weights`` matrix has one row per feature and one column per label."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segment: Segment) -> np.ndarray:
        """Return the segment's score for each label, ignoring unknown features."""
        rows = [
            row for row in map(self.features.get, segment.features) if row is not None
        ]
        scores = self.weights.take(rows, axis=0).sum(axis=0)
        if segment.end - segment.start > 1:
            scores[BACKGROUND_LABEL] = IMPOSSIBLE_SCORE
        if not segment.features:
            scores[BACKGROUND_LABEL + 1 :] = IMPOSSIBLE_SCORE
        return scores

    def best_path(self, segments: Iterable[Segment]) -> list[tuple[int, int, int]]:
        """Return the best path as ``(start, end, label)`` triples, using Viterbi decoding.

        Segments must be sorted by ``end`` and include a length-1 segment for every position.
        """
        # Best path scores by position and label, before and after the next transition.
        end_scores = [None]
        backpointers = [None]
        entry_scores = [self.transitions[BACKGROUND_LABEL]]
        for segment in segments:
            if segment.start == len(entry_scores):
                entry_scores.append(
                    (end_scores[segment.start][:, None] + self.transitions).max(axis=0)
                )
            path_scores = entry_scores[segment.start] + self.scores(segment)
            if segment.end == len(end_scores):
                end_scores.append(path_scores)
                backpointers.append([segment.start] * len(path_scores))
            else:
                backpointers[-1] = np.where(
                    path_scores > end_scores[-1], segment.start, backpointers[-1]
                )
                end_scores[-1] = np.maximum(path_scores, end_scores[-1])
        path = []
        end = len(end_scores) - 1
        label = BACKGROUND_LABEL
        while end:
            label = int((end_scores[end] + self.transitions[:, label]).argmax())
            path.append((int(backpointers[end][label]), end, label))
            end = path[-1][0]
        return path[::-1]


def train_crf(
    examples: Iterable[Example], n_labels: int, penalty: float, iterations: int
) -> CRFModel:
    """Fit a CRF by minimizing negative log-likelihood plus the L2 term ``penalty * ||w||^2 / 2``."""
    lattice = Lattice([example for example in examples if example.segments], n_labels)
    n_features = len(lattice.features)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = lattice.loss(
            *np.split(params.reshape(-1, n_labels), [n_features])
        )
        return (
            loss + penalty * (params * params).sum() / 2,
            gradient.ravel() + penalty * params,
        )

    best_params = _minimize_lbfgs(
        objective, np.zeros((n_features + n_labels) * n_labels), iterations
    )
    return CRFModel(
        lattice.features, *np.split(best_params.reshape(-1, n_labels), [n_features])
    )


class Lattice:
    """A graph of all examples for batched forward-backward, with segments as edges between positions."""

    def __init__(self, examples: Sequence[Example], n_labels: int) -> None:
        if not examples:
            raise ValueError("there is nothing to learn from")
        segments = [segment for example in examples for segment in example.segments]
        counts = Counter(name for segment in segments for name in segment.features)
        frequent_features = sorted(
            name for name, count in counts.items() if count >= MIN_FEATURE_COUNT
        )
        self.features = {name: row for row, name in enumerate(frequent_features)}
        edge_feature_pairs = [
            (edge, self.features[name])
            for edge, segment in enumerate(segments)
            for name in segment.features
            if name in self.features
        ]
        self._edge, self._feature = (
            np.array(edge_feature_pairs, np.int64).reshape(-1, 2).T.copy()
        )

        node_offsets = lengths_to_offsets(
            [example.segments[-1].end + 1 for example in examples]
        )
        self._firsts = node_offsets[:-1]
        self._lasts = node_offsets[1:] - 1
        starts, ends = np.array([segment[:2] for segment in segments]).T
        shift = np.repeat(self._firsts, [len(example.segments) for example in examples])
        self._sources = starts + shift
        self._targets = ends + shift
        self._forward_steps = _group_edges_by_step(ends, self._targets)
        self._backward_steps = _group_edges_by_step(-starts, self._sources)

        self._barred = np.zeros((len(segments), n_labels))
        self._barred[ends - starts > 1, BACKGROUND_LABEL] = IMPOSSIBLE_SCORE
        self._barred[
            [not segment.features for segment in segments], BACKGROUND_LABEL + 1 :
        ] = IMPOSSIBLE_SCORE
        self._true_labels = np.zeros_like(self._barred)
        self._true_transitions = np.zeros((n_labels, n_labels))
        for example, edge_offset in zip(
            examples, lengths_to_offsets([len(e.segments) for e in examples])
        ):
            edges, labels = zip(*_gold_path(example))
            self._true_labels[edge_offset + np.array(edges), labels] = 1
            np.add.at(
                self._true_transitions,
                ([BACKGROUND_LABEL, *labels], [*labels, BACKGROUND_LABEL]),
                1,
            )

    def loss(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient, stacked as weights then transitions."""
        scores = self._barred + _scatter_add(
            weights, self._feature, self._edge, len(self._barred)
        )
        forward, entry_scores = self._sweep(
            scores, transitions, self._firsts, self._sources, self._forward_steps
        )
        backward, exit_scores = self._sweep(
            scores, transitions.T, self._lasts, self._targets, self._backward_steps
        )
        log_z = entry_scores[self._lasts, BACKGROUND_LABEL]
        node_log_z = np.repeat(log_z, self._lasts - self._firsts + 1)[:, None]
        marginals = np.exp(
            (entry_scores - node_log_z)[self._sources]
            + scores
            + exit_scores[self._targets]
        )
        max_scores = forward.max(axis=1, keepdims=True)
        alpha = np.exp(forward - max_scores)
        beta = np.exp(backward + max_scores - node_log_z)
        gradient = [
            _scatter_add(
                marginals - self._true_labels, self._edge, self._feature, len(weights)
            ),
            np.einsum("pi,pj->ij", alpha, beta) * np.exp(transitions)
            - self._true_transitions,
        ]
        gold_score = (scores * self._true_labels).sum() + (
            transitions * self._true_transitions
        ).sum()
        return log_z.sum() - gold_score, np.vstack(gradient)

    def _sweep(
        self,
        scores: np.ndarray,
        transitions: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        steps: list[tuple],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one forward or backward pass.

        Return log-sum-exp path scores by position and label, before and after the next transition.
        """
        node_scores = np.full((self._lasts[-1] + 1, len(transitions)), IMPOSSIBLE_SCORE)
        outgoing_scores = np.empty_like(node_scores)
        exp_transitions = np.exp(transitions)
        node_scores[start_nodes, BACKGROUND_LABEL], outgoing_scores[start_nodes] = (
            0,
            transitions[BACKGROUND_LABEL],
        )
        for edges, targets, group_starts, group_ids in steps:
            path_scores = outgoing_scores[sources[edges]] + scores[edges]
            max_scores = np.maximum.reduceat(path_scores.max(axis=1), group_starts)[
                :, None
            ]
            sums = (
                np.add.reduceat(
                    np.exp(path_scores - max_scores[group_ids]), group_starts
                )
                + 1e-300
            )
            node_scores[targets] = np.log(sums) + max_scores
            outgoing_scores[targets] = (
                np.log(np.einsum("pi,ij->pj", sums, exp_transitions)) + max_scores
            )
        return node_scores, outgoing_scores


def _group_edges_by_step(time_steps: np.ndarray, targets: np.ndarray) -> list[tuple]:
    """Group edges by ascending time step, then by target node."""
    order = np.lexsort((targets, time_steps))
    return [
        (edges, *np.unique(targets[edges], return_index=True, return_inverse=True))
        for edges in np.split(order, np.flatnonzero(np.diff(time_steps[order])) + 1)
    ]


def _gold_path(example: Example) -> Iterable[tuple[int, int]]:
    """Yield each gold segment's index and label, ignoring labeled spans that are not candidates."""
    span_to_index = {
        segment[:2]: index for index, segment in enumerate(example.segments)
    }
    end_by_start = dict(span for span in example.labels if span in span_to_index)
    start = 0
    while start < example.segments[-1].end:
        span = start, end_by_start.get(start, start + 1)
        yield span_to_index[span], example.labels.get(span, BACKGROUND_LABEL)
        start = span[1]


def _scatter_add(
    values: np.ndarray, src_rows: np.ndarray, dst_rows: np.ndarray, size: int
) -> np.ndarray:
    """Multiply a sparse matrix with ones at ``(dst_rows, src_rows)`` by ``values``."""
    return np.column_stack(
        [
            np.bincount(dst_rows, column.take(src_rows), size)
            for column in values.T.copy()
        ]
    )


def _minimize_lbfgs(objective: Callable, x: np.ndarray, iterations: int) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    (value, gradient), history = objective(x), deque(maxlen=10)
    for _ in range(iterations):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append((delta_x * step).sum() / (delta_x * delta_grad).sum())
            step -= alphas[-1] * delta_grad
        if history:
            step *= (history[-1][0] * history[-1][1]).sum() / (
                history[-1][1] ** 2
            ).sum()
        for delta_x, delta_grad in history:
            step += (
                alphas.pop() - (delta_grad * step).sum() / (delta_x * delta_grad).sum()
            ) * delta_x
        step /= max(np.abs(step).max() / 2, 1)
        if -(step * gradient).sum() < 1e-6 * (1 + value):
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * (
            step * gradient
        ).sum():
            step /= 2
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x

"""Set similarity search using an R-tree of count vectors.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima, and the upper corner of a
bounding box bounds that sum for every point inside it (Zhang et al., "A transformation-based
framework for KNN set similarity search", 2020). Tokens are compared only for pairs that this bound
does not prune.
"""

from fractions import Fraction

import numpy as np

from sluicebox.llm.arrays import lengths_to_offsets, concat_ranges
from sluicebox.llm.shingles import mix64

FANOUT = 16
TOKENS_PER_GROUP = 2
MAX_GROUPS = 1024


def is_similar(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check the Jaccard threshold from the overlap and summed set sizes, in integer arithmetic."""
    return overlap * threshold.denominator >= threshold.numerator * (
        total_size - overlap
    )


class CountTree:
    """A bulk-loaded R-tree. Each level stores the upper corner and minimum set size per box."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self._order = _bulk_load_order(
            np.column_stack([sizes, points]), np.arange(len(sizes))
        )
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            parents = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, parents)

    def search(self, point: np.ndarray, size: int, threshold: Fraction) -> np.ndarray:
        """Return the indices of sets whose similarity upper bound meets the threshold."""
        boxes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(min_sizes)]
            bound = np.minimum(corners[boxes], point).sum(axis=1)
            boxes = boxes[
                is_similar(bound, size + np.maximum(min_sizes[boxes], bound), threshold)
            ]
        return self._order[boxes]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting on the widest axis, so nearby points share boxes."""
    if len(indices) <= FANOUT:
        return indices
    widest_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_axis], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_bulk_load_order(points, half) for half in np.split(indices, [split])]
    )


class IndexedSets:
    """A similarity index over the sets of one task, numbered from 0.

    ``sizes`` holds the full set sizes; ``tokens`` may omit tokens that occur in only one set.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        n_sets = len(sizes)
        n_groups = min(max(len(tokens) // n_sets // TOKENS_PER_GROUP, 1), MAX_GROUPS)
        groups = mix64(tokens.view(np.uint64)).view(np.int64) % n_groups
        flat_indices = np.repeat(np.arange(n_sets) * n_groups, lengths) + groups
        counts = np.bincount(flat_indices, minlength=n_sets * n_groups)
        self._points = counts.astype(np.int32).reshape(n_sets, n_groups)
        self._tree = CountTree(self._points, sizes)
        unique_tokens, self._tokens = np.unique(tokens, return_inverse=True)
        self._is_probed = np.zeros(len(unique_tokens), bool)
        self._offsets = lengths_to_offsets(lengths)
        self._lengths = lengths
        self._sizes, self._threshold = sizes, threshold

    def links(
        self, probe: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible sets similar to set ``probe`` and their exact overlaps with it."""
        candidates = self._tree.search(
            self._points[probe], self._sizes[probe], self._threshold
        )
        candidates = candidates[is_eligible[candidates]]
        probe_tokens = self._tokens[self._offsets[probe] : self._offsets[probe + 1]]
        self._is_probed[probe_tokens] = True
        hits = self._is_probed[
            self._tokens[
                concat_ranges(self._offsets[candidates], self._lengths[candidates])
            ]
        ]
        self._is_probed[probe_tokens] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(self._lengths[candidates])[:-1], dtype=np.int64
        )
        is_match = is_similar(
            overlaps, self._sizes[probe] + self._sizes[candidates], self._threshold
        )
        return candidates[is_match], overlaps[is_match]

    def merge_classes(self, labels: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Merge the components connected by each probe, keeping the smallest label.

        Pairs within a component are never verified. If every set is a probe, those already in the
        first probe's component are skipped, as their remaining edges are found from the other end.
        """
        labels, first_probe, all_are_probes = (
            labels.copy(),
            probes[:1],
            len(probes) == len(labels),
        )
        for probe in probes:
            if (
                all_are_probes
                and probe != first_probe
                and labels[probe] == labels[first_probe]
            ):
                continue
            neighbors, _ = self.links(probe, labels != labels[probe])
            if len(neighbors):
                labels_to_merge = np.append(labels[neighbors], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

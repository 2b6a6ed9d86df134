"""Tests that CRF decoding, likelihood and gradient match brute-force path enumeration."""

import numpy as np
import pytest

from sluicebox.llm.crf import Example, CRFModel, Lattice, Segment, train_crf

NUM_LABELS = 3


def segments(length, max_span):
    spans = (
        (a, b) for b in range(1, length + 1) for a in range(max(b - max_span, 0), b)
    )
    return [
        Segment(a, b, [f"{a}-{b}", f"length={b - a}"] * ((a, b) != (2, 3)))
        for a, b in spans
    ]


def enumerate_paths(candidates, start=0):
    if start == candidates[-1].end:
        yield []
    for segment in candidates:
        if segment.start == start:
            labels = range(
                segment.end - start > 1, NUM_LABELS if segment.features else 1
            )
            for suffix in enumerate_paths(candidates, segment.end):
                yield from ([(segment, label), *suffix] for label in labels)


def score(model, path):
    labels = [0, *(label for _, label in path), 0]
    emission = sum(
        model.weights[model.features[name], y]
        for seg, y in path
        for name in seg.features
    )
    return emission + model.transitions[labels[:-1], labels[1:]].sum()


def make_random_crf(features, seed):
    rng = np.random.default_rng(seed)
    return CRFModel(
        features, rng.normal(size=(len(features), NUM_LABELS)), rng.normal(size=(3, 3))
    )


@pytest.mark.parametrize("longest", [1, 3], ids=["linear chain", "semi-Markov"])
def test_best_path_matches_brute_force(longest):
    candidates = segments(5, longest)
    features = Lattice([Example(candidates, {})] * 3, NUM_LABELS).features
    for model in (make_random_crf(features, seed) for seed in range(20)):
        expected = max(
            enumerate_paths(candidates),
            key=lambda path, model=model: score(model, path),
        )
        assert model.best_path(candidates) == [
            (*seg[:2], label) for seg, label in expected
        ]
        assert model.best_path([]) == []


def test_loss_matches_brute_force_and_gradient_matches_finite_difference():
    candidates = segments(4, 2)
    true_path = [(0, 2, 1), (2, 3, 0), (3, 4, 2)]
    lattice = Lattice([Example(candidates, {(0, 2): 1, (3, 4): 2})] * 3, NUM_LABELS)
    model = make_random_crf(lattice.features, 0)
    scores = {
        tuple((*seg[:2], label) for seg, label in path): score(model, path)
        for path in enumerate_paths(candidates)
    }
    loss, gradient = lattice.loss(model.weights, model.transitions)
    assert loss == pytest.approx(
        3 * (np.logaddexp.reduce([*scores.values()]) - scores[*true_path])
    )
    step = 1e-6 * np.random.default_rng(1).normal(size=gradient.shape)
    perturbed_loss, _ = lattice.loss(
        model.weights + step[:-NUM_LABELS], model.transitions + step[-NUM_LABELS:]
    )
    assert perturbed_loss - loss == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_training_with_only_empty_examples_raises():
    with pytest.raises(ValueError, match="nothing to learn"):
        train_crf([Example([], {})], NUM_LABELS, penalty=1.0, iterations=5)

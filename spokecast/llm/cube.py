"""Balanced sampling of variable-size units using the cube method.

See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004). Inclusion
probabilities follow a random walk that preserves their expectation. Each step lies in the null
space of the two balancing constraints (the expected number of units and their expected total
size) and extends until some probability reaches 0 or 1.
"""

from __future__ import annotations

from itertools import product

import numpy as np

_NUM_CONSTRAINTS = 2
_EPSILON = 1e-12


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of the probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> np.ndarray:
    """Resolve all but at most ``leave`` units to 0 or 1, preserving both constraints exactly.

    The largest units are resolved first, while many others can still compensate for them. The
    rest are processed in groups of three.
    """
    probs = _run_flight_on_largest(probs, sizes, rng, steps=leave)
    while len(undecided := undecided_indices(probs)) > max(leave, _NUM_CONSTRAINTS):
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples].astype(float), np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _take_random_step(probs[triples], directions, rng)
    return probs


def finish_sampling(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase until at most two units are undecided, then run the landing phase."""
    return _run_landing_phase(
        _run_flight_on_largest(probs, sizes, rng, steps=len(probs)), sizes, rng
    )


def _run_flight_on_largest(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, steps: int
) -> np.ndarray:
    """Take flight steps along the largest movable unit's axis, projected onto the null space."""
    probs = probs.copy()
    for _ in range(steps):
        if len(undecided := undecided_indices(probs)) <= _NUM_CONSTRAINTS:
            break
        centred_sizes = sizes[undecided] - sizes[undecided].mean()
        centred_sizes /= np.linalg.norm(centred_sizes) or 1
        can_move = 1 / len(undecided) + centred_sizes**2 < 1 - 1e-6
        largest = np.argmax(np.where(can_move, sizes[undecided], -1))
        direction = -1 / len(undecided) - centred_sizes * centred_sizes[largest]
        direction[largest] += 1
        probs[undecided] = _take_random_step(
            probs[undecided][None], direction[None], rng
        )[0]
    return probs


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to a face of the unit cube, preserving its expectation."""
    with np.errstate(divide="ignore"):
        step_to_one = (1 - probs) / np.abs(directions)
        step_to_zero = probs / np.abs(directions)
    forward_step = np.where(directions > 0, step_to_one, step_to_zero).min(axis=1)
    backward_step = np.where(directions > 0, step_to_zero, step_to_one).min(axis=1)
    is_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    updated = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
    )
    return np.where(
        np.minimum(updated, 1 - updated) < _EPSILON, np.round(updated), updated
    )


def _run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the last two units to minimize the total size error, breaking ties by count error."""
    undecided = undecided_indices(probs)
    candidates = rng.permutation(
        np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    )
    errors = candidates - probs[undecided]
    best = np.lexsort(
        [np.abs(errors.sum(axis=1)), np.abs(errors @ sizes[undecided]).round(6)]
    )[0]
    probs[undecided] = candidates[best]
    return probs

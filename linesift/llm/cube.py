"""The cube method of balanced sampling (Deville and Tillé, 2004) for one block of units.

In the flight phase, inclusion probabilities take zero-mean random steps that preserve both their
sum and their size-weighted sum. Each step ends when some probability reaches 0 or 1. The landing
phase resolves the last few units by enumerating all their possible samples.
"""

import numpy as np

# Undecided units carried over from each block, enough to compensate for a very large unit later.
RESERVE_UNITS = 256

_LANDING_UNITS = 12
# A landing sample's size error may exceed the minimum by this fraction of the median unit size.
_LANDING_SLACK = 0.05
_FITTING_SWEEPS = 8
_TOLERANCE = 1e-9


def _balanced_direction(sizes: np.ndarray) -> np.ndarray:
    """Return a direction for each row that preserves the expected unit count and total size.

    Each row needs at least three units, largest first. A perturbation of the largest unit is
    projected onto the null space of the constraints. A slight perturbation of the smallest unit
    keeps that projection nonzero.
    """
    perturbation = np.zeros(sizes.shape[-1])
    perturbation[0], perturbation[-1] = 1, 1e-3
    centred = sizes - sizes.mean(axis=-1, keepdims=True)
    sum_squares = (centred * centred).sum(axis=-1, keepdims=True)
    slope = (centred * perturbation).sum(axis=-1, keepdims=True) / np.where(
        sum_squares > 0, sum_squares, 1
    )
    return perturbation - perturbation.mean() - slope * centred


def _flight_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row to a face of the cube by an unbiased step along or against its direction."""
    with np.errstate(divide="ignore"):
        slack = np.where(direction > 0, 1 - probs, probs)
        forward_step = (slack / np.abs(direction)).min(axis=-1, keepdims=True)
        backward_step = ((1 - slack) / np.abs(direction)).min(axis=-1, keepdims=True)
    is_forward = (
        rng.random(forward_step.shape) * (forward_step + backward_step) < backward_step
    )
    new_probs = probs + np.where(is_forward, forward_step, -backward_step) * direction
    return np.where(
        np.abs(new_probs - new_probs.round()) < _TOLERANCE, new_probs > 0.5, new_probs
    )


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Update `probs` in place until at most `RESERVE_UNITS` units are undecided.

    Steps are vectorized over triples of units. `sizes` must be in descending order.
    """
    while len(units := _undecided_indices(probs)) > RESERVE_UNITS:
        triples = units[len(units) % 3 :].reshape(-1, 3)
        probs[triples] = _flight_step(
            probs[triples], _balanced_direction(sizes[triples]), rng
        )


def _resolve_oversized_unit(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray | None:
    """Resolve the first unit if the others cannot compensate for including or for excluding it.

    Choose the outcome closer to the target size and rescale the other probabilities towards that
    target. Return None if the unit is not oversized.
    """
    target_size = probs @ sizes
    remaining_size = sizes[1:].sum()
    excess = sizes[0] - target_size
    shortfall = target_size - remaining_size
    if max(excess, shortfall) <= _TOLERANCE * sizes[0]:
        return None
    inclusion_probs = probs[1:]
    exclusion_probs = 1 - probs[1:]
    if excess < shortfall:
        scale = max(-excess, 0) / (inclusion_probs @ sizes[1:]) if remaining_size else 1
        return np.append(1, inclusion_probs * scale)
    scale = max(-shortfall, 0) / (exclusion_probs @ sizes[1:]) if remaining_size else 1
    return np.append(0, 1 - exclusion_probs * scale)


def _step_largest_unit(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Take a step that preserves total size, and unit count too if the others have enough slack."""
    slack = np.minimum(probs[1:], 1 - probs[1:])
    size_slack = slack @ sizes[1:]
    if size_slack >= sizes[0]:
        return _flight_step(probs, _balanced_direction(sizes), rng)
    return _flight_step(probs, np.append(size_slack, -sizes[0] * slack), rng)


def _draw_landing_sample(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Enumerate all samples of a few units and draw one of the best balanced, by size then count.

    Iterative proportional fitting weights the candidates to preserve each unit's inclusion
    probability where possible.
    """
    samples = (np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes)) & 1).astype(
        bool
    )
    size_error = np.abs((samples - probs) @ sizes)
    samples = samples[
        size_error <= size_error.min() + _LANDING_SLACK * np.median(sizes) + _TOLERANCE
    ]
    count_error = np.floor(np.abs((samples - probs).sum(axis=1)) + _TOLERANCE)
    samples = samples[count_error == count_error.min()]

    weights = np.ones(len(samples))
    undecided_units = np.flatnonzero(samples.any(axis=0) & ~samples.all(axis=0))
    for unit in np.tile(undecided_units, _FITTING_SWEEPS):
        includes_unit = samples[:, unit]
        weights[includes_unit] *= probs[unit] / weights[includes_unit].sum()
        weights[~includes_unit] *= (1 - probs[unit]) / weights[~includes_unit].sum()
        weights = np.maximum(weights, _TOLERANCE)
    return rng.choice(samples, p=weights / weights.sum())


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Resolve the remaining units in place, largest first. `sizes` must be in descending order.

    Flight steps continue until few enough units remain to enumerate. When constraints conflict,
    total size takes priority over the unit count and over the inclusion probabilities of oversized
    units and of the last few units.
    """
    while len(units := _undecided_indices(probs)) > _LANDING_UNITS:
        new_probs = _resolve_oversized_unit(probs[units], sizes[units])
        if new_probs is None:
            new_probs = _step_largest_unit(probs[units], sizes[units], rng)
        probs[units] = new_probs
    if len(units):
        probs[units] = _draw_landing_sample(probs[units], sizes[units], rng)

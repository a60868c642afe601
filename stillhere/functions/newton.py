"""Trust-region Newton's method. Each evaluation can trigger a Spark job, so the aim is to minimise iterations."""

from __future__ import annotations

from collections.abc import Callable, Generator, Mapping
from typing import NamedTuple

import numpy as np

from stillhere.errors import ConvergenceError

MAX_STEPS = 200

# A search has converged once the predicted decrease in the objective falls below this value.
_TOLERANCE = 1e-11
_MAX_RADIUS = 2.0


class Derivatives(NamedTuple):
    """A function's value, gradient and Hessian at a point."""

    value: np.ndarray | float
    gradient: np.ndarray
    hessian: np.ndarray


def minimise(
    objective: Callable[[np.ndarray], Derivatives], start: np.ndarray
) -> tuple[np.ndarray, Derivatives]:
    """Return the local minimum reached from ``start`` and the derivatives evaluated just before the final step."""
    return minimise_batch(lambda points: {0: objective(points[0])}, {0: start})[0]


def minimise_batch(
    objectives: Callable[[Mapping[int, np.ndarray]], Mapping[int, Derivatives]],
    starts: Mapping[int, np.ndarray],
) -> dict[int, tuple[np.ndarray, Derivatives]]:
    """Run a batch of ``minimise`` searches keyed by id. Each ``objectives`` call evaluates all unconverged ones."""
    searches = {search_id: _newton_search(start) for search_id, start in starts.items()}
    points = {search_id: next(search) for search_id, search in searches.items()}
    minima = {}
    while points:
        for search_id, derivatives in objectives(points).items():
            try:
                points[search_id] = searches[search_id].send(derivatives)
            except StopIteration as stop:
                minima[search_id] = stop.value
                del points[search_id]
    return minima


def _newton_search(
    start: np.ndarray,
) -> Generator[np.ndarray, Derivatives, tuple[np.ndarray, Derivatives]]:
    """Yield each point to evaluate and receive the objective's derivatives at that point via ``send``."""
    point, current, radius = start, (yield start), 1.0
    for _ in range(MAX_STEPS):
        step = newton_step(current, radius)
        predicted_decrease = -float(current.gradient @ step) / 2
        if predicted_decrease < _TOLERANCE:
            return point + step, current._replace(
                value=float(current.value) - predicted_decrease
            )
        trial = yield point + step
        if trial.value <= current.value and np.isfinite(trial.hessian).all():
            point = point + step
            current = trial
            radius = min(2 * radius, _MAX_RADIUS)
        else:
            radius = np.abs(step).max() / 4
    raise ConvergenceError(f"the fit had not settled after {MAX_STEPS} steps")


def newton_step(derivatives: Derivatives, radius: float = 1.0) -> np.ndarray:
    """Compute a Newton step, using absolute eigenvalues to ensure descent and capping it at ``radius`` per eigenvector."""
    eigenvalues, eigenvectors = np.linalg.eigh(derivatives.hessian)
    slopes = eigenvectors.T @ derivatives.gradient
    return -eigenvectors @ (
        slopes
        / np.maximum(np.maximum(np.abs(eigenvalues), np.abs(slopes) / radius), 1e-13)
    )

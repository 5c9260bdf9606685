"""Newton's method for a single fit: per-batch loss aggregation and the resulting update step.

A fit minimizes ``||weights||^2 / 2 + penalty * sum(loss)``. Rows are *signed*: standardized,
extended with a 1 for the intercept, and negated where the label is 0. The sums are additive across
batches, which lets Spark distribute a fit over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

SMOOTHING_DECAY = 0.5
MAX_STEPS = 300


class Loss(NamedTuple):
    """A loss function of the signed margin, with its relative convergence tolerance.

    ``terms`` returns the per-row loss, negative first derivative, second derivative, and the part
    of the duality gap caused by smoothing.
    """

    terms: Callable[[np.ndarray, float], tuple[np.ndarray, ...]]
    tolerance: float


def _smoothed_hinge(margin: np.ndarray, smoothing: float) -> tuple[np.ndarray, ...]:
    violation = 1 - margin
    smooth_abs = np.sqrt(violation**2 + smoothing**2)
    loss = (violation + smooth_abs) / 2
    neg_gradient = loss / smooth_abs
    curvature = smoothing**2 / (2 * smooth_abs * smooth_abs * smooth_abs)
    return (
        loss,
        neg_gradient,
        curvature,
        np.maximum(violation, 0) - neg_gradient * violation,
    )


def _log_loss(margin: np.ndarray, _smoothing: float) -> tuple[np.ndarray, ...]:
    neg_gradient = np.exp(-np.logaddexp(0, margin))
    return (
        np.logaddexp(0, -margin),
        neg_gradient,
        neg_gradient * (1 - neg_gradient),
        np.zeros_like(margin),
    )


HINGE = Loss(_smoothed_hinge, 1e-5)
LOGISTIC = Loss(_log_loss, 1e-24)
LOSSES = {"hinge": HINGE, "logistic": LOGISTIC}


class EvaluationPoint(NamedTuple):
    """A point at which to evaluate a loss: the weights followed by the intercept."""

    loss: Loss
    point: np.ndarray
    smoothing: float

    def sums(self, signed_matrix: np.ndarray) -> np.ndarray:
        """Return the summed loss, smoothing gap, gradient and Hessian as one flat vector."""
        loss, neg_gradient, curvature, gap = self.loss.terms(
            signed_matrix @ self.point, self.smoothing
        )
        hessian = (signed_matrix.T * curvature) @ signed_matrix
        return np.concatenate(
            [[loss.sum(), gap.sum()], -neg_gradient @ signed_matrix, hessian.ravel()]
        )


def build_signed_matrix(standardized: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Append an intercept column and negate rows with label 0, as ``EvaluationPoint`` expects."""
    return np.column_stack([standardized, np.ones(len(labels))]) * (
        2 * labels[:, None] - 1
    )


class NewtonSolver:
    """Damped Newton solver that reduces smoothing each time it nears the smoothed minimum."""

    def __init__(self, loss: Loss, penalty: float, feature_count: int) -> None:
        self.probe = EvaluationPoint(loss, np.zeros(feature_count + 1), smoothing=1.0)
        self.finished = False
        self._penalty = penalty
        self._penalized = np.append(np.ones(feature_count), 0.0)
        self._steps = 0
        self._last_minimum: np.ndarray | None = None
        # The last accepted point, its objective, and its directional derivative towards ``probe``.
        self._base = self.probe.point
        self._base_value = np.inf
        self._base_slope = 0.0

    def advance(self, sums: np.ndarray) -> None:
        """Check convergence using the sums over all rows at ``probe``, and update it if needed."""
        self._steps += 1
        if self._steps > MAX_STEPS:
            raise RuntimeError(f"A fit did not converge in {MAX_STEPS} steps")
        loss, point, smoothing = self.probe
        (summed_loss, gap), gradient, hessian = np.split(
            sums * self._penalty, [2, 2 + len(point)]
        )
        objective = summed_loss + self._penalized @ point**2 / 2
        gradient = gradient + self._penalized * point
        if objective > self._base_value * (1 + 1e-12) + 1e-4 * self._base_slope:
            self._retreat(objective, gradient @ (point - self._base))
            return

        hessian = hessian.reshape(len(point), -1) + np.diag(self._penalized)
        step = -np.linalg.solve(hessian, gradient)
        squared_decrement = -gradient @ step
        self.finished = squared_decrement + gap <= loss.tolerance * objective
        if self.finished:
            return
        self._base, self._base_value, self._base_slope = (
            point,
            objective,
            -squared_decrement,
        )
        self.probe = EvaluationPoint(loss, point + step, smoothing)
        if squared_decrement <= gap / 10:
            self._sharpen()

    def _sharpen(self) -> None:
        """Reduce the smoothing and extrapolate the next minimum from the previous two."""
        loss, minimum, smoothing = self.probe
        delta = 0 if self._last_minimum is None else minimum - self._last_minimum
        self.probe = EvaluationPoint(
            loss, minimum + delta * SMOOTHING_DECAY, smoothing * SMOOTHING_DECAY
        )
        self._last_minimum, self._base_slope = minimum, 0.0

    def _retreat(self, objective: float, slope: float) -> None:
        """Backtrack by discarding an extrapolation or shortening a Newton step.

        A step is shortened to where its endpoint tangents intersect, approximating a hinge.
        """
        if self._base_slope == 0:
            step_size, self._base_value = 0.0, np.inf
        else:
            intersection = (self._base_value - objective + slope) / (
                slope - self._base_slope
            )
            step_size = min(max(intersection, 1e-3), 0.5)
        self._base_slope *= step_size
        self.probe = self.probe._replace(
            point=self._base + (self.probe.point - self._base) * step_size
        )

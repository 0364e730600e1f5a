"""Penalised maximum likelihood over all buyers, with one Spark aggregate per Newton step."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from typing import Any, Generic, Protocol, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.vectors import array_literal
from tillwise.session import choose_task_count

log = logging.getLogger(__name__)

PENALIZER = 0.01
BUYERS_PER_TASK = (10_000, 2_000_000)
MOST_PASSES = 80
GRADIENT_TOLERANCE = 1e-10
# Rounding can keep the gradient above that. A fit has also converged if it is this flat and has stopped improving.
FLAT_GRADIENT_THRESHOLD = 1e-4
MAX_STALLED_PASSES = 4
LOSS_TOLERANCE = 1e-10
# The search moves in the logarithms of the parameters, which keeps them positive. These are lengths there.
MAX_STEP_SIZE = 1.5
FINITE_DIFFERENCE_STEP = 1e-5


class Likelihood(Protocol):
    """A dataclass of positive parameters. Both methods give a part of ln L, then its derivative by each parameter."""

    @staticmethod
    def count_terms(x: np.ndarray, *parameters: float) -> list[np.ndarray]:
        """The part that depends on ``repeat_orders`` alone. It holds the gamma functions, which Spark lacks."""

    @staticmethod
    def buyer_terms(*parameters: Column) -> list[Column]:
        """The rest, as expressions on a buyer's row."""


Model = TypeVar("Model", bound=Likelihood)


@dataclass(frozen=True)
class Fit(Generic[Model]):
    """The outcome of a fit. ``model`` and ``loss`` are None if no buyer has a repeat order."""

    family: type[Model]
    buyers: int
    model: Model | None = None
    loss: float | None = None
    converged: bool = False
    passes: int = 0

    @property
    def parameters(self) -> dict[str, float | None]:
        """The fitted values by name."""
        return (
            asdict(self.model)
            if self.model
            else {field.name: None for field in fields(self.family)}
        )

    def figures(self) -> dict[str, Any]:
        """Everything that is worth keeping on record."""
        outcome = {
            "loss": self.loss,
            "converged": self.converged,
            "passes": self.passes,
        }
        return {"buyers": self.buyers, **self.parameters, **outcome}


def log_gamma(values: np.ndarray | float) -> np.ndarray:
    """ln Γ of positive values."""
    return np.vectorize(math.lgamma, otypes=[float])(values)


def digamma(values: np.ndarray | float) -> np.ndarray:
    """The derivative of ``log_gamma``: the asymptotic series ten steps further on, and the recurrence back."""
    far = values + 10
    series = np.polyval([-1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12, 0], far**-2.0)
    return (
        np.log(far)
        - 0.5 / far
        + series
        - sum(1 / (values + step) for step in range(10))
    )


def fit_likelihood(
    family: type[Model], buyers: DataFrame, penalizer: float = PENALIZER
) -> Fit[Model]:
    """Minimise ``-mean(ln L) + penalizer * sum(parameter ** 2)`` over a stored table of buyers.

    Only sums come back from the cluster, and once the tally of order counts. That is short: it takes
    n(n + 1)/2 orders to have n different counts.
    """
    tally = buyers.groupBy("repeat_orders").count().collect()
    order_counts, weights = np.array(sorted(tally), dtype=float).reshape(-1, 2).T
    size = int(weights.sum())
    if not order_counts.any():
        return Fit(family, size)

    buyers = buyers.coalesce(
        choose_task_count(buyers.sparkSession, size, *BUYERS_PER_TASK)
    )
    dimensions = len(fields(family))
    terms = family.buyer_terms(*[F.col("point")[index] for index in range(dimensions)])
    mean_terms = F.array(*[F.avg(term) for term in terms])

    def evaluate(log_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.exp(log_points)
        probed = buyers.select(
            "*", F.posexplode(array_literal(points)).alias("probe", "point")
        )
        means = np.array(
            [
                row[1]
                for row in sorted(probed.groupBy("probe").agg(mean_terms).collect())
            ]
        )
        means += [
            [
                (term * weights).sum() / size
                for term in family.count_terms(order_counts, *at)
            ]
            for at in points
        ]
        losses = penalizer * (points**2).sum(axis=1) - means[:, 0]
        return losses, (2 * penalizer * points - means[:, 1:]) * points

    best, loss, converged, passes = _minimise(evaluate, np.zeros(dimensions))
    if not converged:
        log.warning("%s has not converged after %d passes", family.__name__, passes)
    return Fit(family, size, family(*np.exp(best).tolist()), loss, converged, passes)


def _minimise(
    evaluate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], start: np.ndarray
) -> tuple[np.ndarray, float, bool, int]:
    """Damped Newton descent. Each pass also probes the gradient along every axis to learn the curvature."""
    probes = np.vstack(
        [np.zeros_like(start), FINITE_DIFFERENCE_STEP * np.eye(len(start))]
    )
    best = start
    loss = math.inf
    slope = math.inf
    step = np.zeros_like(start)
    stalled = 0
    for passes in range(1, MOST_PASSES + 1):
        losses, gradients = evaluate(best + step + probes)
        gain, gradient = loss - losses[0], gradients[0]
        stalled = 0 if gain > LOSS_TOLERANCE else stalled + 1
        accepted = gain > -LOSS_TOLERANCE
        if accepted:
            best = best + step
            loss = float(losses[0])
            slope = np.abs(gradient).max()
        if slope < (
            FLAT_GRADIENT_THRESHOLD
            if stalled >= MAX_STALLED_PASSES
            else GRADIENT_TOLERANCE
        ):
            return best, loss, True, passes
        if not accepted:
            step = step / 3
            continue
        hessian = (gradients[1:] - gradient) / FINITE_DIFFERENCE_STEP
        curvatures, axes = np.linalg.eigh((hessian + hessian.T) / 2)
        # Absolute curvatures make the step go downhill even where the loss is not convex.
        along_axes = -(axes.T @ gradient) / np.maximum(
            np.abs(curvatures), GRADIENT_TOLERANCE
        )
        step = axes @ np.clip(along_axes, -MAX_STEP_SIZE, MAX_STEP_SIZE)
    return best, loss, False, MOST_PASSES

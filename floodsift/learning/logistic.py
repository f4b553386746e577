"""L2-regularized logistic regression using Newton's method, with one Spark aggregation per iteration.

Flow features are heavy-tailed and nearly collinear, so Spark ML's L-BFGS needs hundreds of scans, and
more as the data grows. With a few dozen features the Hessian is cheap, and about eight scans suffice.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodsift.functions.sql import constant_array, literal, to_aliased_columns

MAX_ITERATIONS = 1000

# Stop when the predicted decrease from another step is below this fraction of the objective.
_TOLERANCE = 1e-5

# Line search multipliers, all evaluated in one scan. Far from the minimum, the unit Newton step is too short.
_STEP_LENGTHS = (0.5, 1.0, 2.0, 4.0)

# Blocks of this size stay in the CPU cache while all step lengths are evaluated.
_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights for standardized features, with each feature's mean and scale."""

    means: list[float]
    scales: list[float]
    weights: list[float]
    intercept: float

    def probability(self, values: str) -> str:
        """Return a SQL expression for the probability of label 1, given a feature array."""
        means = constant_array(self.means, "DOUBLE")
        coefficients = constant_array(
            np.divide(self.weights, self.scales).tolist(), "DOUBLE"
        )
        terms = f"transform({values}, (value, place) -> (value - {means}[place]) * {coefficients}[place])"
        margin = f"aggregate({terms}, {literal(self.intercept)}, (total, term) -> total + term)"
        return f"1 / (1 + exp(-nanvl({margin}, 0D)))"


def _make_partition_aggregator(
    candidates: np.ndarray, means: np.ndarray, scales: np.ndarray
):
    """Build a ``mapInArrow`` function that sums the loss, gradient and Hessian for each candidate weight vector."""
    num_candidates, dim = candidates.shape

    def aggregate_partition(batches):
        sums = np.zeros((num_candidates, 1 + dim + dim * dim))
        blocks = (
            batch[start : start + _BLOCK_ROWS]
            for batch in batches
            for start in range(0, len(batch), _BLOCK_ROWS)
        )
        for block in blocks:
            values = block["features"].flatten().to_numpy().reshape(-1, dim - 1)
            design_matrix = np.column_stack(
                [(values - means) / scales, np.ones(len(values))]
            )
            labels = block["class_index"].to_numpy()
            sample_weights = block["copies"].to_numpy()
            for acc, margins in zip(sums, candidates @ design_matrix.T):
                softplus = np.logaddexp(0, margins)
                acc[0] += sample_weights @ (softplus - labels * margins)
                acc[1 : 1 + dim] += (
                    sample_weights * (np.exp(margins - softplus) - labels)
                ) @ design_matrix
                # NumPy exploits the symmetry of X.T @ X and computes only half of the product.
                weighted = (
                    design_matrix
                    * np.sqrt(sample_weights * np.exp(margins - 2 * softplus))[:, None]
                )
                acc[1 + dim :] += (weighted.T @ weighted).ravel()
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["place", "amount"])

    return aggregate_partition


@dataclass(frozen=True)
class _Point:
    """A weight vector (intercept last) with its objective value, gradient and Hessian."""

    weights: np.ndarray
    objective: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def with_penalty(cls, weights: np.ndarray, sums: np.ndarray) -> "_Point":
        (loss,), gradient, hessian = np.split(sums, [1, 1 + weights.size])
        penalty_mask = np.append(np.ones(weights.size - 1), 0)
        penalized_hessian = hessian.reshape(weights.size, -1) + np.diag(penalty_mask)
        return cls(
            weights,
            loss + penalty_mask @ weights**2 / 2,
            gradient + penalty_mask * weights,
            penalized_hessian,
        )


def fit_logistic(
    train_df: DataFrame, means: list[float], scales: list[float]
) -> LogisticModel:
    """Minimize total log loss plus half the squared L2 norm of the weights over ``(features, class_index, copies)``."""

    def find_best_point(candidates: np.ndarray) -> _Point:
        aggregator = _make_partition_aggregator(
            candidates, np.array(means), np.array(scales)
        )
        grouped = train_df.mapInArrow(
            aggregator, "place BIGINT, amount DOUBLE"
        ).groupBy("place")
        sums = (
            grouped.agg(*to_aliased_columns(amount="sum(amount)"))
            .toArrow()
            .sort_by("place")["amount"]
            .to_numpy()
        )
        points = map(_Point.with_penalty, candidates, sums.reshape(len(candidates), -1))
        return min(points, key=lambda point: point.objective)

    current = find_best_point(np.zeros((1, len(means) + 1)))
    damping = 1.0
    for _ in range(MAX_ITERATIONS):
        step = -damping * np.linalg.lstsq(current.hessian, current.gradient)[0]
        if -current.gradient @ step / 2 <= _TOLERANCE * max(current.objective, 1):
            break
        proposed = find_best_point(current.weights + np.outer(_STEP_LENGTHS, step))
        current, damping = (
            (proposed, 1.0)
            if proposed.objective < current.objective
            else (current, damping / 16)
        )
    *weights, intercept = current.weights.tolist()
    return LogisticModel(means, scales, weights, intercept)

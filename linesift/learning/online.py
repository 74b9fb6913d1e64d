"""Online Bayesian logistic regression with batch updates and a forgetting factor.

The model state is a Gaussian posterior over the coefficients. Each update uses it as the prior and
finds the MAP estimate given the new batch (a Laplace approximation), so earlier cases need not be
stored. Forgetting increases the posterior variance, which lets the model adapt to concept drift.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linesift.learning.features import OWN_DAY_TRAITS
from linesift.learning.linear import LinearModel

logger = logging.getLogger(__name__)

# Before any labels arrive, the score depends only on the flagged share and upload-heavy density.
_INITIAL_INTERCEPT = -3.0
_INITIAL_WEIGHTS = {"flagged_share": 1.0, "heavy_density": 0.75}

_TERMS = ["1d", *OWN_DAY_TRAITS]
_MIN_PRECISION = np.eye(len(_TERMS))
_MAX_NEWTON_STEPS = 40
_MAX_STEP_SIZE = 1.5
_STEP_TOLERANCE = 0.25


@dataclass(frozen=True)
class Belief:
    """A Gaussian posterior over the intercept and weights: MAP estimate and precision matrix."""

    coefficients: np.ndarray
    precision: np.ndarray

    @classmethod
    def initial(cls) -> "Belief":
        """Return a weak prior that approximates the ratio rule."""
        weights = [_INITIAL_WEIGHTS.get(feature, 0.0) for feature in OWN_DAY_TRAITS]
        return cls(np.array([_INITIAL_INTERCEPT, *weights]), _MIN_PRECISION)

    def model(self) -> LinearModel:
        """Return a linear model with the MAP coefficients."""
        intercept, *weights = self.coefficients.tolist()
        return LinearModel(intercept, dict(zip(OWN_DAY_TRAITS, weights)))

    def faded(self, forgetting_factor: float) -> "Belief":
        """Return a copy with the same coefficients and precision decayed towards its minimum."""
        precision = (
            forgetting_factor * self.precision
            + (1 - forgetting_factor) * _MIN_PRECISION
        )
        return Belief(self.coefficients, precision)

    def updated(self, examples: DataFrame) -> "Belief":
        """Return the posterior given a non-empty batch of daily features with a `positive` label.

        Each Newton step runs one aggregation. The step size is clipped so that a confident but
        stale model does not overshoot.
        """
        posterior = self
        for _ in range(_MAX_NEWTON_STEPS):
            gradient, neg_hessian = _gradient_and_neg_hessian(
                examples, posterior.coefficients
            )
            precision = self.precision + neg_hessian
            penalty_gradient = self.precision @ (
                posterior.coefficients - self.coefficients
            )
            step = np.linalg.solve(precision, gradient - penalty_gradient)
            step_norm = np.linalg.norm(step)
            posterior = Belief(
                posterior.coefficients + step / max(1, step_norm / _MAX_STEP_SIZE),
                precision,
            )
            if step_norm < _STEP_TOLERANCE:
                break
        else:
            logger.warning(
                "the online model has not settled after %d steps", _MAX_NEWTON_STEPS
            )
        return posterior


def _gradient_and_neg_hessian(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and negative Hessian of the log-likelihood over the examples."""
    gradient_exprs = [f"(double(positive) - p) * {term}" for term in _TERMS]
    neg_hessian_exprs = [f"p * (1 - p) * {x} * {y}" for x in _TERMS for y in _TERMS]
    vector = array_to_vector(
        expr(f"array({', '.join(gradient_exprs + neg_hessian_exprs)})")
    )
    # Pass the coefficients as an array so Spark can reuse its generated code across steps.
    weights = ", ".join(f"double('{weight}')" for weight in coefficients.tolist())
    products = (
        f"zip_with(array({weights}), array({', '.join(_TERMS)}), (w, term) -> w * term)"
    )
    probability = expr(
        f"1 / (1 + exp(-aggregate({products}, 0d, (total, part) -> total + part)))"
    )
    (total,) = examples.withColumn("p", probability).agg(Summarizer.sum(vector)).first()
    derivatives = total.toArray().reshape(-1, len(_TERMS))
    return derivatives[0], derivatives[1:]

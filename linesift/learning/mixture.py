"""Unsupervised Gaussian mixture that separates typical and upload-heavy traffic ratios.

Spark aggregates the log ratios into a fine-grained histogram of moments in one pass. The range of
a double bounds it at 150,000 bins, and a few thousand is typical. This makes it cheap to run the
many expectation-maximization (EM) initializations needed to avoid local optima.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, ln, var_pop

from linesift.operators.streaks import with_ratio_flag
from linesift.sources.tables import Tables
from linesift.storage.formats import empty_dataframe

logger = logging.getLogger(__name__)

MIN_SD = 0.05

_SCHEMA = (
    "component int, observations bigint, weight double, log_mean double, log_sd double"
)
_BIN_WIDTH = 0.01
_MAX_STEPS = 1000
_TOLERANCE = 1e-7
_INITIAL_QUANTILES = (0.0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1.0)


@dataclass(frozen=True)
class Mixture:
    """A fitted two-component Gaussian mixture and its mean log-likelihood."""

    weights: np.ndarray
    means: np.ndarray
    sds: np.ndarray
    log_likelihood: float
    settled: bool


def _run_em(
    bin_weights: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    init_mask: np.ndarray,
) -> Mixture:
    """Run EM, initially assigning the bins in `init_mask` to the first component."""
    responsibilities = np.clip(np.stack([init_mask, ~init_mask]), 1e-12, None)
    prev_log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        mass = responsibilities * bin_weights + np.finfo(float).tiny
        weights = mass.sum(axis=1, keepdims=True)
        component_means = (mass * means).sum(axis=1, keepdims=True) / weights
        sq_deviations = variances + (means - component_means) ** 2
        sds = np.maximum(
            np.sqrt((mass * sq_deviations).sum(axis=1, keepdims=True) / weights), MIN_SD
        )

        log_joint = np.log(weights / (sds * np.sqrt(2 * np.pi))) - sq_deviations / (
            2 * sds**2
        )
        log_marginal = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_marginal)
        log_likelihood = bin_weights @ log_marginal
        if converged := log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
    weights = weights.ravel() / weights.sum()
    return Mixture(
        weights, component_means.ravel(), sds.ravel(), log_likelihood, converged
    )


def fit_histogram(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> Mixture:
    """Return the highest-likelihood mixture for bins sorted in ascending order. Tries three kinds
    of initialization: lower vs. upper bins, a narrow peak vs. the rest, and middle vs. tails.
    """
    bin_weights = counts / counts.sum()
    quantiles = np.quantile(
        means, _INITIAL_QUANTILES, weights=counts, method="inverted_cdf"
    )
    top_bin_means = means[np.argsort(counts)[-3:]]
    init_masks = [
        *[means <= cutoff for cutoff in quantiles],
        *[
            np.abs(means - peak) <= MIN_SD
            for peak in (*top_bin_means, means[0], means[-1])
        ],
        *[
            (low <= means) & (means <= high)
            for low, high in zip(quantiles[1:4], quantiles[-2::-1])
        ],
    ]
    fits = (_run_em(bin_weights, means, variances, mask) for mask in init_masks)
    best = max(fits, key=lambda fit: fit.log_likelihood)
    if not best.settled:
        logger.warning("the mixture has not settled after %d steps", _MAX_STEPS)
    return best


def fit_ratio_mixture(session_hours: DataFrame) -> DataFrame:
    """The two components, the lower first, of the log ratios of session-hours with bytes in both
    directions. There are no rows without two distinct ratios."""
    spark = session_hours.sparkSession
    bidirectional = with_ratio_flag(session_hours).filter("up_tx > 0 AND down_tx > 0")
    log_ratios = bidirectional.select(ln("up_down_ratio").alias("value")).filter(
        F.abs("value") < np.inf
    )
    histogram = log_ratios.groupBy(floor(col("value") / _BIN_WIDTH)).agg(
        count("*"), avg("value"), var_pop("value")
    )
    bins = np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 4)
    _, counts, means, variances = bins.T
    if len(bins) < 2 and not variances.any():
        return empty_dataframe(spark, _SCHEMA)

    mixture = fit_histogram(counts, means, variances)
    order = np.argsort(mixture.means)
    components = {
        "component": [0, 1],
        "observations": [int(counts.sum())] * 2,
        "weight": mixture.weights[order],
        "log_mean": mixture.means[order],
        "log_sd": mixture.sds[order],
    }
    return spark.createDataFrame(pa.table(components), _SCHEMA)


def ratio_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component log-normal mixture to the upload ratios."""
    return fit_ratio_mixture(Tables(spark, data_dir).session_hours())

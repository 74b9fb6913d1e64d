"""Unsupervised outlier scoring to rank subscriber-days as potential intrusions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, expr

from linesift.learning.features import day_traits
from linesift.learning.linear import LinearModel
from linesift.operators.cases import SUBSCRIBER_DAY_KEY
from linesift.sources.tables import Tables
from linesift.storage.workspace import materialize

# Features that are near zero on a normal day and rise together during an intrusion.
OUTLIER_FEATURES = [
    "heavy_volume",
    "heavy_session_volume",
    "heavy_density",
    "unusual_heavy_hours",
    "ratio_swing",
]


def fit_outlier_axis(features: DataFrame) -> LinearModel:
    """Fit the first principal component of the standardized outlier features.

    The model's margin is a day's signed distance from the mean along that component, oriented
    towards higher feature values. An unsigned distance would rank unusually quiet days as high.
    """
    covariance_exprs = [
        f"covar_pop({x}, {y})" for x in OUTLIER_FEATURES for y in OUTLIER_FEATURES
    ]
    moments = features.agg(
        array(*map(avg, OUTLIER_FEATURES)), array(*map(expr, covariance_exprs))
    )
    means, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments.first()
    )
    covariance = covariance.reshape(len(means), len(means))

    stddevs = np.sqrt(np.diag(covariance))
    stddevs[stddevs == 0] = 1.0
    component = np.linalg.eigh(covariance / np.outer(stddevs, stddevs)).eigenvectors[
        :, -1
    ]
    weights = (component if component.sum() >= 0 else -component) / stddevs
    return LinearModel(
        -float(weights @ means), dict(zip(OUTLIER_FEATURES, weights.tolist()))
    )


def unlabelled_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an `outlier_score` per subscriber-day, fitted on traffic alone; 0 is average."""
    features = day_traits(Tables(spark, data_dir).session_hours())
    features = materialize(
        features.select(*SUBSCRIBER_DAY_KEY, "session_hours", *OUTLIER_FEATURES),
        "day-traits",
    )
    score = fit_outlier_axis(features).margin()
    return features.select(
        *SUBSCRIBER_DAY_KEY, "session_hours", score.alias("outlier_score")
    )

"""Binary classifier trained on analyst verdicts to separate intrusions from benign uploads."""

import logging
import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from linesift.learning import HOLDOUT_FROM
from linesift.learning.features import CONTEXT_TRAITS, OWN_DAY_TRAITS, day_traits
from linesift.learning.linear import LinearModel
from linesift.operators.cases import SUBSCRIBER_DAY_KEY, labelled_cases
from linesift.sources.tables import Tables
from linesift.storage.workspace import materialize, output_folder, write_output

logger = logging.getLogger(__name__)

FEATURE_COLUMNS = [*OWN_DAY_TRAITS, *CONTEXT_TRAITS]

# L2 penalty strength as an equivalent number of cases, so it decays as the training set grows.
_REGULARIZATION_CASES = 4


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    is_positive = col("positive")
    return tuple(examples.agg(count_if(is_positive), count_if(~is_positive)).first())


def train_classifier(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression on daily features, using `positive` as the label.

    If either class is missing, fall back to an intercept-only model that predicts the
    Laplace-smoothed positive rate.
    """
    positives, negatives = _count_labels(examples)
    if not (positives and negatives):
        return LinearModel(
            math.log((positives + 1) / (negatives + 1)),
            dict.fromkeys(FEATURE_COLUMNS, 0.0),
        )
    vectors = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(examples)
    estimator = LogisticRegression(
        regParam=_REGULARIZATION_CASES / (positives + negatives), tol=1e-3
    )
    model = estimator.fit(vectors.withColumn("label", col("positive").cast("double")))
    return LinearModel(
        model.intercept,
        dict(zip(FEATURE_COLUMNS, model.coefficients.toArray().tolist())),
    )


def score_days(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return the predicted probability of compromise for each subscriber-day."""
    return features.select(
        *SUBSCRIBER_DAY_KEY, "session_hours", model.probability().alias("probability")
    )


def evaluate(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row with the case count, positive count, ROC AUC (null if either class is
    missing) and Brier score."""
    predictions = examples.select(
        model.probability().alias("probability"),
        col("positive").cast("double").alias("label"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(predictions) if all(_count_labels(examples)) else None
    return predictions.agg(
        count("*").alias("cases"),
        expr("count_if(label = 1) AS positives"),
        lit(roc_auc).cast("double").alias("roc_auc"),
        expr("avg(pow(probability - label, 2)) AS brier_score"),
    )


def compromise_day_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Train on cases before `holdout_from` and score all subscriber-days from that date onward.

    Writes two outputs: `model`, for use with `LinearModel.load` and `score_days` without
    retraining, and `holdout_quality`, the evaluation metrics on the holdout cases.
    """
    tables = Tables(spark, data_dir)
    features = materialize(day_traits(tables.session_hours()), "day-traits")
    examples = features.join(
        labelled_cases(tables["case_verdicts"]), SUBSCRIBER_DAY_KEY
    )
    examples = materialize(examples, "examples")
    is_holdout = col("session_day") >= holdout_from

    model = train_classifier(examples.filter(~is_holdout))
    folder = output_folder(spark, output_dir, "classifier")
    model.save(folder)
    metrics = write_output(
        evaluate(examples.filter(is_holdout), model), folder, "holdout_quality"
    )
    logger.info("quality on held-out cases: %s", metrics.first().asDict())
    return score_days(features.filter(is_holdout), model)

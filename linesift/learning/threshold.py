"""Tune the ratio threshold by grid search on analyst verdicts instead of setting it manually."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    max_by,
    struct,
    try_divide,
)

from linesift.functions.aggregates import sum_if
from linesift.functions.clock import session_day
from linesift.functions.counts import exceeds_threshold
from linesift.functions.generators import explode_literals
from linesift.learning import HOLDOUT_FROM
from linesift.operators.cases import SUBSCRIBER_DAY_KEY, labelled_cases
from linesift.operators.streaks import with_ratio_flag
from linesift.rules import DEFAULT_RULE
from linesift.sources.tables import Tables

# Candidate index k corresponds to the threshold k / 1000.
_NUM_CANDIDATES = 5000
_CANDIDATES_PER_UNIT = 1000


def _count_candidates_below(ratio: Column) -> Column:
    """Count the candidate thresholds strictly below `ratio`, comparing the nearest one exactly."""
    nearest = floor(least(ratio * _CANDIDATES_PER_UNIT, lit(_NUM_CANDIDATES)) + 0.5)
    return nearest - (ratio <= nearest / _CANDIDATES_PER_UNIT).cast("int")


def find_best_threshold(
    session_hours: DataFrame, cases: DataFrame, holdout_from: date
) -> DataFrame:
    """Return one row with the smallest threshold that maximizes training F1, along with the
    holdout F1 of that threshold and of the default.

    A case is predicted positive if its peak daily ratio exceeds the threshold. Cases are bucketed
    by the number of candidates they exceed, so a cumulative sum over a few thousand buckets
    evaluates all candidates at once.
    """
    upload_hours = with_ratio_flag(session_hours).filter(
        exceeds_threshold(col("up_down_ratio"), 0)
    )
    daily_peaks = upload_hours.groupBy(
        "id_subscriber", session_day().alias("session_day")
    ).agg(_count_candidates_below(F.max("up_down_ratio")).alias("candidate"))
    counts = (
        cases.join(daily_peaks, SUBSCRIBER_DAY_KEY, "left")
        .fillna({"candidate": 0})
        .groupBy((col("session_day") < holdout_from).alias("training"), "candidate")
        .agg(count("*").alias("cases"), count_if("positive").alias("positives"))
    )
    grid = cases.sparkSession.range(_NUM_CANDIDATES + 1, numPartitions=1).toDF(
        "candidate"
    )
    grid = grid.withColumn("training", explode_literals([True, False]))

    split_window = Window.partitionBy("training")
    running_window = split_window.orderBy(desc("candidate"))
    case_count = F.sum("cases")
    positive_count = F.sum("positives")
    f1 = try_divide(
        2 * positive_count.over(running_window),
        case_count.over(running_window) + positive_count.over(split_window),
    )
    metrics = grid.join(counts, ["training", "candidate"], "left")
    metrics = metrics.withColumns(
        {"f1": f1, "cases": case_count.over(split_window)}
    ).fillna(0)

    is_training = col("training")
    threshold = (col("candidate") / _CANDIDATES_PER_UNIT).alias("threshold")
    candidates = metrics.filter("candidate > 0").groupBy(threshold)
    candidates = candidates.agg(
        sum_if(is_training, "cases").alias("train_cases"),
        sum_if(~is_training, "cases").alias("test_cases"),
        sum_if(is_training, "f1").alias("train_f1"),
        sum_if(~is_training, "f1").alias("test_f1"),
    )
    return candidates.agg(
        max_by(struct("*"), struct("train_f1", -col("threshold"))).alias("best"),
        sum_if(col("threshold") == DEFAULT_RULE.threshold, "test_f1").alias(
            "default_test_f1"
        ),
    ).select("best.*", "default_test_f1")


def learn_ratio_threshold(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Tune the threshold over [0.001, 5] on the training set and evaluate it on the holdout set."""
    tables = Tables(spark, data_dir)
    cases = labelled_cases(tables["case_verdicts"])
    return find_best_threshold(tables.session_hours(), cases, holdout_from)

"""Analyses for tuning the ratio threshold and the minimum streak length."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linesift.functions.aggregates import sum_if, sum_columns
from linesift.functions.clock import hour_start, session_day
from linesift.functions.generators import explode_literals
from linesift.operators.cases import SUBSCRIBER_DAY_KEY, labelled_cases
from linesift.operators.clipping import sigma_clip
from linesift.operators.rollup import SESSION_HOUR
from linesift.operators.streaks import with_ratio_flag, hour_edges, with_streaks
from linesift.rules import DEFAULT_RULE, SUSTAINED_RULE, Rule
from linesift.sources.tables import Tables

SWEPT_THRESHOLDS = (0.8, 0.924, 0.95, 1.0, 2.0)
SWEPT_STREAKS = (1, 2, 3, 6)

_BINS_PER_UNIT = 20
_TOP_BIN_FROM = 2


def _flagged_hours_by_threshold(
    session_hours: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute streaks over subscriber-hours with a flagged row, for all thresholds in one pass.

    Each output row has a threshold and the count and traffic of the rows flagged at that threshold.
    """

    def flagged_totals(threshold: float) -> Column:
        flagged = Rule(threshold).flags()
        return struct(
            lit(float(threshold)).alias("threshold"),
            count_if(flagged).alias("flagged"),
            sum_if(flagged, "traffic").alias("flagged_traffic"),
        )

    edges = hour_edges(
        session_hours, array(*map(flagged_totals, thresholds)).alias("tallies")
    )
    flagged_hours = edges.select("*", inline("tallies")).filter("flagged > 0")
    return with_streaks(flagged_hours, col("threshold"), per=["threshold"])


def sweep_rules(
    session_hours: DataFrame, thresholds: Sequence[float], min_streaks: Sequence[int]
) -> DataFrame:
    """The session-hours, subscribers and traffic reported under each combination of settings."""
    grid_keys = ["threshold", "min_streak"]
    needs_no_streak = col("min_streak") <= 1
    alert_count = when(needs_no_streak, col("flagged")).otherwise(1)
    opening_traffic = expr("opening.up_tx + opening.down_tx")
    alert_traffic = when(needs_no_streak, col("flagged_traffic")).otherwise(
        opening_traffic
    )
    totals = (
        _flagged_hours_by_threshold(session_hours, thresholds)
        .withColumn("min_streak", explode_literals(min_streaks))
        .filter(needs_no_streak | (col("streak") >= col("min_streak")))
        .groupBy(grid_keys)
        .agg(
            F.sum(alert_count).alias("session_hours"),
            count_distinct("id_subscriber").alias("subscribers"),
            F.sum(alert_traffic).alias("traffic"),
        )
    )
    param_grid = session_hours.sparkSession.range(1, numPartitions=1)
    param_grid = param_grid.select(
        explode_literals(map(float, thresholds)).alias("threshold")
    )
    param_grid = param_grid.withColumn("min_streak", explode_literals(min_streaks))
    return param_grid.join(totals, grid_keys, "left").fillna(0)


def threshold_streak_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each combination of threshold and minimum streak would raise."""
    return sweep_rules(
        Tables(spark, data_dir).session_hours(), SWEPT_THRESHOLDS, SWEPT_STREAKS
    )


def evaluate_rules(
    session_hours: DataFrame, cases: DataFrame, rules: Mapping[str, Rule]
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall.

    A case is predicted positive if the rule fires for that subscriber on that day.
    """
    hours = _flagged_hours_by_threshold(
        session_hours, sorted({rule.threshold for rule in rules.values()})
    )
    streak_length = greatest("streak", lit(1))
    predictions = [
        bool_or(
            (col("threshold") == rule.threshold) & (streak_length >= rule.min_streak)
        )
        for rule in rules.values()
    ]
    days = hours.groupBy("id_subscriber", session_day().alias("session_day"))
    scored = cases.join(
        days.agg(array(*predictions).alias("fires")), SUBSCRIBER_DAY_KEY, "left"
    )

    def confusion_matrix(index: int, name: str) -> Column:
        predicted = coalesce(col("fires")[index], lit(False))
        actual = col("positive")
        true_positives = count_if(predicted & actual)
        return struct(
            lit(name).alias("rule_name"),
            true_positives.alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & actual).alias("false_negatives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
            try_divide(true_positives, count_if(predicted)).alias("precision_score"),
            try_divide(true_positives, count_if(actual)).alias("recall_score"),
        )

    matrices = array(
        *[confusion_matrix(index, name) for index, name in enumerate(rules)]
    )
    return scored.agg(matrices.alias("matrices")).select(inline("matrices"))


def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default and sustained rules against the analysts' verdicts."""
    tables = Tables(spark, data_dir)
    rules = {"default": DEFAULT_RULE, "sustained": SUSTAINED_RULE}
    return evaluate_rules(
        tables.session_hours(), labelled_cases(tables["case_verdicts"]), rules
    )


def bin_ratios(session_hours: DataFrame) -> DataFrame:
    """Build a histogram of ratios per switch, with a bin width of 0.05.

    Negative ratios go to bin -1, and ratios of 2 or more go to bin 40. share_from_here is the
    fraction of the switch's session-hours in this bin or a higher one.
    """
    ratio = col("up_down_ratio")
    capped_bin = floor(least(ratio, lit(_TOP_BIN_FROM)) * _BINS_PER_UNIT)
    ratio_bin = when(ratio < 0, -1).otherwise(capped_bin).cast("int")
    bins = with_ratio_flag(session_hours).groupBy(
        "id_psx", ratio_bin.alias("ratio_bin")
    )
    bins = bins.agg(count("*").alias("session_hours"), *sum_columns("traffic"))
    switch_window = Window.partitionBy("id_psx")
    count_sum = F.sum("session_hours")
    cumulative_count = count_sum.over(switch_window.orderBy(desc("ratio_bin")))
    return bins.withColumn(
        "share_from_here", cumulative_count / count_sum.over(switch_window)
    )


def ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of upload ratios per switch, to help choose a threshold."""
    return bin_ratios(Tables(spark, data_dir).session_hours())


def compute_switch_thresholds(
    session_hours: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Sigma-clips each switch's ratios, taking only session-hours with bytes in both directions."""
    bidirectional = with_ratio_flag(session_hours).filter("up_tx > 0 AND down_tx > 0")
    return sigma_clip(bidirectional, "id_psx", "up_down_ratio", num_stddevs).selectExpr(
        "id_psx",
        "size AS ratios",
        "kept",
        "steps AS rounds",
        "centre AS mean_ratio",
        "limit AS threshold",
    )


def clipped_switch_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ratio threshold per switch: three standard deviations above the mean ratio,
    after iteratively removing outliers."""
    return compute_switch_thresholds(Tables(spark, data_dir).session_hours())


def draw_stratified_sample(
    session_hours: DataFrame,
    rule: Rule = DEFAULT_RULE,
    sample_size: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Draws session-hours evenly and without replacement from each switch and flag value.

    The draw takes the lowest hashes of the key, so it depends on the seed and the data but not on
    row order. weight is the number of session-hours for which a drawn one stands.
    """
    stratum_keys = ["id_psx", "hacked"]
    flagged = with_ratio_flag(session_hours, rule)
    key_hash = xxhash64(lit(seed), *SESSION_HOUR)
    row_num = row_number().over(
        Window.partitionBy(stratum_keys).orderBy(key_hash, *SESSION_HOUR)
    )
    sampled = flagged.withColumn("draw_no", row_num).filter(
        col("draw_no") <= sample_size
    )
    stratum_sizes = flagged.groupBy(stratum_keys).agg(count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "draw_no",
        "id_subscriber",
        hour_start().alias("hour_start"),
        "id_session",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(sample_size))).alias("weight"),
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weighted random sample of 25 flagged and 25 unflagged session-hours per switch, for
    analysts to label."""
    return draw_stratified_sample(Tables(spark, data_dir).session_hours())

"""Detectors that compare a subscriber with its own history or with its peers.

All except the peer comparison take the output of `rollup.aggregate_subscriber_hours`, which has at
most one row per subscriber and clock hour. Their window partitions are therefore bounded by the
time range rather than by traffic volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from linesift.functions.aggregates import sum_columns
from linesift.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, hour_start
from linesift.functions.counts import upload_ratio
from linesift.operators.attribution import build_owner_lookup
from linesift.operators.joins import skew_join
from linesift.operators.quantiles import medians
from linesift.operators.rollup import aggregate_subscriber_hours
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables
from linesift.storage.workspace import materialize

EXCESS_LIMIT_BYTES = 5_000_000

# Relative tolerance within which split gains are tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-13

_ALARM_TYPE = "struct<hour_no: int, excess: double, since: int>"
_CUSUM_STATE_TYPE = f"struct<balance: double, since: int, alarms: array<{_ALARM_TYPE}>>"


def _subscriber_window() -> WindowSpec:
    return Window.partitionBy("id_subscriber").orderBy("hour_no")


def _load_subscriber_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_subscriber_hours(Tables(spark, data_dir).clean_records())


def compute_rolling_day_totals(
    subscriber_hours: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compute rolling totals and the rule's flag over each active hour and the 23 before it."""
    day_window = _subscriber_window().rangeBetween(1 - HOURS_PER_DAY, Window.currentRow)
    totals = subscriber_hours.select(
        "id_subscriber",
        hour_start().alias("hour_start"),
        count("*").over(day_window).alias("active_hours"),
        F.sum("up_tx").over(day_window).alias("up_24h"),
        F.sum("down_tx").over(day_window).alias("down_24h"),
    )
    up, down = col("up_24h"), col("down_24h")
    return totals.withColumns(
        {"ratio_24h": upload_ratio(up, down), "hacked": rule.flags(up, down)}
    )


def rolling_day_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ratio rule over each subscriber's trailing 24 hours to smooth out brief spikes."""
    return compute_rolling_day_totals(_load_subscriber_hours(spark, data_dir))


def compute_rolling_z_scores(
    subscriber_hours: DataFrame, lookback: int = HOURS_PER_WEEK
) -> DataFrame:
    """Compute each hour's upload z-score against the active hours in the preceding `lookback`."""
    baseline_window = _subscriber_window().rangeBetween(-lookback, -1)
    baselines = subscriber_hours.select(
        "id_subscriber",
        hour_start().alias("hour_start"),
        "up_tx",
        count("*").over(baseline_window).alias("baseline_hours"),
        avg("up_tx").over(baseline_window).alias("baseline_mean"),
        stddev_samp("up_tx").over(baseline_window).alias("baseline_sd"),
    )
    return baselines.withColumn(
        "z_score", expr("try_divide(up_tx - baseline_mean, baseline_sd)")
    )


def upload_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's upload with the subscriber's baseline from the previous week."""
    return compute_rolling_z_scores(_load_subscriber_hours(spark, data_dir))


def detect_change_points(
    subscriber_hours: DataFrame, min_segment_size: int = 3
) -> DataFrame:
    """Find the least-squares split of each subscriber's hourly uploads into two constant segments.

    Minimizing the error is equivalent to maximizing the gain, which is computed from running sums.
    The first upload is subtracted from all values so the gain is exactly 0 for a constant series.
    """
    preceding = _subscriber_window().rowsBetween(Window.unboundedPreceding, -1)
    unbounded = _subscriber_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = count("*")
    upload_sum = F.sum("up_tx")
    shifted_sum = F.sum("shifted")
    n_total = row_count.over(unbounded)
    n_before = row_count.over(preceding)
    imbalance = n_total * shifted_sum.over(preceding) - n_before * shifted_sum.over(
        unbounded
    )
    splits = (
        subscriber_hours.withColumn(
            "shifted", col("up_tx") - first("up_tx").over(unbounded)
        )
        .withColumns(
            {
                "hours_before": n_before,
                "hours_after": n_total - n_before,
                "up_before": upload_sum.over(preceding),
                "up_after": upload_sum.over(unbounded) - upload_sum.over(preceding),
                "imbalance": imbalance,
            }
        )
        .filter(least("hours_before", "hours_after") >= min_segment_size)
        .withColumn("gain", expr("abs(imbalance) / sqrt(hours_before * hours_after)"))
    )
    is_best = col("gain") >= F.max("gain").over(unbounded) * (1 - _TIE_TOLERANCE)
    best = splits.withColumn("is_best", is_best).filter("is_best")
    earliest = best.withColumn("place", row_number().over(_subscriber_window())).filter(
        "place = 1"
    )
    return earliest.select(
        "id_subscriber",
        hour_start().alias("change_hour"),
        "hours_before",
        "hours_after",
        expr("up_before / hours_before AS mean_before"),
        expr("up_after / hours_after AS mean_after"),
    )


def upload_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour at which each subscriber's mean upload shifted, a likely time of compromise."""
    return detect_change_points(_load_subscriber_hours(spark, data_dir))


def detect_cusum_alarms(
    subscriber_hours: DataFrame, limit: float = EXCESS_LIMIT_BYTES
) -> DataFrame:
    """Return one row each time a subscriber's cumulative upload minus download exceeds `limit`.

    The cumulative sum (CUSUM) is floored at 0 and resets to 0 after an alarm. Window functions
    cannot express this reset, so each subscriber's hourly totals are folded in time order.
    """

    def update_state(state: Column, hour: Column) -> Column:
        cusum = greatest(state["balance"] + hour["up_tx"] - hour["down_tx"], lit(0.0))
        since = when(state["balance"] == 0, hour["hour_no"]).otherwise(state["since"])
        alarm = struct(hour["hour_no"], cusum, since).cast(_ALARM_TYPE)
        alarm_state = struct(
            lit(0.0), since, array_append(state["alarms"], alarm)
        ).cast(_CUSUM_STATE_TYPE)
        normal_state = struct(cusum, since, state["alarms"]).cast(_CUSUM_STATE_TYPE)
        return when(cusum > limit, alarm_state).otherwise(normal_state)

    histories = subscriber_hours.groupBy("id_subscriber").agg(
        sort_array(collect_list(struct("hour_no", "up_tx", "down_tx"))).alias(
            "history"
        ),
        F.sum(greatest(col("up_tx") - col("down_tx"), lit(0.0))).alias("all_excess"),
    )
    initial_state = expr("struct(0, 0, array())").cast(_CUSUM_STATE_TYPE)
    alarms = aggregate(
        "history", initial_state, update_state, lambda state: state["alarms"]
    )
    return (
        histories.filter(col("all_excess") >= limit)
        .select("id_subscriber", inline(alarms))
        .select(
            "id_subscriber",
            hour_start().alias("hour_start"),
            "excess",
            hour_start("since").alias("building_since"),
        )
    )


def cumulative_excess_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow data exfiltration: cumulative upload exceeds download by over 5,000,000 bytes."""
    return detect_cusum_alarms(_load_subscriber_hours(spark, data_dir))


def compute_peer_deviation(
    records: DataFrame, subscribers: DataFrame, clients: DataFrame
) -> DataFrame:
    """Score each subscriber's total upload in median absolute deviations from its plan's median."""
    plans = build_owner_lookup(subscribers.distinct(), clients.distinct())
    plans = plans.select("id_plan", "id_subscriber").dropna().distinct()
    uploads = records.groupBy("id_subscriber").agg(*sum_columns("up_tx"))
    members = materialize(skew_join(plans, uploads, "id_subscriber"), "plan-members")

    plan_medians = medians(members, "id_plan", "up_tx")
    plan_medians = plan_medians.withColumnsRenamed(
        {"size": "peers", "median": "plan_median"}
    )
    with_median = skew_join(
        members, materialize(plan_medians, "plan-medians"), "id_plan"
    )
    abs_devs = with_median.selectExpr("id_plan", "abs(up_tx - plan_median) AS distance")
    plan_mads = medians(abs_devs, "id_plan", "distance").selectExpr(
        "id_plan", "median AS plan_mad"
    )
    return skew_join(with_median, plan_mads, "id_plan").selectExpr(
        "id_plan",
        "id_subscriber",
        "up_tx",
        "peers",
        "plan_median",
        "plan_mad",
        "try_divide(up_tx - plan_median, plan_mad) AS deviation",
    )


def plan_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's upload with that of its peers on the same tariff plan."""
    tables = Tables(spark, data_dir)
    return compute_peer_deviation(
        tables.clean_records(), tables["subscribers"], tables["client_accounts"]
    )

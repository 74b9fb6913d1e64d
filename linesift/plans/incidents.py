"""From flagged session-hours to incidents: who, since when, for how long and how badly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from linesift.functions.aggregates import sum_if, sum_columns
from linesift.functions.clock import hour_start, session_day
from linesift.functions.generators import explode_range
from linesift.operators.rollup import aggregate_subscriber_hours
from linesift.operators.streaks import (
    assign_episodes,
    with_ratio_flag,
    hour_edges,
    with_streaks,
)
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables


def _if_flagged(col_name: str) -> Column:
    return when(col("hacked"), col(col_name))


def summarize_subscribers(
    session_hours: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Summarize flagged traffic for each subscriber with at least one flagged session-hour."""
    hourly = hour_edges(
        with_ratio_flag(session_hours, rule),
        count("*").alias("session_hours"),
        count_if("hacked").alias("flagged_session_hours"),
        F.min(_if_flagged("turn_on")).alias("first_hacked"),
        F.max(_if_flagged("turn_on")).alias("last_hacked"),
        sum_if(col("hacked"), "traffic").alias("flagged_traffic"),
        F.max(_if_flagged("up_down_ratio")).alias("peak_ratio"),
    )
    by_subscriber = with_streaks(hourly, rule.threshold).groupBy("id_subscriber")
    return by_subscriber.agg(
        *sum_columns("session_hours", "flagged_session_hours"),
        count_distinct(col("first_hacked").cast("date")).alias("flagged_days"),
        F.min("first_hacked").alias("first_hacked"),
        F.max("last_hacked").alias("last_hacked"),
        *sum_columns("flagged_traffic"),
        F.max("peak_ratio").alias("peak_ratio"),
        greatest(F.max("streak"), lit(1)).alias("longest_streak"),
    ).filter("flagged_session_hours > 0")


def compromised_subscriber_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the onset, frequency and volume of flagged traffic per suspicious subscriber."""
    return summarize_subscribers(Tables(spark, data_dir).session_hours())


def summarize_episodes(
    session_hours: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """One row per run of flagged session-hours, single hours included."""
    by_episode = assign_episodes(session_hours, rule).groupBy(
        "id_subscriber",
        hour_start("episode.hour_no").alias("first_hour"),
        "episode.id_session",
        "episode.id_psx",
    )
    return by_episode.agg(
        hour_start(F.max("hour_no")).alias("last_hour"),
        count("*").alias("hours"),
        *sum_columns("up_tx", "down_tx"),
        F.max("up_down_ratio").alias("peak_ratio"),
    )


def compromise_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged hours into incidents with a start, end and traffic volume."""
    return summarize_episodes(Tables(spark, data_dir).session_hours())


def compute_subscriber_streaks(
    subscriber_hours: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Flag subscriber-hours and add each row's streak position and total streak length."""
    hour = col("hour_no")
    subscriber_window = Window.partitionBy("id_subscriber").orderBy(hour)
    run_id = when(col("hacked"), hour - count_if("hacked").over(subscriber_window))
    run_window = Window.partitionBy("id_subscriber", "run_id")
    return (
        with_ratio_flag(subscriber_hours, rule)
        .withColumn("run_id", run_id)
        .select(
            "id_subscriber",
            hour_start().alias("hour_start"),
            "up_tx",
            "down_tx",
            "up_down_ratio",
            "hacked",
            count("run_id").over(run_window.orderBy(hour)).alias("streak"),
            count("run_id").over(run_window).alias("run_hours"),
        )
    )


def subscriber_hour_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score traffic per subscriber-hour so concurrent sessions neither break nor mask a streak."""
    return compute_subscriber_streaks(
        aggregate_subscriber_hours(Tables(spark, data_dir).clean_records())
    )


def compute_onset_profile(
    session_hours: DataFrame, rule: Rule = DEFAULT_RULE, max_offset: int = 24
) -> DataFrame:
    """Aggregate traffic by hour offset from the start of each subscriber's first two-hour streak,
    up to `max_offset` hours in either direction."""
    measures = ["session_hours", "flagged_session_hours", "up_tx", "down_tx"]
    hourly = hour_edges(
        session_hours,
        count("*").alias("session_hours"),
        count_if(rule.flags()).alias("flagged_session_hours"),
        *sum_columns("up_tx", "down_tx"),
    )
    onset = F.min("run_start.hour_no").over(Window.partitionBy("id_subscriber"))
    totals = (
        with_streaks(hourly, rule.threshold)
        .withColumn("offset_hours", col("hour_no") - onset)
        .filter(F.abs("offset_hours") <= max_offset)
        .groupBy("offset_hours")
        .agg(count("*").alias("subscribers"), *sum_columns(*measures))
    )
    offsets = session_hours.sparkSession.range(
        -max_offset, max_offset + 1, numPartitions=1
    )
    offsets = offsets.select(col("id").cast("int").alias("offset_hours"))
    return offsets.join(totals, "offset_hours", "left").fillna(0)


def traffic_around_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile traffic 24 hours before and after subscribers first become persistently flagged."""
    return compute_onset_profile(Tables(spark, data_dir).session_hours())


def compute_flag_turnover(
    session_hours: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count subscribers by flag transition for each day with traffic."""
    day = col("session_day")
    hacked = col("hacked")
    daily = session_hours.groupBy(
        "id_subscriber", session_day().alias("session_day")
    ).agg(bool_or(rule.flags()).alias("hacked"))
    window = Window.partitionBy("id_subscriber").orderBy(day)
    last_flagged_day = F.max(when(hacked, day)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = daily.withColumn("days_since_flag", datediff(day, last_flagged_day))

    # Carry each flagged row forward one day, where it counts as either continuing or cleared.
    exploded = daily.withColumn("days_ago", explode_range(0, hacked.cast("int")))
    is_today = col("days_ago") == 0
    flagged_today = is_today & hacked
    days_since_flag = col("days_since_flag")
    continuing = count_if(flagged_today & (days_since_flag == 1))
    counts = exploded.groupBy(date_add(day, col("days_ago")).alias("session_day")).agg(
        count_if(is_today).alias("active"),
        count_if(flagged_today).alias("flagged"),
        count_if(flagged_today & days_since_flag.isNull()).alias("first_time"),
        continuing.alias("continuing"),
        count_if(flagged_today & (days_since_flag > 1)).alias("relapsed"),
        (count_if(~is_today) - continuing).alias("cleared"),
    )
    return counts.filter("active > 0")


def daily_flag_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly flagged, continuing, relapsed and cleared subscribers per day.

    Flagged subscribers are `first_time`, `continuing` from the previous day, or `relapsed` after a
    gap. `cleared` counts those flagged the previous day but not the current one, active or not.
    """
    return compute_flag_turnover(Tables(spark, data_dir).session_hours())


def worst_uploaders(
    session_hours: DataFrame, rule: Rule = DEFAULT_RULE, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` subscribers by flagged upload volume per switch and day.

    Spark applies the limit within each task before the shuffle, so large switches don't cause skew.
    """
    flagged = session_hours.filter(rule.flags())
    uploads = flagged.groupBy(
        "id_psx", session_day().alias("session_day"), "id_subscriber"
    ).agg(F.sum("up_tx").alias("flagged_up"), count("*").alias("flagged_session_hours"))
    window = Window.partitionBy("id_psx", "session_day")
    rank = row_number().over(window.orderBy(desc("flagged_up"), "id_subscriber"))
    return uploads.select(
        "id_psx",
        "session_day",
        rank.alias("place"),
        "id_subscriber",
        "flagged_up",
        "flagged_session_hours",
    ).filter(col("place") <= top_n)


def top_flagged_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten flagged uploaders per switch and day for triage."""
    return worst_uploaders(Tables(spark, data_dir).session_hours())

"""Switch health metrics: load, delivery gaps and delivery latency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    make_dt_interval,
    min_by,
    try_divide,
)

from linesift.functions.aggregates import sum_if, sum_columns
from linesift.functions.clock import hour_number, hour_start, seconds_between
from linesift.operators.quantiles import percentile_rank, values_at_ranks
from linesift.operators.switches import Switches
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables

LATE_AFTER_SECONDS = 6 * 3600


def compute_hourly_load(
    session_hours: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate load per switch and hour. `flag_lift` is the hourly flag rate divided by the
    switch's overall rate."""
    hourly = session_hours.groupBy("id_psx", "hour_no").agg(
        count("*").alias("session_hours"),
        count_distinct("id_subscriber").alias("subscribers"),
        count_if(rule.flags()).alias("flagged_session_hours"),
        *sum_columns("up_tx", "down_tx"),
    )
    window = Window.partitionBy("id_psx")
    flagged_count = col("flagged_session_hours")
    total_count = col("session_hours")
    baseline_rate = F.sum(flagged_count).over(window) / F.sum(total_count).over(window)
    return hourly.select(
        "id_psx",
        hour_start().alias("hour_start"),
        *hourly.drop("id_psx", "hour_no").columns,
        try_divide(flagged_count / total_count, baseline_rate).alias("flag_lift"),
    )


def switch_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load and flag rate per switch and hour, to distinguish a faulty switch from
    compromised accounts."""
    return compute_hourly_load(Tables(spark, data_dir).session_hours())


def find_delivery_gaps(
    records: DataFrame, switches: Switches, longer_than_hours: int = 3
) -> DataFrame:
    """Find gaps between a switch's consecutive deliveries that exceed `longer_than_hours`.

    Such a gap never fits within one clock hour, so only the first and last delivery of each
    hour need to be sorted.
    """
    if longer_than_hours < 1:
        raise ValueError("longer_than_hours must be at least 1")
    deliveries = switches.tag(records).groupBy("id_psx", "received_at").count()
    hourly = deliveries.groupBy(
        "id_psx", hour_number(col("received_at")).alias("hour_no")
    ).agg(
        F.min("received_at").alias("silent_until"),
        min_by("count", "received_at").alias("records_on_return"),
        F.max("received_at").alias("last_delivery"),
    )
    previous_delivery = lag("last_delivery").over(
        Window.partitionBy("id_psx").orderBy("hour_no")
    )
    start = col("silent_from")
    end = col("silent_until")
    gap_seconds = seconds_between(start, end).alias("gap_seconds")
    return (
        hourly.withColumn("silent_from", previous_delivery)
        .filter(end - start > make_dt_interval(hours=lit(longer_than_hours)))
        .select("id_psx", start, end, gap_seconds, "records_on_return")
    )


def switch_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over three hours in which a switch delivered no data for detection."""
    tables = Tables(spark, data_dir)
    return find_delivery_gaps(tables["session_records"], tables.switches)


def compute_delivery_latency(
    clean_records: DataFrame, late_after: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute exact percentiles of start-to-delivery latency per switch, in seconds."""
    delay = seconds_between(col("turn_on"), col("received_at"))
    delay_counts = clean_records.groupBy("id_psx", delay.alias("delay")).count()
    ranks = {
        f"p{percentile}_delay": percentile_rank(percentile)
        for percentile in (50, 95, 99)
    }
    totals = delay_counts.groupBy("id_psx").agg(
        F.sum("count").alias("records"),
        sum_if(col("delay") < 0, "count").alias("early"),
        sum_if(col("delay") > late_after, "count").alias("late"),
        F.max("delay").alias("max_delay"),
    )
    profile = totals.join(
        values_at_ranks(delay_counts, "id_psx", "delay", ranks), "id_psx"
    )
    return profile.select("id_psx", "records", "early", "late", *ranks, "max_delay")


def record_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delivery latency per switch, to decide when an hour's data is complete."""
    return compute_delivery_latency(Tables(spark, data_dir).clean_records())

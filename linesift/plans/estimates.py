"""Approximate per-switch metrics using fixed-size sketches that support map-side aggregation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from linesift.functions.aggregates import sum_columns
from linesift.functions.clock import session_day
from linesift.functions.generators import explode_range
from linesift.operators.streaks import with_ratio_flag
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables
from linesift.storage.workspace import output_folder, write_output

RATIO_PERCENTS = (50, 90, 95, 99)

# 2^14 HyperLogLog registers have a relative standard error of 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def daily_sketches(session_hours: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per switch and day, its session-hours and sketches of its active and flagged subscribers."""
    subscriber_id = col("id_subscriber")
    return session_hours.groupBy("id_psx", session_day().alias("session_day")).agg(
        count("*").alias("session_hours"),
        hll_sketch_agg(subscriber_id, _REGISTER_BITS).alias("active"),
        hll_sketch_agg(when(rule.flags(), subscriber_id), _REGISTER_BITS).alias(
            "flagged"
        ),
    )


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))


def estimate_subscribers_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct subscribers per switch in an inclusive date range from `daily_sketches`."""
    by_switch = sketches.filter(
        col("session_day").between(first_day, last_day)
    ).groupBy("id_psx")
    estimates = [
        _estimate_distinct_count(name).alias(name) for name in ("active", "flagged")
    ]
    return by_switch.agg(*sum_columns("session_hours"), *estimates)


def estimate_daily_and_weekly_subscribers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day subscriber counts from `daily_sketches`."""
    keys = ["id_psx", "session_day"]
    daily = sketches.select(
        *keys,
        "session_hours",
        *[hll_sketch_estimate(name).alias(name) for name in ("active", "flagged")],
    )
    exploded = sketches.withColumn("days_later", explode_range(0, 6))
    exploded = exploded.withColumn(
        "session_day", date_add("session_day", col("days_later"))
    )
    return daily.join(
        exploded.groupBy(keys).agg(
            _estimate_distinct_count("active").alias("active_7d")
        ),
        keys,
    )


def approx_active_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily active, daily flagged and trailing seven-day active subscribers per switch.
    The sketches are written to `daily_sketches` for use with `estimate_subscribers_between`.
    """
    sketches = daily_sketches(Tables(spark, data_dir).session_hours())
    stored = write_output(
        sketches, output_folder(spark, output_dir, "sketches"), "daily_sketches"
    )
    return estimate_daily_and_weekly_subscribers(stored)


def estimate_ratio_percentiles(
    session_hours: DataFrame, percentiles=RATIO_PERCENTS
) -> DataFrame:
    """Return one row per switch and percentile, with an observed upload ratio near that rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("up_down_ratio", fractions, _QUANTILE_ACCURACY)
    by_switch = with_ratio_flag(session_hours).groupBy("id_psx")
    by_switch = by_switch.agg(
        count("*").alias("session_hours"), estimates.alias("estimates")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    exploded = by_switch.select("*", by_percentile.alias("pct", "ratio_estimate"))
    return exploded.select("id_psx", "pct", "session_hours", "ratio_estimate")


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upload ratio percentiles per switch, to set thresholds for an alert budget."""
    return estimate_ratio_percentiles(Tables(spark, data_dir).session_hours())


def find_heavy_hitters(clean_records: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all subscribers with at least `share` of a switch's records, and none below `share / 2`.

    A frequent-items sketch with k counters has an error below 3.5 / k of the record count. It is
    sized to keep that below `share / 4`, and the cutoff is halfway between the two bounds.
    """
    max_results = int(2 / share)
    num_counters = int(20 / share)
    top_k = call_function(
        "approx_top_k", "id_subscriber", lit(max_results), lit(num_counters)
    )
    by_switch = clean_records.groupBy("id_psx").agg(
        count("*").alias("switch_records"), top_k.alias("top")
    )
    item_counts = inline("top").alias("id_subscriber", "estimated_records")
    subscribers = by_switch.select("id_psx", item_counts, "switch_records")
    return subscribers.filter(
        col("estimated_records") >= 0.75 * share * col("switch_records")
    )


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in each switch's log, such as gateways and malfunctioning devices."""
    return find_heavy_hitters(Tables(spark, data_dir).clean_records())

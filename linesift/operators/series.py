"""Per-subscriber traffic time series for drill-down charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    map_from_entries,
    struct,
    try_element_at,
)

from linesift.functions.aggregates import sum_columns
from linesift.functions.clock import HOURS_PER_DAY, hour_of_day, hour_start
from linesift.functions.generators import explode_range
from linesift.operators.joins import skew_join
from linesift.operators.rollup import SUBSCRIBER_HOUR, select_session_hours
from linesift.operators.streaks import score
from linesift.rules import DEFAULT_RULE, Rule

POINT_KEY = ["id_subscriber", "hour_start", "id_session", "id_psx"]

# Maps each metric column to the name of its drill-down panel.
PANELS = {"traffic": "Traffic", "up_tx": "UpTx", "down_tx": "DownTx"}


def distinct_watchlist_ids(watchlist: DataFrame, *extra: Column) -> DataFrame:
    """Return the distinct non-null id_subscriber values, with any `extra` aggregates."""
    if extra:
        return (
            watchlist.filter("id_subscriber IS NOT NULL")
            .groupBy("id_subscriber")
            .agg(*extra)
        )
    return (
        watchlist.select("id_subscriber").filter("id_subscriber IS NOT NULL").distinct()
    )


def only_listed(
    rows: DataFrame, watchlist: DataFrame, since: Column | None = None
) -> DataFrame:
    """Filter `rows` to the subscribers on the watchlist.

    If given, `since` computes the hour from which each watchlist entry is effective, inclusive.
    """
    if since is None:
        return skew_join(
            rows, distinct_watchlist_ids(watchlist), "id_subscriber", "left_semi"
        )
    start_hours = distinct_watchlist_ids(watchlist, F.min(since).alias("since"))
    return (
        skew_join(rows, start_hours, "id_subscriber")
        .filter("hour_no >= since")
        .drop("since")
    )


def find_unmatched_ids(watchlist: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the watchlist subscribers that have no match in `rows`."""
    return distinct_watchlist_ids(watchlist).join(
        distinct_watchlist_ids(rows), "id_subscriber", "left_anti"
    )


def to_series_points(scored: DataFrame) -> DataFrame:
    """Scored session-hours as the points of a series, the reported ones marked as an anomaly."""
    return select_session_hours(scored, *PANELS, col("hacked_long").alias("anomaly"))


def build_series_points(
    session_hours: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Build one point per session-hour. Streaks are computed only if the rule requires them."""
    if rule.min_streak <= 1:
        return to_series_points(session_hours.withColumn("hacked_long", rule.flags()))
    return to_series_points(score(session_hours, rule))


def unpivot_metrics(points: DataFrame) -> DataFrame:
    """Unpivot to one row per point and panel, with the name in `metric` and value in `bytes`."""
    metric_cols = [col(column).alias(panel) for column, panel in PANELS.items()]
    unpivoted = points.unpivot([*POINT_KEY, "anomaly"], metric_cols, "metric", "bytes")
    return unpivoted.select(*POINT_KEY, "metric", "bytes", "anomaly")


def build_hourly_grid(session_hours: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Build 24 hourly totals for each day a subscriber has traffic, zero-filling idle hours."""
    measures = ["session_hours", "anomalies", "up_tx", "down_tx", "traffic"]
    hourly_totals = session_hours.groupBy(SUBSCRIBER_HOUR).agg(
        count("*").alias("session_hours"),
        count_if(rule.flags()).alias("anomalies"),
        *sum_columns("up_tx", "down_tx", "traffic"),
    )
    # The collected map is bounded at 24 entries.
    totals_by_hour = map_from_entries(
        collect_list(struct("hour_no", struct(*measures)))
    )
    midnight = (col("hour_no") - hour_of_day()).alias("midnight")
    days = hourly_totals.groupBy("id_subscriber", midnight).agg(
        totals_by_hour.alias("busy_hours")
    )
    all_hours = explode_range(col("midnight"), col("midnight") + HOURS_PER_DAY - 1)
    grid = days.withColumn("hour_no", all_hours)
    grid = grid.withColumn("totals", try_element_at("busy_hours", col("hour_no")))
    return grid.select(
        "id_subscriber", hour_start().alias("hour_start"), "totals.*"
    ).fillna(0)

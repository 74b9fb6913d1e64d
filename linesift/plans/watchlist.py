"""Drill-down tables for the subscribers on the watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linesift.operators.cleaning import tag_drop_reasons
from linesift.operators.series import (
    unpivot_metrics,
    build_hourly_grid,
    distinct_watchlist_ids,
    only_listed,
    build_series_points,
)
from linesift.operators.switches import Switches
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables


def ids_without_traffic(
    watchlist: DataFrame, records: DataFrame, switches: Switches
) -> DataFrame:
    """Return watchlisted subscribers that have no valid records, with their raw_records count."""
    tagged = tag_drop_reasons(only_listed(records, watchlist), switches)
    counts = tagged.groupBy("id_subscriber").agg(
        count("*").alias("raw_records"), count("reason").alias("dropped")
    )
    watchlisted = (
        distinct_watchlist_ids(watchlist)
        .join(counts, "id_subscriber", "left")
        .fillna(0)
    )
    return watchlisted.filter("dropped = raw_records").drop("dropped")


def watchlist_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlisted subscribers with no valid records. A positive raw_records means that
    they appear in the logs, but cleaning dropped all of their records."""
    tables = Tables(spark, data_dir)
    return ids_without_traffic(
        tables["watchlist"], tables["session_records"], tables.switches
    )


def watchlist_series(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return all session-hours of watchlisted subscribers, marking those the rule reports."""
    return build_series_points(Tables(spark, data_dir).watched_session_hours(), rule)


def watchlist_metric_series(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return each watchlisted subscriber's total, upload and download series in long format."""
    return unpivot_metrics(watchlist_series(spark, data_dir, rule))


def watchlist_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample watchlisted subscribers' traffic to a regular hourly grid on their active days."""
    return build_hourly_grid(Tables(spark, data_dir).watched_session_hours())

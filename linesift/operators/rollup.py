"""Hourly rollups. A session-hour is the traffic of one session, subscriber, switch and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from linesift.functions.aggregates import sum_columns
from linesift.functions.clock import hour_number, hour_start

SUBSCRIBER_HOUR = ["id_subscriber", "hour_no"]
SESSION_HOUR = [*SUBSCRIBER_HOUR, "id_session", "id_psx"]
SESSION_HOURS_BY_TIME = ["hour_no", "id_subscriber", "id_session", "id_psx"]
TOTALS = ["turn_on", "up_tx", "down_tx", "traffic", "records"]

SESSION_HOUR_SCHEMA = (
    "id_subscriber bigint, hour_no int, id_session bigint, id_psx bigint"
)
ROLLUP_SCHEMA = (
    f"{SESSION_HOUR_SCHEMA}, turn_on timestamp_ntz, up_tx double, down_tx double, "
    "traffic double, records bigint"
)


def with_hour(records: DataFrame) -> DataFrame:
    """Add hour_no. All of a record's bytes are attributed to the hour in which it starts."""
    return records.withColumn("hour_no", hour_number(col("turn_on")))


def with_traffic(totals: DataFrame) -> DataFrame:
    """Add traffic, the sum of uploaded and downloaded bytes."""
    return totals.withColumn("traffic", expr("up_tx + down_tx"))


def combine(partial_totals: DataFrame, *extra: Column) -> DataFrame:
    """Merge partial totals into one row per session-hour, with any `extra` aggregates."""
    totals = partial_totals.groupBy(SESSION_HOUR).agg(
        F.min("turn_on").alias("turn_on"),
        *sum_columns("up_tx", "down_tx", "records"),
        *extra,
    )
    return with_traffic(totals)


def aggregate_session_hours(records: DataFrame, *extra: Column) -> DataFrame:
    """The session-hours of a table or stream of clean records; turn_on is the earliest start."""
    return combine(with_hour(records).withColumn("records", lit(1)), *extra)


def aggregate_subscriber_hours(records: DataFrame) -> DataFrame:
    """Sum upload and download per subscriber and hour, across all sessions and switches.

    Each subscriber has at most one output row per clock hour, regardless of its record count, so
    windows partitioned by subscriber are safe at this grain.
    """
    return (
        with_hour(records)
        .groupBy(SUBSCRIBER_HOUR)
        .agg(*sum_columns("up_tx", "down_tx"))
    )


def select_session_hours(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the session-hour key in its output form, with hour_start, followed by `columns`."""
    return df.select(
        "id_subscriber",
        hour_start().alias("hour_start"),
        "id_session",
        "id_psx",
        *columns,
    )

"""Intermediate stages of the detection pipeline, each exposed as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linesift.operators.rollup import TOTALS, select_session_hours
from linesift.operators.streaks import score
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables


def clean_session_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with their switch, parsed start timestamp and numeric byte counts."""
    return Tables(spark, data_dir).clean_records()


def session_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by subscriber, start hour, session and switch."""
    return select_session_hours(Tables(spark, data_dir).session_hours(), *TOTALS)


def scored_session_hours(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return each session-hour with its upload ratio, flag, hours since the subscriber's
    previous row and position in a streak of flagged hours."""
    session_hours = Tables(spark, data_dir).session_hours()
    return select_session_hours(
        score(session_hours, rule, keep=["turn_on"]),
        "up_tx",
        "down_tx",
        "traffic",
        "up_down_ratio",
        "hacked",
        "hour_diff",
        "streak",
        "hacked_long",
        col("turn_on").alias("date_hacked"),
    )

"""Indicators of stolen credentials and session hijacking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    row_number,
    struct,
)

from linesift.functions.aggregates import sum_if, sum_columns
from linesift.functions.clock import hour_start
from linesift.operators.joins import skew_join
from linesift.operators.rollup import SUBSCRIBER_HOUR
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables


def find_roaming_hours(
    session_hours: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """The subscriber-hours with several sessions on several switches, and what happened away from
    the subscriber's home switch, the one with most of its session-hours.

    The window per subscriber runs on one row per hour and switch, whatever the number of sessions.
    """
    session_window = Window.partitionBy(*SUBSCRIBER_HOUR, "id_session").orderBy(
        "id_psx"
    )
    switch_hours = (
        session_hours.withColumn(
            "counts_session", row_number().over(session_window) == 1
        )
        .groupBy(*SUBSCRIBER_HOUR, "id_psx")
        .agg(
            count("*").alias("session_hours"),
            count_if("counts_session").alias("sessions"),
            count_if(rule.flags()).alias("flagged"),
            *sum_columns("traffic"),
        )
    )
    subscriber_window = Window.partitionBy("id_subscriber")
    switch_window = subscriber_window.orderBy("id_psx").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_roaming = col("id_psx") != col("home_psx")
    return (
        switch_hours.withColumn("use", F.sum("session_hours").over(switch_window))
        .withColumn(
            "home_psx",
            first("id_psx").over(subscriber_window.orderBy(desc("use"), "id_psx")),
        )
        .groupBy("id_subscriber", hour_start().alias("hour_start"))
        .agg(
            count("*").alias("switches"),
            *sum_columns("sessions"),
            F.min("home_psx").alias("home_psx"),
            sum_if(is_roaming, "traffic").alias("away_traffic"),
            sum_if(is_roaming, "flagged").alias("away_flagged"),
        )
        .filter("switches > 1 AND sessions > 1")
    )


def multi_switch_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a subscriber starts sessions on multiple switches, a sign of stolen
    credentials. A single session handed over between switches is excluded."""
    return find_roaming_hours(Tables(spark, data_dir).session_hours())


def find_shared_sessions(clean_records: DataFrame) -> DataFrame:
    """Return one row per subscriber of each shared session; `is_first` marks the earliest."""
    session_users = clean_records.groupBy("id_session", "id_subscriber").agg(
        F.min("turn_on").alias("first_start"),
        count("*").alias("records"),
        *sum_columns("traffic"),
    )
    # Keep the whole row in the struct so both sides of the join reuse one scan of the records.
    user_row = struct("first_start", "id_subscriber", "records", "traffic")
    sessions = session_users.groupBy("id_session").agg(
        count("*").alias("subscribers"),
        F.min(user_row)["id_subscriber"].alias("first_user"),
    )
    shared = skew_join(session_users, sessions.filter("subscribers > 1"), "id_session")
    return shared.withColumn("is_first", expr("id_subscriber = first_user")).drop(
        "first_user"
    )


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session ids used by multiple subscribers, a sign of hijacking or id collisions."""
    return find_shared_sessions(Tables(spark, data_dir).clean_records())

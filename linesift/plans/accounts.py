"""Business-level anomaly reports by client, client type and tariff plan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    when,
)

from linesift.functions.aggregates import sum_if, sum_columns
from linesift.functions.clock import hour_of_day, week_day
from linesift.operators.attribution import (
    UNLISTED_TYPE,
    attribute_anomalies,
    build_owner_lookup,
)
from linesift.operators.joins import skew_join
from linesift.operators.rollup import select_session_hours
from linesift.operators.streaks import anomalies
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables


def subscriber_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subscriber row with its client and plan; the plan is null without a client."""
    tables = Tables(spark, data_dir)
    return build_owner_lookup(tables["subscribers"], tables["client_accounts"])


def compute_client_exposure(
    session_hours: DataFrame, subscribers: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate line counts and traffic per client. A shared line counts in full for each owner."""
    is_flagged = rule.flags()
    line_totals = session_hours.groupBy("id_subscriber").agg(
        *sum_columns("traffic"),
        sum_if(is_flagged, "traffic").alias("flagged_traffic"),
        F.min(when(is_flagged, col("turn_on"))).alias("first_hacked"),
    )
    client_lines = skew_join(
        subscribers.dropna().distinct(), line_totals, "id_subscriber", "left"
    )
    client_totals = client_lines.groupBy("uid").agg(
        count("*").alias("lines"),
        count("traffic").alias("active_lines"),
        count("first_hacked").alias("flagged_lines"),
        *sum_columns("traffic", "flagged_traffic"),
        F.min("first_hacked").alias("first_hacked"),
    )
    return client_totals.fillna(0)


def client_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's affected line count, first flagged time and traffic totals."""
    tables = Tables(spark, data_dir)
    return compute_client_exposure(tables.session_hours(), tables["subscribers"])


def build_report_cube(anomalous_hours: DataFrame, owners: DataFrame) -> DataFrame:
    """Build a cube of report totals by plan and type, labelling rolled-up dimensions 'ALL'.

    Anomalies are pre-aggregated per subscriber before the join to owners, so the report's rows are
    counted without being materialized.
    """

    def dimension_label(name: str) -> Column:
        return when(grouping(name) == 1, "ALL").otherwise(col(name).cast("string"))

    line_totals = anomalous_hours.groupBy("id_subscriber").agg(
        count("*").alias("rows"), *sum_columns("traffic")
    )
    cube = skew_join(owners, line_totals, "id_subscriber").cube("id_plan", "type")
    return cube.agg(
        dimension_label("id_plan").alias("plan_label"),
        dimension_label("type").alias("type_label"),
        F.sum("rows").alias("report_rows"),
        sum_if(~col("enabled"), "rows").alias("disabled_plan_rows"),
        count_distinct("id_subscriber").alias("subscribers"),
        count_distinct("uid").alias("clients"),
        *sum_columns("traffic"),
    ).drop("id_plan", "type")


def plan_type_breakdown(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate the compromise report by tariff plan and client type, with subtotals."""
    tables = Tables(spark, data_dir)
    return build_report_cube(
        anomalies(tables.session_hours(), rule), tables.accounts().owners()
    )


def compute_weekly_profile(
    session_hours: DataFrame,
    subscribers: DataFrame,
    client_types: DataFrame,
    rule: Rule = DEFAULT_RULE,
) -> DataFrame:
    """Aggregate by client type and hour of the week, counting a session-hour once per type."""
    lines_with_type = skew_join(subscribers, client_types.distinct(), "uid")
    line_types = lines_with_type.select("id_subscriber", "type").distinct()
    return (
        skew_join(session_hours, line_types, "id_subscriber", "left")
        .fillna({"type": UNLISTED_TYPE})
        .groupBy(
            "type", week_day().alias("week_day"), hour_of_day().alias("hour_of_day")
        )
        .agg(
            count("*").alias("session_hours"),
            count_if(rule.flags()).alias("flagged_session_hours"),
            *sum_columns("up_tx", "down_tx"),
        )
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network usage and flag counts by hour of the week for individuals and companies."""
    tables = Tables(spark, data_dir)
    return compute_weekly_profile(
        tables.session_hours(), tables["subscribers"], tables.client_types()
    )


def attributed_anomalies(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return the report rows with the hour, session and switch that the report omits, so that
    each row can be traced back to the logs."""
    tables = Tables(spark, data_dir)
    findings = attribute_anomalies(
        anomalies(tables.session_hours(), rule), tables.accounts().owners()
    )
    findings = findings.withColumnsRenamed(
        {"id": "id_subscriber", "turn_on": "plan_enabled"}
    )
    return select_session_hours(
        findings, "uid", "type", "id_plan", "plan_enabled", "traffic"
    )


def unattributed(
    anomalous_hours: DataFrame, subscribers: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return anomalies missing a client or plan, with the first failed lookup as the reason."""
    accounts = clients.groupBy("uid").agg((count("id_plan") > 0).alias("has_plan"))
    lines = skew_join(subscribers, accounts, "uid", "left").groupBy("id_subscriber")
    lines = lines.agg(
        lit(True).alias("is_listed"), bool_or("has_plan").alias("has_plan")
    )
    reason = (
        when(col("is_listed").isNull(), "no_subscriber")
        .when(col("has_plan").isNull(), "no_client")
        .when(~col("has_plan"), "no_plan")
    )
    joined = skew_join(anomalous_hours, lines, "id_subscriber", "left").withColumn(
        "reason", reason
    )
    return select_session_hours(
        joined.filter("reason IS NOT NULL"), "traffic", "reason"
    )


def unattributed_anomalies(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return the flagged traffic that the report silently drops due to a missing client or plan.

    The reason is 'no_subscriber' if the line is not in the subscribers table, 'no_client' if none
    of its owners has an account, and 'no_plan' if none of those accounts has a plan ID.
    """
    tables = Tables(spark, data_dir)
    anomalous_hours = anomalies(tables.session_hours(), rule)
    return unattributed(
        anomalous_hours, tables["subscribers"], tables["client_accounts"]
    )

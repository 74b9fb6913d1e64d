"""Flags session-hours and counts runs of consecutive flagged hours.

A subscriber's session-hours are ordered by hour, session and switch. A flagged row continues
the streak of the row before it if that row lies exactly one hour earlier, and starts at 1
otherwise. A window over that order would sort all rows of a busy gateway in one task.

But only an hour's first row can continue a streak, and only its last row can hand one on. So the
rows are first reduced to those two edges per subscriber and hour, by an aggregate that combines
on the map side. The window then sees at most one row per clock hour, whatever the skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, last, lit, struct, when

from linesift.functions.counts import exceeds_threshold, upload_ratio
from linesift.operators.rollup import SESSION_HOUR, SUBSCRIBER_HOUR, with_traffic
from linesift.rules import DEFAULT_RULE, Rule

EDGE_FIELDS = ["id_session", "id_psx", "up_tx", "down_tx"]


def with_ratio_flag(totals: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Add up_down_ratio and a hacked flag that is true if it exceeds the rule's threshold."""
    ratio = upload_ratio(col("up_tx"), col("down_tx"))
    return totals.withColumns(
        {"up_down_ratio": ratio, "hacked": exceeds_threshold(ratio, rule.threshold)}
    )


def hour_edges(
    session_hours: DataFrame, *extra: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each subscriber-hour's `opening` and `closing` rows, with any `extra` aggregates."""
    row = struct(*EDGE_FIELDS, *carry)
    edges = [F.min(row).alias("opening"), F.max(row).alias("closing")]
    return session_hours.groupBy(SUBSCRIBER_HOUR).agg(*edges, *extra)


def edge_is_flagged(edge: str, threshold: Column | float) -> Column:
    """Check whether the upload ratio of the row in the `edge` column exceeds the threshold."""
    return exceeds_threshold(
        upload_ratio(col(f"{edge}.up_tx"), col(f"{edge}.down_tx")), threshold
    )


def with_streaks(
    edges: DataFrame, threshold: Column | float, per: Sequence[str] = ()
) -> DataFrame:
    """Add the hour_diff, streak and run_start of each opening row to the output of `hour_edges`.

    For streaks longer than 1, run_start is the key of the streak's first row. To evaluate several
    thresholds in one pass, list the partition columns that distinguish their rows in `per`.
    """
    window = Window.partitionBy("id_subscriber", *per).orderBy("hour_no")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    hour = col("hour_no")
    opening_flagged = edge_is_flagged("opening", threshold)
    prev_flagged_hour = lag(when(edge_is_flagged("closing", threshold), hour)).over(
        window
    )
    streaks = edges.withColumns(
        {
            "hour_diff": coalesce(hour - lag(hour).over(window), lit(1)).cast("bigint"),
            "continues": opening_flagged & prev_flagged_hour.eqNullSafe(hour - 1),
        }
    )
    propagates_streak = expr("continues AND opening = closing")
    closing_key = struct("hour_no", "closing.id_session", "closing.id_psx")
    run_start = last(when(~propagates_streak, closing_key), ignorenulls=True).over(
        preceding
    )
    streak_length = coalesce(
        hour - col("run_start.hour_no") + 1, opening_flagged.cast("int")
    )
    streaks = streaks.withColumn("run_start", when(col("continues"), run_start))
    return streaks.withColumn("streak", streak_length.cast("bigint")).drop("continues")


def find_streak_continuations(session_hours: DataFrame, threshold: float) -> DataFrame:
    """The session-hours with a streak of 2 or more, with their sums, streak and run_start."""
    edges = hour_edges(session_hours)
    any_flagged = edge_is_flagged("opening", threshold) | edge_is_flagged(
        "closing", threshold
    )
    continuing = with_streaks(edges.filter(any_flagged), threshold).filter(
        "streak >= 2"
    )
    return with_traffic(
        continuing.select(*SUBSCRIBER_HOUR, "opening.*", "streak", "run_start")
    )


def anomalies(session_hours: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """The key and traffic of the session-hours that a rule reports."""
    if rule.min_streak <= 1:
        anomalous_hours = session_hours.filter(rule.flags())
    else:
        continuing = find_streak_continuations(session_hours, rule.threshold)
        anomalous_hours = continuing.filter(col("streak") >= rule.min_streak)
    return anomalous_hours.select(*SESSION_HOUR, "traffic")


def score(
    session_hours: DataFrame,
    rule: Rule = DEFAULT_RULE,
    keep: Sequence[str] = (),
    gaps: bool = True,
) -> DataFrame:
    """Return every session-hour with its totals, ratio, hacked, hour_diff, streak and hacked_long.

    Columns in `keep` are passed through. They are also included in the edge structs, so that both
    sides of the join use the same rollup and Spark computes it once.

    Only hour_diff requires sorting the unflagged hours. If `gaps` is false it is omitted, and those
    hours are excluded from the window and the right side of the join.
    """
    df = session_hours.select(*SUBSCRIBER_HOUR, *EDGE_FIELDS, *keep)
    edges = hour_edges(df, carry=keep)
    if not gaps:
        opening_flag, closing_flag = (
            edge_is_flagged(edge, rule.threshold) for edge in ("opening", "closing")
        )
        edges = edges.filter(opening_flag | closing_flag)
    openings = with_streaks(edges, rule.threshold).select(
        *SUBSCRIBER_HOUR, "opening.id_session", "opening.id_psx", "hour_diff", "streak"
    )
    scored = with_ratio_flag(
        with_traffic(df.join(openings, SESSION_HOUR, "left")), rule
    ).withColumns(
        {
            "hour_diff": coalesce("hour_diff", lit(0)),
            "streak": coalesce("streak", col("hacked").cast("bigint")),
        }
    )
    if not gaps:
        scored = scored.drop("hour_diff")
    return scored.withColumn(
        "hacked_long", col("hacked") & (col("streak") >= rule.min_streak)
    )


def assign_episodes(session_hours: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """The flagged session-hours, each with its `episode`: the key of the row that began its run."""
    continuing = find_streak_continuations(session_hours, rule.threshold).select(
        *SESSION_HOUR, "run_start"
    )
    flagged = (
        with_ratio_flag(session_hours, rule)
        .filter("hacked")
        .join(continuing, SESSION_HOUR, "left")
    )
    row_key = struct("hour_no", "id_session", "id_psx")
    return flagged.withColumn("episode", coalesce("run_start", row_key))

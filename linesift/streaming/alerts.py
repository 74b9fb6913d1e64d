"""Alerts for consecutive flagged hours, corrected when late records arrive.

An hour has an active alert if its first row and the previous hour's last row are both flagged
(see `operators.streaks`). A change to one hour can therefore only raise or retract alerts for that
hour and the next; all other streak lengths are derived from the chain of active alerts. Each batch
reprocesses a subscriber from the hour before the earliest updated hour, not the full history.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, when

from linesift.operators.cleaning import clean_records
from linesift.operators.hour_ranges import DISTINCT_DAYS_SQL, HourRanges
from linesift.operators.rollup import (
    SUBSCRIBER_HOUR,
    aggregate_session_hours,
    select_session_hours,
)
from linesift.operators.series import only_listed
from linesift.operators.streaks import edge_is_flagged, hour_edges
from linesift.operators.switches import Switches
from linesift.rules import SUSTAINED_RULE, Rule
from linesift.sources.tables import Tables
from linesift.storage.commits import KeyedTable
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import (
    materialize,
    materialize_with_metrics,
    output_folder,
)
from linesift.streaming.job import StreamJob, replay

_HOUR_KEY_SCHEMA = "id_subscriber bigint, hour_no int"
_EDGE_TYPE = (
    "struct<id_session: bigint, id_psx: bigint, up_tx: double, down_tx: double>"
)

# The alerting row, and whether the previous hour has a single row (so its streak carries over).
_ALERT_TYPE = f"struct<row: {_EDGE_TYPE}, follows_single_row: boolean>"


def _subscriber_window() -> WindowSpec:
    return Window.partitionBy("id_subscriber").orderBy("hour_no")


def _previous_hour_value(value: Column | str) -> Column:
    """Return the value for the subscriber's previous clock hour, or null if that hour is absent."""
    is_adjacent = lag("hour_no").over(_subscriber_window()) == col("hour_no") - 1
    return when(is_adjacent, lag(value).over(_subscriber_window()))


def _line_up(*tables: DataFrame) -> DataFrame:
    """Full outer join on subscriber and hour, sharing one shuffle with the window functions."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    aggs = [
        F.max(name).alias(name)
        for name in unioned.columns
        if name not in SUBSCRIBER_HOUR
    ]
    return unioned.repartition("id_subscriber").groupBy(SUBSCRIBER_HOUR).agg(*aggs)


def _update_edges(hours: DataFrame) -> DataFrame:
    """Update each hour's edges (its first and last rows).

    Session-hours are never deleted, so a changed row replaces an edge if it sorts at or beyond it.
    """

    def sort_key(edge: str) -> Column:
        return struct(f"{edge}.id_session", f"{edge}.id_psx")

    is_updated = col("new_opening").isNotNull()
    is_new = col("opening").isNull()
    replaces_first = is_updated & (
        is_new | (sort_key("new_opening") <= sort_key("opening"))
    )
    replaces_last = is_updated & (
        is_new | (sort_key("new_closing") >= sort_key("closing"))
    )
    return hours.withColumns(
        {
            "touched": is_updated,
            "opening": when(replaces_first, col("new_opening")).otherwise(
                col("opening")
            ),
            "closing": when(replaces_last, col("new_closing")).otherwise(
                col("closing")
            ),
        }
    )


def _update_alerts(hours: DataFrame, threshold: float) -> DataFrame:
    """Re-evaluate alerts for each updated hour and the next, then recompute all streak lengths."""
    hours = hours.withColumns(
        {
            "reconsider": col("touched") | _previous_hour_value("touched"),
            "follows_flag": _previous_hour_value(edge_is_flagged("closing", threshold)),
            "follows_single_row": _previous_hour_value(expr("opening = closing")),
            "is_first": lag("hour_no").over(_subscriber_window()).isNull(),
        }
    )
    is_active = edge_is_flagged("opening", threshold) & col("follows_flag")
    new_alert = when(
        is_active, struct(col("opening").alias("row"), "follows_single_row")
    )
    alert = when(col("reconsider"), new_alert).otherwise(col("old_alert"))

    has_alert = col("alert").isNotNull()
    extends_chain = (
        col("alert.follows_single_row") & _previous_hour_value("alert").isNotNull()
    )
    # Nothing has changed up to the first loaded hour, so its stored streak gives the chain's start.
    start_hour = expr(
        "if(is_first AND old_streak > 2, hour_no - old_streak + 2, hour_no)"
    )
    chain_start = F.max(when(~col("extends_chain"), start_hour)).over(
        _subscriber_window()
    )
    return (
        hours.withColumn("alert", alert)
        .withColumn("extends_chain", has_alert & extends_chain)
        .withColumn("streak", when(has_alert, col("hour_no") - chain_start + 2))
    )


class StreakAlerts(StreamJob):
    """Maintain one alert per session-hour whose streak meets the rule's minimum (at least 2)."""

    output_mode = "update"

    def __init__(
        self, folder: SharedPath, switches: Switches, rule: Rule = SUSTAINED_RULE
    ):
        if rule.min_streak < 2:
            raise ValueError("streak alerts need a minimum streak of at least 2")
        super().__init__(folder, rule)
        self._switches, self._rule = switches, rule
        edge_ddl = f"opening {_EDGE_TYPE}, closing {_EDGE_TYPE}"
        alert_ddl = f"alert {_ALERT_TYPE}, streak bigint"
        self._edges = KeyedTable(
            self.log,
            "hour_edges",
            f"{_HOUR_KEY_SCHEMA}, {edge_ddl}",
            SUBSCRIBER_HOUR[::-1],
        )
        self._alerts = KeyedTable(
            self.log, "alerts", f"{_HOUR_KEY_SCHEMA}, {alert_ddl}", SUBSCRIBER_HOUR
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return aggregate_session_hours(clean_records(stream, self._switches)).drop(
            "turn_on", "records"
        )

    def apply(self, batch: DataFrame, commit: str) -> None:
        updates = hour_edges(batch).toDF(*SUBSCRIBER_HOUR, "new_opening", "new_closing")
        updates, metrics = materialize_with_metrics(
            updates, "changed-edges", days=DISTINCT_DAYS_SQL
        )
        in_range = HourRanges(metrics["days"]).contain(margin=1)
        filter_affected = partial(
            only_listed, watchlist=updates, since=col("hour_no") - 1
        )
        edges = self._edges.read(narrow=lambda df: filter_affected(df.filter(in_range)))
        alerts = self._alerts.read(narrow=filter_affected)
        hours = _line_up(
            updates, edges, alerts.toDF(*SUBSCRIBER_HOUR, "old_alert", "old_streak")
        )

        has_changed = expr(
            "alert IS DISTINCT FROM old_alert OR streak IS DISTINCT FROM old_streak"
        )
        hours = _update_alerts(_update_edges(hours), self._rule.threshold)
        hours = hours.filter(col("touched") | has_changed).select(
            *SUBSCRIBER_HOUR,
            "touched",
            "opening",
            "closing",
            "alert",
            "streak",
            has_changed.alias("differs"),
        )
        hours = materialize(hours, "changed-hours")
        self._edges.upsert(commit, hours.filter("touched"))
        self._alerts.upsert(
            commit, hours.filter("differs"), is_removal=col("alert").isNull()
        )

    def result(self) -> DataFrame:
        alerts = self._alerts.read().filter(col("streak") >= self._rule.min_streak)
        flattened = alerts.select(*SUBSCRIBER_HOUR, "alert.row.*", "streak")
        return select_session_hours(
            flattened, "streak", expr("up_tx + down_tx AS traffic")
        )


def stream_streak_alerts(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = SUSTAINED_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return active alerts for ratios above 0.95 in consecutive hours, updated as records arrive.
    A late record may merge two streaks, break a streak or retract an alert."""
    tables = Tables(spark, data_dir)
    job = StreakAlerts(
        output_folder(spark, output_dir, "alerts"), tables.switches, rule
    )
    replay(job, tables["session_records"])
    return job.result()

"""Running totals in Spark's state store, upserted into tables as they change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, struct, window

from linesift.functions.aggregates import sum_columns
from linesift.operators import joins
from linesift.operators.attribution import (
    FINDING_SCHEMA,
    REPORT_COLUMNS,
    Accounts,
    attribute_anomalies,
)
from linesift.operators.cleaning import clean_records
from linesift.operators.rollup import (
    ROLLUP_SCHEMA,
    SESSION_HOURS_BY_TIME,
    TOTALS,
    aggregate_session_hours,
    select_session_hours,
)
from linesift.operators.series import distinct_watchlist_ids
from linesift.operators.streaks import with_ratio_flag
from linesift.operators.switches import Switches
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables
from linesift.storage.commits import KeyedTable
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import materialize, materialize_and_count, output_folder
from linesift.streaming.job import StreamJob, is_new_key, replay, with_batch_time

_WATCHLIST_SALTS = 64


class SessionHourTotals(StreamJob):
    """Maintains the running totals and flag for each session-hour."""

    output_mode = "update"

    def __init__(
        self, folder: SharedPath, switches: Switches, rule: Rule = DEFAULT_RULE
    ):
        super().__init__(folder, rule)
        self._switches, self._rule = switches, rule
        schema = f"{ROLLUP_SCHEMA}, hacked boolean"
        self._table = KeyedTable(
            self.log, "session_hours", schema, SESSION_HOURS_BY_TIME
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_ratio_flag(
            aggregate_session_hours(clean_records(stream, self._switches)), self._rule
        )

    def apply(self, batch: DataFrame, commit: str) -> None:
        self._table.upsert(commit, batch)

    def result(self) -> DataFrame:
        return select_session_hours(self._table.read(), *TOTALS, "hacked")


def stream_session_hour_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute session-hour totals and flags incrementally as records arrive."""
    tables = Tables(spark, data_dir)
    job = SessionHourTotals(
        output_folder(spark, output_dir, "live-rollup"), tables.switches
    )
    replay(job, tables["session_records"])
    return job.result()


class LiveReport(StreamJob):
    """Keeps the report of flagged session-hours, withdrawing those whose ratio falls again.

    The rule's threshold applies. Runs of several hours are the work of `StreakAlerts`.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: SharedPath,
        switches: Switches,
        accounts: Accounts,
        rule: Rule = DEFAULT_RULE,
    ):
        if rule.min_streak > 1:
            raise ValueError("the live report cannot require a streak")
        super().__init__(folder, rule)
        self._switches, self._rule = switches, rule
        self._owners = materialize(accounts.owners(), "owners")
        key_columns = ["hour_no", "id", "id_session", "id_psx"]
        self._findings = KeyedTable(self.log, "findings", FINDING_SCHEMA, key_columns)

    def transform(self, stream: DataFrame) -> DataFrame:
        records = with_batch_time(clean_records(stream, self._switches))
        return with_ratio_flag(
            aggregate_session_hours(records, is_new_key()), self._rule
        )

    def apply(self, batch: DataFrame, commit: str) -> None:
        changed = materialize(batch.filter("hacked OR NOT is_new"), "changed")
        cleared = changed.filter("NOT hacked").withColumnRenamed("id_subscriber", "id")
        self._findings.upsert(
            commit, attribute_anomalies(changed.filter("hacked"), self._owners), cleared
        )

    def result(self) -> DataFrame:
        return self._findings.read().select(REPORT_COLUMNS)


def stream_compromise_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the compromise report incrementally as records arrive."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir, "live-report")
    job = LiveReport(folder, tables.switches, tables.accounts())
    replay(job, tables["session_records"])
    return job.result()


class WatchlistMonitor(StreamJob):
    """Maintains totals for watchlisted subscribers in three-hour windows with a one-hour slide."""

    output_mode = "update"

    def __init__(
        self,
        folder: SharedPath,
        switches: Switches,
        watchlist: DataFrame,
        rule: Rule = DEFAULT_RULE,
    ):
        super().__init__(folder, rule)
        self._switches, self._rule = switches, rule
        self._listed, self._listed_count = materialize_and_count(
            distinct_watchlist_ids(watchlist), "watchlist"
        )
        schema = (
            "id_subscriber bigint, window_start timestamp_ntz, records bigint, up_tx double, "
            "down_tx double, anomaly boolean"
        )
        self._windows = KeyedTable(
            self.log, "windows", schema, ["id_subscriber", "window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        if self._listed_count <= joins.MAX_BROADCAST_ROWS:
            watchlist_records = stream.join(broadcast(self._listed), "id_subscriber")
        else:
            salt_source = struct("id_session", "up_tx", "file_name")
            watchlist_records = joins.salted_join(
                stream, self._listed, "id_subscriber", salt_source, _WATCHLIST_SALTS
            )
        windows = clean_records(watchlist_records, self._switches).groupBy(
            "id_subscriber", window("turn_on", "3 hours", "1 hour")
        )
        totals = windows.agg(
            count("*").alias("records"), *sum_columns("up_tx", "down_tx")
        )
        return totals.withColumns(
            {"window_start": col("window.start"), "anomaly": self._rule.flags()}
        )

    def apply(self, batch: DataFrame, commit: str) -> None:
        self._windows.upsert(commit, batch)

    def result(self) -> DataFrame:
        return self._windows.read()


def stream_watchlist_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate watchlisted subscribers' traffic in three-hour sliding windows."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir, "monitor")
    job = WatchlistMonitor(folder, tables.switches, tables["watchlist"])
    replay(job, tables["session_records"])
    return job.result()

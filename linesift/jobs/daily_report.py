"""A report table partitioned by day that supports backfilling any date range."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_date

from linesift.errors import MissingInputError
from linesift.functions.aggregates import sum_columns
from linesift.functions.clock import HOURS_PER_DAY, first_hour_of, session_day
from linesift.jobs.archive import SessionArchive
from linesift.operators.attribution import FINDING_SCHEMA, attribute_anomalies
from linesift.operators.rollup import aggregate_session_hours
from linesift.operators.streaks import anomalies
from linesift.rules import SUSTAINED_RULE, Rule
from linesift.sources.tables import Tables
from linesift.storage.commits import CommitLog, DailyTable
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import materialize, output_folder

DayRange = tuple[date, date]


class DailyReport:
    """Findings for one rule, partitioned by `session_day`."""

    def __init__(self, folder: SharedPath, rule: Rule = SUSTAINED_RULE):
        self._rule = rule
        self._log = CommitLog(folder)
        self._table = DailyTable(
            self._log, "daily_report", f"{FINDING_SCHEMA}, session_day date"
        )

    def build(
        self, session_hours: DataFrame, owners: DataFrame, days: DayRange
    ) -> None:
        """Atomically overwrite the partitions in an inclusive date range.

        Whether a row reaches a streak of k depends only on the preceding k - 1 hours. The lookback
        is limited to those hours, and results are the same however a range is split into runs.
        """
        input_df = session_hours.filter(
            col("hour_no").between(*self._needed_hours(days))
        )
        detected = anomalies(input_df, self._rule).filter(
            col("hour_no") >= first_hour_of(days[0])
        )
        findings = attribute_anomalies(detected, owners).withColumn(
            "session_day", session_day()
        )
        with self._log.commit() as commit:
            self._table.replace_days(
                commit, findings.hint("rebalance", "session_day"), *days
            )

    def build_from_archive(
        self, archive: SessionArchive, owners: DataFrame, days: DayRange
    ) -> None:
        """Run `build` from the archive, pruning partitions to the date range and its lookback."""
        if not archive.exists():
            raise MissingInputError(f"no archive in {archive.folder}")
        first_day, last_day = (
            hour // HOURS_PER_DAY for hour in self._needed_hours(days)
        )
        records = archive.read().filter(
            unix_date("session_day").between(first_day, last_day)
        )
        self.build(aggregate_session_hours(records), owners, days)

    def read(self) -> DataFrame:
        """Read the stored findings."""
        return self._table.read()

    def _needed_hours(self, days: DayRange) -> tuple[int, int]:
        lookback_hours = max(self._rule.min_streak - 1, 0)
        return (
            first_hour_of(days[0]) - lookback_hours,
            first_hour_of(days[1]) + HOURS_PER_DAY - 1,
        )


def _default_backfill_ranges(records: DataFrame) -> list[DayRange]:
    """Split all history at the midpoint of `received_at`, and add a rerun of the midpoint day."""
    received_date = col("received_at").cast("date")
    first_day, last_day = records.agg(
        F.min(received_date), F.max(received_date)
    ).first()
    if first_day is None:
        return [(date.min, date.max)]
    midpoint = first_day + (last_day - first_day) / 2
    return [
        (date.min, midpoint - timedelta(days=1)),
        (midpoint, date.max),
        (midpoint, midpoint),
    ]


def daily_report_backfill(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = SUSTAINED_RULE,
    output_dir: str | None = None,
    runs: Sequence[DayRange] | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Backfill the sustained-anomaly report for each date range in order (by default, all history
    in two halves), and return daily totals for the whole table.

    With the `archive_dir` written by `archive_session_history`, a run's cost scales with its date
    range. Otherwise all loaded records must be parsed, since their start times are still strings.
    """
    tables = Tables(spark, data_dir)
    runs = runs or _default_backfill_ranges(tables["session_records"])
    owners = materialize(tables.accounts().owners(), "owners")
    report = DailyReport(output_folder(spark, output_dir, "daily-report"), rule)
    if archive_dir:
        for days in runs:
            report.build_from_archive(
                SessionArchive(SharedPath(spark, archive_dir)), owners, days
            )
    else:
        session_hours = tables.session_hours()
        if len(runs) > 1:
            session_hours = materialize(
                session_hours.sortWithinPartitions("hour_no"), "hours"
            )
        for days in runs:
            report.build(session_hours, owners, days)
    by_day = report.read().groupBy("session_day")
    return by_day.agg(
        count("*").alias("report_rows"),
        count_distinct("id").alias("subscribers"),
        count_distinct("uid").alias("clients"),
        *sum_columns("traffic"),
    )

"""Streaming jobs that write append-only logs. Both expect records in received_at order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, greatest, lag, lead, lit

from linesift.functions.aggregates import sum_columns
from linesift.functions.clock import hour_number, hour_start
from linesift.operators.cleaning import RECORD_SCHEMA, clean_records
from linesift.operators.hour_ranges import materialize_with_filter
from linesift.operators.rollup import (
    SESSION_HOUR,
    SESSION_HOUR_SCHEMA,
    SESSION_HOURS_BY_TIME,
    select_session_hours,
    with_hour,
)
from linesift.operators.switches import Switches
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables
from linesift.storage.commits import AppendTable, KeyedTable
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import (
    materialize,
    materialize_with_metrics,
    output_folder,
)
from linesift.streaming.job import StreamJob, replay

_SUMS_SCHEMA = "up_tx double, down_tx double"


class FlagTransitions(StreamJob):
    """Logs each delivery that raises or clears a session-hour's flag, with its running totals."""

    def __init__(
        self, folder: SharedPath, switches: Switches, rule: Rule = DEFAULT_RULE
    ):
        super().__init__(folder, rule)
        self._switches, self._rule = switches, rule
        self._totals = KeyedTable(
            self.log,
            "totals",
            f"{SESSION_HOUR_SCHEMA}, {_SUMS_SCHEMA}",
            SESSION_HOURS_BY_TIME,
        )
        schema = f"{SESSION_HOUR_SCHEMA}, received_at timestamp_ntz, transition string, {_SUMS_SCHEMA}"
        self._transitions = AppendTable(self.log, "transitions", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        records = with_hour(clean_records(stream, self._switches))
        return records.select(*SESSION_HOUR, "received_at", "up_tx", "down_tx")

    def apply(self, batch: DataFrame, commit: str) -> None:
        deliveries = batch.groupBy(*SESSION_HOUR, "received_at").agg(
            *sum_columns("up_tx", "down_tx")
        )
        deliveries, key_filter = materialize_with_filter(deliveries, SESSION_HOUR)
        # Previous totals get a null received_at, so they sort before the new deliveries.
        previous_totals = self._totals.read(narrow=key_filter)
        window = Window.partitionBy(SESSION_HOUR).orderBy(
            asc_nulls_first("received_at")
        )
        running_totals = (
            deliveries.unionByName(previous_totals, allowMissingColumns=True)
            .withColumns(
                {name: F.sum(name).over(window) for name in ("up_tx", "down_tx")}
            )
            .withColumn("hacked", self._rule.flags())
            .withColumns(
                {
                    "was_hacked": lag("hacked", default=False).over(window),
                    "is_latest": lead("received_at").over(window).isNull(),
                }
            )
            .filter("received_at IS NOT NULL AND (is_latest OR hacked != was_hacked)")
        )
        running_totals = materialize(running_totals, "steps")
        self._totals.upsert(commit, running_totals.filter("is_latest"))
        transition = expr("if(hacked, 'raised', 'cleared')")
        changes = running_totals.filter("hacked != was_hacked").withColumn(
            "transition", transition
        )
        self._transitions.append(commit, changes)

    def result(self) -> DataFrame:
        transitions = self._transitions.read()
        return select_session_hours(
            transitions, "received_at", "transition", "up_tx", "down_tx"
        )


def stream_flag_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a row for each time a new delivery raises or clears a session-hour's flag."""
    tables = Tables(spark, data_dir)
    job = FlagTransitions(
        output_folder(spark, output_dir, "transitions"), tables.switches
    )
    replay(job, tables["session_records"])
    return job.result()


class FinalSwitchLoad(StreamJob):
    """Publishes each switch's hourly totals once, `wait_hours` after the hour has ended.

    Late records go to `late_records`. The cutoff is based on received_at. An event-time watermark
    would use session start times, so a single future-dated start could close hours too early.
    """

    def __init__(self, folder: SharedPath, switches: Switches, wait_hours: int = 6):
        super().__init__(folder, wait_hours)
        self._switches = switches
        self._wait_hours = wait_hours
        totals_schema = f"id_psx bigint, hour_no int, records bigint, {_SUMS_SCHEMA}"
        self._closed = AppendTable(self.log, "closed_hours", totals_schema)
        self._open = AppendTable(self.log, "open_hours", totals_schema)
        self._progress = AppendTable(self.log, "progress", "closed_through int")
        late_schema = f"{RECORD_SCHEMA}, file_name string, received_at timestamp_ntz"
        self.late_records = AppendTable(self.log, "late_records", late_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        cutoff_hour = hour_number(col("received_at")) - self._wait_hours - 1
        return with_hour(clean_records(stream, self._switches)).withColumn(
            "due", cutoff_hour
        )

    def apply(self, batch: DataFrame, commit: str) -> None:
        batch, metrics = materialize_with_metrics(batch, "records", due="max(due)")
        # If a record does arrive out of order, it must not reopen a published hour.
        previous_cutoff = self._closed_through()
        is_on_time = col("hour_no") > greatest("due", previous_cutoff)
        self.late_records.append(commit, batch.filter(~is_on_time))

        on_time_records = batch.filter(is_on_time).withColumn("records", lit(1))
        totals = on_time_records.unionByName(
            self._open.read_latest(), allowMissingColumns=True
        )
        totals = totals.groupBy("id_psx", "hour_no").agg(
            *sum_columns("records", "up_tx", "down_tx")
        )
        cutoff_hour = greatest(lit(metrics["due"]), previous_cutoff)
        self._close(commit, materialize(totals, "switch-hours"), cutoff_hour)

    def close_all(self) -> None:
        """Publish all remaining open hours. Call this after the stream has ended."""
        open_hours = self._open.read_latest()
        (last_open_hour,) = open_hours.agg(F.max("hour_no")).first()
        if last_open_hour is not None:
            with self.log.commit() as commit:
                self._close(commit, open_hours, lit(last_open_hour))

    def _closed_through(self) -> Column:
        progress = self._progress.read_latest().first()
        return lit(progress and progress.closed_through).cast("int")

    def _close(self, commit: str, totals: DataFrame, cutoff_hour: Column) -> None:
        self._closed.append(commit, totals.filter(col("hour_no") <= cutoff_hour))
        self._open.append(commit, totals.filter(col("hour_no") > cutoff_hour))
        one_row = self.folder.spark.range(1, numPartitions=1)
        self._progress.append(
            commit, one_row.select(cutoff_hour.alias("closed_through"))
        )

    def result(self) -> DataFrame:
        start = hour_start().alias("hour_start")
        return self._closed.read().select(
            "id_psx", start, "records", "up_tx", "down_tx"
        )


def stream_switch_load_with_cutoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return final hourly totals per switch, excluding records that miss the six-hour cutoff."""
    tables = Tables(spark, data_dir)
    job = FinalSwitchLoad(
        output_folder(spark, output_dir, "switch-load"), tables.switches
    )
    replay(job, tables["session_records"])
    job.close_all()
    return job.result()

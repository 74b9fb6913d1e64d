"""Stored session-hours and scores that take in newly delivered files, each exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    when,
)

from linesift.functions.generators import explode_range
from linesift.operators.hour_ranges import (
    DISTINCT_DAYS_SQL,
    HourRanges,
    materialize_with_filter,
)
from linesift.operators.joins import lookup_join, skew_join
from linesift.operators.rollup import (
    ROLLUP_SCHEMA,
    SESSION_HOUR,
    SESSION_HOUR_SCHEMA,
    SESSION_HOURS_BY_TIME,
    SUBSCRIBER_HOUR,
    TOTALS,
    combine,
    aggregate_session_hours,
    select_session_hours,
)
from linesift.operators.series import only_listed
from linesift.operators.streaks import score
from linesift.operators.switches import Switches
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.session_files import Delivery
from linesift.sources.tables import Tables
from linesift.storage.commits import AppendTable, CommitLog, KeyedTable, KeyFilter
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
    output_folder,
    require_matching_metadata,
    scratch_scope,
)

# Up to this many new files are selected with an IN filter, so the scan can skip other row groups.
_MAX_NAMED_FILES = 200


class IncrementalStore(ABC):
    """State that starts from a history of session-hours and then absorbs files.

    The names of absorbed files are committed together with the changes that they cause, so a stop
    at any point leaves each file either fully applied or still new.
    """

    def __init__(self, folder: SharedPath):
        self._log = CommitLog(folder)
        self.merged_files = AppendTable(self._log, "merged_files", "file_name string")

    def initialize(self, session_hours: DataFrame) -> None:
        """Load the historical session-hours, unless the store already has a commit."""
        if not self._log.commits():
            with self._log.commit() as commit_id:
                self._store_history(commit_id, session_hours)

    def absorb(self, lines: DataFrame, switches: Switches) -> int:
        """Ingest loadable files whose names are not yet committed and return the file count."""
        with scratch_scope(lines.sparkSession):
            file_names = lines.select("file_name").distinct()
            file_names = file_names.join(
                self.merged_files.read(), "file_name", "left_anti"
            )
            file_names, file_count = materialize_and_count(file_names, "new-files")
            if file_count <= _MAX_NAMED_FILES:
                lines = lines.filter(
                    col("file_name").isin([name for (name,) in file_names.collect()])
                )
            else:
                lines = lookup_join(
                    lines, file_names, "file_name", file_count, "left_semi"
                )
            delivery = Delivery(lines, switches)
            if delivery.loaded_count:
                with self._log.commit() as commit_id:
                    self._store_additions(
                        commit_id, aggregate_session_hours(delivery.clean_records())
                    )
                    self.merged_files.append(commit_id, delivery.loaded())
            return delivery.loaded_count

    @abstractmethod
    def _store_history(self, commit_id: str, session_hours: DataFrame) -> None:
        """Write the initial state."""

    @abstractmethod
    def _store_additions(self, commit_id: str, additions: DataFrame) -> None:
        """Writes what changes when these session-hours are added to the stored ones."""


class RollupStore(IncrementalStore):
    """Session-hours with a merge outcome: 'unchanged' (history only), 'inserted' (ingested files
    only) or 'updated' (both). A merge reads only the rows affected by the new files."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        schema = f"{ROLLUP_SCHEMA}, outcome string"
        self.session_hours = KeyedTable(
            self._log, "session_hours", schema, SESSION_HOURS_BY_TIME
        )

    def _store_history(self, commit_id: str, session_hours: DataFrame) -> None:
        self.session_hours.upsert(
            commit_id, session_hours.withColumn("outcome", lit("unchanged"))
        )

    def _store_additions(self, commit_id: str, additions: DataFrame) -> None:
        additions, key_filter = materialize_with_filter(additions, SESSION_HOUR)
        existing = self.session_hours.read(narrow=key_filter)
        merged = combine(
            existing.unionByName(additions, allowMissingColumns=True),
            expr(
                "if(bool_or(outcome != 'inserted'), 'updated', 'inserted') AS outcome"
            ),
        )
        self.session_hours.upsert(commit_id, merged)


def _with_first_hour(scored: DataFrame, streak: str = "streak") -> DataFrame:
    """Add `first_hour`: the start of the streak a row continues, or else the row's own hour."""
    return scored.withColumn(
        "first_hour", expr(f"int(hour_no - greatest({streak} - 1, 0))")
    )


def _with_previous_versions(rescored: DataFrame) -> DataFrame:
    """Add `first_hour`, plus an `is_old` copy with its previous value if the streak changed."""
    is_old_flags = expr("if(old_streak != streak, array(false, true), array(false))")
    versions = rescored.withColumn("is_old", explode(is_old_flags))
    return _with_first_hour(versions, "if(is_old, old_streak, streak)")


def _explode_span_hours(spans: DataFrame) -> DataFrame:
    """Explode spans into distinct subscriber-hours. `lead_in` marks hours that only start spans."""
    span_window = Window.partitionBy("id_subscriber").orderBy("first_hour", "last_hour")
    last_covered_hour = F.max("last_hour").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("first_new", greatest("first_hour", last_covered_hour + 1))
    hour_no = explode_range(col("first_new"), col("last_hour"))
    hours = spans.filter("first_new <= last_hour").withColumn("hour_no", hour_no)
    return hours.selectExpr(*SUBSCRIBER_HOUR, "hour_no = first_hour AS lead_in")


class _ScoreTable(KeyedTable):
    """Score table whose files put streak continuations first, with each group sorted by time."""

    def read_runs(self, narrow: KeyFilter) -> DataFrame:
        """Read the current rows that continue a streak, skipping Parquet pages of other rows."""
        # The second predicate is implied by the first, but allows pruning on Parquet statistics.
        continues_streak = "first_hour < hour_no AND (streak > 1 OR removed)"
        return self.read(narrow=lambda rows: narrow(rows.filter(continues_streak)))

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        sort_key = expr("if(first_hour < hour_no, NULL, hour_no)").asc_nulls_first()
        return super()._write(
            name, rows.sortWithinPartitions(sort_key, *self._key), partition_by
        )


class ScoreStore(IncrementalStore):
    """Scored session-hours, and a log of the streaks that each delivery has changed.

    A late record can change the streaks of its own hour, of the next, and of the run that goes on
    from there. Only those hours and the run leading up to them are scored again. A row's key
    includes the first hour of its run, so that such runs are found from file statistics.
    """

    def __init__(self, folder: SharedPath, rule: Rule = DEFAULT_RULE):
        super().__init__(folder)
        require_matching_metadata(folder, "settings", rule)
        self._rule = rule
        score_fields = (
            "hacked boolean, streak bigint, hacked_long boolean, first_hour int"
        )
        change_fields = "old_streak bigint, streak bigint, delivery string"
        key = [*SESSION_HOURS_BY_TIME, "first_hour"]
        self.scores = _ScoreTable(
            self._log, "scores", f"{ROLLUP_SCHEMA}, {score_fields}", key
        )
        self.changes = AppendTable(
            self._log, "streak_changes", f"{SESSION_HOUR_SCHEMA}, {change_fields}"
        )

    def read_with_gaps(self) -> DataFrame:
        """Return scores with `hour_diff`, computed on read since a gap can span all of history."""
        stored = self.scores.read()
        return stored.join(
            score(stored).select(*SESSION_HOUR, "hour_diff"), SESSION_HOUR
        )

    def net_changes(self) -> DataFrame:
        """Return session-hours whose streak differs from the initial load (0 if absent there)."""
        net = self.changes.read().groupBy(SESSION_HOUR)
        net = net.agg(
            min_by("old_streak", "delivery").alias("old_streak"),
            max_by("streak", "delivery").alias("new_streak"),
        )
        old = coalesce("old_streak", lit(0))
        new = col("new_streak")
        outcome = (
            when(old == 0, "raised").when(new == 0, "withdrawn").otherwise("renumbered")
        )
        return net.filter(old != new).withColumn("outcome", outcome)

    def _store_history(self, commit_id: str, session_hours: DataFrame) -> None:
        scored = score(
            session_hours, self._rule, keep=["turn_on", "records"], gaps=False
        )
        self.scores.upsert(commit_id, _with_first_hour(scored))

    def _hours_in_reach(self, additions: DataFrame, days: HourRanges) -> DataFrame:
        """Return the hours around new rows and in overlapping streaks, flagging `lead_in` hours."""
        changed_hours = additions.select(SUBSCRIBER_HOUR).distinct()
        overlaps_days = days.overlap("first_hour", "hour_no", margin=1)
        rows = self.scores.read_runs(
            lambda rows: only_listed(rows.filter(overlaps_days), changed_hours)
        )
        streak_spans = rows.selectExpr(
            *SUBSCRIBER_HOUR,
            "first_hour",
            "hour_no AS last_hour",
            "NULL AS touched_hour",
        )
        changed_spans = changed_hours.selectExpr(
            *SUBSCRIBER_HOUR, "hour_no - 1", "hour_no + 1", "hour_no"
        )

        # A new row affects any streak within one hour of it. There are at most two rows per hour.
        hour_window = Window.partitionBy("id_subscriber").orderBy("hour_no")
        last_change = F.max("touched_hour").over(
            hour_window.rangeBetween(Window.unboundedPreceding, 1)
        )
        spans = streak_spans.union(changed_spans).withColumn("last_touch", last_change)
        return _explode_span_hours(spans.filter("last_touch >= first_hour - 1"))

    def _store_additions(self, commit_id: str, additions: DataFrame) -> None:
        additions, metrics = materialize_with_metrics(
            additions, "additions", days=DISTINCT_DAYS_SQL
        )
        hours = self._hours_in_reach(additions, HourRanges(metrics["days"]))
        hours, key_filter = materialize_with_filter(hours, SUBSCRIBER_HOUR)

        # Always rewrite rows with new data, never lead-in rows, and others if their streak changes.
        lead_ins = hours.filter("lead_in").selectExpr(
            *SUBSCRIBER_HOUR, "false AS rewrite"
        )
        existing = skew_join(
            self.scores.read(narrow=key_filter), lead_ins, SUBSCRIBER_HOUR, "left"
        )
        incoming = additions.withColumn("rewrite", lit(True))
        rows = existing.unionByName(incoming, allowMissingColumns=True)
        # Otherwise Spark infers this filter on only one side of the `score` join and merges twice.
        rows = rows.filter("id_subscriber IS NOT NULL AND hour_no IS NOT NULL")
        merged = combine(
            rows, F.max("streak").alias("old_streak"), F.max("rewrite").alias("rewrite")
        )
        passthrough_columns = ["turn_on", "records", "old_streak", "rewrite"]
        scored = score(merged, self._rule, passthrough_columns, gaps=False)
        rescored = materialize(
            scored.filter("coalesce(rewrite, streak != old_streak)"), "rescored"
        )

        self.scores.upsert(
            commit_id, _with_previous_versions(rescored), is_removal=col("is_old")
        )
        changes = rescored.filter("streak IS DISTINCT FROM old_streak")
        self.changes.append(commit_id, changes.withColumn("delivery", lit(commit_id)))


def merge_new_files_into_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upserts the files of the drop folder into the stored session-hours without recomputing the
    history, and returns the table. The folder is offered until nothing in it is new."""
    tables = Tables(spark, data_dir)
    store = RollupStore(output_folder(spark, output_dir, "rollup"))
    store.initialize(tables.session_hours())
    while store.absorb(tables.file_lines(), tables.switches):
        continue
    return select_session_hours(store.session_hours.read(), *TOTALS, "outcome")


def rescore_after_new_files(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored scores from the drop folder. Return each session-hour with a net streak
    change across all ingested files, marked 'raised', 'withdrawn' or 'renumbered'."""
    tables = Tables(spark, data_dir)
    store = ScoreStore(output_folder(spark, output_dir, "scores"), rule)
    store.initialize(tables.session_hours())
    store.absorb(tables.file_lines(), tables.switches)
    return select_session_hours(
        store.net_changes(), "old_streak", "new_streak", "outcome"
    )

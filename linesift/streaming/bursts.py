"""Apply the ratio rule to bursts of subscriber activity instead of clock hours.

Spark's session windows would require a watermark and send all of a subscriber's records to one
task. Instead, each batch is pre-aggregated to one span per subscriber and clock hour, which always
falls within a single burst. These spans are then merged with nearby stored bursts.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from linesift.functions.aggregates import sum_columns
from linesift.operators.cleaning import clean_records
from linesift.operators.hour_ranges import DISTINCT_DAYS_SQL, HourRanges
from linesift.operators.rollup import SUBSCRIBER_HOUR, with_hour
from linesift.operators.series import only_listed
from linesift.operators.switches import Switches
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables
from linesift.storage.commits import KeyedTable
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import materialize_with_metrics, output_folder
from linesift.streaming.job import StreamJob, replay

_KEY = ["last_hour", "first_hour", "id_subscriber"]
_SCHEMA = (
    "id_subscriber bigint, first_start timestamp_ntz, last_start timestamp_ntz, records bigint, "
    "up_tx double, down_tx double, hacked boolean, first_hour int, last_hour int"
)


class ActivityBursts(StreamJob):
    """Sessionize each subscriber's records into bursts, splitting on gaps over `gap_minutes`.

    Gaps are measured between the start times of consecutive records.
    """

    def __init__(
        self,
        folder: SharedPath,
        switches: Switches,
        rule: Rule = DEFAULT_RULE,
        gap_minutes: int = 90,
    ):
        if gap_minutes < 60:
            raise ValueError("gap_minutes must be at least 60")
        super().__init__(folder, rule, gap_minutes)
        self._switches = switches
        self._rule = rule
        self._gap_minutes = gap_minutes
        self._bursts = KeyedTable(self.log, "bursts", _SCHEMA, _KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        records = with_hour(clean_records(stream, self._switches))
        return records.select(*SUBSCRIBER_HOUR, "turn_on", "up_tx", "down_tx")

    def apply(self, batch: DataFrame, commit: str) -> None:
        spans = batch.groupBy(SUBSCRIBER_HOUR).agg(
            F.min("turn_on").alias("first_start"),
            F.max("turn_on").alias("last_start"),
            count("*").alias("records"),
            *sum_columns("up_tx", "down_tx"),
        )
        spans, metrics = materialize_with_metrics(
            spans, "spans", days=DISTINCT_DAYS_SQL
        )
        gap_hours = math.ceil(self._gap_minutes / 60)
        in_range = HourRanges(metrics["days"]).overlap(
            "first_hour", "last_hour", gap_hours
        )
        stored_bursts = self._bursts.read(
            narrow=lambda df: only_listed(df.filter(in_range), spans)
        )
        new_spans = spans.selectExpr(
            "*", "hour_no AS first_hour", "hour_no AS last_hour"
        ).drop("hour_no")
        all_spans = new_spans.withColumn("is_new", lit(True)).unionByName(
            stored_bursts.drop("hacked").withColumn("is_new", lit(False))
        )

        affected_spans = self._in_changing_bursts(all_spans)
        merged = affected_spans.groupBy("id_subscriber", "burst_no").agg(
            *[F.min(name).alias(name) for name in ("first_start", "first_hour")],
            *[F.max(name).alias(name) for name in ("last_start", "last_hour")],
            *sum_columns("records", "up_tx", "down_tx"),
        )
        superseded = affected_spans.filter("NOT is_new")
        self._bursts.upsert(
            commit, merged.withColumn("hacked", self._rule.flags()), superseded
        )

    def result(self) -> DataFrame:
        return self._bursts.read().drop("first_hour", "last_hour")

    def _in_changing_bursts(self, spans: DataFrame) -> DataFrame:
        """Assign a burst number to each span and keep only bursts that contain a new span."""
        subscriber_window = Window.partitionBy("id_subscriber").orderBy(
            "first_start", "is_new"
        )
        prev_end = F.max("last_start").over(
            subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        max_gap = make_dt_interval(mins=lit(self._gap_minutes))
        burst_window = Window.partitionBy("id_subscriber", "burst_no")
        return (
            spans.withColumn("opens_burst", col("first_start") - prev_end > max_gap)
            .withColumn("burst_no", count_if("opens_burst").over(subscriber_window))
            .withColumn("changes", F.max("is_new").over(burst_window))
            .filter("changes")
        )


def stream_activity_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return activity bursts with their totals and flag, updated as records arrive. If a late
    record bridges two bursts, the merged burst replaces both."""
    tables = Tables(spark, data_dir)
    job = ActivityBursts(output_folder(spark, output_dir, "bursts"), tables.switches)
    replay(job, tables["session_records"])
    return job.result()

"""Export traffic time series for selected subscribers, with anomalies flagged."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from linesift.functions.aggregates import sum_columns
from linesift.operators.rollup import aggregate_session_hours
from linesift.operators.series import (
    POINT_KEY,
    find_unmatched_ids,
    only_listed,
    build_series_points,
)
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.dataset_folder import (
    WATCHLIST_FILE,
    DatasetFolder,
    read_watchlist,
)
from linesift.sources.tables import Tables
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import (
    materialize,
    output_folder,
    write_output,
    read_output,
)

logger = logging.getLogger(__name__)

SERIES_NAME = "series"
EXPORT_PREFIX = "anomalies_"


def export_series(points: DataFrame, folder: SharedPath) -> DataFrame:
    """Overwrite the `series` table in `folder` with the points, and return the written data.

    The table is globally sorted by subscriber and time, so each subscriber's export is a contiguous
    range that `read_export` locates by data skipping on file statistics. Partitioning by subscriber
    would create millions of small files and send all of a gateway's points to a single task.
    """
    export_name = concat(lit(EXPORT_PREFIX), col("id_subscriber").cast("string"))
    # Materialise first: a global sort samples its input, which would otherwise be computed twice.
    sorted_points = materialize(points, "points").orderBy(POINT_KEY)
    return write_output(
        sorted_points.withColumn("export_name", export_name), folder, SERIES_NAME
    )


def read_export(spark: SparkSession, output_dir: str, export_name: str) -> DataFrame:
    """Read the sorted points of one export, such as `anomalies_42`."""
    series = read_output(SharedPath(spark, output_dir), SERIES_NAME)
    id_type = series.schema["id_subscriber"].dataType
    subscriber_id = lit(export_name.removeprefix(EXPORT_PREFIX)).cast(id_type)
    return series.filter(col("id_subscriber") == subscriber_id).orderBy(POINT_KEY)


def series_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarise one subscriber's time series."""
    return [
        count("*").alias("points"),
        count_if("anomaly").alias("anomalies"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        *sum_columns("traffic"),
    ]


def drilldown_from_folder(
    spark: SparkSession,
    dataset_dir: str,
    output_dir: str,
    watchlist_file: str | None = None,
    rule: Rule = DEFAULT_RULE,
    text_ids: bool = False,
) -> DataFrame:
    """Export traffic time series from a dataset folder for a watchlist (default: the folder's own).

    Writes `series`, `missing_ids` (watchlisted subscribers with no traffic), `skipped_files` and
    `faulty_lines` to the output folder. Returns the points of all series.
    """
    dataset = DatasetFolder(spark, dataset_dir, text_ids)
    folder = SharedPath(spark, output_dir)
    watchlist = read_watchlist(
        SharedPath(spark, watchlist_file or str(dataset.path / WATCHLIST_FILE)),
        dataset.id_type,
    )
    with dataset.reporting_skipped(folder):
        session_hours = aggregate_session_hours(
            only_listed(dataset.clean_records(), watchlist)
        )
        series = export_series(build_series_points(session_hours, rule), folder)
    if n_missing := write_output(
        find_unmatched_ids(watchlist, series), folder, "missing_ids"
    ).count():
        logger.warning(
            "%d listed ids have no traffic; see %s", n_missing, folder / "missing_ids"
        )
    return series.drop("export_name")


def watchlist_series_export(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each watchlisted subscriber's full time series, and return a summary row for each."""
    points = build_series_points(Tables(spark, data_dir).watched_session_hours(), rule)
    series = export_series(points, output_folder(spark, output_dir, "series"))
    return series.groupBy("id_subscriber", "export_name").agg(*series_aggregates())

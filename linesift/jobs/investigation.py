"""Jobs that feed the report into the drill-down, in a single run or via a stored watchlist."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from linesift.jobs.drilldown import SERIES_NAME, export_series, series_aggregates
from linesift.operators.attribution import attribute_anomalies
from linesift.operators.series import (
    to_series_points,
    distinct_watchlist_ids,
    only_listed,
)
from linesift.operators.streaks import anomalies, score
from linesift.rules import DEFAULT_RULE, SUSTAINED_RULE, Rule
from linesift.sources.dataset_folder import read_watchlist
from linesift.sources.tables import Tables
from linesift.storage.formats import write_csv
from linesift.storage.paths import SharedPath
from linesift.storage.report_file import REPORT_NAME, read_report, write_report
from linesift.storage.workspace import (
    input_fingerprint,
    materialize,
    output_folder,
    write_output,
    read_output,
    run_fingerprint,
)

logger = logging.getLogger(__name__)

SCORES_NAME = "scored_session_hours"
WATCHLIST_NAME = "watchlist.csv"

_INPUT_TABLES = (
    "session_records psx_attrs subscribers client_accounts tariff_plans physical_clients "
    "company_clients"
).split()


def report_and_drilldown_run(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the scores, the report and each reported subscriber's time series in one job.

    Each completed output gets a marker file that fingerprints the rule and input files. A rerun
    in the same folder reuses outputs with a matching marker and rebuilds the rest.
    Returns one row per reported subscriber, summarizing its report rows and time series.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir, "investigation")
    marker = f"_run_{run_fingerprint(rule, input_fingerprint(*[tables[name] for name in _INPUT_TABLES]))}"

    def ensure_output(name: str, write_fn: Callable[[], object]) -> None:
        if (folder / name / marker).exists():
            logger.info("keeping the finished output %s", folder / name)
        else:
            write_fn()
            (folder / name / marker).write_text("")

    def write_scores() -> None:
        write_output(
            score(tables.session_hours(), rule, keep=["turn_on"]), folder, SCORES_NAME
        )

    def write_findings() -> None:
        write_report(
            attribute_anomalies(
                scores.filter("hacked_long"), tables.accounts().owners()
            ),
            folder,
        )

    ensure_output(SCORES_NAME, write_scores)
    scores = read_output(folder, SCORES_NAME)
    ensure_output(REPORT_NAME, write_findings)
    report = read_report(folder).withColumnRenamed("id", "id_subscriber")
    ensure_output(
        SERIES_NAME,
        lambda: export_series(to_series_points(only_listed(scores, report)), folder),
    )
    series = read_output(folder, SERIES_NAME)

    report_stats = report.groupBy("id_subscriber").agg(
        count("*").alias("report_rows"), count_distinct("uid").alias("clients")
    )
    series_stats = series.groupBy("id_subscriber").agg(*series_aggregates())
    return report_stats.join(
        series_stats.drop("first_hour", "last_hour"), "id_subscriber"
    )


def add_to_watchlist(subscribers: DataFrame, watchlist: SharedPath) -> None:
    """Append new subscribers to a stored watchlist (a CSV folder with an `Id` column).

    Only missing ids are written, so the call is idempotent, even after an interruption.
    """
    new_ids = distinct_watchlist_ids(subscribers)
    if any(name.endswith(".csv") for name in watchlist.child_names()):
        new_ids = new_ids.join(read_watchlist(watchlist), "id_subscriber", "left_anti")
    write_csv(new_ids.toDF("Id"), watchlist, mode="append")


def refresh_watchlist(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = SUSTAINED_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merges the watchlist and the subscribers of the sustained report into `watchlist.csv`.

    Returns each id as 'added' (only reported), 'confirmed' (listed and reported) or 'unconfirmed'
    (only listed), with its number of report rows. No listed id is removed.
    """
    tables = Tables(spark, data_dir)
    findings = attribute_anomalies(
        anomalies(tables.session_hours(), rule), tables.accounts().owners()
    )
    report_counts = findings.groupBy("id").agg(count("*").alias("report_rows"))
    watchlist_ids = distinct_watchlist_ids(tables["watchlist"]).selectExpr(
        "id_subscriber AS id", "true AS listed"
    )
    outcome = (
        when(col("listed").isNull(), "added")
        .when(col("report_rows").isNull(), "unconfirmed")
        .otherwise("confirmed")
    )
    merged = watchlist_ids.join(report_counts, "id", "full").select(
        "id", outcome.alias("outcome"), "report_rows"
    )
    merged = materialize(merged.fillna(0), "watchlist-outcomes")
    watchlist_path = output_folder(spark, output_dir, "watchlist") / WATCHLIST_NAME
    add_to_watchlist(merged.selectExpr("id AS id_subscriber"), watchlist_path)
    return merged

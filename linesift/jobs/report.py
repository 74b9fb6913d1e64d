"""Jobs that report likely compromised subscribers.

The report has one row per reported session-hour and matching subscriber, client, plan and client
type. Rows are not deduplicated, so exact duplicates are possible.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linesift.operators.attribution import Accounts, attribute_anomalies
from linesift.operators.joins import skew_join
from linesift.operators.rollup import aggregate_session_hours, select_session_hours
from linesift.operators.streaks import anomalies, score
from linesift.rules import DEFAULT_RULE, SUSTAINED_RULE, Rule
from linesift.sources.client_types import read_client_types
from linesift.sources.dataset_folder import DatasetFolder
from linesift.sources.tables import Tables
from linesift.storage.paths import SharedPath
from linesift.storage.report_file import read_report, write_report
from linesift.storage.workspace import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    output_folder,
)


def run_report(
    session_hours: DataFrame, accounts: Accounts, rule: Rule, folder: SharedPath
) -> DataFrame:
    """Write the CSV report to `folder` and return its rows."""
    write_report(
        attribute_anomalies(anomalies(session_hours, rule), accounts.owners()), folder
    )
    return read_report(folder)


def report_from_folder(
    spark: SparkSession,
    dataset_dir: str,
    rule: Rule = DEFAULT_RULE,
    output_dir: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Build the report from raw switch files in `dataset_dir`, which is also the default output.

    Also writes `skipped_files` and `faulty_lines` (even if no file loads) and `record_counts`,
    which holds the number of records dropped during cleaning.
    """
    dataset = DatasetFolder(spark, dataset_dir, text_ids)
    folder = SharedPath(spark, output_dir or dataset_dir)
    owners = dataset.accounts().owners()
    with dataset.reporting_skipped(folder):
        session_hours, observation = observe_metrics(
            aggregate_session_hours(dataset.clean_records()), usable="sum(records)"
        )
        has_rows = write_report(
            attribute_anomalies(anomalies(session_hours, rule), owners), folder
        )
    # Spark may skip the rollup and its observed metric once it knows the report is empty.
    valid_count = (
        observation.get["usable"] if has_rows else dataset.clean_records().count()
    )
    dataset.report_dropped(valid_count, folder)
    return read_report(folder, dataset.id_type)


def detect_in_folder(
    spark: SparkSession,
    dataset_dir: str,
    rule: Rule = DEFAULT_RULE,
    output_dir: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Write the same outputs as `report_from_folder`, but return the underlying anomalies: one row
    per session-hour with `traffic`, `streak` and a `report_rows` count, which may be 0.
    """
    dataset = DatasetFolder(spark, dataset_dir, text_ids)
    folder = SharedPath(spark, output_dir or dataset_dir)
    owners = materialize(dataset.accounts().owners(), "owners")
    with dataset.reporting_skipped(folder):
        session_hours, metrics = materialize_with_metrics(
            aggregate_session_hours(dataset.clean_records()),
            "session-hours",
            usable="coalesce(sum(records), 0)",
        )
    dataset.report_dropped(metrics["usable"], folder)
    flagged = materialize(score(session_hours, rule).filter("hacked_long"), "anomalies")
    write_report(attribute_anomalies(flagged, owners), folder)

    owner_counts = owners.groupBy("id_subscriber").agg(count("*").alias("report_rows"))
    enriched = skew_join(flagged, owner_counts, "id_subscriber", "left").fillna(
        {"report_rows": 0}
    )
    return select_session_hours(enriched, "traffic", "streak", "report_rows")


def compromise_report(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report every flagged session-hour in the loaded records with its client, type and plan."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir, "report")
    return run_report(tables.session_hours(), tables.accounts(), rule, folder)


def sustained_compromise_report(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = SUSTAINED_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the report with the stricter rule: ratio above 0.95, from the second consecutive hour."""
    return compromise_report(spark, data_dir, rule, output_dir)


def report_without_client_types(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the report for a network operator that has not loaded its client types.

    Looks for the optional client type files alongside the tables. If they are missing, this is
    logged and every client defaults to type '0'.
    """
    tables = Tables(spark, data_dir)
    accounts = tables.accounts(client_types=read_client_types(tables.folder))
    folder = output_folder(spark, output_dir, "report")
    return run_report(tables.session_hours(), accounts, rule, folder)

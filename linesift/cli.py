"""Finds likely compromised telecom subscribers in switch session logs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from linesift.catalog import discover_queries
from linesift.errors import LinesiftError
from linesift.jobs.daily_report import daily_report_backfill
from linesift.jobs.drilldown import drilldown_from_folder
from linesift.jobs.report import report_from_folder
from linesift.rules import DEFAULT_RULE, SUSTAINED_RULE, Rule
from linesift.session import build_session
from linesift.sources.dataset_folder import DatasetFolder
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import write_output
from linesift.streaming.ingest import FileIngest


def _rule(options: argparse.Namespace) -> Rule:
    return Rule(options.threshold, options.min_streak)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a dataset folder into the CSV report."""
    report_from_folder(
        spark, options.dataset, _rule(options), options.output, options.text_ids
    )


def drilldown(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a dataset folder and a watchlist into traffic series."""
    drilldown_from_folder(
        spark,
        options.dataset,
        options.output,
        options.watchlist,
        _rule(options),
        options.text_ids,
    )


def diagnose(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files of a dataset folder that do not load, and their faulty lines."""
    DatasetFolder(spark, options.dataset).report_skipped(
        SharedPath(spark, options.output)
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a range of days of the stored daily report."""
    days = (options.first_day, options.last_day)
    daily_report_backfill(
        spark, options.tables, _rule(options), options.output, [days], options.archive
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the clean records of the files that arrive in a dataset folder."""
    dataset = DatasetFolder(spark, options.dataset)
    job = FileIngest(SharedPath(spark, options.output), dataset.switches, dataset.path)
    job.watch(options.every).awaitTermination()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over the loaded tables, and show or write its result."""
    function = discover_queries()[options.name]
    writes = "output_dir" in inspect.signature(function).parameters
    result = function(
        spark, options.tables, **({"output_dir": options.output} if writes else {})
    )
    if options.output:
        write_output(result, SharedPath(spark, options.output), "result")
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linesift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, rule: Rule | None = None) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if rule:
            ratio_help = (
                "upload/download ratio above which an hour is flagged (%(default)s)"
            )
            streak_help = "flagged hours in a row from which on to report (%(default)s)"
            command.add_argument(
                "--threshold", type=float, default=rule.threshold, help=ratio_help
            )
            command.add_argument(
                "--min-streak", type=int, default=rule.min_streak, help=streak_help
            )
        return command

    text_ids_help = "take session and subscriber ids as text, not as integers"
    command = add(report, DEFAULT_RULE)
    command.add_argument("dataset", help="dataset folder")
    command.add_argument("--output", help="output folder, if not the dataset folder")
    command.add_argument("--text-ids", action="store_true", help=text_ids_help)

    command = add(drilldown, DEFAULT_RULE)
    command.add_argument("dataset", help="dataset folder")
    command.add_argument("output", help="output folder")
    command.add_argument(
        "--watchlist", help="CSV with an Id column, if not the dataset's own"
    )
    command.add_argument("--text-ids", action="store_true", help=text_ids_help)

    command = add(diagnose)
    command.add_argument("dataset", help="dataset folder")
    command.add_argument("output", help="output folder")

    command = add(backfill, SUSTAINED_RULE)
    command.add_argument("tables", help="folder of loaded tables")
    command.add_argument("output", help="folder of the stored report")
    command.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    command.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    command.add_argument(
        "--archive", help="session archive from which to read just those days"
    )

    command = add(ingest)
    command.add_argument("dataset", help="dataset folder to watch")
    command.add_argument(
        "output", help="folder, outside the dataset, for tables and checkpoint"
    )
    command.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )

    command = add(query)
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    command.add_argument("tables", help="folder of loaded tables")
    command.add_argument(
        "--output", help="folder for `result` and the query's other outputs"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Runs one command. A problem with the input ends it with a message and a non-zero status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linesift").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except LinesiftError as error:
        raise SystemExit(f"linesift: {error}") from error

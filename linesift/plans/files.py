"""Ingestion, validation, reconciliation and duplicate detection for files in the drop folder."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode_outer,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from linesift.functions.aggregates import sum_if, sum_columns
from linesift.functions.clock import StartFormat, parse_start_timestamp
from linesift.functions.text import switch_code
from linesift.operators.attribution import build_owner_lookup
from linesift.operators.cleaning import with_byte_counts, with_start_timestamp
from linesift.operators.joins import skew_join
from linesift.operators.rollup import SESSION_HOUR, with_hour
from linesift.operators.series import distinct_watchlist_ids
from linesift.operators.switches import Switches
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.session_files import (
    INVENTORY_COLUMNS,
    RECORD_COLUMNS,
    Delivery,
    describe_files,
    is_session_file,
    split_records,
)
from linesift.sources.tables import Tables
from linesift.storage.workspace import (
    materialize,
    materialize_and_count,
    observe_metrics,
    output_folder,
    write_output,
)

logger = logging.getLogger(__name__)

_RECORD_OUTCOMES = ["bad_ids", "bad_starts", "unflagged", "unattributed", "reported"]
_LINES_PER_BLOCK = 100_000


def session_file_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each file with its switch, load status and any skip reason. Skipped files are
    also written to `skipped_files`."""
    tables = Tables(spark, data_dir)
    delivery = Delivery(tables.file_lines(), tables.switches)
    write_output(
        delivery.skipped(),
        output_folder(spark, output_dir, "inventory"),
        "skipped_files",
    )
    return delivery.files.select(INVENTORY_COLUMNS)


def read_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all loadable files, regardless of delimiter and header layout, into one DataFrame of
    raw records tagged with their switch. `DatasetFolder.raw_records` does the same for a
    folder of text files."""
    tables = Tables(spark, data_dir)
    return (
        Delivery(tables.file_lines(), tables.switches).records().select(RECORD_COLUMNS)
    )


def diagnose_malformed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the invalid lines of malformed files with line number and cause, and write them to
    `faulty_lines`. `DatasetFolder.report_skipped` does the same for a folder of text files.
    """
    tables = Tables(spark, data_dir)
    delivery = Delivery(tables.file_lines(), tables.switches)
    invalid_lines = delivery.faults_among(tables["session_file_lines"])
    return write_output(
        invalid_lines, output_folder(spark, output_dir, "faults"), "faulty_lines"
    )


def reconcile_records(
    records: DataFrame, owner_lookup: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count each file's raw, switch-tagged records by pipeline outcome.

    The rule's threshold is applied to session-hour totals aggregated across all files.
    """
    file_hours = with_hour(with_byte_counts(with_start_timestamp(records))).groupBy(
        "file_name", *SESSION_HOUR
    )
    file_hours = file_hours.agg(
        count("*").alias("records"), *sum_columns("up_tx", "down_tx")
    )
    file_hours = materialize(file_hours, "file-hours")
    session_hours = (
        file_hours.dropna(subset=SESSION_HOUR)
        .groupBy(SESSION_HOUR)
        .agg(*sum_columns("up_tx", "down_tx"))
    )
    owned_ids = distinct_watchlist_ids(owner_lookup).withColumn("owned", lit(True))
    flagged = skew_join(
        session_hours.filter(rule.flags()), owned_ids, "id_subscriber", "left"
    )
    flagged = flagged.selectExpr(
        *SESSION_HOUR, "if(owned, 'reported', 'unattributed') AS fate"
    )
    outcome = (
        when(isnull("id_session") | isnull("id_subscriber"), "bad_ids")
        .when(isnull("hour_no"), "bad_starts")
        .otherwise(coalesce("fate", lit("unflagged")))
    )
    by_file = skew_join(file_hours, flagged, SESSION_HOUR, "left").groupBy("file_name")
    return by_file.agg(
        *sum_columns("records"),
        *[sum_if(outcome == name, "records").alias(name) for name in _RECORD_OUTCOMES],
        sum_if(outcome == "reported", expr("up_tx + down_tx")).alias(
            "reported_traffic"
        ),
    )


def reconcile_files_to_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the records of all loaded files against the report to detect silent data loss.

    Each record counts as bad_ids, bad_starts, unflagged, unattributed (missing client or plan) or
    reported. The counts are written to `reconciliation`; files with no valid records are logged.
    """
    tables = Tables(spark, data_dir)
    records = Delivery(tables.file_lines(), tables.switches).records()
    owner_lookup = build_owner_lookup(
        tables["subscribers"], tables["client_accounts"]
    ).dropna()
    all_rejected = "bad_ids + bad_starts = records"
    counts, observation = observe_metrics(
        reconcile_records(records, owner_lookup),
        files="count(*)",
        lost=f"count_if({all_rejected})",
        example=f"min(if({all_rejected}, file_name, NULL))",
    )
    counts = write_output(
        counts, output_folder(spark, output_dir, "reconciliation"), "reconciliation"
    )
    if observation.get["lost"]:
        message = "cleaning drops every record of %(lost)d of %(files)d files, such as %(example)s"
        logger.warning(message, observation.get)
    return counts


def _renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber each file's lines from 1, partitioning by block so no task sorts a whole file."""
    lines = lines.withColumn("block", expr(f"line_no DIV {_LINES_PER_BLOCK}"))
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    blocks = lines.groupBy("file_name", "block").count()
    blocks = blocks.withColumn("lines_before", running_count - col("count"))
    row_number = F.row_number().over(
        Window.partitionBy("file_name", "block").orderBy("line_no")
    )
    with_offsets = lines.join(blocks, ["file_name", "block"])
    return with_offsets.withColumn("line_no", col("lines_before") + row_number)


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    """Compute a 192-bit content fingerprint for each file with at least two non-empty lines.

    Three seeded hashes of each line and its number are XOR-aggregated. XOR is order-independent,
    which allows map-side aggregation; the line numbers make the result sensitive to line order.
    """
    hashes = [xxhash64(lit(seed), "line_no", "line_text") for seed in range(3)]
    files = lines.groupBy("file_name").agg(
        struct(*map(bit_xor, hashes)).alias("fingerprint"),
        count("*").alias("lines"),
        F.min("received_at").alias("received_at"),
        expr("count_if(line_text != '') AS filled_lines"),
        expr("min(line_no) != 1 OR max(line_no) != count(*) AS has_gaps"),
    )
    return files.filter("filled_lines >= 2")


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file line for line, each with the earliest copy."""
    files, num_with_gaps = materialize_and_count(
        _fingerprint_files(lines), "fingerprints", of="has_gaps"
    )
    if num_with_gaps:
        misnumbered = skew_join(
            lines, files.filter("has_gaps"), "file_name", "left_semi"
        )
        files = files.filter("NOT has_gaps").unionByName(
            _fingerprint_files(_renumber_lines(misnumbered))
        )

    content_key = ["fingerprint", "lines"]
    earliest_file = F.min(struct("received_at", "file_name"))["file_name"]
    originals = files.groupBy(content_key).agg(earliest_file.alias("original_name"))
    duplicates = skew_join(files, originals, content_key).filter(
        "file_name != original_name"
    )
    return duplicates.select("file_name", "original_name", "lines")


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files redelivered under different names, before their traffic is double-counted."""
    return find_duplicate_files(Tables(spark, data_dir)["session_file_lines"])


def infer_dialects(lines: DataFrame, switches: Switches) -> DataFrame:
    """Find the delimiter and date format that parse the most start times per unknown switch code.

    The candidates are the few distinct delimiters and formats in the switch attributes. Formats
    are tried only where a delimiter gives a well-formed file with a StartSession column.
    """
    psx_code = switch_code(col("file_name")).alias("psx_code")
    unmatched_lines = (
        switches.tag(lines, keep_unknown=True)
        .filter(is_session_file(col("file_name")))
        .filter("id_psx IS NULL AND text != ''")
        .select(lines.columns)
    )
    map_args = [
        lit(text) for delim in switches.delimiters for text in (delim, re.escape(delim))
    ]
    candidates = explode_outer(create_map(*map_args).cast("map<string, string>"))
    candidate_lines = unmatched_lines.select(
        "*", candidates.alias("delim", "separator")
    )
    layouts = (
        describe_files(candidate_lines)
        .select("*", psx_code)
        .filter("psx_code IS NOT NULL")
    )
    layouts = materialize(layouts, "trial-layouts")

    def score_format(date_format: str) -> Column:
        start = parse_start_timestamp(
            col("start_session"), *StartFormat.of(date_format)
        )
        return struct(lit(date_format), count(start))

    valid_layouts = layouts.filter("NOT malformed AND start_session_at >= 0")
    format_scores = array(*map(score_format, switches.date_formats))
    format_scores = format_scores.cast(
        "array<struct<date_format: string, score: bigint>>"
    )
    scores = split_records(
        skew_join(unmatched_lines, valid_layouts, "file_name")
    ).groupBy("psx_code", "delim")
    scores = scores.agg(format_scores.alias("outcomes")).select("*", inline("outcomes"))
    best = F.min(struct(-col("score"), "delim", "date_format", "score")).alias("best")
    return (
        layouts.groupBy("psx_code")
        .agg(count_distinct("file_name").alias("files"))
        .join(
            scores.filter("score > 0").groupBy("psx_code").agg(best), "psx_code", "left"
        )
        .selectExpr(
            "psx_code",
            "files",
            "best.delim",
            "best.date_format",
            "coalesce(best.score, 0) AS readable_records",
        )
    )


def infer_unknown_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a delimiter and date format for switches whose files are skipped as unknown."""
    tables = Tables(spark, data_dir)
    return infer_dialects(tables.file_lines(), tables.switches)

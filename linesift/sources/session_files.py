"""Parse raw switch files, each with its own header and a switch-specific delimiter.

Files are represented as a DataFrame of lines with the columns file_name, block, position and text;
block and position order the lines within a file. The first pass aggregates lines into one row per
file, with its layout and status. The second joins that row back and parses the lines into records.
This avoids collecting a file into one task or sorting lines, and the query plan does not grow with
the number of files or CSV dialects.
"""

import logging
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, regexp_replace, when

from linesift.functions.generators import evaluate_once
from linesift.functions.text import has_unclosed_quote, split_fields, switch_code
from linesift.operators.cleaning import clean_tagged_records
from linesift.operators.joins import lookup_join
from linesift.operators.switches import Switches
from linesift.storage.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)

SWITCHES_FILE = "psxattrs.csv"
SUBSCRIBERS_FILE = "subscribers.csv"

# Maps each record column to its name in the header of a switch file.
SOURCE_HEADERS = {
    "id_session": "IdSession",
    "id_subscriber": "IdSubscriber",
    "start_session": "StartSession",
    "up_tx": "UpTx",
    "down_tx": "DownTx",
}

LOADED = "loaded"
MALFORMED = "malformed"

INVENTORY_COLUMNS = ["file_name", "psx_code", "id_psx", "file_status", "records"]
RECORD_COLUMNS = ["file_name", "psx_code", "id_psx", "date_format", *SOURCE_HEADERS]
SKIPPED_SCHEMA = "file_name string, reason string"
PARSE_ERROR_SCHEMA = (
    "file_name string, line_no bigint, cause string, header_fields int, line_fields int, "
    "line_text string"
)

_FIELD_INDEX_COLUMNS = [f"{name}_at" for name in SOURCE_HEADERS]


def numbered_lines(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert (file_name, line_no, line_text) rows to the line schema, stripping a leading BOM."""
    without_bom = regexp_replace("line_text", "^\ufeff", "")
    text = when(col("line_no") == 1, without_bom).otherwise(col("line_text"))
    order_columns = lit(0).alias("block"), col("line_no").alias("position")
    return df.select("file_name", *order_columns, text.alias("text"), *extra_columns)


def is_session_file(file_name: Column) -> Column:
    """Return whether the name identifies a candidate session file."""
    has_extension = file_name.endswith(".csv") | file_name.endswith(".txt")
    is_dimension = file_name.isin(SWITCHES_FILE, SUBSCRIBERS_FILE)
    return has_extension & ~file_name.contains("/") & ~is_dimension


@cache
def _line_fields() -> Column:
    return evaluate_once(split_fields(col("text"), col("delim"), col("separator")))


@cache
def _field_count() -> Column:
    """Return the size of a line's `fields`, or null if the line has an unclosed quote."""
    unclosed_quote = has_unclosed_quote(col("text"), col("delim"), col("separator"))
    return evaluate_once(when(~unclosed_quote, array_size("fields")))


def describe_files(lines: DataFrame, *file_columns: str) -> DataFrame:
    """Aggregate lines into one row per file and delimiter. Requires delim and separator columns.

    The result has the non-empty line count (filled_lines), the header's position, hash and width,
    a malformed flag, and a `<name>_at` column for each key of SOURCE_HEADERS with its zero-based
    field index, or -1 if it is missing.

    Header metadata is computed for every line before aggregating. It is all numeric, so Spark can
    use hash aggregation, whereas keeping the header text would force a sort of all lines.
    """
    group_keys = ["file_name", "delim", "separator", *file_columns]
    header_exprs = {"position": "position", "hash": "xxhash64(text)", "width": "width"}
    for index_column, header_name in zip(_FIELD_INDEX_COLUMNS, SOURCE_HEADERS.values()):
        header_exprs[index_column] = f"int(array_position(fields, '{header_name}')) - 1"
    header_aggs = ", ".join(
        f"min_by({expr}, if(text != '', position, NULL)) AS {name}"
        for name, expr in header_exprs.items()
    )
    parsed = lines.withColumn("fields", _line_fields()).withColumn(
        "width", _field_count()
    )
    blocks = parsed.groupBy(*group_keys, "block").agg(
        F.expr("count_if(text != '') AS filled_lines"),
        F.expr(f"struct({header_aggs}) AS header"),
        F.expr("max(width) AS widest"),
        F.expr("bool_or(width IS NULL) AS open_quote"),
    )
    files = blocks.groupBy(group_keys).agg(
        F.expr("sum(filled_lines) AS filled_lines"),
        F.expr("min_by(header, if(filled_lines > 0, block, NULL)) AS header"),
        F.expr("max(widest) AS widest"),
        F.expr("bool_or(open_quote) AS open_quote"),
    )
    return files.selectExpr(
        *group_keys,
        "filled_lines",
        "struct(header.position, header.hash, header.width) AS header",
        "open_quote OR widest > header.width AS malformed",
        *[f"header.{index_column}" for index_column in _FIELD_INDEX_COLUMNS],
    )


def split_records(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Parse data lines into the SOURCE_HEADERS columns, dropping headers and empty lines.

    `lines` must already be joined to the output of `describe_files`.
    """

    def field_expr(name: str) -> str:
        data_type = id_type if name in ("id_session", "id_subscriber") else "string"
        return f"try_cast(nullif(get(fields, {name}_at), '') AS {data_type}) AS {name}"

    return (
        lines.filter(
            "text != '' AND (position != header.position OR xxhash64(text) != header.hash)"
        )
        .withColumn("fields", _line_fields())
        .selectExpr("*", *map(field_expr, SOURCE_HEADERS))
    )


def inspect_files(lines: DataFrame, switches: Switches) -> DataFrame:
    """Return one row per file with its switch, layout, file_status and record count.

    The status is the first that applies of 'ignored' (by name), 'empty', 'unknown_switch',
    'malformed', 'header_only' and 'loaded'. A file is malformed if any line has more fields than
    the header or an unclosed quote. Short lines, missing columns and bad values only produce nulls.
    """
    files = describe_files(switches.tag(lines, keep_unknown=True), "id_psx")
    status = (
        when(~is_session_file(col("file_name")), "ignored")
        .when(col("filled_lines") == 0, "empty")
        .when(col("id_psx").isNull(), "unknown_switch")
        .when(col("malformed"), MALFORMED)
        .when(col("filled_lines") == 1, "header_only")
        .otherwise(LOADED)
    )
    files = files.withColumns(
        {"psx_code": switch_code(col("file_name")), "file_status": status}
    )
    return files.withColumn(
        "records", F.expr(f"if(file_status = '{LOADED}', filled_lines - 1, 0)")
    )


class Delivery:
    """A batch of switch files, inspected once on construction. Malformed files are logged.

    `id_type` is the data type of session and subscriber ids: bigint, or string for arbitrary text.
    """

    def __init__(self, lines: DataFrame, switches: Switches, id_type: str = "bigint"):
        self._lines = lines
        self._switches = switches
        self._id_type = id_type
        self.files, metrics = materialize_with_metrics(
            inspect_files(lines, switches),
            "files",
            loaded=f"count_if(file_status = '{LOADED}')",
            records="coalesce(sum(records), 0)",
            malformed=f"count_if(file_status = '{MALFORMED}')",
            example=f"min(if(file_status = '{MALFORMED}', file_name, NULL))",
        )
        self.loaded_count = metrics["loaded"]
        self.record_count = metrics["records"]
        self.malformed_count = metrics["malformed"]
        if self.malformed_count:
            logger.warning(
                "skipping %(malformed)d malformed files, such as %(example)s", metrics
            )

    def loaded(self) -> DataFrame:
        """Return the rows of `files` with status 'loaded'."""
        return self.files.filter(col("file_status") == LOADED)

    def skipped(self) -> DataFrame:
        """Return the file_name and skip reason of each file that was not loaded."""
        skipped = self.files.filter(col("file_status") != LOADED)
        return skipped.selectExpr("file_name", "file_status AS reason")

    def malformed(self) -> DataFrame:
        """Return the rows of `files` with status 'malformed'."""
        return self.files.filter(col("file_status") == MALFORMED)

    def faults_among(self, df: DataFrame) -> DataFrame:
        """Find the malformed lines in a DataFrame of file_name, line_no and line_text.

        The cause is 'open_quote' or 'too_many_fields'. A line with an unclosed quote has a null
        field count. If that line is the header, no line is reported as having too many fields.
        """
        headers = self.malformed().selectExpr(
            "file_name", "header.width AS header_fields"
        )
        lines = numbered_lines(df, "line_no", "line_text")
        lines = self._switches.tag(
            lookup_join(lines, headers, "file_name", self.malformed_count)
        )
        lines = lines.withColumn("fields", _line_fields()).withColumn(
            "line_fields", _field_count()
        )
        return lines.filter(
            "line_fields IS NULL OR line_fields > header_fields"
        ).selectExpr(
            "file_name",
            "line_no",
            "if(line_fields IS NULL, 'open_quote', 'too_many_fields') AS cause",
            "header_fields",
            "line_fields",
            "line_text",
        )

    def records(self) -> DataFrame:
        """Parse each data line of the loaded files into a record tagged with its switch."""
        layouts = self.loaded().select("file_name", "header", *_FIELD_INDEX_COLUMNS)
        lines = lookup_join(self._lines, layouts, "file_name", self.loaded_count)
        return split_records(self._switches.tag(lines), self._id_type)

    def log_dropped(self, valid_count: int) -> None:
        """Log the number of records dropped by cleaning, as a warning if it is half or more."""
        dropped_count = self.record_count - valid_count
        logger.log(
            logging.WARNING if dropped_count >= max(valid_count, 1) else logging.INFO,
            "cleaning dropped %d of %d records for an unreadable start or a missing %s id",
            dropped_count,
            self.record_count,
            self._id_type,
        )

    def clean_records(self) -> DataFrame:
        """Return the valid records, each with its file_name.

        The result is correct even if positions differ between the two passes: a header that is
        then parsed as a record has no valid ids, so it is dropped.
        """
        return clean_tagged_records(self.records(), keep=["file_name"])

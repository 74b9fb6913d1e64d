"""Read and write the compromise report as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linesift.functions.counts import plain_decimal
from linesift.storage.formats import read_csv, write_csv
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import materialize_and_count, replacing

REPORT_NAME = "result_optimized.csv"

# Maps each CSV header to its DataFrame column name and data type.
_COLUMNS = {
    "Id": ("id", "bigint"),
    "UID": ("uid", "string"),
    "Type": ("type", "string"),
    "IdPlan": ("id_plan", "bigint"),
    "TurnOn": ("turn_on", "boolean"),
    "Hacked": ("hacked", "boolean"),
    "Traffic": ("traffic", "double"),
}


def write_report(findings: DataFrame, folder: SharedPath) -> int:
    """Overwrite the report with rows from `attribution.attribute_anomalies` and return their count.

    The report is a folder of CSV part files, each with a header. When the files are read in name
    order, rows are sorted by subscriber and hour. Sorting on the full session-hour key lets a
    high-volume subscriber's rows span multiple partitions.
    """
    # Materialize first: the sort samples its input, which would otherwise be computed twice.
    findings, row_count = materialize_and_count(findings, "findings")
    ordered = findings.orderBy("id", "hour_no", "id_session", "id_psx")
    formatted = ordered.withColumn("traffic", plain_decimal(col("traffic")))
    output_columns = [col(name).alias(header) for header, (name, _) in _COLUMNS.items()]
    with replacing(folder, REPORT_NAME) as path:
        write_csv(formatted.select(*output_columns), path)
    return row_count


def read_report(folder: SharedPath, id_type: str = "bigint") -> DataFrame:
    """Read the report from the given folder."""
    return read_csv(
        folder / REPORT_NAME, _COLUMNS | {"Id": ("id", id_type)}, header=list(_COLUMNS)
    )

"""A typed archive of all clean records, partitioned by day and switch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from linesift.errors import IncompleteWriteError
from linesift.functions.aggregates import sum_columns
from linesift.operators.cleaning import RECORD_SCHEMA
from linesift.sources.session_files import Delivery
from linesift.sources.tables import Tables
from linesift.storage.commits import CommitLog, DailyTable
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import observe_metrics, output_folder


class SessionArchive:
    """Clean records partitioned by `session_day` (the session start date) and `id_psx`."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._log = CommitLog(folder)
        schema = f"{RECORD_SCHEMA}, file_name string, session_day date"
        self._table = DailyTable(self._log, "session_history", schema)

    def rebuild(self, clean_records: DataFrame) -> None:
        """Overwrite the archive, committing only if the written row count matches the input.

        Rebalancing writes one file per small partition and splits large ones across tasks.
        """
        dated_records = clean_records.withColumn(
            "session_day", col("turn_on").cast("date")
        )
        rebalanced, observation = observe_metrics(
            dated_records.hint("rebalance", "session_day", "id_psx"), rows="count(*)"
        )
        with self._log.commit() as commit:
            written = self._table.replace_days(
                commit, rebalanced, subdivide_by=["id_psx"]
            ).count()
            if written != (expected := observation.get["rows"]):
                raise IncompleteWriteError(
                    f"archived {written} records out of {expected}"
                )

    def exists(self) -> bool:
        """Check whether the archive has any commits."""
        return bool(self._log.commits())

    def read(self) -> DataFrame:
        """Read the archived records."""
        return self._table.read()


def archive_session_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the union of the loaded records and those from the files in the drop folder, and
    return summary statistics per day and switch."""
    tables = Tables(spark, data_dir)
    delivered_records = Delivery(tables.file_lines(), tables.switches).clean_records()
    archive = SessionArchive(output_folder(spark, output_dir, "archive"))
    archive.rebuild(
        tables.clean_records().drop("received_at").unionByName(delivered_records)
    )
    by_partition = archive.read().groupBy("session_day", "id_psx")
    return by_partition.agg(
        count("*").alias("records"),
        count_distinct("file_name").alias("source_files"),
        *sum_columns("up_tx", "down_tx"),
    )

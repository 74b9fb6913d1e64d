"""Streaming ingestion of switch files and deduplication of resent records."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.streaming import StreamingQuery

from linesift.operators.cleaning import RECORD_DEDUP_KEY, RECORD_SCHEMA, clean_records
from linesift.operators.switches import Switches
from linesift.sources.drop_folder import (
    LOCAL_FILE_OPTIONS,
    FolderDelivery,
    is_ignored_by_spark,
)
from linesift.sources.session_files import PARSE_ERROR_SCHEMA, SKIPPED_SCHEMA
from linesift.sources.tables import Tables
from linesift.storage.commits import AppendTable, KeyedTable
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import output_folder
from linesift.streaming.job import StreamJob, is_new_key, replay, with_batch_time

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FileIngest(StreamJob):
    """Appends cleaned records from switch files arriving in a drop folder, and tracks skipped
    files and malformed lines. Files must be added atomically, for example by a rename.

    The stream contains only file names and sizes, so unwanted files are never opened.
    """

    def __init__(self, folder: SharedPath, switches: Switches, drop_folder: SharedPath):
        super().__init__(folder)
        self._switches = switches
        self._drop_folder = drop_folder
        self._records = AppendTable(
            self.log, "records", f"file_name string, {RECORD_SCHEMA}"
        )
        self.skipped_files = KeyedTable(
            self.log, "skipped_files", SKIPPED_SCHEMA, ["file_name"]
        )
        self.faulty_lines = AppendTable(self.log, "faulty_lines", PARSE_ERROR_SCHEMA)

    def watch(
        self, interval: str | None = None, files_per_batch: int = 100_000
    ) -> StreamingQuery:
        """Start streaming from the drop folder; see `StreamJob.start`."""
        reader = self.folder.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
        reader = reader.options(**LOCAL_FILE_OPTIONS, recursiveFileLookup=True)
        return self.start(reader.load(self._drop_folder.as_pattern()), interval)

    def transform(self, stream: DataFrame) -> DataFrame:
        prefix = unquote(self._drop_folder.uri()).rstrip("/") + "/"
        return stream.select(
            substr("path", lit(len(prefix) + 1)).alias("file_name"), "length"
        )

    def apply(self, batch: DataFrame, commit: str) -> None:
        file_sizes = dict(batch.collect())
        for name, size in self._drop_folder.children().items():
            if size is not None and is_ignored_by_spark(name, size):
                file_sizes[name] = size
        delivery = FolderDelivery(self._drop_folder, file_sizes, self._switches)
        delivery.log_dropped(
            self._records.append(commit, delivery.clean_records()).count()
        )
        self.skipped_files.upsert(commit, delivery.skipped())
        if delivery.malformed_count:
            self.faulty_lines.append(commit, delivery.faults())

    def result(self) -> DataFrame:
        return self._records.read()


class RecordDeduplicator(StreamJob):
    """Appends the first occurrence of each cleaned record, however late its duplicates arrive.

    Uses an aggregation instead of `dropDuplicates` to get a map-side combine, so a switch that
    keeps resending the same record does not overload a single task.
    """

    output_mode = "update"

    def __init__(self, folder: SharedPath, switches: Switches):
        super().__init__(folder)
        self._switches = switches
        self._records = AppendTable(self.log, "distinct_records", RECORD_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        records = with_batch_time(clean_records(stream, self._switches))
        return records.groupBy(RECORD_DEDUP_KEY).agg(is_new_key())

    def apply(self, batch: DataFrame, commit: str) -> None:
        self._records.append(commit, batch.filter("is_new"))

    def result(self) -> DataFrame:
        return self._records.read()


def stream_distinct_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate session records, regardless of how often or how late they were resent."""
    tables = Tables(spark, data_dir)
    job = RecordDeduplicator(
        output_folder(spark, output_dir, "distinct"), tables.switches
    )
    replay(job, tables["session_records"])
    return job.result()

"""Shared streaming infrastructure: exactly-once commits, on-disk state and historical replay."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, lpad, width_bucket
from pyspark.sql.streaming import StreamingQuery

from linesift.errors import SetupError
from linesift.functions.clock import hour_number
from linesift.storage.commits import CommitLog, Listings, sole_writer
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import (
    require_matching_metadata,
    scratch_scope,
    prepare_output_path,
)

DELIVERIES_PER_REPLAY = 3
_MIN_RECORDS_PER_FILE = 25_000
_MIN_RECORDS_PER_STATE_PARTITION = 1_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()

# State store defaults, applied only where the session does not set its own value.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply streaming settings; a query copies the session config when it starts."""
    original = {
        name: spark.conf.get(name, None)
        for name in (*_STATE_SETTINGS, _SHUFFLE_PARTITIONS_KEY)
    }
    settings = {
        name: value for name, value in _STATE_SETTINGS.items() if original[name] is None
    }
    if partitions:
        settings[_SHUFFLE_PARTITIONS_KEY] = str(partitions)
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            if original[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original[name])


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a batch_time column that identifies the micro-batch and is stable across retries."""
    return stream.withColumn("batch_time", current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate flagging a key's first batch. Needs `with_batch_time` and update mode."""
    return expr("min(batch_time) = max(batch_time) AS is_new")


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their checkpoint and tables in one folder.

    Each micro-batch is one commit, labelled with its batch id. The label makes writes idempotent:
    a committed batch that Spark retries after a restart is not applied twice. Resuming fails if
    `settings`, such as the rule, differ from those the tables were built with.
    """

    output_mode = "append"

    def __init__(self, folder: SharedPath, *settings: object):
        self.folder = folder
        self._settings = settings
        self.log = CommitLog(folder)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply(self, batch: DataFrame, commit: str) -> None:
        """Write the changes from one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or availableNow if omitted.

        State partitioning is fixed on the first start and defaults to the shuffle partition count.
        """
        checkpoint = self.folder / "checkpoint"
        if self.log.commits() and not checkpoint.exists():
            raise SetupError(
                f"{self.folder} has tables but has lost the checkpoint that fed them"
            )
        require_matching_metadata(
            self.folder, "settings", type(self).__name__, *self._settings
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.foreachBatch(partial(self._on_batch, {}))
        with _START_LOCK, _stream_settings(stream.sparkSession, state_partitions):
            return writer.start(checkpointLocation=str(checkpoint))

    def _on_batch(self, listings: Listings, batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        with sole_writer(listings):
            if self.log.has_commit(label):
                # Spark updates its state store only if the batch is computed.
                batch.write.format("noop").mode("append").save()
                return
            # Adaptive query execution (AQE) is disabled in a stateful query's session. Materializing
            # a batch moves it to the job's session, where joins can split skewed partitions.
            with scratch_scope(self.folder.spark), self.log.commit(label) as commit:
                self.apply(batch, commit)


def _write_deliveries(
    records: DataFrame, num_deliveries: int, folder: SharedPath
) -> None:
    """Write records partitioned by delivery number, with enough files to use every core."""
    hour_bounds = [hour_number(agg_func("received_at")) for agg_func in (F.min, F.max)]
    min_hour, max_hour, record_count = (
        records.agg(*hour_bounds, F.count("*")).fillna(0).first()
    )
    hour = hour_number(col("received_at"))
    delivery = width_bucket(hour, lit(min_hour), lit(max_hour + 1), num_deliveries)
    deliveries = records.withColumn("delivery", lpad(delivery.cast("string"), 6, "0"))
    num_files = num_deliveries * records.sparkSession.sparkContext.defaultParallelism
    records_per_file = max(record_count // num_files, _MIN_RECORDS_PER_FILE)
    writer = deliveries.write.option("maxRecordsPerFile", records_per_file)
    writer.parquet(str(folder), partitionBy="delivery")


def replay(
    job: StreamJob, records: DataFrame, num_deliveries: int = DELIVERIES_PER_REPLAY
) -> None:
    """Replay stored records through a job in received_at order, split into equal time ranges.

    The job runs once per delivery and resumes from its checkpoint each time. Deliveries are staged
    in the job's folder, so an interrupted replay resumes where it left off. Resuming fails if the
    input records have changed; to keep ingesting new records, `start` the job on a live stream.
    """
    count, checksum = records.agg(F.count("*"), F.sum(F.hash(*records.columns))).first()
    require_matching_metadata(job.folder, "records", count, checksum)
    staging_dir = job.folder / "replay_waiting"
    input_dir = job.folder / "replay_inbox"
    if not input_dir.exists():
        _write_deliveries(
            records, num_deliveries, prepare_output_path(job.folder, "replay_waiting")
        )
        input_dir.make_folder()

    # AQE cannot coalesce state partitions, so use fewer of them for small inputs.
    spark = records.sparkSession
    size_based_partitions = count // _MIN_RECORDS_PER_STATE_PARTITION
    cores = spark.sparkContext.defaultParallelism
    partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), max(cores, size_based_partitions)
    )
    reader = spark.readStream.schema(records.schema)
    stream = reader.parquet(input_dir.as_pattern(), recursiveFileLookup=True)

    def process_available() -> None:
        job.start(stream, state_partitions=partitions).awaitTermination()

    if input_dir.child_names():
        process_available()
    for name in staging_dir.child_names():
        if name.startswith("delivery="):
            (staging_dir / name).move_to(input_dir / name)
            process_available()

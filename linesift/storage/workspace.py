"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from linesift.errors import SetupError
from linesift.storage.paths import SharedPath, TemporaryFolder

_scope_folder: ContextVar[SharedPath | None] = ContextVar("scope_folder", default=None)


def shared_root(spark: SparkSession) -> SharedPath:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if sc.master != "local" and not sc.master.startswith("local["):
        raise SetupError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linesift-"))
    return SharedPath(spark, sc.getCheckpointDir())


def scratch_folder(spark: SparkSession, label: str) -> SharedPath:
    """Return a new shared folder, deleted when the active `scratch_scope` or application exits."""
    if scope := _scope_folder.get():
        return scope / f"{label}-{uuid.uuid4().hex}"
    return TemporaryFolder(shared_root(spark), f"linesift-{label}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit so they do not accumulate in long-running jobs.

    Data materialized in the block is read back in this session, whichever session wrote it.
    """
    folder = TemporaryFolder(shared_root(spark), "linesift-scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # When blocks overlap across threads, only the first needs to restore the setting.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it ends instead of waiting for garbage collection.

    In a chain of materialized steps, this limits shuffle disk usage to that of the largest step.
    """
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> SharedPath:
    """Return `output_dir` as a path if given, otherwise a new scratch folder."""
    return SharedPath(spark, output_dir) if output_dir else scratch_folder(spark, label)


def prepare_output_path(folder: SharedPath, name: str) -> SharedPath:
    """Return the path for a named output, moving any existing output to `_replaced` first."""
    path = folder / name
    if path.exists():
        backup_folder = (
            folder / "_replaced" / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        )
        backup_folder.make_folder()
        path.move_to(backup_folder / name)
    return path


@contextmanager
def replacing(folder: SharedPath, name: str) -> Iterator[SharedPath]:
    """Yield a staging path that replaces the named output only if the block succeeds.

    Readers see the previous output until then, and a failed run leaves it unchanged.
    """
    staging = TemporaryFolder(folder, "_incoming")
    try:
        yield staging.path / name
        (staging.path / name).move_to(prepare_output_path(folder, name))
    finally:
        staging.remove()


def run_fingerprint(*metadata: object) -> str:
    """Return a short hash of a run's settings and inputs."""
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


def input_fingerprint(*tables: DataFrame) -> str:
    """Hash input file metadata to detect added, removed or rewritten files without opening them."""
    spark = tables[0].sparkSession
    paths = [
        SharedPath(spark, unquote(uri))
        for table in tables
        for uri in table.inputFiles()
    ]
    files = spark.read.format("binaryFile").load([path.as_pattern() for path in paths])
    return run_fingerprint(
        *files.agg(expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    )


def require_matching_metadata(
    folder: SharedPath, category: str, *metadata: object
) -> None:
    """Store a metadata fingerprint on a folder's first run and raise if a later run differs."""
    metadata_folder = folder / f"_{category}"
    if not (stored_fingerprints := metadata_folder.child_names()):
        (metadata_folder / run_fingerprint(*metadata)).write_text("")
    elif stored_fingerprints != [run_fingerprint(*metadata)]:
        raise SetupError(
            f"{folder} holds a run with other {category}; choose a new folder"
        )


def _read_back(df: DataFrame, path: SharedPath) -> DataFrame:
    return path.spark.read.schema(df.schema).parquet(path.as_pattern())


def write_output(df: DataFrame, folder: SharedPath, name: str) -> DataFrame:
    """Write a named output as Parquet, replacing any previous version, and read it back."""
    with replacing(folder, name) as path:
        df.write.parquet(str(path))
    return _read_back(df, folder / name)


def read_output(folder: SharedPath, name: str) -> DataFrame:
    """Read a named output written by `write_output`."""
    return folder.spark.read.parquet((folder / name).as_pattern())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the copy
    is columnar and has a known size, which enables column pruning and size-based join planning.
    """
    path = scratch_folder(df.sparkSession, label) / "rows"
    df.write.parquet(str(path))
    return _read_back(df, path)


def observe_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an `Observation` that collects SQL aggregates when it is written."""
    observation = Observation()
    metric_columns = [
        expr(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]
    return df.observe(observation, *metric_columns), observation


def materialize_with_metrics(
    df: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with SQL aggregates collected during the write."""
    df, observation = observe_metrics(df, **aggregates)
    return materialize(df, label), observation.get


def materialize_and_count(
    df: DataFrame, label: str, of: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the count of rows matching SQL predicate `of`."""
    materialized, metrics = materialize_with_metrics(df, label, rows=f"count_if({of})")
    return materialized, metrics["rows"]

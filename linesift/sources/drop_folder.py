"""Read switch files from disk, filtering by name and size before opening them."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from linesift.operators.joins import skew_join
from linesift.operators.switches import Switches
from linesift.sources.session_files import (
    PARSE_ERROR_SCHEMA,
    SKIPPED_SCHEMA,
    SUBSCRIBERS_FILE,
    SWITCHES_FILE,
    Delivery,
)
from linesift.storage.formats import empty_dataframe
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import materialize, session_setting

# Hadoop's default local file system fails on file names with a colon, such as in a timestamp.
LOCAL_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Files from unknown switches are opened to check for blank content only up to this size.
_MAX_BLANK_FILE_BYTES = 1024


def is_ignored_by_spark(name: str, size: int) -> bool:
    """Return whether Spark's readers silently skip this file."""
    return size == 0 or name.startswith(("_", "."))


def _get_skip_reason(name: str, size: int, switches: Switches) -> str | None:
    is_dimension = name in (SWITCHES_FILE, SUBSCRIBERS_FILE)
    if "/" in name or is_dimension or not name.endswith((".csv", ".txt")):
        return "ignored"
    if size == 0:
        return "empty"
    if not switches.knows(name) and (
        size > _MAX_BLANK_FILE_BYTES or is_ignored_by_spark(name, size)
    ):
        return "unknown_switch"
    return None


def _read_lines(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    lines = reader.options(**LOCAL_FILE_OPTIONS).text(paths)
    return lines.select(
        when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("text"),
    )


def scan_lines(folder: SharedPath, file_names: Sequence[str]) -> DataFrame:
    """Read the lines of the given files. Positions are consecutive within a file block, but are
    not stable across scans. Spark strips a leading byte-order mark."""
    spark, patterns, scans = folder.spark, [], []
    for name in file_names:
        path = folder / name
        if ":" in name and path.as_pattern() != str(path):
            # Hadoop cannot glob names with a colon. This option is only safe for a single path.
            scans.append(
                _read_lines(spark.read.option("__globPaths__", False), [str(path)])
            )
        else:
            patterns.append(path.as_pattern())
    if patterns:
        # Cap file listing parallelism; Spark would otherwise launch one task per file.
        config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        with session_setting(
            spark, config_key, str(spark.sparkContext.defaultParallelism)
        ):
            scans.append(_read_lines(spark.read, patterns))
    if not scans:
        return empty_dataframe(
            spark, "file_name string, block bigint, position bigint, text string"
        )
    return reduce(DataFrame.union, scans)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number scanned lines using per-block offsets, returning file_name, line_no and line_text."""
    lines = materialize(lines, "lines")
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    joined = skew_join(
        lines, blocks.withColumn("last_line", last_line), ["file_name", "block"]
    )
    return joined.selectExpr(
        "file_name",
        "last_line - last_position + position AS line_no",
        "text AS line_text",
    )


class FolderDelivery(Delivery):
    """A batch of files in a folder, given as a mapping of relative name to size.

    With `pin_positions`, lines are materialized first so that their positions are stable and
    even uncleaned records are exact.
    """

    def __init__(
        self,
        folder: SharedPath,
        sizes: Mapping[str, int],
        switches: Switches,
        id_type: str = "bigint",
        pin_positions: bool = False,
    ):
        reasons = {
            name: _get_skip_reason(name, size, switches) for name, size in sizes.items()
        }
        self._folder = folder
        self._unopened = {name: reason for name, reason in reasons.items() if reason}
        lines = scan_lines(
            folder, [name for name in sizes if name not in self._unopened]
        )
        super().__init__(
            materialize(lines, "lines") if pin_positions else lines, switches, id_type
        )

    def skipped(self) -> DataFrame:
        if not self._unopened:
            return super().skipped()
        rows = pa.table(
            {"file_name": [*self._unopened], "reason": [*self._unopened.values()]}
        )
        unopened = self._folder.spark.createDataFrame(rows, SKIPPED_SCHEMA).coalesce(1)
        return super().skipped().unionByName(unopened)

    def faults(self) -> DataFrame:
        """Return the lines with parse errors, re-reading only the malformed files."""
        if not self.malformed_count:
            return empty_dataframe(self._folder.spark, PARSE_ERROR_SCHEMA)
        file_names = [
            name for (name,) in self.malformed().select("file_name").collect()
        ]
        return self.faults_among(
            _with_line_numbers(scan_lines(self._folder, file_names))
        )

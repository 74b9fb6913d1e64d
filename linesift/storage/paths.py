"""Paths on any file system that Spark can read: local, HDFS or an object store."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Parses the string form of a Hadoop FileStatus. Only files have a length.
_FILE_STATUS_PATTERN = re.compile(
    r"path=.*/(.*?); isDirectory=(?:true|false; length=(\d+))", re.DOTALL
)


@dataclass(frozen=True)
class SharedPath:
    """A path resolved with the session's Hadoop configuration. `str()` returns its location."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return str(self.location)

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{str(self).rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, normalized and percent-encoded as Spark reports it."""
        fs, path = self._resolve()
        _, canonical = SharedPath(
            self.spark, fs.makeQualified(path).toString()
        )._resolve()
        return canonical.toUri().toString()

    def as_pattern(self) -> str:
        """Return the glob-escaped path, since Spark treats paths like `logs [2024]` as globs."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(self))

    def children(self) -> dict[str, int | None]:
        """Map each entry in this folder to its size (None for folders), sorted by name.

        The listing is fetched from the JVM as one string, which is much faster than per entry.
        """
        fs, path = self._resolve()
        if not fs.exists(path):
            return {}
        as_sequence = getattr(self.spark._jvm, "scala.Predef").genericWrapArray
        listing = as_sequence(fs.listStatus(path)).mkString("\0")
        entries = [
            _FILE_STATUS_PATTERN.search(entry).groups()
            for entry in listing.split("\0")
            if entry
        ]
        return {name: size and int(size) for name, size in sorted(entries)}

    def child_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return list(self.children())

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self} to {target}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder:
    """A randomly named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.path = parent / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._made = self.path._resolve()
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)

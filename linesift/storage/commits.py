"""Parquet tables with atomic commits.

A commit writes new folders and then creates an empty marker file. Readers only scan folders that
have a commit marker, so partial output from an interrupted run is never visible and nothing is
rewritten in place. Only one job may write to a folder at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring
from pyspark.sql.types import StructType

from linesift.storage.formats import empty_dataframe
from linesift.storage.paths import SharedPath

KeyFilter = Callable[[DataFrame], DataFrame]

_VERSION_DIGITS = 10
_SNAPSHOT_SUFFIX = ".snapshot"

Listings = dict[str, list[str]]

_listing_cache: ContextVar[Listings | None] = ContextVar("listings", default=None)


@contextmanager
def sole_writer(listings: Listings) -> Iterator[None]:
    """Cache folder listings within the block, updating the cache on each write.

    Reuse the same `listings` across a job's commits to avoid slowing down as commits accumulate.
    """
    token = _listing_cache.set(listings)
    try:
        yield
    finally:
        _listing_cache.reset(token)


def _list_names_cached(folder: SharedPath) -> list[str]:
    if (listings := _listing_cache.get()) is None:
        return folder.child_names()
    if str(folder) not in listings:
        listings[str(folder)] = folder.child_names()
    return listings[str(folder)]


def _add_to_listing_cache(folder: SharedPath, name: str) -> None:
    if str(folder) in (listings := _listing_cache.get() or {}):
        listings[str(folder)].append(name)


class CommitLog:
    """A versioned commit log shared by the tables in one folder."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._markers = folder / "_commits"

    def commits(self) -> list[str]:
        """Return the names of completed commits, oldest first."""
        return _list_names_cached(self._markers)

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return any(name.split("_")[1] == label for name in self.commits())

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[str]:
        """Yield a new commit name and write its marker if the block succeeds."""
        name = f"commit={len(self.commits()):0{_VERSION_DIGITS}d}_{label}_{uuid.uuid4().hex[:12]}"
        yield name
        (self._markers / name).write_text("")
        _add_to_listing_cache(self._markers, name)


class _Table:
    def __init__(self, log: CommitLog, name: str, schema: str):
        self._log = log
        self._spark = log.folder.spark
        self._folder = log.folder / name
        self._schema = schema

    def _newest_first(self) -> Iterator[SharedPath]:
        committed = set(self._log.commits())
        names = reversed(_list_names_cached(self._folder))
        return (
            self._folder / name for name in names if name.partition(".")[0] in committed
        )

    def _committed_folders(self) -> list[SharedPath]:
        return list(self._newest_first())[::-1]

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        conformed = df.to(StructType.fromDDL(self._schema))
        conformed.write.parquet(
            str(self._folder / name), partitionBy=list(partition_by)
        )
        _add_to_listing_cache(self._folder, name)
        return self._scan([self._folder / name]).drop("commit")

    def _scan(self, folders: Sequence[SharedPath]) -> DataFrame:
        schema = f"{self._schema}, commit string"
        if not folders:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", str(self._folder))
        return reader.parquet(*[folder.as_pattern() for folder in folders])


class AppendTable(_Table):
    """An append-only table."""

    def append(self, commit: str, df: DataFrame) -> DataFrame:
        """Append rows and return them as written."""
        return self._write(commit, df)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan(self._committed_folders()).drop("commit")

    def read_latest(self) -> DataFrame:
        """Return the rows from the latest commit that wrote to this table."""
        return self._scan(list(islice(self._newest_first(), 1))).drop("commit")


class KeyedTable(_Table):
    """A merge-on-read table in which a commit replaces or deletes all rows for the given keys.

    Each commit writes only a delta. Every `snapshot_every` commits, a full snapshot of the merged
    state is written, and readers skip the folders that precede it.
    """

    def __init__(
        self,
        log: CommitLog,
        name: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 100,
    ):
        super().__init__(log, name, f"{schema}, removed boolean")
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def upsert(
        self,
        commit: str,
        df: DataFrame,
        deleted_keys: DataFrame | None = None,
        is_removal: Column | bool = False,
    ) -> DataFrame:
        """Upsert rows by key and delete the rows matching `deleted_keys`.

        If a key appears in both, the upsert takes precedence. Files are sorted by key, so a filter
        on the first key column skips most row groups. Returns the upserted rows as written.

        Rows matching `is_removal` become tombstones, so a source containing both upserts and
        deletes is scanned only once.
        """
        changes = df.withColumn("removed", lit(is_removal).eqNullSafe(True))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*self._key, lit(True).alias("removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written = self._write(commit, changes.sortWithinPartitions(self._key))

        folders = [*self._live_folders(), self._folder / commit]
        if len(folders) > self._snapshot_every:
            snapshot = self._merge(folders).sortWithinPartitions(self._key)
            self._write(commit + _SNAPSHOT_SUFFIX, snapshot)
        return written.filter("NOT removed").drop("removed")

    def read(
        self, pending_commit: str | None = None, narrow: KeyFilter | None = None
    ) -> DataFrame:
        """Return the current rows, including changes from `pending_commit` if given.

        Filters on key columns are pushed down to the scan before versions are merged. Joins are
        not pushed down automatically, so pass a join that filters keys as `narrow`.
        """
        folders = self._live_folders() + (
            [self._folder / pending_commit] if pending_commit else []
        )
        return self._merge(folders, narrow).drop("removed")

    def _live_folders(self) -> list[SharedPath]:
        folders = []
        for folder in self._newest_first():
            folders.append(folder)
            if str(folder).endswith(_SNAPSHOT_SUFFIX):
                break
        return folders

    def _merge(
        self, folders: Sequence[SharedPath], narrow: KeyFilter | None = None
    ) -> DataFrame:
        df = narrow(self._scan(folders)) if narrow else self._scan(folders)
        if len(folders) > 1:
            version = substring("commit", 1, _VERSION_DIGITS).cast("bigint")
            df = df.withColumn("commit", version)
            latest_version = F.max("commit").over(Window.partitionBy(self._key))
            df = df.withColumn("newest", latest_version).filter("commit = newest")
        return df.filter("NOT removed").drop("commit", "newest")


class DailyTable(_Table):
    """A table partitioned by session_day, in which a commit overwrites entire partitions."""

    def replace_days(
        self,
        commit: str,
        df: DataFrame,
        first_day: date = date.min,
        last_day: date = date.max,
        subdivide_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite all partitions in the inclusive date range and return the rows as written.

        All rows in `df` must fall within the range. An existing partition with no new rows is
        superseded by an empty folder.
        """
        written = self._write(commit, df, ["session_day", *subdivide_by])
        for partition in self._newest_folder_by_day():
            if f"session_day={first_day}" <= partition <= f"session_day={last_day}":
                (self._folder / commit / partition).make_folder()
        return written

    def read(self) -> DataFrame:
        """Return the current rows from all partitions."""
        return self._scan(list(self._newest_folder_by_day().values())).drop("commit")

    def _newest_folder_by_day(self) -> dict[str, SharedPath]:
        return {
            name: folder / name
            for folder in self._committed_folders()
            for name in folder.child_names()
            if name.startswith("session_day=")
        }

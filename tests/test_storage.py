"""Tests for the shared workspace and tables backed by the commit log."""

from datetime import date
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from linesift.errors import SetupError
from linesift.storage.background import alongside
from linesift.storage.commits import (
    AppendTable,
    CommitLog,
    DailyTable,
    KeyedTable,
    sole_writer,
)
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import (
    materialize,
    write_output,
    read_output,
    scratch_scope,
    shared_root,
)
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.failures import stopped_at_commit

SCHEMA = "key bigint, value string"


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_data(
    spark, tmp_path, configure
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        assert materialize(spark.range(2), "passing").count() == 2
    assert [path.name.split("-")[1] for path in tmp_path.iterdir()] == ["lasting"]
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_background_steps_run_concurrently_and_inherit_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    owners = []
    context.setLocalProperty("owner", "report")
    with alongside(
        spark, barrier.wait, lambda: owners.append(context.getLocalProperty("owner"))
    ):
        barrier.wait()
    context.setLocalProperty("owner", None)
    assert owners == ["report"]


def test_background_steps_finish_on_block_failure_and_propagate_own_errors(
    spark, output
):
    steps = lambda: 1 / 0, lambda: write_output(spark.range(3), output, "numbers")
    with pytest.raises(SetupError), alongside(spark, *steps):
        raise SetupError("the block fails")
    assert read_output(output, "numbers").count() == 3
    with pytest.raises(ZeroDivisionError), alongside(spark, *steps):
        pass


def test_overwritten_output_is_backed_up(spark, output):
    for row_count in (3, 2):
        assert (
            write_output(spark.range(row_count), output, "numbers").count() == row_count
        )
    assert spark.read.parquet(f"{output}/_replaced/*/numbers").count() == 3


def test_failed_rerun_preserves_previous_output(spark, output):
    write_output(spark.range(3), output, "numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_output(spark.range(3).selectExpr("1 / id AS id"), output, "numbers")
    assert read_output(output, "numbers").count() == 3


def test_upsert_accepts_new_rows_and_deletes_in_one_dataframe(spark, output):
    log = CommitLog(output)
    table = KeyedTable(log, "rows", SCHEMA, ["key"])
    first_batch = [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    second_batch = [
        (1, "gone"),
        (2, "gone"),
        (2, "e"),
        (4, None),
        (None, "gone"),
        (None, "gone"),
    ]
    for df in (
        make_dataframe(spark, batch, SCHEMA)
        for batch in (first_batch, second_batch, [])
    ):
        with log.commit() as commit:
            table.upsert(commit, df, is_removal=df["value"] == "gone")
    assert_rows_equal(table.read(), [(2, "e"), (3, "c"), (4, None)])


def test_sole_writer_caches_directory_listings(spark, output, monkeypatch):
    log = CommitLog(output)
    listing_cache = {}
    listed_paths = []
    table = KeyedTable(log, "rows", SCHEMA, ["key"], snapshot_every=2)
    children = SharedPath.children
    monkeypatch.setattr(
        SharedPath, "children", lambda path: listed_paths.append(path) or children(path)
    )
    for value in "abcd":
        with sole_writer(listing_cache), log.commit() as commit:
            table.upsert(
                commit, make_dataframe(spark, [(1, value), (ord(value), value)], SCHEMA)
            )
    with sole_writer(listing_cache):
        rows_with_cache = table.read().collect()
    assert len(listed_paths) == 2 and len(rows_with_cache) == 5
    assert_rows_equal(table.read(), rows_with_cache)


def test_incomplete_commit_is_not_visible_to_readers(spark, output):
    log = CommitLog(output)
    table = AppendTable(log, "rows", SCHEMA)
    with stopped_at_commit(), log.commit() as commit:
        table.append(commit, make_dataframe(spark, [(1, "lost")], SCHEMA))
    assert_rows_equal(table.read(), [])
    for value in ("first", "second"):
        with log.commit() as commit:
            table.append(commit, make_dataframe(spark, [(1, value)], SCHEMA))
    assert_rows_equal(table.read(), [(1, "first"), (1, "second")])
    assert_rows_equal(table.read_latest(), [(1, "second")])


def test_upserts_and_deletes_apply_across_snapshots(spark, output):
    log = CommitLog(output)
    table = KeyedTable(log, "rows", SCHEMA, ["key"], snapshot_every=2)
    batches = [
        ([(1, "a"), (1, "a"), (2, "b"), (3, None)], []),
        ([(1, "c")], [2, 9]),
        ([(2, "d"), (2, "e")], [2]),
        ([], [3]),
        ([(3, "f")], [1]),
    ]
    expected = []
    for rows, deleted_keys in batches:
        with log.commit() as commit:
            deleted_keys_df = make_dataframe(
                spark, [(key,) for key in deleted_keys], "key bigint"
            )
            table.upsert(commit, make_dataframe(spark, rows, SCHEMA), deleted_keys_df)
        changed_keys = {*deleted_keys, *(key for key, _ in rows)}
        expected = [row for row in expected if row[0] not in changed_keys] + rows
        assert_rows_equal(table.read(), expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_replace_days_overwrites_only_partitions_in_range(spark, output):
    log = CommitLog(output)
    schema = "value string, session_day date"
    table = DailyTable(log, "rows", schema)
    days = [date(2024, 3, day) for day in (1, 2, 3, 4)]
    with log.commit() as commit:
        table.replace_days(
            commit, make_dataframe(spark, [("old", day) for day in days], schema)
        )
    with log.commit() as commit:
        table.replace_days(
            commit, make_dataframe(spark, [("new", days[1])], schema), days[1], days[2]
        )
    assert_rows_equal(
        table.read(), [("old", days[0]), ("new", days[1]), ("old", days[3])]
    )


def test_glob_characters_in_paths_are_treated_literally(output):
    log = CommitLog(output / "logs [2024] {a,b} *?")
    table = AppendTable(log, "rows", SCHEMA)
    for value in "ab":
        with log.commit() as commit:
            table.append(commit, make_dataframe(output.spark, [(1, value)], SCHEMA))
    assert_rows_equal(table.read(), [(1, "a"), (1, "b")])

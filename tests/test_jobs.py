"""Tests for batch job failure recovery, resumption and idempotency."""

import random
import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linesift import Rule
from linesift.cli import main
from linesift.definitions import get_sql
from linesift.errors import IncompleteWriteError, InvalidInputError, SetupError
from linesift.jobs import incremental, investigation
from linesift.jobs.archive import SessionArchive, archive_session_history
from linesift.jobs.daily_report import DailyReport, daily_report_backfill
from linesift.jobs.drilldown import watchlist_series_export
from linesift.jobs.incremental import (
    RollupStore,
    ScoreStore,
    merge_new_files_into_rollup,
    rescore_after_new_files,
)
from linesift.jobs.report import compromise_report
from linesift.operators import joins
from linesift.operators.rollup import SESSION_HOUR
from linesift.operators.streaks import score
from linesift.plans.files import resent_file_detection
from linesift.sources.dataset_folder import read_watchlist
from linesift.sources.tables import Tables
from linesift.storage.commits import DailyTable
from tests.builders import GATEWAY, at, make_record, make_switch_file, write_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch
from tests.failures import INJECTED_FAILURE_MESSAGE, stop, stopped_at_commit
from tests.metrics import counted_rows

SINGLE_OWNER_TABLES = {"subscribers": [("u1", 1)], "client_accounts": [("u1", 7)]}


def test_rejects_table_missing_required_column(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    pq.write_table(pa.table({"id": ["u1"]}), tmp_path / "client_accounts.parquet")
    with pytest.raises(InvalidInputError, match="client_accounts.*id_plan"):
        compromise_report(spark, input_dir)


def test_query_command_writes_result_and_side_outputs(spark, odd_dir, output):
    main(["query", "session_file_inventory", odd_dir, "--output", str(output)])
    inventory = spark.read.parquet(str(output / "result")).collect()
    skipped = [
        (row.file_name, row.file_status)
        for row in inventory
        if row.file_status != "loaded"
    ]
    assert skipped
    assert_rows_equal(spark.read.parquet(str(output / "skipped_files")), skipped)


def test_gateway_series_is_complete_and_sorted_across_files(
    spark, odd_dir, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    watchlist_series_export(spark, odd_dir, output_dir=str(output))
    sort_key = ["id_subscriber", "hour_start", "id_session", "id_psx"]
    parts = sorted(Path(str(output), "series").glob("part-*"))
    parts = [pq.read_table(part, columns=sort_key).to_pylist() for part in parts]
    expected = fetch(
        odd_dir, f"SELECT {', '.join(sort_key)} FROM watched_session_hours"
    )
    assert [tuple(row.values()) for part in parts for row in part] == sorted(expected)
    assert (
        sum(any(row["id_subscriber"] == GATEWAY for row in part) for part in parts) > 1
    )


def test_combined_run_skips_completed_outputs_on_resume(
    spark, odd_dir, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(investigation, "export_series", stop)
        investigation.report_and_drilldown_run(spark, odd_dir, output_dir=str(output))
    (output / "series" / "part-left-by-the-stop.parquet").write_text("half a file")

    monkeypatch.setattr(investigation, "score", stop)
    monkeypatch.setattr(investigation, "write_report", stop)
    resumed_df = investigation.report_and_drilldown_run(
        spark, odd_dir, output_dir=str(output)
    )
    assert_matches_sql(resumed_df, get_sql("report_and_drilldown_run"), odd_dir)


def test_combined_run_recomputes_when_rule_or_input_changes(spark, tmp_path, output):
    def count_report_rows(rule: Rule) -> int:
        summary_df = investigation.report_and_drilldown_run(
            spark, input_dir, rule, str(output)
        )
        return summary_df.first().report_rows

    records = [make_record(1, 0, 2, 1), make_record(1, 5, 9, 1)]
    input_dir = write_tables(
        tmp_path / "a b%20", session_records=records, **SINGLE_OWNER_TABLES
    )
    assert (count_report_rows(Rule()), count_report_rows(Rule(threshold=5.0))) == (2, 1)
    write_tables(
        Path(input_dir),
        session_records=[*records, make_record(1, 9, 9, 1)],
        **SINGLE_OWNER_TABLES,
    )
    assert count_report_rows(Rule(threshold=5.0)) == 2


def test_watchlist_refresh_is_idempotent(spark, odd_dir, output):
    for _ in range(2):
        result_df = investigation.refresh_watchlist(
            spark, odd_dir, output_dir=str(output)
        )
        assert_matches_sql(result_df, get_sql("refresh_watchlist"), odd_dir)
        assert_rows_equal(
            read_watchlist(output / "watchlist.csv"), result_df.select("id").collect()
        )


def test_backfill_continues_streaks_across_runs_and_clears_stale_days(
    spark, tmp_path, output
):
    records = [make_record(1, hour, 9, 1) for hour in (22, 23, 24, 25, 47, 48, 49)]
    input_dir = write_tables(
        tmp_path / "before", session_records=records, **SINGLE_OWNER_TABLES
    )
    days = [date(2024, 3, day) for day in (3, 4, 5)]
    runs = [(day, day) for day in days]
    totals_df = daily_report_backfill(
        spark, input_dir, Rule(min_streak=3), str(output), runs
    )
    assert_rows_equal(
        totals_df.select("session_day", "report_rows"), [(days[1], 2), (days[2], 1)]
    )

    corrected_dir = write_tables(tmp_path / "after", **SINGLE_OWNER_TABLES)
    backfill_args = [
        "backfill",
        corrected_dir,
        str(output),
        f"--first-day={days[1]}",
        f"--last-day={days[1]}",
    ]
    with stopped_at_commit():
        main(backfill_args)
    assert DailyReport(output).read().count() == 3
    main(backfill_args)
    assert_rows_equal(DailyReport(output).read().select("session_day"), [(days[2],)])


def test_archive_backfill_reads_only_target_and_previous_day_partitions(
    spark, tmp_path, output
):
    records = [make_record(1, hour, 9, 1) for hour in range(120)]
    input_dir = write_tables(
        tmp_path / "tables", session_records=records, **SINGLE_OWNER_TABLES
    )
    archive_session_history(spark, input_dir, str(tmp_path / "archive"))
    # Corrupt the source records and all other day partitions so that reading them would fail.
    for path in [
        Path(input_dir, "session_records.parquet"),
        *tmp_path.glob("archive/**/part-*"),
    ]:
        if not re.search("session_day=2024-03-0[45]", str(path)):
            path.write_text("damaged")
    runs = [(date(2024, 3, 5), date(2024, 3, 5))]
    totals_df = daily_report_backfill(
        spark, input_dir, runs=runs, archive_dir=str(tmp_path / "archive")
    )
    assert_rows_equal(
        totals_df.select("session_day", "report_rows"), [(date(2024, 3, 5), 24)]
    )


def test_archive_is_idempotent_and_rejects_incomplete_write(
    spark, odd_dir, output, monkeypatch
):
    archive_session_history(spark, odd_dir, str(output))
    rerun_df = archive_session_history(spark, odd_dir, str(output))
    assert_matches_sql(rerun_df, get_sql("archive_session_history"), odd_dir)

    archived_count = SessionArchive(output).read().count()
    replace_days = DailyTable.replace_days

    def write_subset(table, commit, df, **options):
        return replace_days(table, commit, df.filter("id_psx = 1"), **options)

    monkeypatch.setattr(DailyTable, "replace_days", write_subset)
    with pytest.raises(IncompleteWriteError):
        archive_session_history(spark, odd_dir, str(output))
    assert SessionArchive(output).read().count() == archived_count


def test_files_are_merged_exactly_once_across_failures_and_batches(
    spark, tmp_path, output
):
    history = [make_record(1, 0, 10, 1), make_record(1, 1, 10, 1)]
    first_lines = make_switch_file(
        "psx_a1_1.csv", [make_record(1, 1, 5, 1), make_record(1, 50, 5, 1)]
    )
    input_dir = write_tables(
        tmp_path / "first", session_records=history, session_file_lines=first_lines
    )
    with stopped_at_commit(finished=True):
        merge_new_files_into_rollup(spark, input_dir, str(output))
    with stopped_at_commit():
        merge_new_files_into_rollup(spark, input_dir, str(output))
    merge_new_files_into_rollup(spark, input_dir, str(output))

    all_lines = first_lines + make_switch_file(
        "psx_a1_2.csv", [make_record(1, 50, 5, 1)]
    )
    input_dir = write_tables(tmp_path / "both", session_file_lines=all_lines)
    merged_df = merge_new_files_into_rollup(spark, input_dir, str(output))
    assert_rows_equal(
        merged_df.select("hour_start", "up_tx", "records", "outcome"),
        [
            (at(0), 10.0, 1, "unchanged"),
            (at(1), 15.0, 2, "updated"),
            (at(50), 10.0, 2, "inserted"),
        ],
    )
    assert_rows_equal(
        RollupStore(output).merged_files.read(), [("psx_a1_1.csv",), ("psx_a1_2.csv",)]
    )


def test_late_file_renumbers_stored_streaks_exactly_once(spark, tmp_path, output):
    history = [make_record(1, hour, 9, 1) for hour in (0, 2, 3, 9)] + [
        make_record(2, 0, 9, 1)
    ]
    late_lines = make_switch_file(
        "psx_a1_1.csv",
        [make_record(1, 1, 9, 1), make_record(1, 3, 0, 99), make_record(1, 7, 0, 9)],
    )
    input_dir = write_tables(
        tmp_path, session_records=history, session_file_lines=late_lines
    )
    for _ in range(2):
        changes_df = rescore_after_new_files(spark, input_dir, output_dir=str(output))
        assert_rows_equal(
            changes_df.select("hour_start", "old_streak", "new_streak", "outcome"),
            [
                (at(1), None, 2, "raised"),
                (at(2), 1, 3, "renumbered"),
                (at(3), 2, 0, "withdrawn"),
            ],
        )
    stored_df = ScoreStore(output).read_with_gaps().orderBy(SESSION_HOUR)
    stored_df = stored_df.select("hour_diff", "streak")
    assert stored_df.collect() == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 0),
        (4, 0),
        (2, 1),
        (1, 1),
    ]


def test_net_changes_across_batches_match_full_rescore(spark, tmp_path, output):
    rng = random.Random(3)

    def make_random_records(count: int) -> list[tuple]:
        volumes = [(9, 1)] * 6 + [(0, 30), (90, 0)]
        sessions = [1] * 20 + [0, 2]
        keys = [(rng.randrange(4), rng.randrange(70)) for _ in range(count)]
        return [
            make_record(*key, *rng.choice(volumes), rng.choice(sessions))
            for key in keys
        ]

    history, lines = make_random_records(500), []
    for batch_id in range(3):
        lines += make_switch_file(f"psx_a1_{batch_id}.csv", make_random_records(40))
        input_dir = write_tables(
            tmp_path / str(batch_id), session_records=history, session_file_lines=lines
        )
        changes_df = rescore_after_new_files(spark, input_dir, output_dir=str(output))
        assert_matches_sql(changes_df, get_sql("rescore_after_new_files"), input_dir)
    stored_df = ScoreStore(output).scores.read()
    columns = [*SESSION_HOUR, "streak"]
    assert_rows_equal(
        stored_df.select(columns), score(stored_df).select(columns).distinct().collect()
    )
    with pytest.raises(SetupError, match="other settings"):
        rescore_after_new_files(spark, input_dir, Rule(threshold=5.0), str(output))


@pytest.mark.parametrize(("kind", "needed"), [(RollupStore, 1), (ScoreStore, 5)])
def test_merging_late_record_reads_only_affected_rows(
    spark, tmp_path, output, monkeypatch, kind, needed
):
    history = [
        make_record(subscriber, hour, hour % 6, 1)
        for subscriber in (1, 2)
        for hour in range(240)
    ]
    late_lines = make_switch_file("psx_a1_1.csv", [make_record(1, 99, 0, 50)])
    tables = Tables(
        spark,
        write_tables(tmp_path, session_records=history, session_file_lines=late_lines),
    )
    store = kind(output)
    combine = incremental.combine
    row_counts = []
    store.initialize(tables.session_hours())

    def spy_on_combine(df, *args):
        row_counts.append(df.count())
        return combine(df, *args)

    monkeypatch.setattr(incremental, "combine", spy_on_combine)
    store.absorb(tables.file_lines(), tables.switches)
    assert row_counts == [needed + 1]


def test_rescore_avoids_redundant_scans_of_new_rows(spark, tmp_path, output, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    new_lines = make_switch_file(
        "psx_a1_1.csv", [make_record(1, hour, 9, 1) for hour in range(2, 1002)]
    )
    history = [make_record(1, 0, 9, 1), make_record(1, 1, 9, 1)]
    tables = Tables(
        spark,
        write_tables(tmp_path, session_records=history, session_file_lines=new_lines),
    )
    store = ScoreStore(output)
    store.initialize(tables.session_hours())
    with counted_rows(spark) as row_counts:
        store.absorb(tables.file_lines(), tables.switches)
    allowed_scans = {"lines": 3, "additions": 3, "hours in reach": 2, "rescored": 2}
    assert 0 < round(row_counts["read"] / len(new_lines)) <= sum(allowed_scans.values())


def test_stored_streak_lookup_avoids_full_day_scan(spark, tmp_path, output, configure):
    configure({"parquet.page.row.count.limit": "100"})
    history = [
        make_record(subscriber, hour, 1, 9)
        for subscriber in range(2, 202)
        for hour in range(24)
    ]
    history += [make_record(1, hour, 9, 1) for hour in range(24)]
    # Synthetic cases: a duplicated record that breaks the streak, and one with no subscriber ID.
    unflagged_record = make_record(1, 12, 0, 99)
    batches = [
        [unflagged_record, unflagged_record, (1, "", *unflagged_record[2:])],
        [make_record(1, 12, 999, 0)],
    ]
    store, lines = ScoreStore(output), []
    for batch_id, (records, expected_changes) in enumerate(zip(batches, [12, 0])):
        lines += make_switch_file(f"psx_a1_{batch_id}.csv", records)
        input_dir = write_tables(
            tmp_path / str(batch_id), session_records=history, session_file_lines=lines
        )
        tables = Tables(spark, input_dir)
        store.initialize(tables.session_hours())
        with counted_rows(spark) as row_counts:
            store.absorb(tables.file_lines(), tables.switches)
        assert store.net_changes().count() == expected_changes
        assert round(row_counts["read"] / len(history)) == 1
    assert store.scores.read().count() == len(history)


def test_unflagged_hours_are_stored_without_extra_shuffle_for_sorting(
    spark, tmp_path, output
):
    history = [make_record(1, hour, 1, 9) for hour in range(1000)]
    history += [make_record(2, 0, 9, 1), make_record(2, 1, 9, 1)]
    tables = Tables(spark, write_tables(tmp_path, session_records=history))
    store = ScoreStore(output)
    with counted_rows(spark) as row_counts:
        store.initialize(tables.session_hours())
    allowed_shuffles = ["session-hours", "hour edges"]
    assert 0 < round(row_counts["shuffled"] / len(history)) <= len(allowed_shuffles)
    assert_rows_equal(
        store.scores.read().groupBy("streak").count(), [(0, 1000), (1, 1), (2, 1)]
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_incremental_rescore_matches_full_rescore_for_dirty_records_around_streaks(
    spark, tmp_path, output, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    # Two streaks share hour 24. Each subscriber gets a duplicated late record at a varying offset.
    late_hours = dict(enumerate([*range(17, 32)] * 2))
    history = [
        make_record(subscriber, hour, 9, 1)
        for subscriber in late_hours
        for hour in range(21, 28)
    ]
    history += [
        make_record(subscriber, 24, 9, 1, session=99_999) for subscriber in late_hours
    ]
    late_records = [
        make_record(subscriber, hour, 9, 99 * (subscriber % 2))
        for subscriber, hour in late_hours.items()
    ] * 2
    # Synthetic records, each missing a different field.
    valid_record = make_record(0, 28, 9, 1)
    history += [(*valid_record[:i], None, *valid_record[i + 1 :]) for i in range(5)]
    late_records += [(*valid_record[:i], "", *valid_record[i + 1 :]) for i in range(5)]

    lines = []
    for batch_id, records in enumerate([late_records, late_records[-5:-2], []]):
        lines += make_switch_file(f"psx_a1_{batch_id}.csv", records)
        input_dir = write_tables(
            tmp_path / str(batch_id), session_records=history, session_file_lines=lines
        )
        changes_df = rescore_after_new_files(spark, input_dir, output_dir=str(output))
        assert assert_matches_sql(
            changes_df, get_sql("rescore_after_new_files"), input_dir
        )
    stored_df = ScoreStore(output).scores.read()
    columns = [*SESSION_HOUR, "streak"]
    assert_rows_equal(
        stored_df.select(columns), score(stored_df).select(columns).distinct().collect()
    )
    assert (
        stored_df.agg({"records": "sum"}).first()[0]
        == len(history) + len(late_records) - 6
    )


def test_resent_file_detection_compares_line_order_not_line_numbers(spark, tmp_path):
    def make_file_lines(file_name, line_numbers, texts):
        return [
            (file_name, number, text, at(0))
            for number, text in zip(line_numbers, texts)
        ]

    lines = [
        *make_file_lines("b", [1, 2, 3], ["x", "", "y"]),
        *make_file_lines("a", [5, 200_000, 900_000], ["x", "", "y"]),
        *make_file_lines("c", [1, 2, 7], ["x", "y", ""]),
    ]
    input_dir = write_tables(tmp_path, session_file_lines=lines)
    assert_rows_equal(resent_file_detection(spark, input_dir), [("b", "a", 3)])

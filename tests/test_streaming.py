"""Streaming results match batch results across arrival orders, batch boundaries and restarts."""

import random
from datetime import date

import pytest

from linesift import Rule
from linesift.catalog import discover_queries
from linesift.definitions import get_sql
from linesift.errors import SetupError
from linesift.operators import joins
from linesift.sources.tables import Tables
from linesift.streaming import alerts
from linesift.streaming.adaptive import AdaptiveDetector
from linesift.streaming.alerts import StreakAlerts, stream_streak_alerts
from linesift.streaming.bursts import ActivityBursts
from linesift.streaming.job import StreamJob
from linesift.streaming.logs import FinalSwitchLoad
from linesift.streaming.totals import SessionHourTotals, stream_watchlist_monitor
from tests.builders import (
    at,
    make_dataframe,
    make_dirty_tables,
    make_record,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.failures import stopped_at_commit
from tests.metrics import counted_rows

ORDER_INDEPENDENT_JOBS = [
    "stream_activity_bursts",
    "stream_compromise_report",
    "stream_distinct_records",
    "stream_session_hour_rollup",
    "stream_streak_alerts",
]
ORDER_DEPENDENT_JOBS = ["stream_flag_transitions", "stream_switch_load_with_cutoff"]


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory) -> str:
    """Write the dirty tables with random arrival times, independent of event time."""
    tables = make_dirty_tables()
    rng = random.Random(7)
    tables["session_records"] = [
        (*row[:-1], at(rng.randrange(90))) for row in tables["session_records"]
    ]
    return write_tables(tmp_path_factory.mktemp("shuffled"), **tables)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS + ORDER_DEPENDENT_JOBS)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, odd_dir, shuffled_dir, output, name
):
    query = discover_queries()[name]
    input_dir = shuffled_dir if name in ORDER_INDEPENDENT_JOBS else odd_dir
    for finished in (False, True):
        with stopped_at_commit("batch1", finished):
            query(spark, input_dir, output_dir=str(output))
    assert_matches_sql(
        query(spark, input_dir, output_dir=str(output)), get_sql(name), input_dir
    )


def test_watchlist_over_broadcast_limit_is_salted(
    spark, shuffled_dir, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    windows_df = stream_watchlist_monitor(spark, shuffled_dir)
    assert_matches_sql(windows_df, get_sql("stream_watchlist_monitor"), shuffled_dir)


@pytest.fixture
def switches(spark, odd_dir):
    return Tables(spark, odd_dir).switches


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Provide a helper that runs a job on one micro-batch and returns the terminated query."""
    source_dir = str(tmp_path_factory.mktemp("inbox"))

    def run_batch(job: StreamJob, records):
        batch_dir = write_tables(
            tmp_path_factory.mktemp("batch"), session_records=records
        )
        batch_df = Tables(spark, batch_dir)["session_records"]
        batch_df.write.mode("append").parquet(source_dir)
        query = job.start(spark.readStream.schema(batch_df.schema).parquet(source_dir))
        query.awaitTermination()
        return query

    return run_batch


def test_late_records_merge_and_split_multi_day_streaks(output, switches, deliver):
    job = StreakAlerts(output, switches)

    def collect_streaks():
        return [row.streak for row in job.result().orderBy("hour_start").collect()]

    deliver(job, [make_record(1, hours, 9, 1) for hours in range(100) if hours != 23])
    assert collect_streaks() == [*range(2, 24), *range(2, 77)]
    deliver(job, [make_record(1, 23, 9, 1)])
    assert collect_streaks() == [*range(2, 101)]
    deliver(job, [make_record(1, 24, 9, 1, session=99_999)])
    assert collect_streaks() == [*range(2, 26), *range(2, 77)]
    deliver(
        job,
        [
            make_record(1, 24, 0, 999, session=99_999),
            make_record(1, 72, 0, 9, session=-1),
        ],
    )
    assert collect_streaks() == [*range(2, 26), *range(2, 48), *range(2, 29)]


def test_alerts_and_retractions_are_written_in_one_pass(
    spark, output, switches, deliver
):
    records = [make_record(1, hours, 9, 1) for hours in range(1000)]
    job = StreakAlerts(output, switches)
    with counted_rows(spark) as row_counts:
        deliver(job, records)
    expected_scans = {
        "into the inbox": 1,
        "stream": 1,
        "changed edges": 1,
        "changed hours": 2,
    }
    assert 0 < row_counts["read"] <= sum(expected_scans.values()) * len(records)
    assert job.result().count() == 999


def test_batch_recomputes_streaks_from_just_before_changed_hours(
    output, switches, deliver, monkeypatch
):
    job = StreakAlerts(output, switches)
    original_line_up = alerts._line_up
    row_counts = []
    deliver(
        job,
        [
            make_record(subscriber, hours, 9, 1)
            for subscriber in (1, 2, 3)
            for hours in range(20)
        ],
    )

    def spy_line_up(*dfs):
        row_counts.extend(df.count() for df in dfs)
        return original_line_up(*dfs)

    monkeypatch.setattr(alerts, "_line_up", spy_line_up)
    deliver(
        job,
        [
            make_record(1, 20, 9, 1),
            make_record(2, 17, 0, 99),
            make_record(3, 18, 9, 1, session=99_999),
        ],
    )
    changed_count, stored_edge_count, stored_alert_count = row_counts
    assert changed_count == 3 and stored_edge_count == stored_alert_count == 1 + 4 + 3
    expected = {1: range(2, 22), 2: [*range(2, 18), 2], 3: [*range(2, 20), 2]}
    result_df = (
        job.result()
        .orderBy("id_subscriber", "hour_start")
        .select("id_subscriber", "streak")
    )
    assert result_df.collect() == [
        (subscriber, streak)
        for subscriber in expected
        for streak in expected[subscriber]
    ]


def test_alerts_handle_nulls_duplicates_and_empty_batches(output, switches, deliver):
    job = StreakAlerts(output, switches)
    deliver(job, [make_record(1, hours, 9, 1) for hours in range(6)])
    # Synthetic records, each with a null session, subscriber or start time.
    valid_record = make_record(1, 1, 0, 99)
    deliver(job, [(*valid_record[:i], None, *valid_record[i + 1 :]) for i in range(3)])
    deliver(job, [])
    null_upload_record = (
        *make_record(1, 3, 0, 5)[:3],
        None,
        *make_record(1, 3, 0, 5)[4:],
    )
    deliver(job, [null_upload_record, null_upload_record, make_record(1, 5, 9, 1)])
    assert_rows_equal(
        job.result().select("hour_start", "streak", "traffic"),
        [(at(1), 2, 10.0), (at(2), 3, 10.0), (at(5), 2, 20.0)],
    )


def test_late_record_merges_bursts_across_midnight(output, switches, deliver):
    job = ActivityBursts(output, switches)
    deliver(job, [make_record(1, hours, 1, 5) for hours in (22.5, 25.5, 27.25)])
    assert job.result().count() == 3
    deliver(job, [make_record(1, 24, 90, 5)])
    assert_rows_equal(
        job.result().select("first_start", "last_start", "records", "hacked"),
        [(at(22.5), at(25.5), 3, True), (at(27.25), at(27.25), 1, False)],
    )


def test_hours_are_emitted_once_and_late_records_are_quarantined(
    output, switches, deliver
):
    job = FinalSwitchLoad(output, switches)
    deliver(
        job,
        [
            make_record(1, 0.5, 1, 0, received=6.75),
            make_record(1, 500, 2, 0, received=6.75),
        ],
    )
    assert job.result().isEmpty()
    deliver(job, [make_record(1, 0.5, 4, 0, received=7)])
    assert_rows_equal(job.result(), [(1, at(0), 1, 1.0, 0.0)])
    deliver(job, [make_record(1, 0.5, 8, 0, received=1)])
    for _ in range(2):
        job.close_all()
    assert_rows_equal(
        job.result(), [(1, at(0), 1, 1.0, 0.0), (1, at(500), 1, 2.0, 0.0)]
    )
    assert_rows_equal(job.late_records.read().select("up_tx"), [(4.0,), (8.0,)])


def test_uses_rocksdb_state_store_without_leaking_session_config(
    spark, output, switches, deliver
):
    query = deliver(SessionHourTotals(output, switches), [make_record(1, 0, 1, 1)])
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rejects_existing_tables_without_checkpoint(output, switches, deliver):
    job = SessionHourTotals(output, switches)
    with job.log.commit("batch0"):
        pass
    with pytest.raises(SetupError, match="checkpoint"):
        deliver(job, [make_record(1, 0, 1, 1)])


def test_replay_rejects_changed_input_or_rule(spark, tmp_path):
    records = [make_record(1, 0, 9, 1)]
    output_dir = str(tmp_path / "alerts [1]")
    input_dir = write_tables(tmp_path / "one", session_records=records)
    stream_streak_alerts(spark, input_dir, output_dir=output_dir)
    with pytest.raises(SetupError, match="other settings"):
        stream_streak_alerts(spark, input_dir, Rule(5.0, 2), output_dir)
    input_dir = write_tables(tmp_path / "two", session_records=records * 2)
    with pytest.raises(SetupError, match="other records"):
        stream_streak_alerts(spark, input_dir, output_dir=output_dir)


def test_trains_on_late_verdicts_once_without_label_leakage(
    spark, output, switches, deliver
):
    days = [date(2024, 3, day) for day in range(3, 10)]
    verdicts = [
        (1, days[0], True, at(30)),
        (1, days[0], True, at(99)),
        (3, days[0], False, at(2)),
    ]
    schema = "id_subscriber bigint, session_day date, compromised boolean, given_at timestamp_ntz"
    job = AdaptiveDetector(
        output, switches, lambda: make_dataframe(spark, verdicts, schema)
    )

    deliver(
        job,
        [make_record(1, 0, 9, 1), make_record(2, 0, 1, 9), make_record(1, 50, 9, 1)],
    )
    verdicts.append((2, days[0], False, at(3)))
    deliver(
        job,
        [make_record(3, 1, 1, 9, received=100), make_record(1, 1, 9, 1, received=100)],
    )
    deliver(job, [make_record(1, 150, 9, 1)])

    learned_df = job.learned.read().select("id_subscriber", "learned_on")
    assert_rows_equal(learned_df, [(1, days[1]), (2, days[2]), (3, days[2])])
    assert_rows_equal(
        job.models.read().select("learned_through"), [(days[1],), (days[2],)]
    )
    assert_rows_equal(
        job.result().select("session_day", "learned_through"),
        [*[(days[0], None)] * 3, (days[2], days[1]), (days[6], days[2])],
    )

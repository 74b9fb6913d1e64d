"""Tests for physical plan properties that affect performance on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from linesift.catalog import discover_queries
from linesift.definitions import get_sql
from linesift.operators import joins, switches
from linesift.operators.hour_ranges import HourRanges, materialize_with_filter
from linesift.sources.session_files import inspect_files
from linesift.sources.tables import Tables
from linesift.storage.commits import CommitLog, KeyedTable
from tests.comparison import assert_matches_sql, assert_rows_equal

QUERIES = discover_queries()

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "compromise_episodes",
        "detector_accuracy",
        "learn_ratio_threshold",
        "multi_switch_hours",
        "record_lateness_profile",
        "review_sample",
        "scored_session_hours",
        "shared_session_ids",
        "threshold_streak_sweep",
        "traffic_around_onset",
        "watchlist_missing_ids",
    ],
)
def test_records_are_scanned_and_parsed_once_in_jvm(spark, odd_dir, configure, name):
    configure(NO_BROADCASTS)
    plan = final_plan(QUERIES[name](spark, odd_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*start_session", plan)) == 1
    assert plan.count("regexp_replace(start_session") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|BroadcastExchange", plan)


def test_default_rule_avoids_window_and_prunes_columns(spark, odd_dir):
    plan = final_plan(QUERIES["attributed_anomalies"](spark, odd_dir))
    assert "Window" not in plan and "received_at" not in plan


@pytest.mark.parametrize("name", ["top_flagged_uploaders", "review_sample"])
def test_per_switch_limits_apply_before_shuffle(spark, odd_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", final_plan(QUERIES[name](spark, odd_dir))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, how
):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(900).groupBy(col("id").alias("key")).count()
    skew_join_df, regular_join_df = (
        join(facts_df, lookup_df, "key", how)
        .groupBy("key")
        .agg(count("*"), F.max(struct("*")))
        for join in (joins.skew_join, DataFrame.join)
    )
    assert "skew=true" in final_plan(skew_join_df)
    assert "skew=true" not in final_plan(regular_join_df)
    assert sorted(skew_join_df.collect()) == sorted(regular_join_df.collect())


@pytest.mark.parametrize("name", ["read_session_files", "switch_data_quality"])
def test_shuffle_join_fallback_for_many_switches_and_files_matches_sql(
    spark, odd_dir, monkeypatch, configure, name
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(switches, "MAX_INLINED_SWITCHES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_sql(name), odd_dir)


def test_keyed_table_pushes_down_filters_before_merging_versions(
    spark, output, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    log = CommitLog(output)
    table = KeyedTable(log, "hours", "hour_no int", ["hour_no"])
    for _ in range(2):
        with log.commit() as commit:
            table.upsert(commit, spark.range(100).toDF("hour_no"))
    plan = final_plan(table.read().where(HourRanges([2]).contain()))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(hour_no,48\)", plan)

    keys_df = spark.range(3).toDF("hour_no")
    filtered_df = table.read(narrow=lambda df: df.join(keys_df, "hour_no", "left_semi"))
    assert (
        re.search("(?s)Window.*Join", final_plan(filtered_df))
        and filtered_df.count() == 3
    )


def test_stored_rows_are_filtered_to_changed_keys_before_shuffle(
    spark, output, configure
):
    configure(NO_BROADCASTS)
    log = CommitLog(output)
    table = KeyedTable(log, "hours", "hour_no int", ["hour_no"])
    for _ in range(2):
        with log.commit() as commit:
            table.upsert(commit, spark.range(100).toDF("hour_no"))
    _, changed_keys_filter = materialize_with_filter(
        spark.range(50, 52).toDF("hour_no"), ["hour_no"]
    )
    filtered_df = table.read(narrow=changed_keys_filter)
    assert (
        "hashpartitioning" not in final_plan(filtered_df).split("BroadcastHashJoin")[1]
    )
    assert_rows_equal(filtered_df, [(50,), (51,)])


def test_raw_lines_are_aggregated_without_sorting(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    plan = final_plan(inspect_files(tables.file_lines(), tables.switches))
    assert "Sort" not in plan[plan.rindex("HashAggregate") :]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("right_type", ["int", "decimal(12, 2)", "string"])
def test_skew_join_matches_regular_join_for_mismatched_key_types(
    spark, how, right_type
):
    left_df = spark.range(-5, 20).selectExpr("id % 10 AS key", "id")
    right_df = spark.range(-2, 4).selectExpr(
        f"CAST(id AS {right_type}) AS key", "id AS other"
    )
    assert_rows_equal(
        joins.skew_join(left_df, right_df, "key", how),
        left_df.join(right_df, "key", how).collect(),
    )

"""Tests for exact ranks, sigma clipping, change points and CUSUM against reference definitions."""

import math
import statistics

import numpy as np
import pytest

from linesift.operators.clipping import sigma_clip
from linesift.operators.quantiles import medians, percentile_rank, values_at_ranks
from linesift.plans.baselines import (
    detect_change_points,
    compute_rolling_z_scores,
    detect_cusum_alarms,
)
from linesift.plans.tuning import clipped_switch_thresholds
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, fetch


def make_edge_case_groups() -> dict[int, list[float]]:
    rng = np.random.default_rng(3)
    return {
        1: rng.lognormal(-2, 1, 60_000).tolist(),
        2: [0.1] * 777,
        3: [5.0],
        4: [0.3] * 500 + [2.0**power for power in range(1, 60, 3)],
        5: (1000 + rng.standard_t(3, 3000) / 1000).tolist(),
        6: [-1e9, -3.0, -1e-300, 0.0, 0.0, 5e-324, 2.0, 2.0, 2.0, 7.5],
    }


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (key, value)
        for key, group in make_edge_case_groups().items()
        for value in group
    ]
    return make_dataframe(spark, rows, "key bigint, value double")


def reference_sigma_clip(values) -> tuple:
    """Iteratively clip above 3 sigma and return (size, retained count, steps, centre, limit)."""
    inliers, steps = list(values), 0
    while True:
        mean = statistics.mean(inliers)
        upper_bound = mean + 3 * statistics.pstdev(inliers)
        if max(inliers) <= upper_bound:
            return len(values), len(inliers), steps, mean, upper_bound
        inliers, steps = [value for value in inliers if value <= upper_bound], steps + 1


def test_medians(values):
    expected = [
        (key, len(group), statistics.median(group))
        for key, group in make_edge_case_groups().items()
    ]
    assert_rows_equal(medians(values, "key", "value"), expected)


def test_percentiles(values):
    percentiles = (1, 30, 50, 95, 100)
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    result_df = values_at_ranks(
        values.groupBy("key", "value").count(), "key", "value", ranks
    )
    assert sorted(result_df.collect()) == [
        (
            key,
            len(group),
            *[sorted(group)[math.ceil(len(group) * p / 100) - 1] for p in percentiles],
        )
        for key, group in make_edge_case_groups().items()
    ]


def test_sigma_clipping(values):
    clipped_df = sigma_clip(values, "key", "value")
    expected = [
        (key, *reference_sigma_clip(group))
        for key, group in make_edge_case_groups().items()
    ]
    assert_rows_equal(
        clipped_df.select("key", "size", "kept", "steps", "centre", "limit"), expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_switch_thresholds(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    ratios_sql = """
        SELECT id_psx, list(up_down_ratio) FROM scored_session_hours
        WHERE up_tx > 0 AND down_tx > 0 GROUP BY ALL"""
    expected = [
        (switch, *reference_sigma_clip(ratios))
        for switch, ratios in fetch(input_dir, ratios_sql)
    ]
    assert_rows_equal(clipped_switch_thresholds(spark, input_dir), expected)


def make_subscriber_hours(spark, uploads_by_subscriber):
    """Build a DataFrame of subscriber-hours starting at hour 0, each with a download of 1."""
    rows = [
        (subscriber, hour, float(upload), 1.0)
        for subscriber, uploads in uploads_by_subscriber.items()
        for hour, upload in enumerate(uploads)
    ]
    return make_dataframe(
        spark, rows, "id_subscriber bigint, hour_no int, up_tx double, down_tx double"
    )


def test_change_point_ties_resolve_to_earliest_split(spark):
    series = {
        1: [0.1] * 12,
        2: [0.7] * 4 + [9.3] * 3 + [0.7] * 4,
        3: [50] * 5 + [2] * 4,
        4: [1, 1, 9, 9, 9],
    }
    result_df = detect_change_points(make_subscriber_hours(spark, series)).select(
        "id_subscriber", "hours_before"
    )
    assert_rows_equal(result_df, [(1, 3), (2, 4), (3, 5)])


def test_constant_baseline_has_zero_stddev_and_null_z_score(spark):
    scores_df = compute_rolling_z_scores(
        make_subscriber_hours(spark, {1: [1e12] + [0.1] * 168 + [5]})
    )
    latest = scores_df.orderBy("hour_start", ascending=False).first()
    assert (latest.baseline_hours, latest.baseline_sd, latest.z_score) == (
        168,
        0.0,
        None,
    )


def test_cusum_is_floored_at_zero_and_resets_after_alarm(spark):
    alarms_df = detect_cusum_alarms(
        make_subscriber_hours(spark, {1: [3, -50, 7, 5, 2, 12, 11]}), limit=10
    )
    result_df = alarms_df.selectExpr(
        "hour(hour_start)", "excess", "hour(building_since)"
    )
    assert_rows_equal(result_df, [(4, 11.0, 2), (5, 11.0, 5)])

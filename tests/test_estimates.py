"""Test sketch-based estimates and stratified samples against exact results."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from linesift.plans import estimates
from linesift.plans.tuning import draw_stratified_sample, review_sample
from linesift.sources.tables import Tables
from tests.comparison import assert_rows_equal, fetch


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_distinct_subscribers_by_day_week_and_date_range(spark, folder, output):
    hours = "SELECT id_psx, hour_start::DATE, id_subscriber, hacked FROM scored_session_hours"
    hours = fetch(folder, hours)

    def get_window_rows(switch, end_date, num_days):
        return [
            row
            for row in hours
            if row[0] == switch and 0 <= (end_date - row[1]).days < num_days
        ]

    def count_subscribers(rows):
        return len({row[2] for row in rows})

    actual = estimates.approx_active_subscribers(spark, folder, str(output)).collect()
    assert sorted(row[:2] for row in actual) == sorted({row[:2] for row in hours})
    for switch, day, session_hours, active, flagged, active_7d in actual:
        daily_rows = get_window_rows(switch, day, 1)
        assert session_hours == len(daily_rows)
        assert is_close(active, count_subscribers(daily_rows))
        assert is_close(flagged, count_subscribers(row for row in daily_rows if row[3]))
        assert is_close(active_7d, count_subscribers(get_window_rows(switch, day, 7)))

    sketches_df = spark.read.parquet(str(output / "daily_sketches"))
    range_estimates_df = estimates.estimate_subscribers_between(
        sketches_df, date(2024, 3, 3), date(2024, 3, 6)
    )
    for row in range_estimates_df.collect():
        assert is_close(
            row.active,
            count_subscribers(get_window_rows(row.id_psx, date(2024, 3, 6), 4)),
        )


def test_ratio_quantile_rank_error_is_within_half_a_percent(spark, folder):
    ratios = "SELECT id_psx, list(up_down_ratio) FROM scored_session_hours GROUP BY ALL"
    ratios = dict(fetch(folder, ratios))
    actual = estimates.approx_ratio_quantiles(spark, folder).collect()
    assert len(actual) == 4 * len(ratios)
    for switch, percentile, row_count, estimate in actual:
        values = np.array(ratios[switch])
        assert row_count == len(values) and estimate in values
        assert (values <= estimate).sum() >= row_count * (percentile - 0.5) / 100 - 1
        assert (values < estimate).sum() <= row_count * (percentile + 0.5) / 100 + 1


def assert_heavy_subscribers(actual, exact_counts: Counter) -> None:
    totals = Counter()
    for (switch, _), count in exact_counts.items():
        totals[switch] += count
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.002 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for switch, subscriber, estimate, total in actual:
        assert total == totals[switch]
        assert exact_counts[switch, subscriber] >= 0.001 * total
        assert abs(estimate - exact_counts[switch, subscriber]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    exact_counts = Counter(
        fetch(folder, "SELECT id_psx, id_subscriber FROM clean_session_records")
    )
    assert_heavy_subscribers(
        estimates.approx_heavy_subscribers(spark, folder).collect(), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    records_df = spark.range(200_000).selectExpr(
        "1L AS id_psx",
        "if(id % 2 = 0, id, -bigint(sqrt(pmod(hash(id), 100000)))) AS id_subscriber",
    )
    actual = estimates.find_heavy_hitters(records_df).collect()
    assert_heavy_subscribers(actual, Counter(map(tuple, records_df.collect())))


def test_stratified_sample_is_uniform_weighted_and_independent_of_row_order(
    spark, folder
):
    ranked_query = """
        SELECT id_psx, hacked, id_subscriber, hour_start, id_session, count(*) OVER stratum,
            row_number() OVER (stratum ORDER BY hour_start, id_subscriber, id_session)
        FROM scored_session_hours WINDOW stratum AS (PARTITION BY id_psx, hacked)"""
    population = fetch(folder, ranked_query)
    relative_ranks = {row[:5]: (row[6] - 0.5) / row[5] for row in population}
    sample = review_sample(spark, folder).collect()
    assert_rows_equal(
        [(*row[:3], *row[6:]) for row in sample],
        [
            (
                switch,
                hacked,
                draw_no,
                stratum_size,
                stratum_size / min(stratum_size, 25),
            )
            for switch, hacked, stratum_size in {
                (*row[:2], row[5]) for row in population
            }
            for draw_no in range(1, min(stratum_size, 25) + 1)
        ],
    )
    sampled_keys = {(*row[:2], *row[3:6]) for row in sample}
    assert len(sampled_keys) == len(sample)
    assert 0.4 < np.mean([relative_ranks[key] for key in sampled_keys]) < 0.6
    assert_rows_equal(
        draw_stratified_sample(Tables(spark, folder).session_hours().repartition(7)),
        sample,
    )

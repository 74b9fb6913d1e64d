"""Tests for ML jobs, evaluated on holdout cases and synthetic data with known ground truth."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from linesift.functions.clock import first_hour_of
from linesift.learning import (
    HOLDOUT_FROM,
    classifier,
    forecast,
    mixture,
    outliers,
)
from linesift.learning.threshold import find_best_threshold
from linesift.sources.tables import Tables
from linesift.streaming.adaptive import stream_adaptive_detector
from tests.builders import (
    make_dataframe,
    make_dirty_tables,
    session_hours,
    write_tables,
)
from tests.comparison import assert_rows_equal, fetch

SUBSCRIBER_DAYS_SQL = "SELECT id_subscriber, hour_start::DATE, count(*) FROM session_hour_rollup GROUP BY ALL"


def area_under_curve(scored_days, input_dir) -> float:
    """Compute ROC AUC over the labelled cases, using the fourth column as the score."""
    labels = {
        row[:2]: row[2] for row in fetch(input_dir, "SELECT * FROM labelled_cases")
    }
    positive_scores, negative_scores = (
        np.array([row[3] for row in scored_days if labels.get(row[:2]) is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_holdout_labels_do_not_leak_into_classifier(spark, odd_dir, tmp_path):
    tables = make_dirty_tables()
    tables["case_verdicts"] = [
        row for row in tables["case_verdicts"] if row[1] and row[1] < HOLDOUT_FROM
    ]
    without_holdout_df = classifier.compromise_day_classifier(
        spark, write_tables(tmp_path, **tables)
    )
    scored_days = classifier.compromise_day_classifier(spark, odd_dir).collect()
    assert all(0 < row.probability < 1 for row in scored_days)
    assert_rows_equal(without_holdout_df, scored_days)


def test_single_class_labels_produce_constant_model(spark):
    model = classifier.train_classifier(
        make_dataframe(spark, [(False,)] * 3, "positive boolean")
    )
    assert set(model.weights.values()) == {0.0} and model.intercept == pytest.approx(
        np.log(1 / 4)
    )


def test_outlier_detection_finds_intrusions_without_labels(spark, sample_dir):
    scored_days = outliers.unlabelled_day_outliers(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:3] for row in scored_days], fetch(sample_dir, SUBSCRIBER_DAYS_SQL)
    )
    assert area_under_curve(scored_days, sample_dir) >= 0.75


@pytest.mark.parametrize(
    "query", [outliers.unlabelled_day_outliers, stream_adaptive_detector]
)
def test_every_subscriber_day_has_finite_score_on_dirty_data(spark, odd_dir, query):
    scored_days = query(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:3] for row in scored_days], fetch(odd_dir, SUBSCRIBER_DAYS_SQL)
    )
    assert np.isfinite([row[3] for row in scored_days]).all()


def test_adaptive_detector_generalizes_to_unseen_days(spark, sample_dir):
    scored_days = stream_adaptive_detector(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:3] for row in scored_days], fetch(sample_dir, SUBSCRIBER_DAYS_SQL)
    )
    unseen_days = [row for row in scored_days if row.learned_through]
    assert all(row.learned_through < row.session_day for row in unseen_days)
    assert len(unseen_days) > 0.85 * len(scored_days)
    assert len({row.learned_through for row in unseen_days}) >= 10
    assert area_under_curve(unseen_days, sample_dir) >= 0.88


def test_ratio_equal_to_threshold_is_not_flagged(spark):
    hours_df = session_hours(
        spark, [(1, 0, 1, 1, 1001.0, 1000.0), (2, 0, 1, 1, 1002.0, 1000.0)]
    )
    labels = [(1, date(1970, 1, 1), False), (2, date(1970, 1, 1), True)]
    cases_df = make_dataframe(
        spark, labels, "id_subscriber bigint, session_day date, positive boolean"
    )
    assert_rows_equal(
        find_best_threshold(hours_df, cases_df, HOLDOUT_FROM),
        [(1.001, 2, 0, 1.0, 0.0, 0.0)],
    )


def log_likelihood(values: np.ndarray, components) -> float:
    log_densities = [
        np.log(weight / sd) - ((values - mean) / sd) ** 2 / 2
        for weight, mean, sd in components
    ]
    return np.logaddexp(*log_densities).mean()


def fit_mixture(spark, log_ratios) -> list:
    rows = [
        (i, 0, 1, 1, float(np.exp(log_ratio)), 1.0)
        for i, log_ratio in enumerate(log_ratios)
    ]
    non_positive_rows = [(-1, 0, 1, 1, 5.0, 0.0), (-2, 0, 1, 1, -5.0, -5.0)]
    return sorted(
        mixture.fit_ratio_mixture(
            session_hours(spark, rows + non_positive_rows)
        ).collect()
    )


@pytest.mark.parametrize(
    "truth",
    [
        [(0.88, -2.0, 0.8), (0.12, 0.8, 0.5)],
        [(0.97, -2.0, 0.7), (0.03, -1.9, 7.0)],
        [(0.8, -1.0, 1.5), (0.2, -0.5, 0.05)],
    ],
)
def test_fitted_mixture_reaches_ground_truth_log_likelihood(spark, truth):
    rng = np.random.default_rng(6)
    values = np.concatenate(
        [rng.normal(mean, sd, int(5000 * weight)) for weight, mean, sd in truth]
    )
    low, high = fit_mixture(spark, values)
    assert low.observations == high.observations == len(values)
    assert low.log_mean <= high.log_mean and low.weight + high.weight == pytest.approx(
        1
    )
    assert (
        log_likelihood(values, [low[2:], high[2:]])
        >= log_likelihood(values, truth) - 0.001
    )


def test_mixture_requires_two_distinct_values(spark):
    assert fit_mixture(spark, [0.3] * 9) == []
    expected = [(0, 4, 0.75, 0.0, mixture.MIN_SD), (1, 4, 0.25, 2.0, mixture.MIN_SD)]
    assert_rows_equal(fit_mixture(spark, [0, 0, 0, 2]), expected)


def test_forecast_outperforms_previous_week_average(spark, sample_dir):
    hourly_load = fetch(
        sample_dir, "SELECT id_psx, hour_start, session_hours FROM switch_hourly_load"
    )
    actual = {row[:2]: row[2] for row in hourly_load}
    holdout_start = datetime.combine(HOLDOUT_FROM, datetime.min.time())
    baselines = {
        switch: np.mean(
            [
                actual.get((switch, holdout_start - timedelta(hours=n + 1)), 0)
                for n in range(168)
            ]
        )
        for switch, hour, _ in hourly_load
        if hour < holdout_start
    }
    keys = [
        (switch, holdout_start + timedelta(hours=n))
        for switch in baselines
        for n in range(48)
    ]
    rows = forecast.switch_load_forecast(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, actual.get(key, 0)) for key in keys]
    )
    squared_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert squared_error <= 0.7 * sum(
        (baselines[row.id_psx] - row.actual) ** 2 for row in rows
    )


def test_holdout_traffic_does_not_leak_into_forecast(spark, odd_dir):
    hours_df = Tables(spark, odd_dir).session_hours()
    training_df = hours_df.where(col("hour_no") < first_hour_of(HOLDOUT_FROM))
    expected = (
        forecast.forecast_load(training_df, HOLDOUT_FROM).drop("actual").collect()
    )
    assert all(0 <= row.forecast < np.inf for row in expected)
    assert_rows_equal(
        forecast.forecast_load(hours_df, HOLDOUT_FROM).drop("actual"), expected
    )


def test_forecast_uses_traffic_older_than_two_weeks(spark):
    holdout_start = first_hour_of(HOLDOUT_FROM)
    rows = [
        (1, hour, 1, 1, 1.0, 1.0)
        for hour in range(holdout_start - 34 * 24, holdout_start - 15 * 24)
    ]
    forecast_df = forecast.forecast_load(session_hours(spark, rows), HOLDOUT_FROM)
    assert_rows_equal(forecast_df.select("forecast"), [(1.0,)] * 48)

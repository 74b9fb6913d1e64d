"""Tests for streaks computed from hour boundaries against a sequential per-subscriber reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from linesift import Rule
from linesift.operators.rollup import SESSION_HOUR
from linesift.operators.streaks import anomalies, score
from tests.builders import session_hours
from tests.comparison import assert_rows_equal

KEYS = st.tuples(
    st.integers(0, 3),
    st.integers(-6, 6),
    st.sampled_from([-(2**63), 0, 2**63 - 1]),
    st.integers(1, 2),
)
SUMS = st.sampled_from(
    [(9.0, 1.0), (9.0, 1.0), (1.0, 0.0), (-3.0, -1.0), (924.0, 1000.0)]
)


def reference_streaks(rows, threshold):
    """Yield each row's key, hour_diff and streak by iterating over the sorted rows."""
    state_by_subscriber = {}
    for subscriber, hour, session, switch, upload, download in sorted(rows):
        last_hour, last_streak = state_by_subscriber.get(subscriber, (hour - 1, 0))
        active_streak = last_streak if hour == last_hour + 1 else 0
        streak = active_streak + 1 if upload / (download or 1) > threshold else 0
        state_by_subscriber[subscriber] = hour, streak
        yield subscriber, hour, session, switch, hour - last_hour, streak


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(KEYS, SUMS, min_size=40), st.integers(1, 3), st.integers(1, 4))
def test_scores_and_anomalies_match_reference(
    spark, volumes_by_key, min_streak, num_partitions
):
    rows = [(*key, *volumes) for key, volumes in volumes_by_key.items()]
    rule = Rule(min_streak=min_streak)
    expected = list(reference_streaks(rows, rule.threshold))
    hours_df = session_hours(spark, rows).repartition(num_partitions)
    assert_rows_equal(
        score(hours_df, rule).select(
            *SESSION_HOUR, "hour_diff", "streak", "hacked_long"
        ),
        [(*row, row[-1] >= min_streak) for row in expected],
    )
    assert_rows_equal(
        score(hours_df, rule, gaps=False).select(
            *SESSION_HOUR, "streak", "hacked_long"
        ),
        [(*row[:4], row[-1], row[-1] >= min_streak) for row in expected],
    )
    expected_anomalies = [row[:4] for row in expected if row[-1] >= min_streak]
    assert_rows_equal(
        anomalies(hours_df, rule).select(SESSION_HOUR), expected_anomalies
    )


def test_scores_match_with_and_without_gaps_for_nulls_duplicates_and_empty_input(spark):
    volumes = [(9.0, 1.0)] * 3 + [
        (None, 1.0),
        (9.0, 1.0),
        (9.0, 1.0),
        (1.0, 9.0),
        (9.0, None),
    ]
    rows = [
        (subscriber, hour, 5, 1, *volumes[hour % 8])
        for subscriber in (1, None)
        for hour in range(20)
    ]
    rows += [
        rows[1],
        (1, None, 5, 1, 9.0, 1.0),
        (1, 9, None, 1, 9.0, 1.0),
        (1, 3, 6, 1, 9.0, 1.0),
    ]
    for hours_df in (session_hours(spark, rows), session_hours(spark, [])):
        assert_rows_equal(
            score(hours_df, gaps=False), score(hours_df).drop("hour_diff").collect()
        )


def test_second_session_in_same_hour_resets_long_streak(spark):
    rows = [(1, hour, 5, 1, 9.0, 1.0) for hour in range(300)] + [
        (1, 200, 6, 1, 9.0, 1.0)
    ]
    scored_df = score(session_hours(spark, rows)).orderBy(SESSION_HOUR)
    assert [row.streak for row in scored_df.collect()] == [
        *range(1, 202),
        *range(1, 101),
    ]

"""Test that balanced sampling preserves probabilities and totals, and mixes meet their targets."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from linesift.llm.cube import RESERVE_UNITS, run_flight_phase, run_landing_phase
from linesift.llm.mixing import cyclic_weights, mix_documents, plan_mix
from linesift.llm.queries import source_mix
from tests.llm.samples import documents, read_rows, split_words


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_balanced(plan: list, rows: list[tuple], tolerance: float) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= tolerance
        for source, target in targets.items()
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.lognormal(5, 1, 600).round())[::-1]
    initial_probs = rng.uniform(0.05, 0.95, 600)
    mean_probs = np.zeros(600)
    for _ in range(1000):
        run_flight_phase(probs := initial_probs.copy(), sizes, rng)
        assert (probs.sum(), probs @ sizes) == pytest.approx(
            (initial_probs.sum(), initial_probs @ sizes)
        )
        assert np.count_nonzero(probs % 1) <= RESERVE_UNITS
        mean_probs += probs / 1000
    assert np.abs(mean_probs - initial_probs).max() < 0.07


@pytest.mark.parametrize(
    "sizes", [[900, *range(160, 100, -1)], [5] * 40, [9] + [2] * 39]
)
def test_landing_phase_error_is_bounded_by_second_largest_unit(sizes):
    rng = np.random.default_rng(0)
    sizes = np.array(sizes, float)
    mean_probs = np.zeros(len(sizes))
    for _ in range(300):
        run_landing_phase(probs := np.full(len(sizes), 0.3), sizes, rng)
        assert set(probs) == {0, 1}
        assert abs(probs @ sizes - 0.3 * sizes.sum()) <= sizes[1]
        assert abs(probs.sum() - 0.3 * len(sizes)) < 1 + sizes[0] / sizes[-1]
        mean_probs += probs / 300
    assert np.abs(mean_probs - 0.3).max() < 0.11


@pytest.mark.parametrize("chance", [0.35, 0.7])
@pytest.mark.parametrize("others", [9, 60])
def test_small_source_with_one_long_document_meets_target(others, chance):
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.lognormal(5, 1, others).round())[::-1]
    sizes = np.append(1.1 * sizes.sum(), sizes)
    for _ in range(100):
        run_landing_phase(probs := np.full(len(sizes), chance), sizes, rng)
        assert probs @ sizes == pytest.approx(chance * sizes.sum(), rel=0.02)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 7, 10**9]) | st.integers(0, 5000),
        min_size=1,
        max_size=40,
    ),
    st.floats(0, 1),
)
def test_landing_phase_error_is_within_about_half_of_largest_unit(sizes, prob):
    sizes = np.array(sorted(sizes, reverse=True), float)
    run_landing_phase(
        probs := np.full(len(sizes), prob), sizes, np.random.default_rng(0)
    )
    assert set(probs) <= {0, 1}
    assert abs(probs @ sizes - prob * sizes.sum()) <= 0.56 * sizes[0]


def test_sample_mix_meets_targets(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_balanced(source_mix(spark, sample_dir).collect(), rows, tolerance=500)


def test_multi_block_plan_is_balanced_and_order_independent(spark):
    rows = [
        (i, "w " * (1 + i * i % 37), f"s{i % 4 if i % 3 == 0 else 0}")
        for i in range(3000)
    ]
    df = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    plan, reordered_plan = (
        sorted(plan_mix(input_df, cyclic_weights, block_rows=600).collect())
        for input_df in (df, df.orderBy(desc("text")))
    )
    assert plan == reordered_plan
    assert_balanced(plan, rows, tolerance=20)


def test_edge_case_rows_and_capped_sources(spark):
    rows = [
        (1, None, "a"),
        (2, "", "B"),
        (3, "x\ty\xa0z", None),
        (None, "x", "é"),
        (4, "x", "😀"),
    ]
    rows += [(5, "w " * 40, "b")] * 50 + [(6, "w" * 500_000, "\uffff")]
    df = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    plan = plan_mix(df, cyclic_weights).collect()
    assert_balanced(plan, rows, tolerance=20)


def test_documents_are_repeated_as_planned(spark):
    rows = [(i, "two words", None, "aaaabc"[i % 6]) for i in range(60)]
    df = documents(spark, [*rows, (None, "no id", None, "b")])
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0), ("c", None)], ["source", "weight"]
    )
    mixed_df = mix_documents(df, weights_df)
    assert mixed_df.dtypes == df.dtypes
    copy_counts = Counter(mixed_df.select("source", "doc_id").collect())
    assert Counter((source, n) for (source, _), n in copy_counts.items()) == {
        ("a", 1): 30,
        ("b", 3): 10,
    }


def test_empty_table(spark):
    assert plan_mix(documents(spark, []), cyclic_weights).collect() == []

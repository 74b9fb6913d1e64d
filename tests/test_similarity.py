"""Tests for the signature-based similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from linesift.operators import joins
from linesift.operators.similarity import SimilarityThreshold, find_similar_sets
from linesift.plans.links import CO_FLAG_SIMILARITY, FlagPatterns
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal


def make_set_families() -> list[set[int]]:
    """Build consecutive, daily and random hour sets of many sizes, with near-threshold variants."""
    rng = random.Random(2)
    sets = []
    for size in [3, 5, 6, 7, 9, 10, 11, 12, 18, 19, 20, 30, 33, 57, 100, 170]:
        start = rng.randrange(-100, 100)
        patterns = range(start, start + size), range(start, start + 24 * size, 24)
        for base in (*map(list, patterns), rng.sample(range(-150, 150), size)):
            min_overlap = -(-3 * size // 5)
            sets += [set(base), set(base[:min_overlap]), set(base[-min_overlap:])]
            for _ in range(5):
                subset = rng.sample(base, size - rng.randrange(size // 3 + 1))
                sets.append(
                    {
                        *subset,
                        *rng.sample(range(-150, 150), rng.randrange(size // 3 + 1)),
                    }
                )
    return sets


@pytest.mark.parametrize(
    ("similarity", "sets_per_tile", "length"),
    [
        (CO_FLAG_SIMILARITY, joins.ROWS_PER_TILE, 3),
        (CO_FLAG_SIMILARITY, joins.ROWS_PER_TILE, 4),
        (CO_FLAG_SIMILARITY, joins.ROWS_PER_TILE, 5),
        (CO_FLAG_SIMILARITY, 2, None),
        (SimilarityThreshold(3, Fraction(2, 5)), joins.ROWS_PER_TILE, None),
        (SimilarityThreshold(4, Fraction(1)), joins.ROWS_PER_TILE, None),
    ],
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, similarity, sets_per_tile, length
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", sets_per_tile)
    sets = list(enumerate(make_set_families()))
    expected = [
        (id_a, id_b, len(a & b), len(a | b))
        for (id_a, a), (id_b, b) in itertools.combinations(sets, 2)
        if len(a & b) >= max(similarity.min_shared, similarity.min_jaccard * len(a | b))
    ]
    sets_df = make_dataframe(
        spark,
        [(set_id, sorted(hours)) for set_id, hours in sets],
        "set_id bigint, hours array<int>",
    )
    actual = find_similar_sets(sets_df, similarity, length).collect()
    assert expected
    assert_rows_equal([(*sorted(row[:2]), *row[2:]) for row in actual], expected)


def test_patterns_spanning_multiple_tiles_produce_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 7)
    hours_expr = "explode(sequence(1, if(id < 30, 6, 7))) AS hour_no"
    pairs_df = FlagPatterns(
        spark.range(50).selectExpr("id AS id_subscriber", hours_expr)
    ).pairs()
    assert_rows_equal(
        pairs_df.select("id_a", "id_b"), itertools.combinations(range(50), 2)
    )


def test_large_botnet_with_identical_patterns_is_grouped_without_enumerating_pairs(
    spark,
):
    group_size = 50_000
    flagged_df = spark.range(group_size).selectExpr(
        "id AS id_subscriber", "explode(sequence(1, 7)) AS hour_no"
    )
    groups_df = (
        FlagPatterns(flagged_df)
        .groups()
        .groupBy("group_id", "group_size", "links")
        .count()
    )
    assert_rows_equal(groups_df, [(0, group_size, group_size - 1, group_size)])

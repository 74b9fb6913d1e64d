"""Test that weighted MinHash is unbiased and duplicate clusters match an all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linesift.llm.bag_minhash import build_shingle_bags, compute_signatures
from linesift.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from linesift.llm.queries import near_duplicate_groups
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, prose, random_words, read_rows, split_words


def bag(text: str | None, shingle_size: int = 5) -> Counter:
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force(rows: list[tuple]) -> list[tuple]:
    bags = {doc_id: bag(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in bags.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        if clusters[a] is not clusters[b] and similarity(bags[a], bags[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def edit_words(words: list[str], positions, suffix) -> str:
    return " ".join(
        f"{word}{suffix}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "left, right",
    [
        ("a " * 100 + "b c", "a " * 37 + "b d"),
        ("a a a b b c", "a a b b b b b d"),
        ("a " * 5, "a " * 7),
        (prose(1, 300), prose(1, 200) + " " + prose(2, 80)),
    ],
    ids=["heavy", "light", "one shingle", "prose"],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_sig, right_sig = compute_signatures(
        build_shingle_bags(pa.array([left, right]), 1), 20_000
    )
    expected = similarity(bag(left, 1), bag(right, 1))
    assert np.mean(left_sig == right_sig) == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = pa.array(["", "a b a b a b a b a b a b", prose(1, 5000)])
    unbatched = [
        compute_signatures(build_shingle_bags(texts[i : i + 1], 5), 125)[0]
        for i in range(3)
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(texts, 5), 125), unbatched
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert_rows_equal(near_duplicate_groups(spark, sample_dir), expected)


def test_large_candidate_groups_match_brute_force(spark):
    base = random_words("base", 200)
    chain = random_words("chain", 800)
    texts = [edit_words(base, {i}, "x") for i in range(0, 200, 4)]
    for group in range(12):
        distant_variant = edit_words(base, range(group, 200, 34), group).split()
        texts += [
            edit_words(distant_variant, {100 + offset}, "y")
            for offset in range(group % 3 + 1)
        ]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 600, 15)]
    rows = list(enumerate(texts))
    settings = NearDuplicateSettings(tile_shingles=6000)
    assert_rows_equal(
        find_near_duplicate_classes(documents(spark, rows), settings), brute_force(rows)
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_random_variants_near_threshold_match_brute_force(spark, seed):
    rng = random.Random(seed)
    variants = [random_words("base", 90)]
    for _ in range(300):
        words = list(rng.choice([variants[0], rng.choice(variants)]))
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = rng.choices(
                "xy", k=rng.randrange(2)
            )
        variants.append(words)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(variants[seed:])]
    settings = NearDuplicateSettings(tile_shingles=10_000)
    assert_rows_equal(
        find_near_duplicate_classes(documents(spark, rows), settings), brute_force(rows)
    )


def test_edge_case_rows_repeated_shingles_and_threshold_boundary(spark):
    long_text = prose("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\twords"),
        (6, "two more"),
    ]
    rows += [
        (7, prose(1, 104)),
        (8, prose(1, 84)),
        (9, prose(2, 104)),
        (10, prose(2, 83)),
    ]
    rows += [(11, "a b c d e " * 50), (12, "a b c d e " * 5)]
    rows += [(13, long_text), (14, long_text + " z")]
    df = documents(spark, [*rows, rows[3], (None, "Two words")])
    expected = brute_force(rows)
    assert_rows_equal(find_near_duplicate_classes(df), expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        4,
        6,
        7,
        9,
        10,
        11,
        12,
        13,
    ]


def test_empty_table(spark):
    assert find_near_duplicate_classes(documents(spark, [])).collect() == []

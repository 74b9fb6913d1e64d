"""Test substring deduplication against reference SQL and a brute-force index of all windows."""

import random

import duckdb
import pytest

from linesift.definitions import get_sql
from linesift.llm.queries import repeated_passage_removal
from linesift.llm.substring_dedup import remove_repeated_passages, find_shared_passages
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, prose, split_words


def index_windows(rows: list[tuple], window_size: int) -> dict[tuple, list[tuple]]:
    occurrences = {}
    for doc_id, text in rows:
        words = split_words(text)
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            occurrences.setdefault(
                tuple(words[start : start + window_size]), []
            ).append((doc_id, start))
    return occurrences


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    first_doc_ids = {
        words: min(occurrences)[0]
        for words, occurrences in index_windows(rows, window_size).items()
    }
    expected = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if first_doc_ids[tuple(words[start : start + window_size])] < doc_id:
                removed_positions.update(range(start, start + window_size))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return expected


def repetitive_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, " ".join(rng.choices("aAé", k=rng.randrange(70))))
        for doc_id in range(80)
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = connection.sql(get_sql("repeated_passage_removal")).fetchall()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows_equal(repeated_passage_removal(spark, sample_dir), expected)


@pytest.mark.parametrize("window, bucket_windows", [(1, 1000), (8, 100_000), (8, 300)])
def test_small_vocabularies_and_skewed_minimisers(spark, window, bucket_windows):
    rows = repetitive_rows()
    result_df = remove_repeated_passages(
        documents(spark, rows), window, False, bucket_windows
    )
    assert_rows_equal(result_df, brute_force(rows, window))


def test_window_counts_are_exact(spark):
    rows = repetitive_rows()
    passages = find_shared_passages(
        documents(spark, rows), 8, bucket_windows=300
    ).collect()
    assert_rows_equal(
        [
            (p.doc_id, i, p.first_id, p.copies)
            for p in passages
            for i in range(p.start, p.end - 7)
        ],
        [
            (*occurrence, min(occurrences)[0], len(occurrences))
            for occurrences in index_windows(rows, 8).values()
            for occurrence in occurrences
            if min(occurrences)[0] < max(occurrences)[0]
        ],
    )


def test_edge_case_rows(spark):
    passage = prose("shared", 50)
    long_text = prose("long", 90_000)
    rows = [(1, None), (2, ""), (None, passage), (4, f"{passage} {passage}")]
    rows += [(3, prose("shared", 49))]
    rows += [(5, "x\t" + passage.replace(" ", "\r\n"))] * 2 + [
        (5, "another text with that id")
    ]
    rows += [
        (6, passage.upper()),
        (7, f"{long_text} {passage}"),
        (8, "a " * 500),
        (9, "a " * 60),
    ]
    rows += [(10, passage.replace(" ", "\xa0", 1) + " z")]
    result_df = remove_repeated_passages(documents(spark, rows), keep_layout=False)
    assert_rows_equal(result_df, brute_force(rows, 50))


def test_preserves_whitespace(spark):
    rows = [(1, " a b  c\n"), (2, "\tx\n\ny a\nb c z\n")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert_rows_equal(result_df, [(1, 3, 0, " a b  c\n"), (2, 6, 3, "\tx\n\ny z\n")])


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []

"""Test exact deduplication against SQL and Python references, including fingerprint collisions."""

import hashlib

import duckdb
import pytest

from linesift.definitions import get_sql
from linesift.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from linesift.llm.queries import exact_duplicate_groups
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, prose

LONG_TEXT = prose("long", 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "Été"),
    (5, "ÉTé"),
    (6, "été"),
    (7, "x"),
    (7, "x"),
]
EDGE_CASE_ROWS += [
    (7, "X"),
    (7, "y"),
    (None, "y"),
    (None, "z"),
    (8, LONG_TEXT),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "."),
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    normalized = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    expected = []
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        is_kept = doc_id is not None and doc_id == keep_id
        expected.append(
            (doc_id, keep_id, len(group), is_kept, hashlib.sha256(text).hexdigest())
        )
    return expected


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = connection.sql(get_sql("exact_duplicate_groups")).fetchall()
    assert_rows_equal(exact_duplicate_groups(spark, sample_dir), expected)


def test_chunks_are_size_bounded_and_stable_after_insertion():
    chunker = Chunker()
    text = LONG_TEXT.encode() + bytes(100_000) + b"a" * 100_000
    chunks = chunker.chunks(text)
    assert b"".join(chunks) == text
    assert all(
        chunker.shortest <= len(chunk) <= chunker.longest for chunk in chunks[:-1]
    )
    assert len(set(chunker.chunks(b"new start " + text)) - set(chunks)) <= 2


@pytest.mark.parametrize("bits", [1, 6])
def test_fingerprint_collisions_do_not_affect_results(spark, bits):
    rows = [(doc_id, prose(doc_id % 90, doc_id % 3 + 1)) for doc_id in range(200)]
    chunker = Chunker(shortest=2, spacing=4, longest=8, fingerprint_bits=bits)
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), chunker=chunker),
        brute_force(rows),
    )


def test_edge_case_rows(spark):
    assert_rows_equal(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)),
        brute_force(EDGE_CASE_ROWS),
    )


def test_keeps_one_row_per_distinct_text(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        2,
        3,
        5,
        6,
        7,
        7,
        9,
        10,
    ]
    assert drop_exact_duplicates(df, ignore_case=False).count() == 10


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []

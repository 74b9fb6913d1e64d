"""Test nearest neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from linesift.llm.neighbours import LshSettings, find_nearest_neighbours
from linesift.llm.queries import embedding_neighbours
from tests.llm.samples import read_rows

SCHEMA = "vec_id bigint, embedding array<double>, id string, shard string"


def recall_at_k(results: list, vectors: np.ndarray, query_ids, k: int = 5) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == sorted(
            (row.score for row in neighbours), reverse=True
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [similarities[row.vec_id] for row in neighbours], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-similarities)[:k])
        )
    return hits / (k * len(query_ids))


def test_recall_on_sample(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = np.array([vector for _, vector in sorted(rows)])
    results = embedding_neighbours(spark, sample_dir).collect()
    assert recall_at_k(results, vectors, range(0, len(vectors), 50)) >= 0.9


@pytest.mark.parametrize("dimensions", [3, 64])
def test_recall_across_multiple_shards_and_blocks(spark, dimensions):
    vectors = np.random.default_rng(1).standard_normal((3000, dimensions))
    df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    settings = LshSettings(shard_rows=1500, block_rows=60)
    results = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 5, settings
    ).collect()
    assert recall_at_k(results, vectors, range(0, 3000, 20)) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1.0, 0.0])] * 2 + [
        (7, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    results = find_nearest_neighbours(df, df).collect()
    assert {row.query_id for row in results} == {0, 3, 5, 7}
    assert sorted(tuple(row) for row in results if row.query_id == 0) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, -1.0),
    ]


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []

"""Approximate nearest neighbours by collision counting (query-aware LSH; Huang et al., 2015).

The index is one sorted array per random projection of the unit vectors. A search centres a window
on the query in every array and widens it step by step, which replaces rehashing with wider
buckets. Cosine similarity is computed only for vectors that fall into enough of the windows.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, and
each task searches one shard for one block. Duplicate vectors therefore do not cause skew.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, size

from linesift.functions.generators import explode_range

_INITIAL_RADIUS = 1 / 8
_DIAMETER = 2.0


@dataclass(frozen=True)
class LshSettings:
    """LSH index and search parameters.

    At search radius R, a window extends `half_width` * R on either side of the query, and R grows
    by a factor of `growth` per step. A vector within R of the query is missed with probability at
    most `miss_rate`, regardless of the data distribution.
    """

    projections: int = 96
    half_width: float = 1.1
    growth: float = 2.0
    miss_rate: float = 0.03
    seed: int = 0
    shard_rows: int = 8192
    block_rows: int = 8192

    def collision_threshold(self) -> int:
        """Returns the highest collision threshold that keeps misses within `miss_rate`."""
        trials = self.projections
        hit_prob = math.erf(self.half_width / math.sqrt(2))
        binomial_pmf = (
            math.comb(trials, hits) * hit_prob**hits * (1 - hit_prob) ** (trials - hits)
            for hits in range(trials + 1)
        )
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )


def _to_matrix_and_norms(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Returns rescaled vectors and norms. Power-of-two scaling is exact and prevents overflow."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


class _ShardIndex:
    """An LSH index holding the sorted projections of one shard's vectors."""

    def __init__(self, rows: pa.Table, settings: LshSettings):
        self._settings = settings
        self._threshold = settings.collision_threshold()
        self._ids = rows["id"].to_numpy()
        self._vectors, self._norms = _to_matrix_and_norms(rows)
        shape = settings.projections, self._vectors.shape[1]
        self._directions = np.random.default_rng(settings.seed).standard_normal(shape)

        # Offset the projections into disjoint ranges so that one binary search covers all of them.
        max_norm = np.linalg.norm(self._directions, axis=1).max()
        self._origins = (
            np.arange(shape[0]) * 2 * (max_norm + settings.half_width * _DIAMETER)
        )
        projected = (
            self._directions @ self._vectors.T / self._norms + self._origins[:, None]
        )
        order = np.argsort(projected, axis=1)
        self._sorted_values = np.take_along_axis(projected, order, axis=1).ravel()
        self._sorted_rows = order.ravel()

    def search(self, query_id: int, query: np.ndarray, norm: float, k: int):
        """Returns the ids and cosine scores of the k nearest vectors found, excluding the query."""
        centres = self._directions @ query / norm + self._origins
        lows = highs = np.searchsorted(self._sorted_values, centres).tolist()
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)

        radius = _INITIAL_RADIUS
        while True:
            half_window = self._settings.half_width * radius
            new_lows = np.searchsorted(
                self._sorted_values, centres - half_window
            ).tolist()
            new_highs = np.searchsorted(
                self._sorted_values, centres + half_window
            ).tolist()
            new_hits = [
                self._sorted_rows[a:b]
                for a, b in zip(new_lows + highs, lows + new_highs)
            ]
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(collisions)
            )
            lows, highs = new_lows, new_highs

            min_collisions = self._threshold if radius < _DIAMETER else 0
            rows = np.flatnonzero(unverified & (collisions >= min_collisions))
            unverified[rows] = False
            cosines = (self._vectors[rows] * query).sum(axis=1) / (
                self._norms[rows] * norm
            )
            ids = np.append(ids, self._ids[rows])
            scores = np.append(scores, cosines)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == k else _DIAMETER
            )
            if kth_distance <= radius:
                return ids, scores
            radius = min(radius * self._settings.growth, kth_distance)


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, settings: LshSettings
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(shard):
        index = _ShardIndex(shard, settings)
        for query_id, query, norm in zip(
            queries["id"].to_numpy(), *_to_matrix_and_norms(queries)
        ):
            ids, scores = index.search(query_id, query, norm, k)
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keeps finite, non-zero vectors and deduplicates them by id."""
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    rows = rows.filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    return rows.withColumn("dimensions", size("vector"))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: LshSettings = LshSettings(),
) -> DataFrame:
    """Returns each query's k nearest vectors by cosine: query_id, rank (1-based), vec_id and score.

    Both inputs need vec_id and embedding columns. A query never matches its own id, ties go to the
    smaller id, and scores are exact in double precision. If there are fewer than k candidates, all
    are returned. Rows with a null id are ignored, as are vectors that are null, empty or zero or
    contain a null or non-finite component. Only vectors of equal length are compared. Rows with
    the same id are deduplicated to the one whose vector sorts first.
    """
    if k < 1 or settings.growth <= 1:
        raise ValueError("k must be at least 1 and the growth of the radius above 1")
    num_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / settings.block_rows))
    shards = _filter_valid_vectors(vectors).withColumn(
        "shard", pmod(F.hash("id"), lit(num_shards))
    )
    blocks = _filter_valid_vectors(queries).withColumn(
        "block", pmod(F.hash("id"), lit(num_blocks))
    )

    group_keys = ["dimensions", "shard", "block"]
    shards = shards.withColumn("block", explode_range(0, num_blocks - 1)).groupBy(
        group_keys
    )
    blocks = blocks.withColumn("shard", explode_range(0, num_shards - 1)).groupBy(
        group_keys
    )
    matches = blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, settings),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

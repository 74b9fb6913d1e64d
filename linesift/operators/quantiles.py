"""Exact order statistics for groups that are too large for one task.

Spark's `percentile` collects all values of a group in one aggregation buffer. This module counts
values in narrow ordered buckets instead, and sorts only the buckets that contain a requested
rank.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, log2, signum, when

# Maps a group's size to a 1-based rank.
Rank = Callable[[Column], Column]

_BUCKETS_PER_DOUBLING = 1024
_SMALLEST_EXPONENT = -1075


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in `value`. Buckets are 0.07 percent wide."""
    log_magnitude = log2(F.abs(value)) - _SMALLEST_EXPONENT
    return coalesce(
        floor(signum(value) * log_magnitude * _BUCKETS_PER_DOUBLING), lit(0)
    )


def percentile_rank(percent: int) -> Rank:
    """Return the rank function for a percentile, using the nearest-rank method."""
    return lambda size: ceil(size * percent / 100)


def values_at_ranks(
    counts: DataFrame, group_col: str, value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's `size` and its value at each rank, with one column per key of `ranks`.

    `counts` must have one row per group and distinct value, with that value's `count`.
    """
    bucketed = counts.withColumn("bucket", magnitude_bucket(col(value_col)))
    group_window = Window.partitionBy(group_col)
    buckets = bucketed.groupBy(group_col, "bucket").agg(F.sum("count").alias("inside"))
    buckets = buckets.withColumns(
        {
            "below": F.sum("inside").over(group_window.orderBy("bucket"))
            - col("inside"),
            "size": F.sum("inside").over(group_window),
        }
    )
    targets = {name: rank(col("size")) for name, rank in ranks.items()}
    has_rank = [
        (rank - col("below")).between(1, col("inside")) for rank in targets.values()
    ]
    candidates = bucketed.join(
        buckets.filter(reduce(or_, has_rank)), [group_col, "bucket"]
    )

    bucket_window = Window.partitionBy(group_col, "bucket").orderBy(value_col)
    ranked = candidates.withColumn(
        "last_rank", col("below") + F.sum("count").over(bucket_window)
    )
    agg_exprs = [
        F.min(when(col("last_rank") >= rank, col(value_col))).alias(name)
        for name, rank in targets.items()
    ]
    return ranked.groupBy(group_col, "size").agg(*agg_exprs)


def medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's `size` and exact `median`, averaging the middle two for even sizes."""
    ranks = {
        "lower": lambda size: ceil(size / 2),
        "upper": lambda size: floor(size / 2) + 1,
    }
    bounds = values_at_ranks(
        df.groupBy(group_col, value_col).count(), group_col, value_col, ranks
    )
    return bounds.select(
        group_col, "size", ((col("lower") + col("upper")) / 2).alias("median")
    )

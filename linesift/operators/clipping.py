"""Exact iterative sigma clipping in a few passes over the data, regardless of iteration count.

Each iteration removes values more than a given number of standard deviations above the mean of
the remaining values, so the remainder is always a prefix of the sorted values. The iterations can
therefore be run on a histogram of moments. Whenever a threshold falls inside a bin, the next pass
splits that bin, until all thresholds fall between bins and the result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, var_pop

from linesift.operators.joins import lookup_join
from linesift.operators.kernels import sigma_clip_histogram
from linesift.operators.quantiles import magnitude_bucket
from linesift.storage.workspace import materialize, materialize_and_count

_BINS_PER_SPLIT = 256
_BUCKET_KEY = ["group", "bucket"]
_CELL_COLUMNS = [*_BUCKET_KEY, "count", "mean", "variance", "low", "high"]
_CLIP_RESULT_SCHEMA = (
    "group bigint, bucket bigint, count bigint, mean double, variance double, low double, "
    "high double, coarse boolean, kept bigint, steps int, centre double, limit double"
)


def _build_histogram(values: DataFrame, *extra_keys: Column) -> DataFrame:
    bins = values.groupBy(*_BUCKET_KEY, *extra_keys).agg(
        count("*").alias("count"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return bins.select(_CELL_COLUMNS)


def _refine_histogram(values: DataFrame, bins: DataFrame, bin_count: int) -> DataFrame:
    """Split the given bins into equal-width sub-bins and build a histogram of their values."""
    ranges = bins.selectExpr(*_BUCKET_KEY, "low AS start", "high AS stop")
    values_in_range = lookup_join(values, ranges, _BUCKET_KEY, bin_count).where(
        "value BETWEEN start AND stop"
    )
    sub_bin = floor(expr("(value - start) / (stop - start)") * _BINS_PER_SPLIT)
    return _build_histogram(values_in_range, col("start"), sub_bin)


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, n_sigma: float = 3.0
) -> DataFrame:
    """Iteratively remove high outliers from each integer-keyed group until convergence.

    Return each group's initial `size`, the number of values `kept`, the number of iterations that
    removed values (`steps`), and the final mean (`centre`) and upper threshold (`limit`).
    """
    values = materialize(
        df.selectExpr(f"{group_col} AS group", f"{value_col} AS value"), "values"
    )
    values = values.withColumn("bucket", magnitude_bucket(col("value")))
    bins = _build_histogram(values)
    while True:
        clipped = bins.groupBy("group").applyInPandas(
            lambda histogram: sigma_clip_histogram(histogram, n_sigma),
            _CLIP_RESULT_SCHEMA,
        )
        clipped, coarse_count = materialize_and_count(clipped, "cells", of="coarse")
        if not coarse_count:
            grouped = clipped.groupBy(
                col("group").alias(group_col), "kept", "steps", "centre", "limit"
            )
            return grouped.agg(F.sum("count").alias("size"))
        refined_bins = _refine_histogram(values, clipped.where("coarse"), coarse_count)
        bins = (
            clipped.where("NOT coarse").select(_CELL_COLUMNS).unionByName(refined_bins)
        )

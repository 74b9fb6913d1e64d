"""An exact Jaccard self-join for sets of clock hours.

There are few distinct hours and many sets, so joining on single hours would be close to a cross
join. Sets are joined on combinations of k hours instead, following the k-wise prefix signature
approach (Wang et al., "Local similarity search for unstructured text", 2016):

* Hours are partitioned into m classes. Of any c = (k - 1) m + 1 hours, k share a class.
* If two sets must share o hours, their c rarest common hours lie within the n - o + c rarest hours
  of either set, where n is that set's size.

Similar sets therefore share k hours of one class within those prefixes, and no pair is missed.
The number of classes grows with the size of the smaller set, which keeps a set's signature count
roughly proportional to its size. k grows with the number of sets, to keep false positives rare.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from linesift.functions.clock import HOURS_PER_WEEK
from linesift.functions.generators import evaluate_once, explode_range
from linesift.operators.joins import skew_join, tiled_join
from linesift.storage.workspace import materialize_and_count, materialize_with_metrics

_SIGNATURE_LENGTHS = (3, 4, 5)
_BITMAP_WORDS = 4
_BAND_GROWTH = 1.7
_MAX_SET_SIZE = 10_000 * 366 * 24


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum number of shared hours and minimum Jaccard index for two sets to be similar."""

    min_shared: int
    min_jaccard: Fraction

    def __post_init__(self):
        if self.min_shared < 3 or not 0 < self.min_jaccard <= 1:
            raise ValueError("min_shared must be at least 3, and min_jaccard in (0, 1]")

    def required_overlap(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum number of hours that sets of these sizes must share to be similar."""
        ratio = self.min_jaccard / (1 + self.min_jaccard)
        jaccard_bound = ceil((size_a + size_b) * ratio.numerator / ratio.denominator)
        return greatest(jaccard_bound, lit(self.min_shared))

    def smallest_partner(self, size: Column) -> Column:
        """Return a lower bound on the size of any set similar to a set of the given size."""
        return ceil(size * self.min_jaccard.numerator / self.min_jaccard.denominator)

    def size_bands(self, signature_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield the minimum size, maximum size and number of classes of each size band.

        Class counts above 4 are coprime with the number of hours in a week, so daily and weekly
        patterns are distributed across all classes instead of being skewed into one.
        """
        min_size = self.min_shared
        while min_size <= _MAX_SET_SIZE:
            next_min_size = math.ceil(min_size * _BAND_GROWTH)
            jaccard_bound = math.ceil(
                2 * min_size * self.min_jaccard / (1 + self.min_jaccard)
            )
            num_classes = (max(self.min_shared, jaccard_bound) - 1) // (
                signature_length - 1
            )
            while num_classes > 4 and math.gcd(num_classes, HOURS_PER_WEEK) > 1:
                num_classes -= 1
            yield min_size, next_min_size - 1, num_classes
            min_size = next_min_size


def _bitmap_word(index: int) -> Column:
    """Build one 64-bit word of a set's bitmap, which maps hours to bits modulo its width."""
    return expr(
        f"aggregate(filter(hours, hour -> pmod(shiftright(hour, 6), {_BITMAP_WORDS}) = {index}), "
        "0L, (bits, hour) -> bits | shiftleft(1L, pmod(hour, 64)))"
    )


def _sort_hours_by_frequency(sets: DataFrame) -> tuple[DataFrame, int]:
    """Return the sets with their hours sorted by ascending frequency, and the signature length at
    which about one set would have a given signature by chance."""
    exploded = sets.select("set_id", explode("hours").alias("hour"))
    counts, metrics = materialize_with_metrics(
        exploded.groupBy("hour").count(),
        "hours",
        crowd="try_divide(sum(pow(count, 2)), sum(count))",
    )
    hours = sort_array(collect_list(struct("count", "hour")))["hour"].alias("hours")
    sorted_sets = skew_join(exploded, counts, "hour").groupBy("set_id").agg(hours)
    sorted_sets, num_sets = materialize_and_count(sorted_sets, "sets")
    match_prob = metrics["crowd"] / num_sets if num_sets else 0
    selective_lengths = (k for k in _SIGNATURE_LENGTHS if num_sets * match_prob**k <= 1)
    return sorted_sets, next(selective_lengths, _SIGNATURE_LENGTHS[-1])


def _prefix_signatures(
    banded: DataFrame, other_size: Column, threshold: SimilarityThreshold, length: int
) -> DataFrame:
    """Generate one signature row per same-class combination of hours in each set's prefix.

    The prefix is long enough to match any similar set with at least `other_size` hours.
    """
    size, classes = col("size"), col("classes")
    prefix_length = (
        size - threshold.required_overlap(size, other_size) + (length - 1) * classes + 1
    )
    prefixes = banded.withColumn(
        "prefix", F.slice("hours", lit(1), prefix_length.cast("int"))
    )
    by_class = prefixes.withColumn("class", explode_range(0, classes - 1))
    class_hours = F.filter("prefix", lambda hour: pmod(hour, classes) == col("class"))
    hour_cols = [f"hour_{index}" for index in range(length)]
    df = by_class.select("summary", "first_size", class_hours.alias("peers"))
    df = df.withColumn(hour_cols[0], explode("peers"))
    for prev_col, next_col in pairwise(hour_cols):
        df = df.withColumn(next_col, explode("peers")).filter(
            f"{prev_col} < {next_col}"
        )
    return df.select("summary.*", xxhash64("first_size", *hour_cols).alias("signature"))


def _candidate_pairs(
    sets: DataFrame, threshold: SimilarityThreshold, length: int
) -> DataFrame:
    """Return distinct (set_a, set_b) candidates, a superset of the similar pairs."""
    words = [f"word_{index}" for index in range(_BITMAP_WORDS)]
    bitmap = [_bitmap_word(index).alias(name) for index, name in enumerate(words)]
    size = col("size")
    bands = ", ".join(f"struct{band}" for band in threshold.size_bands(length))
    banded = (
        sets.withColumn("size", F.size("hours").cast("bigint"))
        .withColumn("summary", struct("set_id", "size", *bitmap))
        .selectExpr("*", f"inline(array({bands})) AS (first_size, last_size, classes)")
        .filter("first_size <= size")
    )
    min_other_size = greatest("first_size", threshold.smallest_partner(size))
    smaller = _prefix_signatures(
        banded.filter("size <= last_size"), size, threshold, length
    )
    size_compatible = banded.filter(min_other_size <= col("last_size"))
    larger = _prefix_signatures(size_compatible, min_other_size, threshold, length)

    smaller, larger = (
        df.toDF(
            f"set_{side}", *[f"{name}_{side}" for name in ("size", *words)], "signature"
        )
        for df, side in ((smaller, "a"), (larger, "b"))
    )

    # Bitmap collisions can only hide differences, so this is a lower bound on the size of the
    # symmetric difference.
    min_diff = expr(" + ".join(f"bit_count({word}_a ^ {word}_b)" for word in words))
    size_a, size_b = col("size_a"), col("size_b")
    return (
        tiled_join(larger, smaller, "signature", spread_by="set_a")
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(size_a >= threshold.smallest_partner(size_b))
        .filter(
            size_a + size_b - min_diff >= 2 * threshold.required_overlap(size_a, size_b)
        )
        .select("set_a", "set_b")
        .distinct()
    )


def find_similar_sets(
    sets: DataFrame, threshold: SimilarityThreshold, signature_length: int | None = None
) -> DataFrame:
    """Return each similar pair of different sets once: set_a, set_b, shared_hours, either_hours.

    `sets` must have a unique set_id and an array of distinct `hours`, and is read several times.
    The signature length affects only performance, and by default is derived from hour frequencies.
    """
    sets, default_length = _sort_hours_by_frequency(sets)
    length = min(signature_length or default_length, threshold.min_shared)
    pairs = _candidate_pairs(sets, threshold, length)
    for side in "ab":
        hours = sets.selectExpr(f"set_id AS set_{side}", f"hours AS hours_{side}")
        pairs = skew_join(pairs, hours, f"set_{side}")
    shared = col("shared_hours")
    size_a = F.size("hours_a")
    size_b = F.size("hours_b")
    overlap = F.size(array_intersect("hours_a", "hours_b")).cast("bigint")
    return (
        pairs.withColumn("shared_hours", evaluate_once(overlap))
        .filter(shared >= threshold.required_overlap(size_a, size_b))
        .select(
            "set_a", "set_b", shared, (size_a + size_b - shared).alias("either_hours")
        )
    )

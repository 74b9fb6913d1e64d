"""Build pushdown filters from the time ranges a batch covers, to skip files in stored tables."""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linesift.functions.clock import HOURS_PER_DAY
from linesift.operators.joins import lookup_join
from linesift.storage.workspace import materialize_with_metrics

# Aggregate that collects the distinct calendar day numbers in the data, as input for `HourRanges`.
DISTINCT_DAYS_SQL = f"collect_set(floor(hour_no / {HOURS_PER_DAY}))"

MAX_RANGES = 32


class HourRanges:
    """Up to MAX_RANGES inclusive hour ranges covering the given days, split at the largest gaps.

    A single min-to-max range is not enough: one record from a switch with a bad clock would
    extend it over the entire history.
    """

    def __init__(self, day_numbers: Iterable[int]):
        days = sorted(day_numbers)
        gaps = [(end, start) for end, start in pairwise(days) if start > end + 1]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        )
        starts = days[:1] + [start for _, start in largest_gaps]
        ends = [end for end, _ in largest_gaps] + days[-1:]
        self.ranges = [
            (start * HOURS_PER_DAY, (end + 1) * HOURS_PER_DAY - 1)
            for start, end in zip(starts, ends)
        ]

    def overlap(self, start_col: str, end_col: str, margin: int = 0) -> Column:
        """Return whether [start_col, end_col] overlaps any range padded by `margin` hours."""
        predicates = [
            f"({end_col} >= {start - margin} AND {start_col} <= {end + margin})"
            for start, end in self.ranges
        ]
        return expr(" OR ".join(predicates) or "false")

    def contain(self, margin: int = 0) -> Column:
        """Return whether hour_no falls in any range padded by `margin` hours."""
        return self.overlap("hour_no", "hour_no", margin)


def materialize_with_filter(
    changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the materialized changes and a function that filters stored rows to the changed keys.

    The filter skips files from other days and, if the changes are small enough to broadcast,
    drops non-matching keys before any shuffle.
    """
    changes, metrics = materialize_with_metrics(
        changes, "changes", days=DISTINCT_DAYS_SQL, rows="count(*)"
    )

    def filter_affected_rows(stored: DataFrame) -> DataFrame:
        pruned = stored.filter(HourRanges(metrics["days"]).contain())
        return lookup_join(
            pruned, changes.select(*keys), list(keys), metrics["rows"], "left_semi"
        )

    return changes, filter_affected_rows

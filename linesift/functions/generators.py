"""Generator expressions. Each must be a top-level expression in a `select` or `withColumn`."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, sequence, stack


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return explode(lit(list(values)))


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row per integer from `first` to `last`, inclusive."""
    return explode(sequence(lit(first), lit(last)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into each filter, which would parse every
    record several times. A generator blocks that pushdown.
    """
    return stack(lit(1), expr)

"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 if no row in the group matches."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )

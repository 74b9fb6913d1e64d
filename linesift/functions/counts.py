"""Helpers to parse byte counts from dirty text, compare them and format them."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, regexp_replace, when

_SHORT_INTEGER = r"^\d{1,15}\z"
_DECIMAL_NUMBER = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def parse_count(text: Column) -> Column:
    """Parse decimal text as a finite double, returning null if it is invalid.

    A plain cast would also accept `NaN`, `Infinity`, hexadecimal floats and suffixes such as
    `15d`. Nearly all values are plain integers, which take a fast path.
    """
    number = text.try_cast("double")
    without_negative_zero = number + 0.0
    return when(
        text.rlike(_SHORT_INTEGER), text.try_cast("bigint").cast("double")
    ).when(
        text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf), without_negative_zero
    )


def byte_count(text: Column) -> Column:
    """Parse text as a byte count, defaulting to 0 if it cannot be parsed."""
    return coalesce(parse_count(text), lit(0.0))


def upload_ratio(upload: Column, download: Column) -> Column:
    """Divide upload by download, treating a download of exactly zero as one byte."""
    return upload / when(download == 0, 1.0).otherwise(download)


def exceeds_threshold(ratio: Column, threshold: Column | float) -> Column:
    """Check whether `ratio > threshold`. False for NaN, which Spark otherwise orders highest."""
    return nanvl(ratio, lit(-math.inf)) > threshold


def plain_decimal(number: Column) -> Column:
    """Format a double so it round-trips exactly, avoiding scientific notation for large counts."""
    fixed_point = number.try_cast("decimal(38,18)").cast("string")
    text = when(F.abs(number).between(1, 1e19), fixed_point).otherwise(
        number.cast("string")
    )
    return regexp_replace(text, r"(\.\d*[1-9])0+\z|\.0+\z", "$1")

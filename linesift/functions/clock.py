"""Zoneless time. Nothing here depends on `spark.sql.session.timeZone`.

Jobs carry a clock hour as `hour_no`, the number of hours since 1970-01-01. An integer is cheap
to group, sort and subtract, and it is turned back into a timestamp only for output.
"""

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    get,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    split,
    substring,
    timestamp_add,
    trunc,
    unix_date,
    upper,
    weekday,
    when,
)

from linesift.errors import InvalidInputError

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

MONTHS = (
    "January February March April May June July August September October November December"
).split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Supported strptime directives. Numeric ones with optional zero padding map to their full width.
_PADDED_WIDTHS = {"%m": 2, "%d": 2, "%j": 3, "%H": 2, "%I": 2, "%M": 2, "%S": 2}
_DIRECTIVE_PATTERNS = {
    "%Y": r"(?!0000)\d\d\d\d",
    "%y": r"\d\d",
    "%b": f"(?i){'|'.join(month[:3] for month in MONTHS)}",
    "%B": f"(?i){'|'.join(MONTHS)}",
    "%a": f"(?i){'|'.join(day[:3] for day in _WEEKDAYS)}",
    "%A": f"(?i){'|'.join(_WEEKDAYS)}",
    "%p": "(?i)AM|PM",
    "%f": r"\d{1,6}",
    "%z": r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d){1,2}",
}

# Directives whose values need conversion, not just reordering, to form an ISO timestamp.
_INDIRECT_DIRECTIVES = ["%y", "%b", "%B", "%j", "%I", "%p"]


class StartFormat(NamedTuple):
    """A strptime format translated to a regex and a replacement template that reorders its fields.

    The replacement yields an ISO string or, if `is_indirect`, a comma-separated field list for
    `assemble_start_timestamp`. Spark's built-in datetime patterns are only fast when constant
    across rows, and would parse times in the session time zone.
    """

    pattern: str
    template: str
    is_indirect: bool

    @classmethod
    def of(cls, date_format: str) -> "StartFormat":
        """Translate a strptime format. Zero padding is optional except in directly adjacent fields.

        Names are English and case-insensitive. Weekdays and UTC offsets must be well-formed but are
        ignored. Timestamps without a year never parse. Unsupported directives raise an error.
        """
        tokens = re.findall("%?.", date_format, re.DOTALL)
        fields = [
            token
            for token in tokens
            if token in _DIRECTIVE_PATTERNS or token in _PADDED_WIDTHS
        ]
        regex_parts = []
        for prev_token, token, next_token in zip(
            ["", *tokens], tokens, [*tokens[1:], ""]
        ):
            if token in _DIRECTIVE_PATTERNS:
                regex_parts.append(f"({_DIRECTIVE_PATTERNS[token]})")
            elif token in _PADDED_WIDTHS:
                extra_digit = (
                    r"\d" if prev_token in fields or next_token in fields else r"\d?"
                )
                regex_parts.append(rf"(\d{extra_digit * (_PADDED_WIDTHS[token] - 1)})")
            elif token == "%%" or not token.startswith("%"):
                regex_parts.append(re.escape(token[0]))
            else:
                raise InvalidInputError(
                    f"unsupported directive {token} in date format {date_format}"
                )

        def backref(directive: str, default: str = "") -> str:
            return f"${fields.index(directive) + 1}" if directive in fields else default

        fraction = f".{backref('%f')}" if "%f" in fields else ""
        template_parts = [
            backref("%Y"),
            backref("%m", "1"),
            backref("%d", "1"),
            backref("%H", "0"),
        ]
        template_parts.append(f"{backref('%M', '0')}:{backref('%S', '0')}{fraction}")
        # The catch-all matches other input with empty groups, so it cannot be parsed as ISO.
        pattern = rf"(?s)^(?:{''.join(regex_parts)}\z|.*)"
        if set(fields).isdisjoint(_INDIRECT_DIRECTIVES):
            return cls(pattern, "{}-{}-{} {}:{}".format(*template_parts), False)
        return cls(
            pattern,
            ",".join([*template_parts, *map(backref, _INDIRECT_DIRECTIVES)]),
            True,
        )


def assemble_start_timestamp(fields: Column) -> Column:
    """Build a timestamp from an indirect format's field array, or return null if it is invalid."""
    (
        year,
        month,
        day,
        hour,
        min_sec,
        short_year,
        month_abbr,
        month_name,
        year_day,
        hour12,
        am_pm,
    ) = (
        nullif(get(fields, index), lit(""))
        for index in range(5 + len(_INDIRECT_DIRECTIVES))
    )
    year_day = year_day.try_cast("int")
    hour12 = hour12.try_cast("int")
    year = coalesce(
        year.try_cast("int"), (short_year.try_cast("int") + 31) % 100 + 1969
    )
    month_key = lower(substring(coalesce(month_abbr, month_name), 1, 3))
    month_from_name = array_position(
        lit([month[:3].lower() for month in MONTHS]), month_key
    )
    month = coalesce(month_from_name.cast("string"), month)
    day = format_string("%04d-%s-%s", year, month, day).try_cast("date")

    ordinal_date = date_add(trunc(day, "year"), year_day - 1)
    day = when(year_day.isNull(), day).when(F.year(ordinal_date) == year, ordinal_date)
    pm_offset = when(upper(am_pm) == "PM", 12).otherwise(0)
    hour = when(hour12.isNull(), hour.try_cast("int"))
    hour = hour.when(hour12.between(1, 12), hour12 % 12 + pm_offset)
    iso_text = concat(
        day.cast("string"), lit(" "), hour.cast("string"), lit(":"), min_sec
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_start_timestamp(
    text: Column,
    pattern: Column | str,
    template: Column | str,
    is_indirect: bool = False,
) -> Column:
    """Parse text as `timestamp_ntz`, returning null unless the whole string is a valid datetime."""
    reordered = regexp_replace(text, pattern, template)
    if is_indirect:
        return assemble_start_timestamp(split(reordered, ","))
    return reordered.try_cast("timestamp_ntz")


def hour_number(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to whole hours since the epoch."""
    return unix_date(timestamp.cast("date")) * HOURS_PER_DAY + F.hour(timestamp)


def first_hour_of(day: date) -> int:
    """Return the start of a day in hours since the epoch."""
    return (day - date(1970, 1, 1)).days * HOURS_PER_DAY


def hour_start(hour_no: Column | str = "hour_no") -> Column:
    """Convert hours since the epoch to the timezone-naive timestamp at the start of that hour."""
    return timestamp_add("HOUR", hour_no, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def session_day() -> Column:
    """Return the date of the `hour_no` column."""
    return date_from_unix_date(floor(col("hour_no") / HOURS_PER_DAY).cast("int"))


def hour_of_day() -> Column:
    """Return the hour of day (0 to 23) of the `hour_no` column."""
    return pmod("hour_no", lit(HOURS_PER_DAY))


def week_day() -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7) of the `hour_no` column."""
    return weekday(session_day()) + 1


def is_night() -> Column:
    """Check whether `hour_no` falls in [00:00, 06:00)."""
    return hour_of_day() <= 5


def is_office_hour() -> Column:
    """Check whether `hour_no` falls in [09:00, 18:00) on any day of the week."""
    return hour_of_day().between(9, 17)


def is_weekend() -> Column:
    """Check whether `hour_no` falls on a Saturday or Sunday."""
    return week_day() >= 6


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timezone-naive timestamps, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")

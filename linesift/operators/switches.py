"""Switch attribute lookup: resolves a file's source switch and format dialect."""

import json
import re
from collections import Counter
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    from_json,
    inline_outer,
    lit,
    try_element_at,
)

from linesift.errors import InvalidInputError
from linesift.functions.clock import StartFormat
from linesift.functions.text import SESSION_FILE_PREFIX

# Switch attributes are network configuration and do not grow with traffic volume.
MAX_SWITCHES = 100_000

# Up to this many switches are looked up in a map literal, which is faster than a join.
MAX_INLINED_SWITCHES = 64

_TAG_FIELDS = (
    "psx_code string, id_psx bigint, delim string, date_format string, separator string, "
    "start_pattern string, start_template string"
)


def _start_aids(date_format: str) -> dict:
    """Return parsing options for a date format. Errors are deferred until a record uses it."""
    try:
        start_format = StartFormat.of(date_format)
    except InvalidInputError as error:
        return {"start_is_indirect": True, "start_error": str(error)}
    return dict(
        zip(("start_pattern", "start_template", "start_is_indirect"), start_format)
    )


class Switches:
    """Switch lookup built from a table with the columns psx_code, id_psx, delim and date_format.

    A switch is known if its code appears exactly once, in a row with no nulls.
    """

    def __init__(self, attributes: DataFrame):
        rows = [row.asDict() for row in attributes.take(MAX_SWITCHES + 1)]
        if len(rows) > MAX_SWITCHES:
            raise InvalidInputError(
                f"the switch attributes have more than {MAX_SWITCHES} rows"
            )
        code_counts = Counter(row["psx_code"] for row in rows if row["psx_code"])
        self._known = [
            row
            for row in rows
            if code_counts[row["psx_code"]] == 1 and None not in row.values()
        ]
        self.delimiters = sorted({row["delim"] for row in rows} - {None})
        self._prefixes = {SESSION_FILE_PREFIX + row["psx_code"] for row in self._known}
        formats = {row["date_format"] for row in rows} - {None}
        self._start_aids = {
            date_format: _start_aids(date_format) for date_format in formats
        }
        self.date_formats = sorted(
            f for f in formats if "start_error" not in self._start_aids[f]
        )

    def knows(self, file_name: str) -> bool:
        """Check whether the file name's prefix matches a known switch."""
        return "_".join(file_name.split("_")[:2]) in self._prefixes

    def tag(self, rows: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Enrich a batch or streaming DataFrame with switch attributes, looked up by file_name.

        Also adds file_prefix (the name up to the end of the switch code) and the regex columns for
        parsing the dialect: separator, start_pattern and start_template. start_is_indirect and
        start_error are added if any switch needs them. Rows from unknown switches are dropped, or
        kept with null attributes if `keep_unknown` is set.
        """
        prefixed = rows.withColumn(
            "file_prefix", expr("substring_index(file_name, '_', 2)")
        )
        if len(self._known) <= MAX_INLINED_SWITCHES:
            inline = inline_outer if keep_unknown else F.inline
            return prefixed.select(
                "*", inline(try_element_at(self._tags, "file_prefix"))
            )
        exploded_tags = rows.sparkSession.range(1).select(
            explode(self._tags).alias("file_prefix", "tag")
        )
        lookup = broadcast(exploded_tags.select("file_prefix", F.inline("tag")))
        return prefixed.join(lookup, "file_prefix", "left" if keep_unknown else "inner")

    @cached_property
    def _tags(self) -> Column:
        """Map literal from each known file prefix to a one-element array of switch attributes."""
        tags = {}
        for switch in self._known:
            parse_options = {"separator": re.escape(switch["delim"])}
            parse_options |= self._start_aids[switch["date_format"]]
            tags[SESSION_FILE_PREFIX + switch["psx_code"]] = [switch | parse_options]
        fields = _TAG_FIELDS
        if any(tag["start_is_indirect"] for [tag] in tags.values()):
            fields += ", start_is_indirect boolean, start_error string"
        return from_json(lit(json.dumps(tags)), f"map<string, array<struct<{fields}>>>")

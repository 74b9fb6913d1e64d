"""Column expressions for parsing file names and delimited lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    substr,
    when,
)

SESSION_FILE_PREFIX = "psx_"

_QUOTE = '"'
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'

# Matches from an opening quote or the previous escaped quote ("") to the next quote, which either
# starts an escaped pair or is the closing quote. The groups capture the text to keep.
_QUOTE_TO_DROP = r'(?:(?<=\n)"|\G(?<=""))([^"]*+)"("|[^\n]*+\n?)'


def switch_code(file_name: Column) -> Column:
    """Extract the switch code from `psx_<code>_...`, or null. File extensions are not stripped."""
    return nullif(
        regexp_extract(file_name, f"^{SESSION_FILE_PREFIX}([^_]*)", 1), lit("")
    )


def _delimited_field_pattern(sep_regex: Column) -> Column:
    """Build a regex that matches a delimiter and captures the whole next field as group 1."""
    field_prefix = rf'((?:"{_QUOTED_TEXT}"|(?!"))(?:(?!'
    return concat(sep_regex, lit(field_prefix), sep_regex, lit(").)*+)"))


def split_fields(line: Column, sep: Column, sep_regex: Column) -> Column:
    """Split a line into unquoted fields. `sep_regex` is the regex-escaped delimiter `sep`.

    Unlike `from_csv`, this takes the delimiter from a column, so one scan handles all CSV dialects.
    Only the few lines that contain a quote go through quote-aware regex parsing.
    """
    next_field_regex = concat(lit(r"(?s)\G"), _delimited_field_pattern(sep_regex))
    newline_delimited = regexp_replace(concat(sep, line), next_field_regex, lit("\n$1"))
    unquoted = regexp_replace(newline_delimited, _QUOTE_TO_DROP, "$1$2")
    unquoted_fields = split(substr(unquoted, lit(2)), "\n")
    return when(line.contains(_QUOTE), unquoted_fields).otherwise(
        split(line, sep_regex)
    )


def has_unclosed_quote(line: Column, sep: Column, sep_regex: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    line_regex = concat(
        lit("(?s)^(?:"), _delimited_field_pattern(sep_regex), lit(r")*+\z")
    )
    return line.contains(_QUOTE) & ~rlike(concat(sep, line), line_regex)

"""Parse raw session records into typed records and report why invalid ones are dropped."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, regexp_replace, split, when

from linesift.functions.clock import assemble_start_timestamp, parse_start_timestamp
from linesift.functions.counts import byte_count
from linesift.functions.generators import evaluate_once
from linesift.operators.switches import Switches

# Cleaned records that match on these columns are duplicates.
RECORD_DEDUP_KEY = [
    "id_session",
    "id_subscriber",
    "id_psx",
    "turn_on",
    "up_tx",
    "down_tx",
]
RECORD_SCHEMA = (
    "id_session bigint, id_subscriber bigint, id_psx bigint, turn_on timestamp_ntz, "
    "up_tx double, down_tx double"
)


# Cached: every job and micro-batch needs these expressions, and building them takes many JVM calls.
@cache
def _start_timestamp() -> Column:
    start = parse_start_timestamp(
        col("start_session"), col("start_pattern"), col("start_template")
    )
    return evaluate_once(start)


@cache
def _byte_counts() -> dict[str, Column]:
    return {name: byte_count(col(name)) for name in ("up_tx", "down_tx")}


def with_start_timestamp(tagged_records: DataFrame) -> DataFrame:
    """Add turn_on by parsing start_session in its switch's format, or null if unparseable."""
    if "start_is_indirect" not in tagged_records.columns:
        return tagged_records.withColumn("turn_on", _start_timestamp())
    normalized = regexp_replace(
        "start_session", col("start_pattern"), col("start_template")
    )
    error = col("start_error")
    fields = col("start_fields")
    normalized = when(error.isNull(), normalized).otherwise(raise_error(error))
    start = when(col("start_is_indirect"), assemble_start_timestamp(fields))
    start = start.otherwise(fields[0].try_cast("timestamp_ntz"))
    with_fields = tagged_records.withColumn(
        "start_fields", evaluate_once(split(normalized, ","))
    )
    return with_fields.withColumn("turn_on", evaluate_once(start)).drop("start_fields")


def with_byte_counts(records: DataFrame) -> DataFrame:
    """Parse up_tx and down_tx as numbers, defaulting to 0 for unparseable values."""
    return records.withColumns(_byte_counts())


def clean_tagged_records(
    tagged_records: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean records already tagged with a known switch, passing through the columns in `keep`.

    A valid record has a session ID, a subscriber ID and a parseable start time. Unparseable byte
    counts become 0. Duplicates are not removed.
    """
    with_ids = tagged_records.filter(
        "id_session IS NOT NULL AND id_subscriber IS NOT NULL"
    )
    valid_records = with_start_timestamp(with_ids).filter("turn_on IS NOT NULL")
    parsed_records = with_byte_counts(valid_records)
    return parsed_records.selectExpr(
        *RECORD_DEDUP_KEY, "up_tx + down_tx AS traffic", *keep
    )


def clean_records(records: DataFrame, switches: Switches) -> DataFrame:
    """Return the valid records from a table or stream, keeping file_name and received_at."""
    return clean_tagged_records(
        switches.tag(records), keep=["file_name", "received_at"]
    )


def _drop_reason() -> Column:
    return (
        when(col("id_psx").isNull(), "unknown_switch")
        .when(col("id_session").isNull(), "null_session")
        .when(col("id_subscriber").isNull(), "null_subscriber")
        .when(col("turn_on").isNull(), "bad_start")
    )


def tag_drop_reasons(records: DataFrame, switches: Switches) -> DataFrame:
    """Tag each raw record with its switch, start time and drop reason (null if valid)."""
    tagged_records = switches.tag(records, keep_unknown=True)
    return with_start_timestamp(tagged_records).withColumn("reason", _drop_reason())

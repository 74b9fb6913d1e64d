"""Data quality checks for rejected records, zeroed byte counts, duplicates and key violations."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from linesift.functions.aggregates import sum_columns
from linesift.functions.counts import parse_count
from linesift.functions.text import switch_code
from linesift.operators.cleaning import RECORD_DEDUP_KEY, tag_drop_reasons
from linesift.operators.rollup import SESSION_HOUR, select_session_hours, with_hour
from linesift.operators.switches import Switches
from linesift.rules import DEFAULT_RULE, Rule
from linesift.sources.tables import Tables
from linesift.storage.workspace import output_folder, write_output

# Primary key of each dimension table.
DIMENSION_KEYS = {
    "psx_attrs": "psx_code",
    "subscribers": "id_subscriber",
    "client_accounts": "uid",
    "tariff_plans": "id_plan",
    "physical_clients": "uid",
    "company_clients": "uid",
}

# Cross-table checks. Each entry holds the table, the column, the reference table, the join type
# that selects the violations, and the issue label.
_CROSS_CHECKS = (
    ("subscribers", "uid", "client_accounts", "left_anti", "unknown_client"),
    ("physical_clients", "uid", "client_accounts", "left_anti", "unknown_client"),
    ("company_clients", "uid", "client_accounts", "left_anti", "unknown_client"),
    ("client_accounts", "id_plan", "tariff_plans", "left_anti", "unknown_plan"),
    ("physical_clients", "uid", "company_clients", "left_semi", "both_types"),
)


def find_rejected_records(records: DataFrame, switches: Switches) -> DataFrame:
    """Return the raw records rejected by cleaning, unchanged, with the first matching reason."""
    rejected = tag_drop_reasons(records, switches).filter("reason IS NOT NULL")
    return rejected.select(*records.columns, "reason")


def quarantine_session_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected records and their rejection reasons to `quarantine`, and return them."""
    tables = Tables(spark, data_dir)
    rejected = find_rejected_records(tables["session_records"], tables.switches)
    return write_output(
        rejected, output_folder(spark, output_dir, "quarantine"), "quarantine"
    )


def count_record_defects(records: DataFrame, switches: Switches) -> DataFrame:
    """Count records by defect for each known or unknown switch code.

    A record can have several defects. File names with no code are grouped under the empty string.
    Unknown switches have no date format to validate against, so their `bad_starts` is null.
    """
    tagged = tag_drop_reasons(records, switches).withColumns(
        {"up": parse_count(col("up_tx")), "down": parse_count(col("down_tx"))}
    )
    conditions = {
        "records": "true",
        "null_sessions": "id_session IS NULL",
        "null_subscribers": "id_subscriber IS NULL",
        "bad_starts": "turn_on IS NULL",
        "bad_counts": "up IS NULL OR down IS NULL",
        "negative_counts": "up < 0 OR down < 0",
        "kept": "reason IS NULL",
    }
    by_prefix = tagged.groupBy("file_prefix", "id_psx").agg(
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    psx_code = coalesce(switch_code(col("file_prefix")), lit(""))
    by_code = by_prefix.groupBy(psx_code.alias("psx_code"), "id_psx").agg(
        *sum_columns(*conditions)
    )
    return by_code.withColumn(
        "bad_starts", expr("if(id_psx IS NULL, NULL, bad_starts)")
    )


def switch_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per switch code, the records that cleaning rejects or silently zero-fills."""
    tables = Tables(spark, data_dir)
    return count_record_defects(tables["session_records"], tables.switches)


def find_key_violations(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count violating rows by table, issue and key value for the tables in `DIMENSION_KEYS`."""

    def count_by_value(table: str, column: str) -> DataFrame:
        return dimensions[table].groupBy(col(column).alias("value")).count()

    def format_issues(violations: DataFrame, table: str, issue: Column) -> DataFrame:
        return violations.select(
            lit(table).alias("table_name"),
            issue.alias("issue"),
            expr("coalesce(string(value), '') AS key_text"),
            col("count").alias("row_count"),
        )

    key_issue = expr("if(value IS NULL, 'null_key', 'repeated_key')")
    issues = [
        format_issues(
            count_by_value(table, key).filter("value IS NULL OR count > 1"),
            table,
            key_issue,
        )
        for table, key in DIMENSION_KEYS.items()
    ]
    for table, column, ref_table, join_type, issue in _CROSS_CHECKS:
        non_null = count_by_value(table, column).filter("value IS NOT NULL")
        violations = non_null.join(
            count_by_value(ref_table, column), "value", join_type
        )
        issues.append(format_issues(violations, table, lit(issue)))
    return reduce(DataFrame.unionByName, issues)


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and orphaned keys that cause join fan-out or missing report rows.

    The issue is 'null_key', 'repeated_key', 'unknown_client', 'unknown_plan', or 'both_types' for a
    client that is listed as both an individual and a company.
    """
    tables = Tables(spark, data_dir)
    return find_key_violations({name: tables[name] for name in DIMENSION_KEYS})


def compute_duplicate_impact(
    clean_records: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """The session-hours that hold copies of a record, scored with and without the copies."""
    occurrences = col("count")
    deduplicated = with_hour(clean_records.groupBy(RECORD_DEDUP_KEY).count())
    session_hours = deduplicated.groupBy(SESSION_HOUR).agg(
        F.sum(occurrences).alias("records"),
        F.sum(occurrences * col("up_tx")).alias("repeated_up"),
        F.sum(occurrences * col("down_tx")).alias("repeated_down"),
        count("*").alias("distinct_records"),
        *sum_columns("up_tx", "down_tx"),
    )
    return select_session_hours(
        session_hours.filter("records > distinct_records"),
        "records",
        expr("repeated_up + repeated_down AS traffic"),
        rule.flags(col("repeated_up"), col("repeated_down")).alias("hacked"),
        "distinct_records",
        expr("up_tx + down_tx AS distinct_traffic"),
        rule.flags().alias("distinct_hacked"),
    )


def repeated_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where duplicates inflate traffic or change a flag. Records are duplicates if their
    ids, switch, start time and byte counts match, regardless of source file."""
    return compute_duplicate_impact(Tables(spark, data_dir).clean_records())

"""Read tariff plans from JSON laid out as records, column arrays or index maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    exists,
    from_json,
    inline,
    map_contains_key,
    map_values,
    map_zip_with,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from linesift.errors import InvalidInputError
from linesift.storage.formats import require_path, try_cast_text
from linesift.storage.paths import SharedPath


def _plan_struct(plan_id: Column, enabled: Column) -> Column:
    return struct(
        try_cast_text(plan_id, "bigint").alias("id_plan"),
        try_cast_text(enabled, "boolean").alias("enabled"),
    )


def _from_records(document: Column) -> Column:
    """`[{"Id": 1, "Enabled": true}, ...]`"""
    records = from_json(document, "array<map<string,string>>")
    has_fields = exists(
        records, lambda record: map_contains_key(record, "Id")
    ) & exists(records, lambda record: map_contains_key(record, "Enabled"))
    matches_layout = document.rlike(r"^\s*\[") & (has_fields | (size(records) == 0))
    return when(
        matches_layout,
        transform(
            records, lambda record: _plan_struct(record["Id"], record["Enabled"])
        ),
    )


def _from_columns(document: Column) -> Column:
    """Parse the layout `{"Id": [1, ...], "Enabled": [true, ...]}`."""
    arrays = from_json(document, "Id array<string>, Enabled array<string>")
    matches_layout = array_size(arrays["Id"]) == array_size(arrays["Enabled"])
    return when(matches_layout, zip_with(arrays["Id"], arrays["Enabled"], _plan_struct))


def _from_index_maps(document: Column) -> Column:
    """Parse the layout `{"Id": {"0": 1, ...}, "Enabled": {"0": true, ...}}`."""
    maps = from_json(document, "Id map<string,string>, Enabled map<string,string>")
    plans_by_index = map_zip_with(
        maps["Id"],
        maps["Enabled"],
        lambda _, plan_id, enabled: _plan_struct(plan_id, enabled),
    )
    return map_values(plans_by_index)


def read_plan_catalog(path: SharedPath) -> DataFrame:
    """Read id_plan and enabled for every plan in a JSON file, keeping nulls and duplicates.

    The layout is detected from the content. Unsupported layouts are rejected explicitly, because
    Spark's JSON reader would turn such a document into a single row of nulls.
    """
    text = path.spark.read.text(require_path(path), wholetext=True)
    document = regexp_replace("value", "^\ufeff", "")
    parsers = (_from_records, _from_columns, _from_index_maps)
    parsed = text.select(
        coalesce(*[parser(document) for parser in parsers]).alias("plans")
    )
    if parsed.dropna().isEmpty():
        raise InvalidInputError(
            f"{path} has an unknown layout: expected the fields Id and Enabled as a list of "
            "records, as parallel lists or as maps from row index to value"
        )
    return parsed.select(inline("plans"))

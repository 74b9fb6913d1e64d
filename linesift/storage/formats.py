"""CSV and Parquet I/O with schema validation: columns are selected by name, renamed and cast."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from linesift.errors import InvalidInputError, MissingInputError
from linesift.storage.paths import SharedPath

# Maps each source column name to its target name and data type.
ColumnMap = Mapping[str, tuple[str, str]]

# Escape quotes by doubling them (RFC 4180). Preserve whitespace: the switch attributes store a tab
# as a delimiter value, and client IDs are compared exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema, which Spark optimizes out of plans."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def require_path(path: SharedPath, description: str = "required file") -> str:
    """Return the glob-escaped path, raising `MissingInputError` if it does not exist."""
    if not path.exists():
        raise MissingInputError(f"{description} not found: {path}")
    return path.as_pattern()


def try_cast_text(value: Column, data_type: str) -> Column:
    """Cast a string column to the given type, returning null for invalid values.

    Integers may end in `.0`, which is how many tools export an ID column containing nulls.
    """
    if data_type == "bigint":
        value = regexp_replace(value, r"\.0*\z", "")
    return value.try_cast(data_type)


def conform_schema(
    df: DataFrame,
    columns: ColumnMap,
    source: SharedPath,
    optional: Collection[str] = (),
) -> DataFrame:
    """Select, rename and cast the given columns, raising if a required column is missing."""
    dtypes = dict(df.dtypes)
    missing = [name for name in columns if name not in dtypes and name not in optional]
    if missing:
        raise InvalidInputError(
            f"{source} lacks the columns {missing}; it has {list(dtypes)}"
        )

    present = {name: target for name, target in columns.items() if name in dtypes}
    for name, (_, dtype) in present.items():
        if dtypes[name] == "string" and dtype != "string":
            df = df.withColumn(name, try_cast_text(col(name), dtype))
    return df.selectExpr(
        *[
            f"try_cast({name} AS {dtype}) AS {alias}"
            for name, (alias, dtype) in present.items()
        ]
    )


def read_parquet(
    path: SharedPath, columns: ColumnMap, optional: Collection[str] = ()
) -> DataFrame:
    """Read the given columns from a Parquet file or folder."""
    return conform_schema(
        path.spark.read.parquet(require_path(path)), columns, path, optional
    )


def read_csv(
    path: SharedPath,
    columns: ColumnMap,
    optional: Collection[str] = (),
    header: Sequence[str] = (),
) -> DataFrame:
    """Read the given columns from a CSV file or folder.

    An empty field is read as null and `""` as an empty string. For files written by `write_csv`,
    pass `header` to skip header inference and allow multiline quoted values. Other files are read
    line by line so that large files can be split across tasks.
    """
    reader = path.spark.read.options(
        **_CSV_OPTIONS, nullValue="\0", multiLine=bool(header)
    )
    if header:
        reader = reader.schema(", ".join(f"`{name}` string" for name in header))
    return conform_schema(reader.csv(require_path(path)), columns, path, optional)


def write_csv(df: DataFrame, path: SharedPath, mode: str = "error") -> None:
    """Write a folder of CSV part files whose values round-trip through `read_csv`."""
    df.write.options(**_CSV_OPTIONS).mode(mode).csv(str(path))

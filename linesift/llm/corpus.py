"""Corpus table schemas, plus helpers for selecting document text and filtering by row key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from linesift.storage.formats import read_parquet
from linesift.storage.paths import SharedPath

TABLE_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

# Composite key that distinguishes rows even if one id was wrongly assigned to several texts.
ROW_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus file or directory `<name>.parquet` and validate its schema."""
    columns = {
        column: (column, data_type) for column, data_type in TABLE_COLUMNS[name].items()
    }
    return read_parquet(SharedPath(spark, data_dir) / f"{name}.parquet", columns)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def select_with_row_key(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select each document's `ROW_KEY` followed by the given columns."""
    return documents.select(doc_id(), _text_hash(), *columns)


def filter_by_row_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unmodified document row per `ROW_KEY` in `keys`. Null ids never match."""
    deduped_df = select_with_row_key(
        documents, struct("*").alias("row")
    ).dropDuplicates(ROW_KEY)
    return deduped_df.join(keys.select(ROW_KEY), ROW_KEY, "left_semi").select("row.*")

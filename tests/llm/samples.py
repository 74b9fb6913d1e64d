"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash key size count digest spans start votes bucket member recipe stratum copies "
    "kept header language hits has_digit id"
).split()


def documents(spark, rows: list[tuple], add_conflicts: bool = True) -> DataFrame:
    """Build documents from (doc_id, text[, lang, source]), with conflicting columns by default."""
    rows = [(*row, None, None)[:4] for row in rows]
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.table(
        [[row[i] for row in rows] for i in range(4)], schema=pa.schema(types)
    )
    df = spark.createDataFrame(table).repartition(3)
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMN_NAMES if add_conflicts}
    )


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    data = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*data.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count: int) -> list[str]:
    """Generate random words; different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefgé", k=rng.randint(2, 11))) for _ in range(count)
    ]


def prose(seed, count: int) -> str:
    """Return `random_words` joined with spaces."""
    return " ".join(random_words(seed, count))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

"""Read client types (person or company). Both source files are optional."""

import logging
import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linesift.errors import InvalidInputError
from linesift.storage.formats import conform_schema, empty_dataframe
from linesift.storage.paths import SharedPath

logger = logging.getLogger(__name__)

PERSON = "P"
COMPANY = "C"

# Candidate file names for each client type in a dataset folder, in order of preference.
TYPE_FILES = {
    PERSON: ("physical.parquet", "phisical.parquet"),
    COMPANY: ("company.parquet",),
}

# Spark error messages that indicate bad file contents rather than a cluster failure.
_CORRUPT_FILE_PATTERN = re.compile(
    "UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE_FOOTER|DATATYPE_MISMATCH|DATA_TYPE_MISMATCH"
    "|is not a Parquet file|ParquetDecodingException|can not read class|FAILED_TO_UNCOMPRESS"
)


def union_client_types(
    spark: SparkSession, clients_by_type: dict[str, DataFrame]
) -> DataFrame:
    """Union zero or more client DataFrames into (uid, type) rows, keeping duplicates."""
    dfs = [
        uids.withColumn("type", lit(type_code))
        for type_code, uids in clients_by_type.items()
    ]
    return reduce(
        DataFrame.unionByName, dfs, empty_dataframe(spark, "uid string, type string")
    )


def _read_uids(path: SharedPath) -> DataFrame:
    """Read client ids from a type file, forcing a full scan to fail fast on corrupt data."""
    df = path.spark.read.parquet(path.as_pattern())
    uids = conform_schema(
        df, {"UID" if "UID" in df.columns else "Id": ("uid", "string")}, path
    )
    uids.write.format("noop").mode("append").save()
    return uids


def read_client_types(folder: SharedPath) -> DataFrame:
    """Read (uid, type) rows from the client type files in a folder.

    A missing or corrupt file is logged and skipped; the other file is still used. Any other
    error fails the job, because continuing would assign clients the wrong type.
    """
    clients_by_type = {}
    for client_type, names in TYPE_FILES.items():
        path = next((folder / name for name in names if (folder / name).exists()), None)
        if path is None:
            logger.warning(
                "no %s in %s; going on without it", " or ".join(names), folder
            )
            continue
        try:
            clients_by_type[client_type] = _read_uids(path)
        except (InvalidInputError, PySparkException, Py4JJavaError) as error:
            if not isinstance(
                error, InvalidInputError
            ) and not _CORRUPT_FILE_PATTERN.search(str(error)):
                raise
            logger.warning("cannot read %s; going on without it: %.300s", path, error)
    return union_client_types(folder.spark, clients_by_type)

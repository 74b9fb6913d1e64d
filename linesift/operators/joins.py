"""Joins for skewed data, where a hot key such as a shared gateway has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from linesift.functions.generators import explode_range
from linesift.storage.workspace import materialize_and_count

# Assumes rows of up to about 100 bytes, which caps a broadcast at roughly 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

ROWS_PER_TILE = 500


def _normalize_join_key(key: str, left: DataFrame, right: DataFrame) -> Column:
    """Normalize the join key so that values that compare equal hash the same on both sides."""
    types = [df.schema[key].dataType for df in (left, right)]
    if types[0].simpleString() == types[1].simpleString():
        return col(key)
    if all(isinstance(data_type, NumericType) for data_type in types):
        return col(key).cast(
            left.select(key).union(right.select(key)).schema[key].dataType
        )
    return lit(0)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can broadcast or split by runtime size.

    Spark splits a hot key across tasks only if both inputs come directly from the join's own
    shuffles and no downstream operator relies on the join's partitioning. An aggregation on the
    same key, before or after the join, would silently prevent that. Adding a hash of the key to
    the join keys gives the join a partitioning that no other operator can reuse. The skewed side
    must be on the left unless the join is inner.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*[_normalize_join_key(key, left, right) for key in keys])
    hashed_left, hashed_right = (
        df.withColumn("key_hash", key_hash) for df in (left, right)
    )
    return hashed_left.join(hashed_right, [*keys, "key_hash"], how).drop("key_hash")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    right_count: int,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow table of known row count, broadcasting it if small, else using `skew_join`.

    AQE would pick the same strategy, but only after shuffling the left side.
    """
    if right_count <= MAX_BROADCAST_ROWS:
        return left.join(broadcast(right), on, how)
    return skew_join(left, right, on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread_by: Column,
    num_salts: int,
    how: str = "inner",
) -> DataFrame:
    """Equi-join by salting left rows into `num_salts` buckets and replicating right rows to each.

    Intended for stateful streaming queries, where AQE is not available to split hot keys.
    """
    salted_left = left.withColumn("salt", pmod(F.hash(spread_by), lit(num_salts)))
    replicated_right = right.withColumn("salt", explode_range(0, num_salts - 1))
    return salted_left.join(replicated_right, [on, "salt"], how).drop("salt")


def tiled_join(left: DataFrame, right: DataFrame, on: str, spread_by: str) -> DataFrame:
    """Run a many-to-many inner equi-join where keys can be skewed on both sides.

    AQE only considers input size and cannot predict the fan-out of such keys. Each hot key's right
    rows are therefore hashed into tiles on the `spread_by` column, and its left rows are
    replicated to every tile. The right side is read twice.
    """
    tile_counts = right.groupBy(on).agg(ceil(count("*") / ROWS_PER_TILE).alias("tiles"))
    hot_keys, hot_key_count = materialize_and_count(
        tile_counts.filter("tiles > 1"), "crowded-keys"
    )
    keys = [on]
    if hot_key_count:
        left, right = (
            lookup_join(df, hot_keys, on, hot_key_count, "left") for df in (left, right)
        )
        num_tiles = coalesce("tiles", lit(1))
        left = left.withColumn("tile", explode_range(0, num_tiles - 1)).drop("tiles")
        right = right.withColumn("tile", pmod(xxhash64(spread_by), num_tiles)).drop(
            "tiles"
        )
        keys.append("tile")
    return left.join(right.hint("merge"), keys).drop("tile")

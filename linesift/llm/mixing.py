"""Mixes sources to target weights using balanced sampling.

If a source's target is 2.3 times its size, each of its documents is emitted twice, plus a third
time with probability 0.3. The extra copies are sampled with the cube method, so the source's token
and document counts both match their expected values, up to the last few sampling decisions.

Each source is hash-partitioned into blocks of bounded size. Units left undecided by the flight
phase are merged into fewer blocks until one block remains for the landing phase. No task ever holds
all of a large source.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linesift.llm.corpus import doc_id
from linesift.llm.cube import RESERVE_UNITS, run_flight_phase, run_landing_phase
from linesift.operators.joins import lookup_join
from linesift.storage.workspace import materialize, materialize_with_metrics

BLOCK_ROWS = 4096

# A (source, weight) DataFrame, or a function that builds one from the distinct sources.
Weights = DataFrame | Callable[[DataFrame], DataFrame]

_ROW_NUMBER_BITS = 33
_UNIT_KEY = ["doc_id", "stratum", "size"]


def word_count(column: str = "text") -> Column:
    """Counts words separated by ASCII whitespace. Returns 0 for null."""
    num_words = regexp_count(col(column).cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0))


def cyclic_weights(
    sources: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assigns weights round-robin from `cycle` to sources sorted by code point, nulls last."""
    ordered = sources.select("source").orderBy(asc_nulls_last("source"))
    numbered = materialize(
        ordered.withColumn("serial", monotonically_increasing_id()), "sources"
    )
    partition_id = shiftright("serial", _ROW_NUMBER_BITS)
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    row_index = lit(list(offsets))[partition_id] + col("serial") % (
        1 << _ROW_NUMBER_BITS
    )
    return numbered.select(
        "source", lit(list(cycle))[row_index % len(cycle)].alias("weight")
    )


def _stratum() -> Column:
    """Wraps the source in an array to form a null-safe join key."""
    return array(col("source").cast("string")).alias("stratum")


def _units(
    documents: DataFrame, size: Column | None, *extra_columns: Column
) -> DataFrame:
    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    return documents.select(doc_id(), _stratum(), size.alias("size"), *extra_columns)


def _with_target_sizes(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocates the budget by weight, redistributing any excess over a source's cap."""
    max_size = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = max_size <= col("weight") * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_size)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(max_size, col("weight") * scale))
        scale = next_scale


def _sample_block(block: pa.Table, seed: int) -> pa.Table:
    """Runs the flight phase on a block, then the landing phase if its source has only one block."""
    block = block.sort_by(
        [("size", "descending"), ("draw", "ascending"), ("chance", "ascending")]
    )
    probs = block["chance"].to_numpy().copy()
    sizes = block["size"].to_numpy().astype(float)
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([seed, num_blocks, block["draw"][0].as_py() % 2**64])
    run_flight_phase(probs, sizes, rng)
    if num_blocks == 1:
        run_landing_phase(probs, sizes, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )


def _draw_balanced_sample(
    units: DataFrame, max_blocks: int, block_rows: int, seed: int
) -> DataFrame:
    """Resolves every `chance` to 0 or 1. `blocks` holds the block count of each unit's source."""
    fan_in = max(2, block_rows // RESERVE_UNITS)
    schema = units.schema.toNullable()
    decided = []
    while True:
        grouped = units.withColumn("block", pmod("draw", "blocks")).groupBy(
            "stratum", "block"
        )
        units = grouped.applyInArrow(
            lambda table: _sample_block(table.drop_columns("block"), seed), schema
        )
        if max_blocks <= 1:
            return reduce(DataFrame.unionByName, decided, units)
        units = materialize(units, "flight")
        decided.append(units.filter("chance IN (0, 1)"))
        units = units.filter("chance NOT IN (0, 1)")
        units = units.withColumn("blocks", ceil(col("blocks") / fan_in))
        max_blocks = math.ceil(max_blocks / fan_in)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Returns one row per document: doc_id, size, source_size, target, taken, source and copies.

    A budget of `share` times the corpus size is allocated to sources by weight, with each capped at
    `max_repeats` times its own size. `size` defaults to the word count, and `taken` is size times
    copies. The result depends only on the rows and the seed, not on row order or partitioning.

    Null or negative sizes count as 0, and null is treated as a separate source. Sources with no
    positive weight or with zero total size contribute nothing. Multiple weights for one source are
    summed. Duplicate rows and rows with a null id are sampled like any other row.
    """
    units = materialize(_units(documents, size), "sizes")
    sources = units.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / block_rows).alias("blocks"),
    )
    if not isinstance(weights, DataFrame):
        weights = weights(sources.select(col("stratum")[0].alias("source")))
    weights = weights.select(_stratum(), col("weight").cast("double"))
    weights = weights.filter("weight > 0 AND weight < double('Infinity')")
    weights = weights.groupBy("stratum").agg(F.sum("weight").alias("weight"))
    sources, metrics = materialize_with_metrics(
        sources.join(weights, "stratum", "left").fillna({"weight": 0.0}),
        "source-sizes",
        count="count(*)",
        size="coalesce(sum(source_size), 0)",
        blocks="coalesce(max(blocks), 1)",
    )
    sources = _with_target_sizes(sources, share * metrics["size"], max_repeats).drop(
        "weight"
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    units = lookup_join(units, sources, "stratum", metrics["count"]).withColumns(
        {"chance": sampling_rate % 1, "draw": xxhash64(lit(seed), *_UNIT_KEY)}
    )
    sampled = _draw_balanced_sample(
        _salt_duplicates(units), metrics["blocks"], block_rows, seed
    )
    copies = floor(sampling_rate) + col("chance").cast("bigint")
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * copies).alias("taken"),
        col("stratum")[0].alias("source"),
        copies.alias("copies"),
    )


def _salt_duplicates(units: DataFrame) -> DataFrame:
    """Salts the `draw` hash so that duplicate rows are spread across blocks."""
    counted = units.groupBy(units.columns).agg(count("*").alias("equal"))
    numbered = _replicate_rows(counted, "equal")
    return numbered.withColumn("draw", xxhash64("draw", "repeat")).select(units.columns)


def _replicate_rows(
    df: DataFrame, count_column: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeats rows `count_column` times, indexed by `repeat`, in chunks to avoid a large array."""
    last_index = col(count_column) - 1
    df = df.filter(last_index >= 0)
    df = df.withColumn("repeat", explode(sequence(lit(0), last_index, lit(chunk_size))))
    chunk_indices = sequence(
        "repeat", least(col("repeat") + chunk_size - 1, last_index)
    )
    return df.withColumn("repeat", explode(chunk_indices))


def mix_documents(
    documents: DataFrame, weights: Weights, size: Column | None = None, **options
) -> DataFrame:
    """Replicates each document according to `plan_mix`, preserving its columns and id.

    Rows with a null id are dropped first. Among rows with the same id, source and size, a single
    row is used for all of their copies.
    """
    documents = documents.filter("doc_id IS NOT NULL")
    plan = plan_mix(documents, weights, size, **options).withColumn(
        "stratum", _stratum()
    )
    copy_counts = plan.groupBy(_UNIT_KEY).agg(F.sum("copies").alias("copies"))
    deduplicated = _units(documents, size, struct("*").alias("row")).dropDuplicates(
        _UNIT_KEY
    )
    return _replicate_rows(deduplicated.join(copy_counts, _UNIT_KEY), "copies").select(
        "row.*"
    )

"""Near-duplicate detection using the weighted Jaccard similarity of bags of word shingles.

1. Compute a BagMinHash signature for each text, and deduplicate identical bags to one member.
2. Bucket members by signature band. A bucket's pivot is its member with the most collisions, and
   buckets with the same pivot form a candidate group. Each text is therefore shuffled about once
   rather than once per band, and every candidate pair falls within a group.
3. Split groups into tiles of bounded size, each including the pivot. A task computes the exact bag
   intersections within a tile and returns only connected components, never the individual pairs.
4. In a group with several tiles, members not yet connected to the pivot (flagged `stray`) may have
   a match in another tile. Similar bags share one of their rarest shingles (prefix filtering; Xiao
   et al., 2008), so these unresolved members are placed in new, smaller groups by those shingles
   and compared against every tile of those groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from linesift.functions.generators import explode_range
from linesift.llm.arrays import expand_runs, hash_ngrams, slice_batches
from linesift.llm.bag_minhash import (
    ShingleBags,
    split_bags,
    build_shingle_bags,
    compute_signatures,
)
from linesift.llm.corpus import filter_by_row_keys, select_with_row_key, sanitize_text
from linesift.operators.graph import components
from linesift.operators.joins import skew_join
from linesift.storage.workspace import (
    materialize,
    materialize_and_count,
    eager_shuffle_cleanup,
)

# Each member counts as at least this many shingles, which also bounds the members per tile.
_MIN_MEMBER_LOAD = 1024
_COLUMN_BATCH_SIZE = 4096
_FREQUENCY_SKETCH_SIZE = 1 << 20
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and candidate search parameters.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With
    the defaults, that is 5 in 100,000 at the threshold and 2 in 10 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_shingles: int = 1 << 19


def _minhash_texts(
    batches: Iterator[pa.RecordBatch], settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        bags = build_shingle_bags(batch["text"], settings.shingle_words)
        signatures = (
            compute_signatures(bags, settings.bands * settings.band_size)
            .view(np.uint64)
            .ravel()
        )
        buckets = hash_ngrams(signatures, settings.band_size)[:: settings.band_size]
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * settings.bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "bag": [xxh3_128_digest(bag.tobytes()) for bag in split_bags(bags)],
                "shingles": np.diff(bags.offsets),
                "buckets": pa.ListArray.from_arrays(offsets, buckets.astype(np.int64)),
            }
        )


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Pairs each candidate group's pivot with every member of the group, including itself.

    Each entry holds a member, its shingle count, a bucket and that bucket's size in `count`.
    """
    members = entries.filter("count > 1").groupBy("member", "shingles")
    members = members.agg(
        F.sum("count").alias("mates"), collect_list("bucket").alias("bucket")
    )
    entries = materialize(members, "shared-buckets").withColumn(
        "bucket", explode("bucket")
    )
    pivot = F.max(struct("mates", "member"))["member"].alias("pivot")
    groups = skew_join(entries, entries.groupBy("bucket").agg(pivot), "bucket")
    return groups.select("pivot", "member", "shingles").distinct()


def _pairwise_intersection_sizes(bags: ShingleBags) -> np.ndarray:
    """Computes the intersection size of every pair of bags using incidence matrix products."""
    sizes = np.diff(bags.offsets)
    tokens = bags.tokens()
    order = np.argsort(tokens)
    is_repeat = np.append(False, np.diff(tokens[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    rows = bags.owners()[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)))
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _link_tile_members(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Returns each matched member with `hub`, the representative of its connected component."""
    members = tile["member"].to_numpy()
    overlaps = _pairwise_intersection_sizes(
        build_shingle_bags(tile["text"].combine_chunks(), settings.shingle_words)
    )
    sizes = overlaps.diagonal()
    linked = overlaps / (sizes + sizes[:, None] - overlaps) >= settings.threshold

    labels = np.arange(len(members))
    while not np.array_equal(
        min_labels := np.where(linked, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    has_match = linked.sum(axis=1) > 1
    return pa.table({"member": members[has_match], "hub": members[labels[has_match]]})


def _link_tiles(tiles: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    grouped = tiles.select("pivot", "tile", "member", "text").groupBy("pivot", "tile")
    links = grouped.applyInArrow(
        lambda tile: _link_tile_members(tile, settings), "member long, hub long"
    )
    return materialize(links, "links")


def _required_tile_count(
    settings: NearDuplicateSettings, predicate: str = "true"
) -> Column:
    load = when(expr(predicate), greatest("shingles", lit(_MIN_MEMBER_LOAD))).otherwise(
        0
    )
    return ceil(
        F.sum(least(load, lit(settings.tile_shingles))) / settings.tile_shingles
    )


def _find_unresolved_groups(groups: DataFrame, connected: DataFrame) -> DataFrame:
    """Returns the groups with members not yet connected to the pivot, flagging those as `stray`."""
    for endpoint in ("member", "pivot"):
        groups = skew_join(
            groups, connected.toDF(endpoint, f"{endpoint}_label"), endpoint, "left"
        )
    is_unresolved = "coalesce(member_label, member) != coalesce(pivot_label, pivot)"
    groups = groups.selectExpr(
        "pivot", "member", "shingles", f"{is_unresolved} AS stray"
    )
    unresolved_pivots = groups.filter("stray").select("pivot").distinct()
    return skew_join(groups, unresolved_pivots, "pivot", "left_semi")


def _estimate_shingle_frequencies(members: DataFrame, shingle_words: int) -> np.ndarray:
    """Builds a fixed-size sketch of shingle frequencies. Errors affect run time, never recall."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_SKETCH_SIZE, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                build_shingle_bags(batch["text"], shingle_words).tokens() % len(counts),
                1,
            )
        cells = np.flatnonzero(counts > 1)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    cells = members.select("text").mapInArrow(
        count_shingles, "cell bigint, count bigint"
    )
    cells = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    frequencies = np.zeros(_FREQUENCY_SKETCH_SIZE, np.float32)
    frequencies[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return frequencies


def _list_prefix_shingles(
    batches: Iterator[pa.RecordBatch],
    frequencies: np.ndarray,
    settings: NearDuplicateSettings,
) -> Iterator[pa.RecordBatch]:
    """Yields the shingles of each bag that could be the rarest one shared with a similar bag.

    The intersection of two bags is no larger than either bag's suffix starting at that shingle.
    This bound gives `reach`: the maximum size of a bag that could still match at that shingle.
    """
    for batch in slice_batches(batches):
        bags = build_shingle_bags(batch["text"], settings.shingle_words)
        bag_indices, positions = expand_runs(np.diff(bags.offsets))
        tokens = bags.tokens()
        sizes = np.diff(bags.offsets)[bag_indices]
        tokens = tokens[
            np.lexsort((tokens, frequencies[tokens % len(frequencies)], bag_indices))
        ]
        max_pair_sizes = (sizes - positions) * (
            1 + 1 / settings.threshold
        ) + _ROUNDING_TOLERANCE
        max_match_sizes = max_pair_sizes.astype(np.int64) - sizes
        columns = {name: batch[name].take(bag_indices) for name in ("member", "stray")}
        columns |= {
            "shingles": sizes,
            "bucket": tokens.view(np.int64),
            "reach": max_match_sizes,
        }
        yield pa.record_batch(columns).filter(
            max_match_sizes / sizes >= settings.threshold
        )


def _build_prefix_index(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Buckets members by prefix shingle, keeping candidates for pairs with an unresolved member."""
    frequencies = _estimate_shingle_frequencies(members, settings.shingle_words)
    entries = members.select("member", "stray", "text").mapInArrow(
        lambda batches: _list_prefix_shingles(batches, frequencies, settings),
        "member bigint, stray boolean, shingles bigint, bucket bigint, reach bigint",
    )
    entries = materialize(entries, "rare-shingles")

    def size_bounds_sql(predicate: str) -> str:
        return f"struct(min(if({predicate}, shingles, NULL)) size, max(if({predicate}, reach, NULL)) reach)"

    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("count"),
        expr(size_bounds_sql("true")).alias("everyone"),
        expr(size_bounds_sql("stray")).alias("strays"),
    )
    entries = skew_join(entries, bucket_stats, "bucket")
    entries = entries.withColumn("partners", expr("if(stray, everyone, strays)"))
    return entries.filter("partners.size <= reach AND shingles <= partners.reach")


def _build_tile_pairs(
    groups: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Tiles unresolved members separately, then pairs each of their tiles with every other tile."""
    tile_counts = groups.groupBy("pivot").agg(
        _required_tile_count(settings, "stray").alias("stray_tiles"),
        greatest(_required_tile_count(settings, "NOT stray"), lit(1)).alias(
            "other_tiles"
        ),
    )
    members = skew_join(groups, tile_counts.filter("stray_tiles > 0"), "pivot").join(
        texts, "member"
    )
    member_hash = xxhash64("member")
    is_unresolved = col("stray")
    unresolved_tiles = col("stray_tiles")
    other_tiles = col("other_tiles")
    own_tile = when(is_unresolved, pmod(member_hash, unresolved_tiles)).otherwise(
        unresolved_tiles + pmod(member_hash, other_tiles)
    )
    num_partners = when(is_unresolved, unresolved_tiles + other_tiles).otherwise(
        unresolved_tiles
    )
    members = members.withColumn("partner", explode_range(0, num_partners - 1))
    pair_id = greatest(own_tile, "partner") * unresolved_tiles + least(
        own_tile, "partner"
    )
    return members.filter(own_tile != col("partner")).withColumn("tile", pair_id)


def _find_verified_components(
    groups: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Returns (member, component) rows equivalent to verifying every pair within each group."""
    tile_counts = groups.groupBy("pivot").agg(
        _required_tile_count(settings).alias("tiles")
    )
    groups = skew_join(groups, tile_counts, "pivot")
    own_tile = array(pmod(xxhash64("pivot", "member"), "tiles"))
    all_tiles = sequence(lit(0), col("tiles") - 1)
    tiles = when(col("member") == col("pivot"), all_tiles).otherwise(own_tile)
    links = _link_tiles(
        groups.join(texts, "member").withColumn("tile", explode(tiles)), settings
    )
    connected = materialize(
        components(links).select("member", "component"), "components"
    )

    unresolved = _find_unresolved_groups(groups.filter("tiles > 1"), connected)
    unresolved, row_count = materialize_and_count(unresolved, "unsettled-circles")
    if not row_count:
        return connected
    member_flags = unresolved.groupBy("member").agg(bool_or("stray").alias("stray"))
    groups = _build_candidate_groups(
        _build_prefix_index(member_flags.join(texts, "member"), settings)
    )
    groups = materialize(groups.join(member_flags, "member"), "circles-of-strays")
    links = _link_tiles(_build_tile_pairs(groups, texts, settings), settings)
    return components(links.union(connected))


def _label_documents(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Returns the row key of each id's representative document, with its duplicate class label."""
    texts = select_with_row_key(documents, sanitize_text()).filter("doc_id IS NOT NULL")
    hashed = texts.mapInArrow(
        lambda batches: _minhash_texts(batches, settings),
        "doc_id bigint, text_hash bigint, bag binary, shingles bigint, buckets array<bigint>",
    )
    first = F.min(struct("text_hash", "bag", "shingles", "buckets")).alias("first")
    hashed = materialize(
        hashed.groupBy("doc_id").agg(first).select("doc_id", "first.*"), "signed"
    )
    first = F.min(struct(col("doc_id").alias("member"), "text_hash")).alias("first")
    members = hashed.groupBy("bag", "shingles", "buckets").agg(first)
    members = materialize(
        members.select("bag", "shingles", "buckets", "first.*"), "bags"
    )

    entries = members.select("member", "shingles", explode("buckets").alias("bucket"))
    entries = skew_join(entries, entries.groupBy("bucket").count(), "bucket")
    groups = materialize(_build_candidate_groups(entries), "circles")
    row_key = ["member", "text_hash"]
    candidates = members.select(row_key).join(groups, "member", "left_semi")
    texts = texts.withColumnRenamed("doc_id", "member").dropDuplicates(row_key)
    texts = materialize(
        texts.join(candidates, row_key, "left_semi").drop("text_hash"), "candidates"
    )
    connected = _find_verified_components(groups, texts, settings)

    labels = members.select("bag", "member").join(connected, "member", "left")
    labels = labels.select("bag", coalesce("component", "member").alias("label"))
    labelled = skew_join(
        hashed.select("doc_id", "text_hash", "bag"), labels, "bag"
    ).drop("bag")
    return materialize(labelled, "labels")


def _assign_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    with eager_shuffle_cleanup(documents.sparkSession):
        labelled = _label_documents(documents, settings)
    classes = labelled.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    classified = skew_join(labelled, classes, "label").drop("label")
    return classified.withColumn("kept", col("doc_id") == col("class_id"))


def find_near_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Returns one row per id: doc_id, class_id, class_size and kept.

    Two documents are linked if the weighted Jaccard similarity of their bags of lower-cased word
    shingles is at least the threshold. A class is a connected component of these links. Its
    smallest id is the class_id, and that document is kept. A text shorter than one shingle matches
    only texts with the same words, and null, empty and blank texts form one class. Rows with a null
    id are ignored. Rows with the same id count as one document, represented by the text with the
    lowest hash.
    """
    return _assign_duplicate_classes(documents, settings).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Returns one row, with all columns, per document kept by `find_near_duplicate_classes`."""
    return filter_by_row_keys(
        documents, _assign_duplicate_classes(documents, settings).filter("kept")
    )

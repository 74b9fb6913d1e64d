"""Exact deduplication using content-defined chunking.

Chunk boundaries come from the hash of an 8-byte sliding window, and each chunk gets a short
fingerprint. Chunks are shuffled once to check for fingerprint collisions; the rare collisions are
disambiguated with a variant number. Each document is then represented by its recipe, the ordered
list of those chunk identifiers, and two texts are equal if and only if their recipes are.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from linesift.llm.arrays import GOLDEN_GAMMA, eight_byte_windows, slice_batches
from linesift.llm.corpus import ROW_KEY, filter_by_row_keys, select_with_row_key
from linesift.operators.joins import lookup_join, skew_join
from linesift.storage.workspace import materialize, materialize_and_count


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that produces chunks of `shortest` to `longest` bytes.

    About one in `spacing` positions is a candidate boundary. Fewer `fingerprint_bits` cause more
    collisions, which increase runtime but never change the result.
    """

    shortest: int = 512
    spacing: int = 2048
    longest: int = 16_384
    fingerprint_bits: int = 63

    def chunks(self, text: bytes) -> list[bytes]:
        """Split a text into ordered chunks. The last may be short, and an empty text has none."""
        hashes = eight_byte_windows(text) * GOLDEN_GAMMA
        boundaries = [
            *np.flatnonzero(hashes < 2**64 // self.spacing).tolist(),
            len(text),
        ]
        chunks, start = [], 0
        while start < len(text):
            boundary = boundaries[
                bisect_left(boundaries, min(start + self.shortest, len(text)))
            ]
            chunks.append(text[start : min(boundary, start + self.longest)])
            start += len(chunks[-1])
        return chunks

    def fingerprints(self, chunks: list[bytes]) -> list[int]:
        """Hash each chunk to a non-negative long."""
        return [
            xxh3_64_intdigest(chunk) >> 64 - self.fingerprint_bits for chunk in chunks
        ]


def _chunk_documents(
    documents: DataFrame, chunker: Chunker, ignore_case: bool, contents: bool
) -> DataFrame:
    """Return each row's key, text_sha256, recipe and chunks (empty unless `contents` is true)."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = [
                text.lower() if ignore_case else text
                for text in batch["text"].to_pylist()
            ]
            chunks = [chunker.chunks(text) for text in texts]
            columns = {
                "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                "recipe": pa.array(
                    map(chunker.fingerprints, chunks), pa.list_(pa.int64())
                ),
                "chunks": pa.array(
                    chunks if contents else [[]] * len(batch), pa.list_(pa.binary())
                ),
            }
            yield pa.record_batch({name: batch[name] for name in ROW_KEY} | columns)

    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return select_with_row_key(documents, text.alias("text")).mapInArrow(
        chunk_batches,
        "doc_id bigint, text_hash bigint, text_sha256 string, recipe array<bigint>, "
        "chunks array<binary>",
    )


def _build_chunk_recipes(
    documents: DataFrame, chunker: Chunker, ignore_case: bool
) -> DataFrame:
    """Return each row's fingerprint recipe, plus `variants` to disambiguate any collisions."""
    recipes = _chunk_documents(documents, chunker, ignore_case, contents=False).drop(
        "chunks"
    )
    recipes = materialize(recipes, "recipes")
    chunks = _chunk_documents(documents, chunker, ignore_case, contents=True)
    chunks = chunks.select("text_sha256", posexplode(arrays_zip("recipe", "chunks")))
    chunks = chunks.selectExpr(
        "text_sha256", "pos", "col.recipe fingerprint", "col.chunks content"
    )

    distinct_chunks = chunks.select("fingerprint", "content").distinct()
    collisions = (
        distinct_chunks.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    collisions, num_collisions = materialize_and_count(
        collisions, "ambiguous-fingerprints"
    )
    if not num_collisions:
        return recipes.withColumn("variants", lit(""))

    colliding_chunks = materialize(
        lookup_join(chunks, collisions, "fingerprint", num_collisions), "collisions"
    )
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("content"))
    variant_lookup = (
        colliding_chunks.select("fingerprint", "content")
        .distinct()
        .withColumn("variant", variant)
    )
    serialized_variants = sort_array(collect_set(struct("pos", "variant"))).cast(
        "string"
    )
    variants = skew_join(colliding_chunks, variant_lookup, ["fingerprint", "content"])
    variants = variants.groupBy("text_sha256").agg(
        serialized_variants.alias("variants")
    )
    return skew_join(recipes, variants, "text_sha256", "left").fillna({"variants": ""})


def _group_duplicates(
    documents: DataFrame, chunker: Chunker, ignore_case: bool
) -> DataFrame:
    recipes = _build_chunk_recipes(documents, chunker, ignore_case)
    dedup_keys = ["recipe", "variants"]
    groups = recipes.groupBy(dedup_keys).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = coalesce(col("doc_id") == col("keep_id"), lit(False))
    return skew_join(recipes, groups, dedup_keys).withColumn("kept", is_kept)


def find_exact_duplicates(
    documents: DataFrame, ignore_case: bool = True, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Texts are compared byte for byte, after ASCII lowercasing if `ignore_case` is set; the digest
    uses the same form. Null text is treated as empty. The largest id in each duplicate group is
    kept. Repeated rows each count towards group_size, and are all marked kept if they have that
    id. A row with a null id counts towards group_size but is never kept.
    """
    groups = _group_duplicates(documents, chunker, ignore_case)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, ignore_case: bool = True, chunker: Chunker = Chunker()
) -> DataFrame:
    """Deduplicate to one kept row per `find_exact_duplicates` group, preserving all columns."""
    canonical_df = _group_duplicates(documents, chunker, ignore_case).filter("kept")
    keys = canonical_df.groupBy("doc_id", "text_sha256").agg(
        F.min("text_hash").alias("text_hash")
    )
    return filter_by_row_keys(documents, keys)

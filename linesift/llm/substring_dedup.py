"""Find and remove passages duplicated across documents using super-k-mer partitioning.

A window is a sequence of consecutive words, and its minimiser is the lowest hash among its shorter
word n-grams. Identical windows have the same minimiser, and so do most adjacent windows.
Consecutive windows with the same minimiser form a super-k-mer, which is shuffled to that
minimiser's bucket as one packed string rather than one row per window. Within each bucket, windows
are sorted by their actual words and counted.

Hashes are used for partitioning, never to test windows for equality. A minimiser that occurs in
only one document cannot belong to a shared window, so its text is never shuffled. Identical
super-k-mers are pre-aggregated before the shuffle, and a skewed minimiser with too many distinct
super-k-mers falls back to a distributed aggregation.
"""

import re
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sha2,
    split,
    struct,
    unhex,
    xxhash64,
)

from linesift.functions.generators import explode_range
from linesift.llm.arrays import expand_runs, hash_ngrams, hash_words, slice_batches
from linesift.llm.corpus import ROW_KEY, select_with_row_key, sanitize_text
from linesift.operators.joins import lookup_join, skew_join
from linesift.storage.workspace import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

BUCKET_WINDOWS = 100_000

_RUNS_SCHEMA = "digest binary, skip bigint, windows bigint, first_id bigint, last_id bigint, copies bigint"


class _SuperKmers(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_super_kmers(texts: pa.Array, window: int) -> _SuperKmers:
    """Group consecutive windows with the same minimiser into runs of at most `window` windows."""
    words = hash_words(texts)
    ngram_size = max(window // 4, 1)
    minima = _sliding_minimum(
        hash_ngrams(words.hashes, ngram_size).view(np.int64), window - ngram_size + 1
    )
    rows, starts = expand_runs(np.maximum(np.diff(words.offsets) - window + 1, 0))
    minimisers = minima[words.offsets[rows] + starts]
    run_starts = np.flatnonzero((starts == 0) | (minimisers != np.roll(minimisers, 1)))
    run_indices, chunk_indices = expand_runs(
        -(-np.diff(run_starts, append=len(rows)) // window)
    )
    run_starts = run_starts[run_indices] + chunk_indices * window
    window_counts = np.diff(run_starts, append=len(rows))
    return _SuperKmers(
        rows[run_starts], starts[run_starts], window_counts, minimisers[run_starts]
    )


def _list_minimisers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        super_kmers = _extract_super_kmers(batch["text"], window)
        offsets = np.searchsorted(super_kmers.row, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        minimisers = pa.ListArray.from_arrays(offsets, super_kmers.minimiser)
        yield pa.record_batch({"doc_id": batch["doc_id"], "minimisers": minimisers})


def _find_shared_minimisers(texts: DataFrame, window: int) -> DataFrame:
    """Return the `minimisers` that each document shares with other documents."""
    doc_minimisers = texts.select("doc_id", "text").mapInArrow(
        lambda batches: _list_minimisers(batches, window),
        "doc_id bigint, minimisers array<bigint>",
    )
    occurrences = materialize(doc_minimisers, "minimisers").selectExpr(
        "doc_id", "explode(minimisers) minimiser"
    )
    shared = occurrences.groupBy("minimiser").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared = materialize(shared.filter("shared").drop("shared"), "shared-minimisers")
    occurrences = skew_join(
        occurrences, shared.hint("shuffle_hash"), "minimiser", "left_semi"
    )
    shared_by_doc = occurrences.groupBy("doc_id").agg(
        collect_set("minimiser").alias("minimisers")
    )
    return materialize(shared_by_doc, "marked-documents")


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        super_kmers = _extract_super_kmers(batch["text"], window)
        is_shared = np.isin(
            super_kmers.minimiser, batch["minimisers"].flatten().to_numpy()
        )
        super_kmers = super_kmers._make(column[is_shared] for column in super_kmers)
        words = [text.split() for text in batch["text"].cast(pa.binary()).to_pylist()]
        ends = super_kmers.start + super_kmers.windows + window - 1
        spans = zip(super_kmers.row.tolist(), super_kmers.start.tolist(), ends.tolist())
        packed = pa.array(
            [b" ".join(words[row][start:end]) for row, start, end in spans], pa.string()
        )
        yield pa.record_batch(
            [
                *batch.select(ROW_KEY).take(super_kmers.row).columns,
                *super_kmers[1:],
                packed,
            ],
            [*ROW_KEY, *super_kmers._fields[1:], "packed"],
        )


def _count_bucket(bucket: pa.Table, window: int) -> pa.Table:
    """Sort and count a bucket's windows, returning the runs that occur in multiple documents."""
    words = pc.split_pattern(bucket["packed"].combine_chunks(), " ")
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    row_indices, window_offsets = expand_runs(bucket["windows"].to_numpy())
    windows = sliding_window_view(word_ids, window)[
        words.offsets.to_numpy()[row_indices] + window_offsets
    ]
    order = np.argsort(windows.view(f"V{windows[0].nbytes}").ravel())
    windows = windows[order]
    is_group_start = np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1

    def aggregate_by_window(reducer: np.ufunc, column: str) -> np.ndarray:
        values = bucket[column].to_numpy()[row_indices[order]]
        return reducer.reduceat(values, np.flatnonzero(is_group_start))[group_ids]

    window_stats = {
        "first_id": aggregate_by_window(np.minimum, "first_id"),
        "last_id": aggregate_by_window(np.maximum, "last_id"),
        "copies": aggregate_by_window(np.add, "copies"),
    }
    changes = [values != np.roll(values, 1) for values in window_stats.values()]
    run_starts = np.flatnonzero(np.any([window_offsets == 0, *changes], axis=0))
    runs = {
        "digest": bucket["digest"].take(row_indices[run_starts]),
        "skip": window_offsets[run_starts],
        "windows": np.diff(run_starts, append=len(window_offsets)),
    }
    runs |= {name: values[run_starts] for name, values in window_stats.items()}
    return pa.table(runs).filter(runs["first_id"] < runs["last_id"])


def _count_oversized_buckets(super_kmers: DataFrame, window: int) -> DataFrame:
    """Count like `_count_bucket`, with one row per window, for buckets too large for one task."""
    windows = super_kmers.withColumn("skip", explode_range(0, col("windows") - 1))
    words = F.slice(split("packed", " "), col("skip").cast("int") + 1, window)
    windows = windows.withColumn("words", array_join(words, " "))
    window_stats = windows.groupBy("words").agg(
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.sum("copies").alias("copies"),
    )
    windows = windows.selectExpr("digest", "skip", "1L AS windows", "words")
    return skew_join(windows, window_stats.filter("first_id < last_id"), "words").drop(
        "words"
    )


def _find_shared_runs(
    occurrences: DataFrame, total_windows: int, window: int, bucket_windows: int
) -> DataFrame:
    """Find runs of shared windows in the distinct super-k-mers.

    `total_windows` is an upper bound on the number of windows to count.
    """
    sizes = (
        occurrences.select("minimiser", "digest", "windows")
        .distinct()
        .groupBy("minimiser")
    )
    sizes = sizes.agg((F.sum("windows") > bucket_windows).alias("crowded"))
    hot_keys, hot_key_count = materialize_and_count(
        sizes.filter("crowded"), "crowded-minimisers"
    )

    super_kmers = occurrences.groupBy("minimiser", "digest", "windows", "packed").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("copies"),
    )
    non_skewed = lookup_join(
        super_kmers, hot_keys, "minimiser", hot_key_count, "left_anti"
    )
    bucket = pmod(xxhash64("minimiser"), lit(total_windows // bucket_windows + 1))
    buckets = non_skewed.withColumn("bucket", bucket).groupBy("bucket")
    runs = buckets.applyInArrow(
        lambda table: _count_bucket(table, window), _RUNS_SCHEMA
    )
    runs = materialize(runs, "shared-runs")
    if hot_key_count:
        skewed = lookup_join(
            super_kmers, hot_keys, "minimiser", hot_key_count, "left_semi"
        )
        runs = runs.unionByName(
            materialize(_count_oversized_buckets(skewed, window), "shared-runs")
        )
    return runs


def _locate_passages(
    documents: DataFrame, window: int, bucket_windows: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_with_row_key(documents, sanitize_text()).filter("doc_id IS NOT NULL")
    with eager_shuffle_cleanup(documents.sparkSession):
        candidate_docs = texts.join(
            _find_shared_minimisers(texts, window).hint("shuffle_hash"), "doc_id"
        )
        packed = candidate_docs.mapInArrow(
            lambda batches: _pack_super_kmers(batches, window),
            "doc_id bigint, text_hash bigint, start bigint, windows bigint, minimiser bigint, "
            "packed string",
        )
        occurrences, metrics = materialize_with_metrics(
            packed.withColumn("digest", unhex(sha2("packed", 256))),
            "super-k-mers",
            windows="coalesce(sum(windows), 0)",
        )
        runs = _find_shared_runs(
            occurrences, metrics["windows"], window, bucket_windows
        )
    return skew_join(
        occurrences.select(*ROW_KEY, "start", "digest"), runs, "digest"
    ).selectExpr(
        *ROW_KEY,
        "start + skip AS start",
        f"start + skip + windows + {window - 1} AS end",
        "first_id",
        "copies",
    )


def find_shared_passages(
    documents: DataFrame, window: int = 50, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Return the spans shared between documents as doc_id, start, end, first_id and copies.

    Each row covers the word range [start, end). Each of its windows occurs `copies` times in the
    corpus, first in document `first_id`. A long passage is split across several overlapping rows.
    Edge cases are handled as in `remove_repeated_passages`; duplicate rows each count as a copy.
    """
    return _locate_passages(documents, window, bucket_windows).drop("text_hash")


def _remove_spans(
    text: bytes, spans: list[dict] | None, keep_layout: bool
) -> tuple[int, int, bytes]:
    words = text.split()
    keep_mask = bytearray(b"\1") * len(words)
    for span in spans or ():
        keep_mask[span["start"] : span["end"]] = bytes(span["end"] - span["start"])
    if not keep_layout:
        text = b" ".join(compress(words, keep_mask) if spans else words)
    elif spans:
        indent = text[: len(text) - len(text.lstrip())]
        text = indent + b"".join(compress(re.findall(rb"\S+\s*", text), keep_mask))
    return len(words), keep_mask.count(0), text


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    keep_layout: bool = True,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Deduplicate passages, returning doc_id, n_words, n_removed and text for each input row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it lies in a
    window that also occurs in the original text of a document with a smaller id. Remaining words
    keep their trailing whitespace, or are joined by single spaces if `keep_layout` is false.

    Null text is treated as empty, and no words are removed from a text shorter than a window. Rows
    with the same id are not deduplicated against each other, so duplicate rows get identical
    results. Rows with a null id keep all their words and do not affect other rows.
    """
    duplicates = _locate_passages(documents, window, bucket_windows).filter(
        "first_id < doc_id"
    )
    spans = duplicates.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    docs_with_spans = skew_join(
        select_with_row_key(documents, sanitize_text()),
        spans.hint("shuffle_hash"),
        ROW_KEY,
        "left",
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts, spans = (
                batch["text"].cast(pa.binary()).to_pylist(),
                batch["spans"].to_pylist(),
            )
            n_words, n_removed, texts = zip(
                *[_remove_spans(*row, keep_layout) for row in zip(texts, spans)]
            )
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array(n_words),
                    pa.array(n_removed),
                    pa.array(texts, pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return docs_with_spans.mapInArrow(deduplicate_batches, schema)

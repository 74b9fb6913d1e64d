"""Naive Bayes language classifier over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from linesift.errors import InvalidInputError
from linesift.llm.arrays import slice_batches, text_bytes
from linesift.llm.corpus import sanitize_text

# Together these cap the model size at 64 MB.
MAX_LANGUAGES = 128
_BUCKET_BITS = 17

_NGRAM_ORDER = 3
_SMOOTHING = 0.01
_SPACE = ord(" ")

# Lowercase ASCII letters and map all other ASCII to a space. Non-ASCII bytes are unchanged.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
).lower()


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram around each byte (0 for non-letters) and text offsets."""
    data, offsets = text_bytes(texts)
    padded = np.insert(data, np.append(offsets, len(data)), _SPACE)
    letters = np.frombuffer(
        padded.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    ).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = np.maximum(trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS), 1)
    buckets *= letters[1:-1] != _SPACE
    return buckets.astype(np.intp), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class TextModel:
    """Log probabilities by language and trigram bucket, with a mask of buckets seen in training."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    seen: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's normalised likelihoods and fraction of trigrams seen in training."""
        buckets, offsets = _hash_trigrams(texts)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, offsets[:-1], dtype=np.float64)

        scores = np.zeros((len(texts), len(self.languages)))
        for language_index, log_probs in enumerate(self.log_probabilities):
            # Each byte appears in three trigrams, so divide to avoid overcounting it.
            scores[:, language_index] = (
                sum_per_text(log_probs.take(buckets)) / _NGRAM_ORDER
            )
        likelihoods = np.exp(
            scores - scores.max(axis=1, keepdims=True, initial=-np.inf)
        )
        coverage = sum_per_text(self.seen.take(buckets)) / np.maximum(
            sum_per_text(buckets > 0), 1
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True), coverage


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], num_languages: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(num_languages << _BUCKET_BITS, np.int64)
    for batch in slice_batches(batches):
        buckets, offsets = _hash_trigrams(batch["text"])
        labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
        np.add.at(counts, labels << _BUCKET_BITS | buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def fit_text_model(labelled_df: DataFrame, texts_per_language: int = 2000) -> TextModel:
    """Train a model on the text and lang columns, skipping rows without a language.

    About `texts_per_language` distinct texts are sampled by hash for each language. With no
    labelled rows, the model has no languages and every text has zero trigram coverage.
    """
    labelled_df = labelled_df.select(
        sanitize_text(), col("lang").cast("string")
    ).filter("lang != ''")
    language_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise InvalidInputError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(language for language, _ in language_counts)

    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    if languages:
        label = array_position(lit(list(languages)), col("lang")) - 1
        num_texts = get(lit([count for _, count in language_counts]), label.cast("int"))
        sample_df = labelled_df.filter(
            pmod(xxhash64("text"), num_texts) < texts_per_language
        )
        cell_counts = (
            sample_df.select("text", label.alias("label"))
            .distinct()
            .mapInArrow(
                lambda batches: _count_trigrams(batches, len(languages)),
                "cell bigint, count bigint",
            )
        )
        cell_counts = (
            cell_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    counts[:, 0] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(frequencies + _SMOOTHING / counts.shape[1]).astype(
        np.float32
    )
    return TextModel(languages, log_probabilities, counts.any(axis=0))

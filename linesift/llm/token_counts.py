"""Token counting, cached per text and tokenizer.

The cache is a Parquet table of content digests and counts, with one directory per tokenizer digest.
Each run joins its digests to the cache, deduplicates and tokenizes the cache misses, and appends
their counts in an atomic commit. Only one job at a time may write to a tokenizer's directory.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, octet_length, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linesift.errors import InvalidInputError
from linesift.llm.arrays import (
    blocks,
    split_text_at,
    lengths_to_offsets,
    dictionary_encode_lists,
    text_bytes,
)
from linesift.llm.corpus import doc_id, sanitize_text
from linesift.llm.tokenizer_files import read_tokenizer_file
from linesift.operators.joins import lookup_join, skew_join
from linesift.storage.commits import AppendTable, CommitLog
from linesift.storage.workspace import materialize_and_count, output_folder

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_BLOCK_BYTES = 16 << 20
_TEXTS_PER_CALL = 1000


@dataclass(frozen=True)
class _TokenizerFile:
    library: str
    content: bytes

    def digest(self) -> str:
        """Return a hash of the file content and the tokenizer library's name and version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counts_word_by_word(self) -> bool:
        """Return whether tokens are guaranteed never to span a word and the following space."""
        if self.library != "tokenizers":
            return False
        spec = json.loads(self.content)
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        return (
            not spec.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                " " in token["content"] or token["rstrip"]
                for token in spec.get("added_tokens", [])
            )
        )

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Build a per-text token counter that applies no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode, add_special_tokens=False)
        return lambda texts: [len(encode(text)) for text in texts]


def _split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split before each space that follows visible ASCII or U+00C0 to U+07FF (never whitespace)."""
    data, offsets = text_bytes(texts)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    last_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    ends_word = (last_byte > 0x20) & (last_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    return split_text_at(data, offsets, spaces[ends_word])


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: _TokenizerFile, word_by_word: bool
) -> Iterator[pa.RecordBatch]:
    """Tokenize each distinct segment in a block of texts once, then sum the counts per text."""
    token_counter = tokenizer.counter()
    for block in blocks(batches, _BLOCK_BYTES):
        segments = [
            (
                _split_words(batch["text"])
                if word_by_word
                else split_text_at(*text_bytes(batch["text"]), cuts=[])
            )
            for batch in block
        ]
        unique_segments, segments = dictionary_encode_lists(segments)
        counts = np.zeros(len(unique_segments), np.int64)
        for start in range(0, len(unique_segments), _TEXTS_PER_CALL):
            chunk = slice(start, start + _TEXTS_PER_CALL)
            counts[chunk] = token_counter(unique_segments[chunk].to_pylist())
        for batch, indices in zip(block, segments):
            totals = np.diff(
                lengths_to_offsets(counts[indices.values.to_numpy()])[
                    indices.offsets.to_numpy()
                ]
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": totals})


def count_tokens(
    documents: DataFrame,
    tokenizer: str | Path,
    cache_dir: str | None = None,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and a cache hit flag (`cached`) for each input row.

    `tokenizer` is a .json file from the tokenizers library or a SentencePiece .model. No special
    tokens are added; any that appear in the text get the library's default handling.
    `cache_dir` must be shared by all executors. If omitted, the cache lasts for this call only.

    Null text is treated as empty, invalid bytes are replaced, and `normalize` is applied if given.
    Byte counts, token counts and digests are computed on the result, so empty text counts as 0.
    IDs pass through even if null or duplicated, and identical content is tokenized only once.
    """
    spark = documents.sparkSession
    if Path(tokenizer).suffix not in _LIBRARIES:
        raise InvalidInputError(f"{tokenizer} ends in none of {list(_LIBRARIES)}")
    tokenizer_file = _TokenizerFile(
        _LIBRARIES[Path(tokenizer).suffix], read_tokenizer_file(tokenizer)
    )
    commit_log = CommitLog(
        output_folder(spark, cache_dir, "token-counts") / tokenizer_file.digest()
    )
    cache = AppendTable(commit_log, "counts", "digest binary, n_tokens bigint")

    contents = documents.select(doc_id(), sanitize_text())
    if normalize:
        contents = contents.withColumn(
            "text", coalesce(normalize(col("text")), lit(""))
        )
    contents = contents.withColumn("digest", unhex(sha2("text", 256)))
    digests = contents.select(
        "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
    )
    digests, row_count = materialize_and_count(digests, "digests")
    misses = (
        digests.select("digest").distinct().join(cache.read(), "digest", "left_anti")
    )
    misses, miss_count = materialize_and_count(misses, "cache-misses")

    if miss_count:
        texts = contents.select("digest", "text")
        if 2 * miss_count < row_count:
            texts = lookup_join(
                texts, misses, "digest", miss_count, "left_semi"
            ).distinct()
        else:
            # Few rows would be filtered out, so share one shuffle between deduplication and join.
            texts = texts.dropDuplicates(["digest"]).join(misses, "digest")
        word_by_word = tokenizer_file.counts_word_by_word()
        with_counts = texts.mapInArrow(
            lambda batches: _count_batch_tokens(batches, tokenizer_file, word_by_word),
            "digest binary, n_tokens bigint",
        )
        with commit_log.commit() as commit:
            cache.append(commit, with_counts)

    counts = cache.read().join(misses.withColumn("missed", lit(True)), "digest", "left")
    with_counts = skew_join(digests, counts, "digest")
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", isnull("missed").alias("cached")
    )

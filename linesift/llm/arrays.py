"""NumPy views of Arrow string arrays, plus tokenization and hashing helpers for the operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and their offsets. Expects no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_text_at(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray
) -> pa.LargeListArray:
    """Split `text_bytes` output at the byte positions in `cuts`, giving one list per text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[cuts] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), parts)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `SLICE_BYTES` of text. An oversized row gets its own slice."""
    for batch in filter(len, batches):
        _, offsets = text_bytes(batch[column])
        start = 0
        while start < len(batch):
            max_stop = (
                np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
            )
            stop = max(start + 1, max_stop)
            yield batch.slice(start, stop - start)
            start = stop


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group `slice_batches` output into blocks, yielding each once it reaches `max_bytes` of text.

    Python workers are reused across tasks, so unused Arrow memory is released at the end.
    """
    block, block_bytes = [], 0
    for batch in slice_batches(batches):
        block.append(batch)
        block_bytes += batch["text"].nbytes
        if block_bytes >= max_bytes:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block
    block.clear()
    pa.default_memory_pool().release_unused()


def dictionary_encode_lists(
    lists: list[pa.LargeListArray],
) -> tuple[pa.Array, list[pa.LargeListArray]]:
    """Return a shared dictionary for several `split_text_at` results, and each one as indices."""
    encoded = pa.chunked_array([parts.values for parts in lists]).dictionary_encode()
    indices = pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())
    bounds = pairwise(lengths_to_offsets([len(parts.values) for parts in lists]))
    encoded_lists = [
        pa.LargeListArray.from_arrays(parts.offsets, indices[start:end].to_numpy())
        for parts, (start, end) in zip(lists, bounds)
    ]
    return (
        encoded.chunks[-1].dictionary if len(encoded) else pa.array([], pa.string())
    ), encoded_lists


def eight_byte_windows(data: np.ndarray | bytes) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=(1,))


class WordHashes(NamedTuple):
    """Ordered word hashes for a batch of texts, with offsets delimiting each text's words."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> WordHashes:
    """Split texts on ASCII whitespace (space, tab, LF, VT, FF and CR) and hash each word."""
    data, offsets = text_bytes(texts)
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    windows = eight_byte_windows(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    word_ids, positions = expand_runs((lengths[long_words] - 1) >> 3)
    word_ids = long_words[word_ids]
    byte_offsets = 8 * (positions + 1)
    tail_chunks = (
        windows[starts[word_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
    )
    np.add.at(
        hashes, word_ids, mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64))
    )
    return WordHashes(
        mix64(hashes + lengths.view(np.uint64)), np.searchsorted(starts, offsets)
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)

"""Tests for the shared array helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from linesift.llm.arrays import SLICE_BYTES, hash_words, slice_batches
from tests.llm.samples import split_words


@given(
    st.lists(
        st.text("ab\0é\xa0 \t\n\x0b\x0c\r\x1c", max_size=40) | st.text("ab"), min_size=2
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts)[1:])
    words_per_text = [split_words(text) for text in texts[1:]]
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    all_words = sum(words_per_text, [])
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_slice_batches_limits_size_and_preserves_rows():
    texts = ["x" * size for size in (0, SLICE_BYTES, 5, 3 * SLICE_BYTES, 0, 7)]
    batch = pa.record_batch({"text": texts})
    chunks = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch[:0], batch])
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk)) <= SLICE_BYTES for chunk in chunks
    )

"""SentencePiece encoding and decoding of documents.

Each task normalises a block of texts, splits them into words at space markers, segments the
distinct words in sorted order (see `piece_model`) and then assembles each text's token ids from
those of its words. Texts are never shuffled and blocks have a fixed size, so neither long nor
frequent texts cause skew.
"""

import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linesift.llm.arrays import (
    blocks,
    split_text_at,
    lengths_to_offsets,
    dictionary_encode_lists,
    text_bytes,
)
from linesift.llm.corpus import doc_id, sanitize_text
from linesift.llm.piece_model import SPACE_MARKER, PieceModel, Segmenter
from linesift.llm.tokenizer_files import read_tokenizer_file

_BLOCK_BYTES = 40 << 20
_BATCH_ROWS = 256
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _split_marked_words(normalised: pa.Array) -> pa.LargeListArray:
    """Split normalised texts into words before each run of space markers."""
    data, offsets = text_bytes(normalised)
    first, second, third = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return split_text_at(
        data, offsets, marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]
    )


def _segment_distinct(words: pa.Array, segmenter: Segmenter) -> pa.LargeListArray:
    """Segment words in sorted order and return their token ids in input order."""
    order = pc.sort_indices(words).to_numpy()
    sorted_words = (
        word
        for start in range(0, len(order), _BATCH_ROWS)
        for word in words.take(order[start : start + _BATCH_ROWS]).to_numpy(False)
    )
    ids, offsets = array("i"), array("q", [0])
    for word_ids in segmenter.segment(sorted_words):
        ids.fromlist(word_ids)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.array(offsets), np.array(ids)).take(
        np.argsort(order)
    )


class _Decoder:
    """Decodes token ids by concatenating their surface forms, matching SentencePiece."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._marked = {
            piece_id
            for piece, piece_id in model.ids.items()
            if piece[0] == SPACE_MARKER
        }

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that represent the dummy prefix added during encoding."""
        num_spaces = 0
        for piece_id in ids if self._model.drops_first_mark else ():
            surface = self._model.surfaces[piece_id]
            has_marker = piece_id in self._marked
            num_spaces += has_marker
            if surface and not (
                has_marker and surface == b" " and self._model.trims_space
            ):
                break
        return num_spaces

    def _text(self, ids: np.ndarray) -> str | None:
        if not ((ids >= 0) & (ids < len(self._surfaces))).all():
            return None
        ids = ids.astype(np.int32)
        data, offsets = text_bytes(self._surfaces.take(ids))
        # Control pieces have an empty surface form, but a UTF-8 sequence cannot span one.
        chunks = np.split(data, offsets[1:][np.diff(offsets) == 0])
        try:
            text = "".join(chunk.tobytes().decode() for chunk in chunks)
        except UnicodeDecodeError:
            text = "".join(
                chunk.tobytes().decode(errors="surrogateescape") for chunk in chunks
            )
            text = _ESCAPED_BYTE.sub("\ufffd", text)
        return text[self._added_spaces(ids) :]

    def texts(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        id_lists = token_ids.to_numpy(zero_copy_only=False)
        return pa.array(
            ["" if ids is None else self._text(ids) for ids in id_lists], pa.string()
        )


def _encode(
    batches: Iterator[pa.RecordBatch], model: PieceModel, verify: bool
) -> Iterator[pa.RecordBatch]:
    normalise = model.processor().normalize
    decoder = _Decoder(model)
    for block in blocks(batches, _BLOCK_BYTES):
        normalised = (
            pa.array(map(normalise, batch["text"].to_pylist())) for batch in block
        )
        distinct_words, batch_indices = dictionary_encode_lists(
            list(map(_split_marked_words, normalised))
        )
        pa.default_memory_pool().release_unused()
        segmented = _segment_distinct(distinct_words, Segmenter(model))
        for batch, word_indices in zip(block, batch_indices):
            word_tokens = segmented.take(word_indices.values)
            token_counts = np.diff(
                word_tokens.offsets.to_numpy()[word_indices.offsets.to_numpy()]
            )
            ids = pa.ListArray.from_arrays(
                lengths_to_offsets(token_counts).astype(np.int32), word_tokens.values
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "token_ids": ids,
            }
            if verify:
                columns["round_trip"] = pc.equal(decoder.texts(ids), batch["text"])
            yield pa.record_batch(columns)


def encode(documents: DataFrame, model: str | Path, verify: bool = False) -> DataFrame:
    """Tokenize each input row into doc_id, n_tokens and token_ids, without BOS or EOS tokens.

    Token ids match the SentencePiece library. Ties between unigram paths go to the path with the
    longer last piece; scores are summed per word in double precision, so the library may break a
    near tie differently. With `verify`, `round_trip` indicates whether decoding reproduces the
    text. It is false if normalisation changes the text or the text contains the space marker.

    Null or empty text produces no tokens. Document ids are preserved, even if null or duplicated.
    """
    piece_model = PieceModel(read_tokenizer_file(model))
    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>"
    return documents.select(doc_id(), sanitize_text()).mapInArrow(
        lambda batches: _encode(batches, piece_model, verify),
        f"{schema}, round_trip boolean" if verify else schema,
    )


def decode(encoded: DataFrame, model: str | Path) -> DataFrame:
    """Decode each row of doc_id and token_ids into doc_id and text.

    A null or empty list decodes to an empty string, and a list with a null or unknown id to null.
    Control pieces are dropped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    piece_model = PieceModel(read_tokenizer_file(model))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(piece_model)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                doc_ids, token_ids = batch.slice(start, _BATCH_ROWS).columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": decoder.texts(token_ids)}
                )

    tokens = encoded.select(doc_id(), col("token_ids").cast("array<bigint>"))
    return tokens.mapInArrow(decode_batches, "doc_id bigint, text string")

"""SentencePiece model loading and Viterbi segmentation that reuses the prefixes of sorted words.

The forward pass fills one lattice column per character, holding the best score so far and the piece
that ends there. A column depends only on the prefix up to it, so it corresponds to a node in the
trie of all words. Sorted order is a depth-first traversal of that trie: each word reuses the
columns of the prefix it shares with the previous word and computes the rest.

For a unigram model, a path's score is the sum of its pieces' scores. A BPE model ranks merges
instead, but a segmentation matches the BPE output if and only if every pair of adjacent pieces is
the BPE output for its own characters. For BPE, the same pass therefore marks each transition
between two pieces as valid or invalid, which leaves exactly one path.
"""

from collections.abc import Callable, Iterable, Iterator
from math import inf
from sys import intern
from weakref import WeakMethod

from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"

# Field numbers and model types of the SentencePiece file format.
_TRAINER, _NORMALISER = 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX = 3, 24
_ADDS_PREFIX, _TRIMS_SPACE = 3, 4
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 1 << 18

# The best path's last piece with its length and id, the path's score, and the tail: the longest
# suffix of the word so far that is a prefix of some piece.
LatticeColumn = tuple[str, int, int | None, float, str]
_PIECE, _SCORE, _TAIL = 0, 3, 4
_START_COLUMN = "", 0, None, 0.0, ""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yields (field number, value) pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += length
            yield field_number, message[position - length : position]


class PieceModel:
    """The vocabulary and settings of a unigram or BPE model whose pieces do not span words."""

    def __init__(self, content: bytes):
        self.content = content
        fields = list(_fields(content))
        trainer, normaliser = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        self.is_bpe = model_type == _BPE
        self.trims_space = bool(normaliser.get(_TRIMS_SPACE, True))
        self.drops_first_mark = self.trims_space or bool(
            normaliser.get(_ADDS_PREFIX, True)
        )

        processor = self.processor()
        self.unknown_id = processor.unk_id()
        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        self.surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self.surfaces.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                self.surfaces.append(piece.replace(SPACE_MARKER, " ").encode())

        # Field 1 lists the pieces. A piece's field 3 is its type: 4 is user-defined, 5 is unused.
        types = {dict(_fields(value)).get(3) for number, value in fields if number == 1}
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.ids
        )
        if (
            model_type > _BPE
            or types & {4, 5}
            or spans_words
            or trainer.get(_MARK_AS_SUFFIX)
        ):
            raise ValueError(
                "only unigram and BPE models are supported, without user-defined or unused pieces "
                "and with the space mark at the start of words"
            )

    def processor(self) -> SentencePieceProcessor:
        """Creates a `SentencePieceProcessor` for this model, which provides text normalisation."""
        return SentencePieceProcessor(model_proto=self.content)


class _BoundedCache(dict):
    """Caches a method's results, clearing all entries when the size limit is reached.

    The method is weakly referenced, so the cache and its owner are freed without cyclic GC.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = WeakMethod(compute)

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._compute()(key)
        return result


class Segmenter:
    """Encodes words, with space markers already applied, as piece ids."""

    def __init__(self, model: PieceModel):
        self._model, self._scores = model, model.scores
        self._beginnings = {
            piece[: end + 1] for piece in model.ids for end in range(len(piece))
        }
        self._unknown_score = min(model.scores.values(), default=0) - _UNKNOWN_PENALTY
        self._endings = _BoundedCache(self._find_endings)
        self._may_follow = _BoundedCache(self._survives_merging)
        self._next_column = self._bpe_column if model.is_bpe else self._unigram_column

    def _find_endings(self, tail: str) -> tuple[str, list[tuple[str, int, int | None]]]:
        """Returns the next tail and the (text, length, id) of each piece that `tail` ends with.

        Pieces are ordered longest first. The last character is always included, even without an id.
        """
        suffixes = [tail[start:] for start in range(len(tail))]
        ids = self._model.ids
        pieces = [
            intern(suffix) for suffix in suffixes if suffix in ids or len(suffix) == 1
        ]
        next_tail = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        return next_tail, [(piece, len(piece), ids.get(piece)) for piece in pieces]

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Checks whether BPE merges on the pair's characters, best first, reproduce the pair."""
        left, right = pair
        symbols = list(left + right)
        get_score = self._scores.get
        while True:
            merge_scores = [
                get_score(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores, default=-inf)) == -inf:
                return symbols == ([left, right] if left else [right])
            merge_index = merge_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)

    def _bpe_column(
        self, columns: list[LatticeColumn], character: str
    ) -> LatticeColumn:
        tail, candidates = self._endings[columns[-1][_TAIL] + character]
        for piece, length, piece_id in candidates:
            if length == 1 or self._may_follow[columns[-length][_PIECE], piece]:
                return piece, length, piece_id, 0.0, tail

    def _unigram_column(
        self, columns: list[LatticeColumn], character: str
    ) -> LatticeColumn:
        tail, candidates = self._endings[columns[-1][_TAIL] + character]
        path_scores = [
            columns[-length][_SCORE] + self._scores.get(piece, self._unknown_score)
            for piece, length, _ in candidates
        ]
        return *candidates[path_scores.index(max(path_scores))], max(path_scores), tail

    def _trace_back(self, columns: list[LatticeColumn]) -> list[int]:
        model = self._model
        ids = []
        end = len(columns) - 1
        while end:
            piece, length, piece_id, _, _ = columns[end]
            if piece_id is not None:
                ids.append(piece_id)
            elif model.byte_ids:
                ids.extend(map(model.byte_ids.get, reversed(piece.encode())))
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
            end -= length
        ids.reverse()
        return ids

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yields the piece ids of each word. Any order works, but sorted input is fastest."""
        columns = [_START_COLUMN]
        previous_word = ""
        next_column = self._next_column
        for word in words:
            num_reused = 1
            for character, previous_character in zip(word, previous_word):
                if character != previous_character:
                    break
                num_reused += 1
            del columns[num_reused:]
            for character in word[num_reused - 1 :]:
                columns.append(next_column(columns, character))
            yield self._trace_back(columns)
            previous_word = word

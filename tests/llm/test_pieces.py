"""Test encoding and decoding against the SentencePiece library."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from linesift.llm.piece_model import PieceModel, Segmenter
from linesift.llm.pieces import decode, encode
from linesift.llm.queries import PIECE_MODEL, document_pieces
from linesift.llm.tokenizer_files import tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, get_physical_plan, prose, read_rows


def unigram_model(pieces: list[str]) -> bytes:
    """Serialize a model with synthetic scores, no byte fallback and default whitespace rules."""

    def encode_field(tag: int, content: bytes) -> bytes:
        return bytes([tag, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        score_and_type = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return encode_field(0x0A, encode_field(0x0A, text.encode()) + score_and_type)

    rng = random.Random(0)
    encoded_pieces = b"".join(
        encode_piece(text, -rng.randrange(64, 640) / 64) for text in pieces
    )
    normalizer_spec = encode_field(0x1A, encode_field(0x0A, b"identity"))
    return (
        encode_piece("<unk>", 0, 2)
        + encode_piece("<s>", 0, 3)
        + encoded_pieces
        + normalizer_spec
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model(request, tmp_path_factory) -> str:
    if request.param == "bpe":
        return str(tokenizer_path(PIECE_MODEL))
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(
        unigram_model("▁ t h e a é ▁t th he the ▁the ea aa aaa ▁a hé ing".split())
    )
    return str(path)


def test_sample_matches_sentencepiece_and_round_trips(spark, sample_dir):
    reference = SentencePieceProcessor(model_file=str(tokenizer_path(PIECE_MODEL)))
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    result_df = document_pieces(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(
        result_df,
        [
            (doc_id, len(ids := reference.encode(text)), ids, True)
            for doc_id, text in rows
        ],
    )


def test_edge_case_texts_match_sentencepiece(spark, model):
    reference = SentencePieceProcessor(model_file=model)
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r\0▁aaeéht中😀ﬁ1;=",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "====",
        " " * 9,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 25)))
        for doc_id in range(2000)
    ]
    rows += [
        (None, "no id"),
        (-1, None),
        (-2, "twice"),
        (-2, "twice"),
        (-3, "thea" * 3000),
    ]
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "")
        expected.append((doc_id, len(ids), ids, reference.decode(ids) == (text or "")))
    assert_rows_equal(encode(documents(spark, rows), model, verify=True), expected)


def test_very_long_text_round_trips(spark):
    path = tokenizer_path(PIECE_MODEL)
    text = prose(1, 2000) * 100 + "é" * 50_000
    assert decode(encode(documents(spark, [(1, text)]), path), path).collect() == [
        (1, text)
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    reference = SentencePieceProcessor(model_file=model)
    rng = random.Random(0)
    vocab_size = reference.get_piece_size()
    candidate_ids = [
        i % vocab_size
        for i in (0, 1, 2, 35, 132, 153, 172, 198, 229, 272, reference.piece_to_id("▁"))
    ]
    sequences = [rng.choices(candidate_ids, k=doc_id % 7) for doc_id in range(1500)]
    rows = [
        *enumerate(sequences),
        (-1, None),
        (-2, [vocab_size]),
        (-3, [-1]),
        (-4, [5, None]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>"), model
    )
    expected = [(doc_id, reference.decode(ids)) for doc_id, ids in enumerate(sequences)]
    assert_rows_equal(
        decoded_df, [*expected, (-1, ""), (-2, None), (-3, None), (-4, None)]
    )


def test_shared_prefix_is_scored_once(monkeypatch):
    segmenter = Segmenter(PieceModel(unigram_model(list("▁the"))))
    prefixes = []
    original_next_column = segmenter._next_column

    def spy_next_column(columns, character):
        prefixes.append("".join(column[0] for column in columns) + character)
        return original_next_column(columns, character)

    monkeypatch.setattr(segmenter, "_next_column", spy_next_column)
    list(segmenter.segment(["▁te", "▁th", "▁the", "▁thee"]))
    assert prefixes == ["▁", "▁t", "▁te", "▁th", "▁the", "▁thee"]


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="supported"):
        PieceModel(unigram_model(["a", "▁", "a▁a"]))


def test_empty_table(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []

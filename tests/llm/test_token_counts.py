"""Test that token counts match the reference tokenizers and cached texts are not re-encoded."""

import random

import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linesift.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, document_token_counts
from linesift.llm.token_counts import count_tokens
from linesift.llm.tokenizer_files import tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, prose, read_rows


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_sample_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(*read_rows(sample_dir, "documents", "doc_id", "text"))
    rows = zip(doc_ids, texts, reference_token_counts(BYTE_TOKENIZER, texts))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in rows
    ]
    assert_rows_equal(document_token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PIECE_MODEL, "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    fragments = [
        *"   \n\n\t\r\0\x1c\x85\xa0\u2009\u3000éßà中😀'.1",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 30)))
        for doc_id in range(1500)
    ]
    rows += [
        (None, "no id"),
        (-1, None),
        (-2, "twice"),
        (-2, "twice"),
        (-3, prose(1, 500) * 200),
    ]
    texts = [text or "" for _, text in rows]
    expected = zip(rows, texts, reference_token_counts(name, texts))
    assert_rows_equal(
        count_tokens(documents(spark, rows), tokenizer_path(name)),
        [
            (doc_id, len(text.encode()), count, False)
            for (doc_id, _), text, count in expected
        ],
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_with_cache(
        texts: list[str], name: str = BYTE_TOKENIZER
    ) -> tuple[list[bool], int]:
        df = documents(spark, list(enumerate(texts)))
        rows = sorted(
            count_tokens(df, tokenizer_path(name), str(tmp_path), lower).collect()
        )
        assert [row.n_tokens for row in rows] == reference_token_counts(
            name, [t.lower() for t in texts]
        )
        cache_df = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path))
        return [row.cached for row in rows], cache_df.count()

    assert run_with_cache(["one", "ONE", "two of them"]) == ([False, False, False], 2)
    assert run_with_cache(["One", "a third", "a third"]) == ([True, False, False], 3)
    assert run_with_cache(["one", "a third"]) == ([True, True], 3)
    assert run_with_cache(["one"], PIECE_MODEL) == ([False], 4)


def test_empty_table_and_only_empty_texts(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    assert count_tokens(documents(spark, []), path).collect() == []
    assert count_tokens(documents(spark, [(1, "")]), path).collect() == [
        (1, 0, 0, False)
    ]

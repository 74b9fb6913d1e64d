"""Test the corpus pipeline stages individually and in sequence."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from linesift.llm.corpus import TABLE_COLUMNS
from linesift.storage.workspace import materialize
from tests.llm.samples import documents, prose


def test_each_stage_removes_only_expected_rows(spark):
    valid_rows = [
        (doc_id, prose(doc_id, 100), "xx", "a" if doc_id < 30 else None)
        for doc_id in range(40)
    ]
    no_language_rows = [
        (50, None, None, None),
        (51, "", "xx", "a"),
        (52, "123", "xx", "a"),
    ]
    duplicates = [(-1, prose(0, 100).replace("a", "A"), None, "a"), valid_rows[1]]
    near_duplicates = [(60, prose(2, 99), "xx", "a")]
    df = documents(
        spark,
        [
            *valid_rows,
            *no_language_rows,
            (None, "abc", "xx", "a"),
            *duplicates,
            *near_duplicates,
        ],
    )
    input_dtypes, id_counts_by_stage = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, ""), "stage")
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in df.select("doc_id").collect())
        )

    assert id_counts_by_stage[0] == Counter([*range(40), -1, 1, 60])
    assert id_counts_by_stage[1] == Counter([*range(40), 60])
    assert id_counts_by_stage[2] == Counter(range(40))
    assert sum(id_counts_by_stage[3][doc_id] for doc_id in range(30)) == 13
    assert (
        sorted(id_counts_by_stage[3][doc_id] for doc_id in range(30, 40))
        == [2] * 3 + [3] * 7
    )
    assert id_counts_by_stage[4] == id_counts_by_stage[3]
    assert df.filter("NOT round_trip").isEmpty()


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_known_languages, [3, 3, 4, 5]),
        (corpus_pipeline.drop_copies, [2, 4, 5]),
        (corpus_pipeline.drop_near_copies, [1, 3, 5]),
        (corpus_pipeline.mix_sources, [1, 2, 3, 3, 4, 5]),
        (corpus_pipeline.encode_pieces, [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_unfiltered_edge_case_rows(spark, stage, kept):
    rows = [
        (None, None),
        (1, None, "xx"),
        (2, ""),
        *[(doc_id, prose(3, 80)) for doc_id in (3, 3, 4)],
    ]
    df = documents(spark, [*rows, (5, prose(5, 1000) * 100, "xx")])
    df = df.withColumns({"n_chars": lit(None).cast("bigint"), "row.text": lit("other")})
    result_df = stage(spark, df, "")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)
    assert stage is corpus_pipeline.encode_pieces or result_df.dtypes == df.dtypes


def test_language_filter_is_skipped_for_unlabelled_corpus(spark, caplog):
    df = documents(spark, [(doc_id, prose(doc_id, 50)) for doc_id in range(3)])
    assert corpus_pipeline.keep_known_languages(spark, df, "").count() == 3
    assert "no document has a language label" in caplog.text


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 1000) * 150, "xx", "a")]])
def test_pipeline_end_to_end(spark, tmp_path, rows):
    df = documents(spark, rows).withColumn("n_chars", length("text"))
    df.select(*TABLE_COLUMNS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.select("doc_id", "round_trip").collect() == [(1, True)] * len(rows)

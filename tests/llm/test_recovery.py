"""Test that operators with a shuffle return the same rows after repeated shuffle output loss."""

from pathlib import Path

import pytest

from linesift.llm import queries
from tests.failures import losing_shuffles


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_neighbours,
        queries.corpus_languages,
        queries.source_mix,
        queries.near_duplicate_groups,
        queries.document_token_counts,
        queries.repeated_passage_removal,
        queries.exact_duplicate_groups,
    ],
)
def test_shuffle_output_loss_does_not_affect_results(spark, sample_dir, query):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    with losing_shuffles(spark) as count_retried_stages:
        recovered_rows = query(spark, data_dir).collect()
    assert count_retried_stages() > 0
    assert sorted(recovered_rows, key=repr) == sorted(
        query(spark, data_dir).collect(), key=repr
    )

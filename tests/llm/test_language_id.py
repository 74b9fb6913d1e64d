"""Test language identification accuracy and the effect of URL and markup signals."""

import pytest

from linesift.llm.corpus import read_table
from linesift.llm.language_id import identify_languages, filter_by_language
from linesift.llm.language_model import fit_text_model
from linesift.llm.queries import corpus_languages
from tests.llm.samples import documents, read_rows

# Two synthetic languages that share one word, which is therefore ambiguous on its own.
ENGLISH = "the cat"
GERMAN = "zum uhr"
EITHER = "oki"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, f"{ENGLISH} {EITHER}", "en"),
        (2, f"{GERMAN} {EITHER}", "de"),
        (3, "qqq", None),
    ]
    return fit_text_model(documents(spark, rows))


def test_held_out_accuracy(spark, sample_dir):
    corpus_df = read_table(spark, sample_dir, "documents")
    model = fit_text_model(
        corpus_df.filter("pmod(hash(text), 2) = 0"), texts_per_language=50
    )
    held_out_df = corpus_df.filter("pmod(hash(text), 2) = 1")
    results = identify_languages(
        held_out_df, model, ["doc_id", "lang"], address="source"
    ).collect()
    assert sum(
        row.accepted and row.language == row.lang for row in results
    ) >= 0.99 * len(results)


def test_identifies_languages_of_all_documents_and_pages(spark, sample_dir):
    labelled_rows = read_rows(sample_dir, "documents", "doc_id", "lang")
    labels = {(doc_id, None): lang for doc_id, lang in labelled_rows}
    for page_id, url in read_rows(sample_dir, "pages", "page_id", "url"):
        labels[None, page_id] = url.split("/")[3]
    results = corpus_languages(spark, sample_dir).collect()
    assert len(results) == len(labels)
    assert sum(
        row.language == labels[row.doc_id, row.page_id] for row in results
    ) > 0.98 * len(results)


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    host_pages = [
        ("https://www.alpha.com/", ENGLISH),
        ("https://www.beta.com/", GERMAN),
    ] * 40
    cases = {
        "english host": ("https://www.alpha.com/x", EITHER),
        "german host": ("HTTP://user@WWW.beta.com:8080/x", EITHER),
        "german domain": ("https://new.beta.com/", EITHER),
        "german suffix": ("https://gamma.de/", EITHER),
        "english suffix": ("https://gamma.co.uk/", EITHER),
        "english markup": ("https://delta.org/", f"<html lang='EN-gb'><p>{EITHER}"),
        "german text": (
            "www.alpha.com",
            f"<html lang=en><script>{ENGLISH}</script>{GERMAN}",
        ),
    }
    rows = [("voter", *row) for row in host_pages] + [
        (name, *row) for name, row in cases.items()
    ]
    pages_df = spark.createDataFrame(rows, "name string, url string, html string")
    results = identify_languages(
        pages_df, model, ["name"], "html", "url", markup=True
    ).collect()
    results = {row.name: row for row in results}
    for name in cases:
        assert (
            results[name].language == {"english": "en", "german": "de"}[name.split()[0]]
        ), name
        assert results[name].confidence > 0.75, name


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !"),
        (4, "привет мир"),
        (5, EITHER, None, "alone"),
    ]
    rows += [
        (6, ENGLISH),
        (6, ENGLISH),
        (None, GERMAN),
        (7, f"{GERMAN} " * 200_000, "en"),
    ]
    df = documents(spark, rows)
    results = identify_languages(df, model, address="source").collect()
    assert sorted(
        ((row.doc_id or 0, row.language, row.accepted) for row in results)
    ) == [
        (0, "de", True),
        *[(doc_id, "und", False) for doc_id in (1, 2, 3, 4)],
        (5, "de", False),
        *[(6, "en", True)] * 2,
        (7, "de", True),
    ]
    filtered_df = filter_by_language(df, model)
    assert filtered_df.dtypes == df.dtypes
    assert sorted(filtered_df.select("doc_id", "lang").collect()) == [
        (6, "en"),
        (6, "en"),
        (7, "de"),
    ]


def test_filters_to_requested_languages(spark, model):
    filtered_df = filter_by_language(
        documents(spark, [(1, ENGLISH), (2, GERMAN)]), model, wanted=["de"]
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]


@pytest.mark.parametrize("rows", [[], [(1, ENGLISH)]])
def test_language_is_undetermined_without_training_labels(spark, rows):
    df = documents(spark, rows)
    result_df = identify_languages(df, fit_text_model(df))
    assert result_df.collect() == [(1, "und", 0.0, "und", False)] * len(rows)

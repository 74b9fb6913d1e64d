"""Test PII detection against reference regexes and on held-out sentences.

All addresses and numbers in this file are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from linesift.errors import InvalidInputError
from linesift.llm.pii import find_personal_data, fit_span_model
from linesift.llm.pii_examples import generate_synthetic_examples
from linesift.llm.queries import personal_data_spans
from tests.llm.marked_sentences import parse_annotated_sentences
from tests.llm.samples import documents, get_physical_plan, read_rows


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def find(spark, model, texts: list[str]) -> list:
    return sorted(
        find_personal_data(documents(spark, list(enumerate(texts))), model).collect()
    )


def test_sample_includes_reference_spans_and_does_not_flag_clean_texts(
    spark, sample_dir
):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    result_df = personal_data_spans(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange|RDD", get_physical_plan(result_df)
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_DETECTORS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or spans or re.search(r"\d{4} \d", texts[row.doc_id])


def test_certain_spans_match_reference_regexes_on_fuzzed_text(spark, model):
    fragments = [
        *"..@@+-- ()aé😀_",
        "1",
        "25",
        "256",
        "a@b.c",
        "1.2.3.4",
        "4111111111111111",
        "+1 555",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    for text, row in zip(texts, find(spark, model, texts)):
        assert [span[:3] for span in row.spans if span.certain] == reference_spans(
            text
        ), text


def test_held_out_precision_and_recall(spark, model):
    examples_df = generate_synthetic_examples(spark, 3000, first=10**6).withColumn(
        "doc_id", xxhash64("text")
    )
    true_spans = {
        (row.doc_id, *span) for row in examples_df.collect() for span in row.spans
    }
    results = find_personal_data(examples_df, model).collect()
    certainty_by_span = {
        (row.doc_id, *span[:3]): span.certain for row in results for span in row.spans
    }
    model_spans = {
        span for span, is_certain in certainty_by_span.items() if not is_certain
    }
    assert len(model_spans & true_spans) >= 0.95 * len(model_spans)
    assert len(true_spans & certainty_by_span.keys()) >= 0.95 * len(true_spans)


def test_out_of_distribution_sentences(spark, model):
    texts, annotations = zip(*parse_annotated_sentences())
    for text, true_spans, row in zip(
        texts, annotations, find(spark, model, texts), strict=True
    ):
        model_spans = {span[:3] for span in row.spans if not span.certain}
        assert model_spans <= true_spans <= {span[:3] for span in row.spans}, text


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
        "😀 zoé.b@example.org, or a@b.co": "😀 [EMAIL], or [EMAIL]",
        "Reach us on (212) 555-0147.": "Reach us on [PHONE].",
        "Please call 2125550147 now": "Please call [PHONE] now",
        "two 7536784127813051 4111111111111111 here": "two 7536784127813051 [CARD] here",
        "or +1 (212) 555-0147 4111111111111111 then": "or [PHONE] [CARD] then",
        "or +1 (212) 555-0147 63.51.224.77 then": "or [PHONE] [IP] then",
        "seen at jo.25@example.org once": "seen at [EMAIL] once",
        "seen from 2001:db8::8a2e:370 once": "seen from [IP] once",
        "a@b.co\ufeff stays": "[EMAIL]\ufeff stays",
    }
    non_pii_texts = [
        "Your order 2125550147 left",
        "on 2024-03-11 at 12:30:45",
        "1 250 000 people",
    ]
    cases |= {text: text for text in non_pii_texts}
    assert [row.redacted for row in find(spark, model, list(cases))] == list(
        cases.values()
    )


def test_edge_case_rows_and_very_long_texts(spark, model):
    adversarial_text = "1 " * 50_000 + "a" * 200_000 + " @ x@y" + ".z" * 50_000
    rows = [(1, None), (2, ""), (3, "a@b.co"), (3, "a@b.co"), (4, adversarial_text)]
    rows += [(None, "é a@b.co " * 10_000)]
    results = find_personal_data(documents(spark, rows), model).collect()
    other_results = [row for row in results if row.doc_id != 4]
    assert sorted(
        (row.doc_id or 0, len(row.spans), row.redacted) for row in other_results
    ) == [
        (0, 10_000, "é [EMAIL] " * 10_000),
        (1, 0, ""),
        (2, 0, ""),
        *[(3, 1, "[EMAIL]")] * 2,
    ]
    certain_spans = [
        span[:3]
        for row in results
        if row.doc_id == 4
        for span in row.spans
        if span.certain
    ]
    assert certain_spans == [
        ("email", adversarial_text.index("x@y"), len(adversarial_text))
    ]


def test_empty_tables(spark, model):
    assert find(spark, model, []) == []
    with pytest.raises(InvalidInputError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))

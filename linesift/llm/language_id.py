"""Language identification that combines the text model with source metadata.

    P(language | evidence)  ~  P(text | language) * P(declared | language) * P(language | host)

Each readable text contributes a soft vote (its normalised likelihoods), and the other two factors
are estimated by aggregating those votes. Priors are smoothed hierarchically: host towards domain,
domain towards suffix (TLD), and suffix towards the corpus. Each level excludes the votes of the
level below it, to avoid leaking a text's vote into its own prior. The reliability of declared
languages is estimated from the same votes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from linesift.llm.arrays import slice_batches
from linesift.llm.corpus import ROW_KEY, select_with_row_key, sanitize_text
from linesift.llm.language_model import TextModel
from linesift.llm.markup import parse_page
from linesift.operators.joins import skew_join
from linesift.storage.workspace import materialize

UNDETERMINED = "und"

# Country-code TLDs, grouped by the language that most of their sites use.
_COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]+)$"
)

# Prior reliability of a country-code TLD and of a declared language, before any votes.
_SUFFIX_TRUST = 0.7
_DECLARATION_TRUST = 0.9
# Pseudocount: the weight, in votes, of these priors and of the parent level's prior.
_PRIOR_VOTES = 10.0

_MIN_TRIGRAM_COVERAGE = 0.5
_PRIOR_LEVELS = ["suffix", "domain", "host"]


def _compute_language_votes(
    batches: Iterator[pa.RecordBatch], model: TextModel, markup: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts, declared = batch["text"], batch["declared"]
        if markup:
            pages = [parse_page(html) for html in texts.to_pylist()]
            texts = pa.array([page.text for page in pages], pa.string())
            declared = pa.array(
                [page.language for page in pages], pa.string()
            ).fill_null(declared)
        likelihoods, coverage = model.score(texts)
        is_readable = coverage >= _MIN_TRIGRAM_COVERAGE
        votes = pa.array(
            list(likelihoods * is_readable[:, None]), pa.list_(pa.float64())
        )
        yield pa.record_batch(
            [batch["key"], batch["host"], declared, pa.array(is_readable), votes],
            ["key", "host", "declared", "readable", "votes"],
        )


def _votes(df: DataFrame, model: TextModel, markup: bool) -> DataFrame:
    """Replace the text with its votes, add domain and suffix, and null unknown declared tags."""
    vote_schema = StructType.fromDDL("readable boolean, votes array<double>")
    schema = StructType([*df.drop("text").schema, *vote_schema])
    votes_df = df.mapInArrow(
        lambda batches: _compute_language_votes(batches, model, markup), schema
    )
    primary_tag = regexp_extract(lower("declared"), "[a-z]+", 0)
    return votes_df.withColumns(
        {
            "declared": when(primary_tag.isin(list(model.languages)), primary_tag),
            "domain": coalesce(
                nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), col("host")
            ),
            "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
        }
    )


def _double_array_literal(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<double>")


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _sum_votes(df: DataFrame, keys: Sequence[str], num_languages: int) -> DataFrame:
    sums = array(*[F.sum(col("votes")[index]) for index in range(num_languages)])
    return df.groupBy(*keys).agg(sums.cast("array<double>").alias("votes"))


def _refine_prior(df: DataFrame, votes_col: str, child_votes_col: str) -> DataFrame:
    """Update the Dirichlet `prior` with a level's votes, excluding those of its child level."""
    other_votes = zip_with(
        votes_col,
        child_votes_col,
        lambda total, child: greatest(total - child, lit(0.0)),
    )
    df = df.withColumn(
        "prior", zip_with(other_votes, "prior", lambda n, p: n + _PRIOR_VOTES * p)
    )
    totals = array_repeat(_array_sum("prior"), size("prior"))
    return df.withColumn(
        "prior", zip_with("prior", totals, lambda value, total: value / total)
    )


def _compute_host_priors(
    votes_df: DataFrame, languages: Sequence[str], corpus_prior: np.ndarray
) -> DataFrame:
    """Return each host's `host_votes` and its `prior` from the corpus, suffix and domain levels."""
    host_votes = materialize(
        _sum_votes(votes_df, _PRIOR_LEVELS, len(languages)), "host-votes"
    )
    df = host_votes.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = _sum_votes(host_votes, [level], len(languages))
        df = skew_join(
            df, level_votes.withColumnRenamed("votes", f"{level}_votes"), level
        )

    prior = _double_array_literal(corpus_prior)
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if suffixes := _COUNTRY_SUFFIXES.get(language):
            suffix_prior = _double_array_literal(
                _SUFFIX_TRUST * one_hot + (1 - _SUFFIX_TRUST) * corpus_prior
            )
            prior = when(col("suffix").isin(suffixes.split()), suffix_prior).otherwise(
                prior
            )
    df = _refine_prior(df.withColumn("prior", prior), "suffix_votes", "domain_votes")
    return _refine_prior(df, "domain_votes", "host_votes").select(
        "host", "host_votes", "prior"
    )


def _declaration_likelihood(
    votes: dict[str | None, list], languages: Sequence[str]
) -> Column:
    """Estimate P(declared | language) for each language from votes grouped by declared tag."""
    num_languages = len(languages)
    prior = _DECLARATION_TRUST * np.eye(num_languages) + (1 - _DECLARATION_TRUST) / max(
        num_languages, 1
    )
    observed = np.array(
        [votes.get(declared, [0.0] * num_languages) for declared in languages]
    )
    confusion_matrix = (
        observed.reshape(num_languages, num_languages) + _PRIOR_VOTES * prior
    )
    likelihoods = zip(languages, confusion_matrix / confusion_matrix.sum(axis=0))
    cases = [
        when(col("declared") == declared, _double_array_literal(row))
        for declared, row in likelihoods
    ]
    return coalesce(*cases, _double_array_literal(np.ones(num_languages)))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    address: str | None = None,
    declared: str | None = None,
    markup: bool = False,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return the `keys`, language, confidence, text_language and accepted for each input row.

    `address` names a column of URLs, hosts or source names, and `declared` a column of language
    tags. With `markup`, texts are parsed as HTML and the page's declared language takes precedence.
    text_language is the prediction from the text alone. A row is accepted if its posterior is at
    least `min_confidence`.

    A text that is null, has no letters or consists mostly of unseen trigrams is labelled `und` with
    confidence 0, regardless of other evidence. Null or unknown declared tags are ignored, and rows
    without an address are grouped under one host. Ties go to the language that sorts first. Null
    keys are preserved, and duplicate rows each contribute a vote and each get a result.
    """

    def column_or_null(column: str | None) -> Column:
        return (col(column) if column else lit(None)).cast("string")

    host = regexp_extract(lower(trim(column_or_null(address))), _HOST_PATTERN, 1)
    df = df.select(
        struct(*keys).alias("key"),
        coalesce(host, lit("")).alias("host"),
        column_or_null(declared).alias("declared"),
        sanitize_text(text).alias("text"),
    )
    votes_df = materialize(_votes(df, model, markup), "language-votes")

    languages = model.languages
    votes_by_declaration = dict(
        _sum_votes(votes_df, ["declared"], len(languages)).collect()
    )
    corpus_votes = np.sum(
        [np.ones(len(languages)), *votes_by_declaration.values()], axis=0
    )
    priors_df = _compute_host_priors(
        votes_df, languages, corpus_votes / corpus_votes.sum()
    )
    evidence_df = _refine_prior(
        skew_join(votes_df, priors_df, "host"), "host_votes", "votes"
    )

    posterior = col("prior")
    for factor in (
        col("votes"),
        _declaration_likelihood(votes_by_declaration, languages),
    ):
        posterior = zip_with(posterior, factor, lambda left, right: left * right)

    def predict_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)) * col(
            "readable"
        ).cast("int")
        return lit([UNDETERMINED, *languages])[coalesce(position, lit(0))]

    confidence = when(col("readable"), array_max("posterior") / _array_sum("posterior"))
    confidence = F.round(confidence.otherwise(0.0), 6)
    return evidence_df.withColumn("posterior", posterior).select(
        "key.*",
        predict_language("posterior").alias("language"),
        confidence.alias("confidence"),
        predict_language("votes").alias("text_language"),
        (col("readable") & (confidence >= min_confidence)).alias("accepted"),
    )


def filter_by_language(
    documents: DataFrame,
    model: TextModel,
    wanted: Sequence[str] | None = None,
    address: str = "source",
    min_confidence: float = 0.8,
) -> DataFrame:
    """Keep documents accepted as a `wanted` language (default: any) and set lang to it.

    Rows with a null id are dropped. Duplicate rows are preserved; if rows with the same id and text
    get different predictions, the most confident qualifying one applies to all of them.
    """
    keyed_df = select_with_row_key(
        documents, col("text"), col(address).alias("address")
    )
    predictions = identify_languages(
        keyed_df, model, ROW_KEY, address="address", min_confidence=min_confidence
    ).filter("accepted")
    if wanted is not None:
        predictions = predictions.filter(col("language").isin(list(wanted)))
    predictions = predictions.groupBy(ROW_KEY).agg(
        F.max(struct("confidence", "language")).alias("best")
    )
    accepted_df = skew_join(
        select_with_row_key(documents, struct("*").alias("row")), predictions, ROW_KEY
    )
    relabelled = col("row").withField("lang", col("best.language"))
    return accepted_df.select(relabelled.alias("row")).select("row.*")

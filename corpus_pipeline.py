"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last return documents with their columns preserved. Each result is materialised to shared
storage, so losing an executor requires recomputing at most part of one stage.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. Extra
columns, regardless of name, do not affect the logic and pass through all stages but the last.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from linesift.llm.corpus import read_table
from linesift.llm.exact_dedup import drop_exact_duplicates
from linesift.llm.language_id import filter_by_language
from linesift.llm.language_model import fit_text_model
from linesift.llm.mixing import cyclic_weights, mix_documents
from linesift.llm.near_dedup import drop_near_duplicates
from linesift.llm.pieces import encode
from linesift.llm.queries import PIECE_MODEL
from linesift.llm.tokenizer_files import tokenizer_path
from linesift.storage.workspace import materialize

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and set `lang` on the rest.

    The model is trained on the documents' own labels. Rows with a null id, null or empty text, or
    tied language scores are dropped. Duplicate rows are kept, and null sources share one prior. If
    no row is labelled, a warning is logged and the input is returned unchanged.
    """
    model = fit_text_model(docs)
    if not model.languages:
        logger.warning(
            "no document has a language label, so none is filtered by language"
        )
        return docs
    return filter_by_language(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the latest.

    Null and empty texts are equal. Identical rows are kept once; rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each connected cluster of near-duplicates (similarity >= 0.8).

    Null, empty and blank texts form one cluster. Output ids are unique; null ids are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights that cycle through 1, 2, 3.

    The null source sorts last. Null and empty texts count as zero words but are sampled normally
    within their source, as are duplicate rows. Null ids are dropped. A fixed seed breaks all ties.
    """
    return mix_documents(docs, cyclic_weights)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and flag whether they decode back to the original text.

    Null and empty texts have no tokens. Duplicate rows and rows with a null id are preserved.
    """
    return encode(docs, tokenizer_path(PIECE_MODEL), verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

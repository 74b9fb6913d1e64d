"""Queries that run each operator with production settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from linesift.llm.corpus import read_table
from linesift.llm.exact_dedup import find_exact_duplicates
from linesift.llm.language_id import identify_languages
from linesift.llm.language_model import fit_text_model
from linesift.llm.mixing import cyclic_weights, plan_mix
from linesift.llm.near_dedup import find_near_duplicate_classes
from linesift.llm.neighbours import find_nearest_neighbours
from linesift.llm.pieces import encode
from linesift.llm.pii import find_personal_data, fit_span_model
from linesift.llm.pii_candidates import KINDS
from linesift.llm.pii_examples import generate_synthetic_examples
from linesift.llm.substring_dedup import remove_repeated_passages
from linesift.llm.token_counts import count_tokens
from linesift.llm.tokenizer_files import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page; each row has a doc_id or a page_id.

    Document labels are used only to train the text model. A document's source is treated as its
    host. For pages, the URL and the language declared in the markup are additional signals.
    """
    documents, pages = (
        read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    model = fit_text_model(documents)
    document_languages = identify_languages(documents, model, address="source")
    page_languages = identify_languages(
        pages, model, ["page_id"], "html", "url", markup=True
    )
    return document_languages.unionByName(page_languages, allowMissingColumns=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix whose source weights cycle 1, 2, 3."""
    return plan_mix(read_table(spark, data_dir, "documents"), cyclic_weights)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near duplicates linked by a similarity >= 0.8."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of the `certain` spans."""
    model = fit_span_model(generate_synthetic_examples(spark))
    detections = find_personal_data(read_table(spark, data_dir, "documents"), model)
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 1,024-token context length."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, cache_dir
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text hash."""
    documents = read_table(spark, data_dir, "documents")
    deduped = remove_repeated_passages(documents, window=50, keep_layout=False)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    model = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode(read_table(spark, data_dir, "documents"), model, verify=True)

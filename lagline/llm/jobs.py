"""Jobs that run each corpus operator on a full table in a data directory and return compact, comparable results."""

import math
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from lagline.llm.bpe import bpe_round_trip
from lagline.llm.documents import get_unique_id_texts, read_corpus_table
from lagline.llm.embedding_dedup import embedding_dedup
from lagline.llm.exact_dedup import exact_dedup
from lagline.llm.filter_audit import audit_filters, text_statistics
from lagline.llm.infilling import fill_in_middle, restore_order
from lagline.llm.jaccard import jaccard_join
from lagline.llm.language_id import fit_language_filters, identify_languages
from lagline.llm.mixing import fit_domain_model, mix_domains
from lagline.llm.paragraph_dedup import ParagraphRules, paragraph_dedup
from lagline.llm.pii import bootstrap_detector, detect_pii
from lagline.llm.pii_candidates import PII_KINDS
from lagline.llm.quality import QualityModel, classify_quality, fit_quality_model
from lagline.llm.suffix_dedup import suffix_dedup
from lagline.llm.token_files import read_token_files, write_token_files
from lagline.session import ensure_scan_parallelism
from lagline.workspace import JobOutput

# Predicates on text statistics that flag short, repetitive, uppercase-heavy, marked-up or duplicate documents.
HEURISTIC_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}


def load_corpus_sql(name: str) -> str:
    """Load the DuckDB reference query for job ``name``. Tests compare the job's output against it."""
    return (resources.files("lagline.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def domain_mix(
    spark: SparkSession,
    data_dir: str,
    domain_column: str = "lang",
    targets: Mapping[str, float] | None = None,
    trust: float = 0.0,
    max_rate: float = math.inf,
) -> DataFrame:
    """Compute how often to sample each document to match ``targets`` (default: uniform) at the same total token count.

    The classifier is trained on documents with a populated ``domain_column``. To mix by a column that cannot be
    predicted from the text, as is common with ``source``, increase ``trust`` (see :func:`fit_domain_model`). Documents
    are upsampled as much as the targets require, up to ``max_rate``.
    """
    documents = _read_documents(spark, data_dir)
    return mix_domains(
        documents,
        fit_domain_model(documents, domain_column, trust=trust),
        targets,
        max_rate=max_rate,
    )


def is_held_out() -> Column:
    """Return a predicate for a deterministic 25% holdout of ids, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels that are not held out."""
    return fit_quality_model(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels").where(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = classify_quality(
        ensure_scan_parallelism(_read_documents(spark, data_dir)),
        train_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_join(_read_documents(spark, data_dir))


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    tokens_dir = JobOutput(spark, output_dir, "stored_tokens").path("tokens")
    write_token_files(_read_documents(spark, data_dir), tokens_dir)
    tokens = read_token_files(spark, tokens_dir, packed=True)
    return tokens.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.93."""
    return embedding_dedup(read_corpus_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the group's retained document, and the text digest."""
    documents = _read_documents(spark, data_dir)
    digests = get_unique_id_texts(documents).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return exact_dedup(documents).join(digests, "doc_id")


def summarize_token_round_trip(
    documents: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, digests of its token ids and decoded text, and ``token_ids``."""
    return bpe_round_trip(
        documents.select("doc_id", "text", *passthrough_columns)
    ).select(
        "doc_id",
        *passthrough_columns,
        _array_size_as("token_ids", "n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    return summarize_token_round_trip(
        ensure_scan_parallelism(_read_documents(spark, data_dir))
    ).drop("token_ids")


def repeated_paragraphs(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Remove paragraphs and passages duplicated from earlier documents, and report the removed spans.

    Lines with fewer than ``min_words`` words are treated as headings or notices and only removed as part of a passage.
    """
    deduped = paragraph_dedup(
        _read_documents(spark, data_dir), ParagraphRules(min_words)
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size_as("spans", "n_spans"),
        "spans",
        "text",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all spans serialized as a string."""
    documents = _read_documents(spark, data_dir)
    detected = detect_pii(
        ensure_scan_parallelism(documents), bootstrap_detector(documents)
    )
    detected = detected.select(
        "doc_id", "spans", F.filter("spans", lambda span: span["base"]).alias("base")
    )

    def format_spans(column: str) -> Column:
        return array_join(
            transform(
                column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = [
        _array_size_as(expr(f"filter(base, span -> span.kind = '{kind}')"), f"n_{kind}")
        for kind in PII_KINDS
    ]
    digest = sha2(format_spans("base"), 256).alias("base_sha256")
    return detected.select(
        "doc_id",
        *counts,
        digest,
        format_spans("spans").alias("spans"),
        _array_size_as("spans", "n_spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    deduped = suffix_dedup(_read_documents(spark, data_dir))
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduped.select(
        "doc_id", "n_bytes", "n_removed", _array_size_as("spans", "n_spans"), digest
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, training on the ``lang`` labels that are not held out."""
    documents = ensure_scan_parallelism(_read_documents(spark, data_dir))
    predictions = identify_languages(
        documents, fit_language_filters(documents.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "margin"
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, filters: Mapping[str, str] = HEURISTIC_FILTERS
) -> DataFrame:
    """Report what each ordering of the heuristic filters removes per language, including good and toxic counts.

    ``filters`` are SQL predicates on the columns of :func:`text_statistics`. A document counts as good or toxic if any
    of its labels marks it as such.
    """
    labels_by_doc = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    label_flags = labels_by_doc.agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    stats = text_statistics(_read_documents(spark, data_dir), "lang").join(
        label_flags, "doc_id", "left"
    )
    predicates = {name: expr(condition) for name, condition in filters.items()}
    return audit_filters(
        stats, predicates, "part", {"good_lost": "good", "toxic_lost": "toxic"}
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and invert the FIM transform, and return each document's segment lengths and digests of both texts."""
    restored = restore_order(fill_in_middle(_read_documents(spark, data_dir)))
    digests = [
        sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")
    ]
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size_as(column: Column | str, name: str) -> Column:
    return size(column).cast("long").alias(name)

"""Document quality classification using similarity-weighted k-nearest neighbours in a latent semantic space."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from lagline.functions.draws import Draws
from lagline.llm.documents import sample_rows, get_unique_id_texts, text_or_empty
from lagline.llm.ragged import Ragged, iter_text_batches
from lagline.llm.words import hash_windows, mix64, split_words
from lagline.workspace import materialize

QUALITY_THRESHOLD = 0.7
# Number of features per term family. Besides the words themselves, features capture orthography and repetition.
TERM_FAMILIES = {
    "words": 384,
    "bytes": 256,
    "shapes": 256,
    "lengths": 24,
    "word_gaps": 16,
    "phrase_repeats": 2,
}
_ROWS_AT_ONCE, _BYTES_AT_ONCE = 256, 2**20
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """``projection`` maps term weights to the latent space, where ``examples`` are unit vectors with ``labels``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit a latent space to labelled documents using truncated SVD, and project them into it.

    ``labels`` has columns ``doc_id`` and ``quality``. Values other than 0 and 1 and ids with no matching document are
    ignored, and multiple labels for an id are averaged. At most ``max_examples`` labelled documents are randomly
    sampled, which bounds the data that is collected and later broadcast. Examples without words are dropped.
    """
    valid_labels = labels.where(col("quality").cast("double").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    matched_labels = materialize(
        mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        sample_rows(matched_labels, Draws(seed, "doc_id"), max_examples)
    )

    def serialize_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for weights in _term_weights_in_blocks(batches):
            yield pa.array(map(bytes, weights.astype(np.float16)), pa.binary())

    examples = get_unique_id_texts(documents).join(broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "doc_id", "label", arrow_udf(serialize_weights, "binary")("text").alias("terms")
    )
    table = examples.toArrow().sort_by("doc_id")
    terms = (
        Ragged.of(table["terms"])
        .values.view(np.float16)
        .reshape(-1, sum(TERM_FAMILIES.values()))
    )
    has_words = terms.any(axis=1)
    terms = terms[has_words].astype(np.float32)
    mean_labels = table["label"].to_numpy()[has_words]
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    tfidf = _normalize_rows(terms * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = idf[:, None] * eigenvectors[:, -dimensions:]
    return QualityModel(projection, _normalize_rows(terms @ projection), mean_labels)


def quality_score(
    spark: SparkSession, model: QualityModel, k: int = 15, weight_exponent: float = 8
) -> Column:
    """Score each row's full ``text`` from 0 to 1 by its similarity to high-quality versus low-quality examples.

    Exact cosine similarities to all examples are computed in blocks of rows. The ``k`` nearest neighbours vote,
    including ties with the k-th, each weighted by its similarity raised to ``weight_exponent``. Null texts and texts
    without words score 0. A text with no positive similarity gets the mean label, or 1 if there are no examples.

    Terms in very long texts are counted in 1 MiB chunks to limit memory overhead. Repeated words are only detected
    within a chunk.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        projection, examples, labels = broadcast_model.value
        for weights in _term_weights_in_blocks(batches):
            scores = knn_vote(
                _normalize_rows(weights @ projection) @ examples.T,
                labels,
                k,
                weight_exponent,
            )
            yield pa.array(np.where(weights.any(axis=1), scores, 0.0))

    return arrow_udf(score, "double")(text_or_empty().cast("binary"))


def classify_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` from :func:`quality_score`, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Scores depend only on the text, so ids may be null or duplicated. Existing columns with these names are replaced.
    """
    scored = documents.withColumn("score", quality_score(documents.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def knn_vote(
    cosines: np.ndarray, labels: np.ndarray, k: int, weight_exponent: float
) -> np.ndarray:
    """Return the weighted mean label of each row's nearest examples, or the global mean if no cosine is positive."""
    n_rows, n_examples = cosines.shape
    cutoffs = (
        np.partition(cosines, -k, axis=1)[:, [-k]] - _TIE_TOLERANCE
        if n_examples > k
        else 0
    )
    rows, neighbours = np.divmod(
        np.flatnonzero(cosines > np.maximum(cutoffs, 0)), max(n_examples, 1)
    )
    weights = cosines[rows, neighbours] ** weight_exponent
    votes = np.bincount(rows, weights * labels[neighbours], n_rows)
    totals = np.bincount(rows, weights, n_rows)
    # Round off floating-point noise, which depends on the other rows in the block.
    return np.divide(
        votes,
        totals,
        out=np.full(n_rows, labels.mean() if n_examples else 1.0),
        where=totals > 0,
    ).round(9)


def term_weights(texts: Ragged) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies per family, or zeros if it has no words."""
    family_counts = [
        sum(counts) for counts in zip(*map(_term_counts, _iter_text_chunks(texts)))
    ]
    weights = [
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        for counts in family_counts
    ]
    return np.hstack(weights) * family_counts[0].any(axis=1, keepdims=True)


def _iter_text_chunks(texts: Ragged) -> Iterator[Ragged]:
    """Split a single long text into chunks, after nearby whitespace if possible. Yield multi-text batches unchanged."""
    remaining = texts.values
    while len(texts.lengths) == 1 and len(remaining) > _BYTES_AT_ONCE:
        chunk_end = _BYTES_AT_ONCE - np.argmax(
            remaining[:_BYTES_AT_ONCE][:-256:-1] <= ord(" ")
        )
        yield Ragged(remaining[:chunk_end], np.array([0, chunk_end]))
        remaining = remaining[chunk_end:]
    yield Ragged(remaining, np.minimum(texts.offsets, len(remaining)))


def _term_counts(texts: Ragged) -> list[np.ndarray]:
    words = split_words(texts)
    hashes = words.hashes.values
    row_ids = words.hashes.owners()
    lengths = words.ends - words.starts
    first_class = _byte_classes()[texts.values[words.starts]]
    last_class = _byte_classes()[texts.values[words.ends - 1]]
    same_text = row_ids[2:] == row_ids[:-2]
    phrase_row_ids = row_ids[2:][same_text]
    terms = {
        "words": (row_ids, hashes % TERM_FAMILIES["words"]),
        "bytes": (texts.owners(), texts.values),
        "shapes": (
            row_ids,
            mix64(first_class << 8 | last_class) % TERM_FAMILIES["shapes"],
        ),
        "lengths": (row_ids, lengths),
        "word_gaps": (row_ids, _repeat_gap_buckets(hashes, row_ids)),
        "phrase_repeats": (
            phrase_row_ids,
            _repeat_gap_buckets(hash_windows(hashes, 3)[same_text], phrase_row_ids) > 0,
        ),
    }
    family_counts = []
    for family, (rows, columns) in terms.items():
        n_terms = TERM_FAMILIES[family]
        n_texts = len(texts.lengths)
        flat_indices = rows * n_terms + np.minimum(
            columns.astype(np.int64), n_terms - 1
        )
        family_counts.append(
            np.bincount(flat_indices, minlength=n_texts * n_terms).reshape(
                n_texts, n_terms
            )
        )
    return family_counts


def _term_weights_in_blocks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for texts in iter_text_batches(batches, _BYTES_AT_ONCE):
        for start in range(0, len(texts), _ROWS_AT_ONCE):
            yield term_weights(Ragged.of(texts[start : start + _ROWS_AT_ONCE]))


def _byte_classes() -> np.ndarray:
    """Map bytes to classes: one each for digits, uppercase letters and other letters. Other bytes map to themselves."""
    classes = np.arange(256, dtype=np.uint64)
    for low, high in ("09", "AZ", "az"):
        classes[ord(low) : ord(high) + 1] = ord(low)
    classes[128:] = ord("a")
    return classes


def _repeat_gap_buckets(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return the bit length of each hash's distance to its previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(
        (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    is_repeat = (sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32) & (
        row_ids[positions[1:]] == row_ids[positions[:-1]]
    )
    buckets = np.zeros(len(hashes), np.int64)
    buckets[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return buckets


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1)

"""Language identification using bit-sliced Bloom filters of character n-grams (based on Jacob and Gokhale, 2007).

Each language has a Bloom filter of its distinctive n-grams. The filters share hash functions and are interleaved by
slot, so the bitwise AND of an n-gram's slots is a bitmask of all languages whose filters contain it.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from lagline.arrow import create_local_dataframe
from lagline.llm.documents import utf8_text
from lagline.llm.ragged import Ragged, character_starts
from lagline.llm.words import GOLDEN, mix64
from lagline.workspace import materialize, save_table, scratch_scope

UNDETERMINED = "und"
# Cap the total filter size (one bit per slot per language), since the filters are broadcast to every task.
MAX_FILTER_BYTES = 2**26
WINDOW_BYTES = 2**16

_SPACE = ord(" ")
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, margin: double>"
_MODEL_SCHEMA = (
    "languages array<string>, slices binary, orders array<int>, probes int, slots int"
)
# When counting n-grams, the low bits of the hash key are reserved for the language index.
_LANGUAGE_BITS = 12
_HALF_HASH_BITS = (64 - _LANGUAGE_BITS) // 2
_COUNTS_PER_MERGE = 2**20


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``slices[i // 8, slot]`` stores that slot for ``languages[i]``.

    Languages are sorted by descending training document count, then by name.
    """

    languages: list[str]
    slices: np.ndarray
    orders: tuple[int, ...]
    probes: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filters as a single-row table, so other corpora or streams can be classified without refitting."""
        row = self._asdict() | {
            "slices": self.slices.tobytes(),
            "slots": self.slices.shape[1],
        }
        save_table(create_local_dataframe(spark, [row], _MODEL_SCHEMA), path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LanguageFilters":
        languages, slices, orders, probes, slots = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return LanguageFilters(
            languages,
            np.frombuffer(slices, np.uint8).reshape(-1, slots),
            tuple(orders),
            probes,
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        set_bit_counts = _popcounts(self.slices, np.zeros(1, np.int64), 1)[
            0, : len(self.languages)
        ]
        return (set_bit_counts / self.slices.shape[1]) ** self.probes

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's language membership bitmask, with one row of bytes per eight languages."""
        probe_slots = _bloom_slots(
            ngrams, ngrams >> _HALF_HASH_BITS, self.probes, self.slices.shape[1]
        )
        return np.bitwise_and.reduce(
            [self.slices.take(slots, axis=1) for slots in probe_slots]
        )


def fit_language_filters(
    documents: DataFrame,
    language_column: str = "lang",
    orders: Sequence[int] = (1, 2, 3, 4),
    min_share: float = 2e-6,
    min_ratio: float = 0.25,
    slots: int = 2**20,
    probes: int = 2,
) -> LanguageFilters:
    """Fit the filters on n-grams from the full text of every row with a non-null ``language_column``.

    An n-gram is a sequence of lowercased letters that may include the space before or after its word. Each filter
    stores n-grams with a relative frequency of at least ``min_share`` in its language, which caps it at
    ``1 / min_share`` entries for any corpus size. The frequency must also reach ``min_ratio`` times the maximum across
    languages; otherwise quotations, boilerplate and label noise would put every n-gram of a large corpus in every filter.

    All rows are used regardless of id; texts that are null or have no letters contribute no n-grams. Spark aggregates
    the counts and bits, and only the final filters are collected. Raises if they would exceed ``MAX_FILTER_BYTES``.
    """
    if min(orders) < 1 or probes < 1 or slots < 64 or slots % 64:
        raise ValueError(
            "Orders and probes must be positive, and slots a positive multiple of 64"
        )
    rows = documents.select(
        col(language_column).cast("string").alias("language"),
        _padded_text().alias("text"),
    )
    rows = rows.where(col("language").isNotNull())
    max_langs = min(MAX_FILTER_BYTES * 8 // slots, 2**_LANGUAGE_BITS)
    doc_counts = (
        rows.groupBy("language")
        .count()
        .orderBy(desc("count"), "language")
        .limit(max_langs + 1)
        .collect()
    )
    if len(doc_counts) > max_langs:
        raise ValueError(
            f"{language_column} has more than {max_langs} values, too many for filters of {slots} slots"
        )
    languages = [row["language"] for row in doc_counts]
    language_id = (
        array_position(lit(languages).cast("array<string>"), col("language")) - 1
    )
    with scratch_scope(documents.sparkSession):
        counts = materialize(
            _count_ngrams(rows.withColumn("language", language_id), orders)
        )
        words = _build_filter_words(
            _select_distinctive_ngrams(counts, min_share, min_ratio), slots, probes
        ).toArrow()
    fitted_ids, filter_indices = np.unique(
        words["language"].to_numpy(), return_inverse=True
    )
    filters = np.zeros((len(fitted_ids), slots // 64), "<i8")
    filters[filter_indices, words["word"].to_numpy()] = words["bits"].to_numpy()
    slices = np.zeros(((len(fitted_ids) + 7) // 8, slots), np.uint8)
    for i, bits in enumerate(filters):
        slices[i // 8] |= np.unpackbits(bits.view(np.uint8), bitorder="little") << i % 8
    return LanguageFilters(
        [languages[language_id] for language_id in fitted_ids],
        slices,
        tuple(orders),
        probes,
    )


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Add ``lang_pred``, the language whose filter matches the most n-grams in the full text, with confidence metrics.

    ``score`` is the fraction of n-grams matching that language and ``margin`` is its lead over the runner-up. Both
    range from 0 to 1 and are corrected for each filter's false positive rate. Ties go to the language with more
    training documents. Returns ``und`` and zeros if the text is null or has no letters, or the model has no languages.

    Predictions depend only on the text, so ids may be null or duplicated. Existing output columns are replaced.
    Texts are processed ``window_bytes`` at a time, so a long text needs no memory beyond its own bytes.
    """
    prediction = struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(_PREDICTION_SCHEMA)
    if filters.languages:
        broadcast_filters = documents.sparkSession.sparkContext.broadcast(
            tuple(filters)
        )
        fp_rates = filters.false_positive_rates()

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = LanguageFilters(*broadcast_filters.value)
            for texts in batches:
                yield _predict_languages(
                    model.languages,
                    fp_rates,
                    *_count_hits(model, Ragged.of(texts), window_bytes),
                )

        prediction = arrow_udf(predict_batches, _PREDICTION_SCHEMA)(_padded_text())
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "margin")}
    )


def iter_char_ngrams(
    texts: Ragged, orders: Sequence[int], window_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all n-grams by window. Texts must be UTF-8 and space-padded at both ends."""
    # Read far enough past each window to complete the n-grams that start in it.
    lookahead_bytes = 4 * max(orders)
    for window_start in range(0, len(texts.values), window_bytes):
        chunk = texts.values[
            window_start : window_start + window_bytes + lookahead_bytes
        ]
        chars = _normalize_code_points(
            np.frombuffer(
                chunk.tobytes().decode(errors="ignore").encode("utf-32-le"), "<u4"
            )
        )
        char_starts = character_starts(chunk[:window_bytes])
        rows = Ragged(
            char_starts, np.searchsorted(char_starts, texts.offsets - window_start)
        ).owners()
        in_word, hashes = chars != _SPACE, chars
        for order in range(1, max(orders) + 1):
            if order == 1:
                is_valid = in_word
            else:
                hashes = hashes[:-1] * GOLDEN + chars[order - 1 :]
                is_valid = (
                    in_word[:-1] | in_word[1:]
                    if order == 2
                    else is_valid[:-1] & in_word[order - 2 : -1]
                )
            if order in orders and len(
                indices := np.flatnonzero(is_valid[: len(rows)])
            ):
                yield rows[indices], (mix64(hashes[indices]) >> _LANGUAGE_BITS).view(
                    np.int64
                )


def _padded_text() -> Column:
    """Pad the text with a space on each side, or return an empty string if it has no letters."""
    text = utf8_text()
    return when(text.rlike(r"\p{L}"), concat(lit(" "), text, lit(" "))).otherwise("")


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep combining marks, and replace all other code points with a space."""
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.full(code_points.max(initial=0) + 1, _SPACE, np.uint64)
    for character in map(chr, unique_code_points):
        if unicodedata.category(character)[0] in "LM":
            lookup[ord(character)] = ord(character.lower()[0])
    return lookup.take(code_points)


def _bloom_slots(
    ngram: np.ndarray | Column, high_bits: np.ndarray | Column, probes: int, slots: int
) -> list:
    """Compute an n-gram's slots by double hashing (Kirsch and Mitzenmacher, 2006). Works in both NumPy and Spark."""
    return [
        ngram % slots,
        *((ngram + probe * (2 * high_bits + 1)) % slots for probe in range(1, probes)),
    ]


def _count_ngrams(rows: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count each ``gram`` per ``language``. Map-side aggregation keeps frequent n-grams from skewing the shuffle."""

    def merge_counts(partials: list[pa.Table]) -> pa.Table:
        summed = (
            pa.concat_tables(partials)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return summed.rename_columns(["key", "count"])

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials, n_buffered = [], 0
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for row_indices, ngrams in iter_char_ngrams(
                Ragged.of(batch["text"]), orders, WINDOW_BYTES
            ):
                keys, counts = np.unique_counts(
                    ngrams << _LANGUAGE_BITS | language_ids[row_indices]
                )
                partials.append(pa.table({"key": keys, "count": counts}))
                if (n_buffered := n_buffered + len(keys)) > _COUNTS_PER_MERGE:
                    partials = [merge_counts(partials)]
                    if len(partials[0]) > _COUNTS_PER_MERGE // 2:
                        yield from partials.pop().to_batches()
                    n_buffered = sum(map(len, partials))
        if partials:
            yield from merge_counts(partials).to_batches()

    summed = (
        rows.mapInArrow(preaggregate, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    return summed.selectExpr(
        f"key >>> {_LANGUAGE_BITS} AS gram",
        f"key & {2**_LANGUAGE_BITS - 1} AS language",
        "count",
    )


def _select_distinctive_ngrams(
    counts: DataFrame, min_share: float, min_ratio: float
) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    shares = counts.join(broadcast(totals), "language").withColumn(
        "share", expr("count / total")
    )
    max_share = F.max("share").over(Window.partitionBy("gram"))
    frequent = shares.where(col("share") >= min_share).withColumn("greatest", max_share)
    return frequent.where(col("share") >= min_ratio * col("greatest"))


def _build_filter_words(ngrams: DataFrame, slots: int, probes: int) -> DataFrame:
    """Build the nonzero 64-bit words of each filter, as rows of ``language``, ``word`` index and ``bits``."""
    probe_slots = _bloom_slots(
        col("gram"), shiftright("gram", _HALF_HASH_BITS), probes, slots
    )
    set_slots = ngrams.select("language", explode(array(*probe_slots)).alias("slot"))
    by_word = set_slots.groupBy(
        expr("smallint(language) AS language"), expr("int(slot div 64) AS word")
    )
    return by_word.agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))


def _popcounts(masks: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Count the set bits in ``masks`` by bit position for each of ``count`` rows, using a histogram of byte values."""
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    return np.hstack(
        [
            np.bincount(rows * 256 + mask, minlength=count * 256).reshape(-1, 256)
            @ bits
            for mask in masks
        ]
    )


def _count_hits(
    filters: LanguageFilters, texts: Ragged, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit counts per language and its total n-gram count."""
    hits = np.zeros((len(texts.lengths), len(filters.languages)), np.int64)
    totals = np.zeros(len(texts.lengths), np.int64)
    for rows, ngrams in iter_char_ngrams(texts, filters.orders, window_bytes):
        start, stop = rows[0], rows[-1] + 1
        hits[start:stop] += _popcounts(
            filters.masks(ngrams), rows - start, stop - start
        )[:, : hits.shape[1]]
        totals[start:stop] += np.diff(np.searchsorted(rows, np.arange(start, stop + 1)))
    return hits, totals


def _predict_languages(
    languages: list[str], fp_rates: np.ndarray, hits: np.ndarray, totals: np.ndarray
) -> pa.Array:
    """Pick the language with the highest true hit rate s, solved from the observed rate ``s + (1 - s) * fp_rates``."""
    scores = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.where(
        fp_rates < 1, 1 - fp_rates, 1
    )
    scores = np.column_stack([scores.clip(0, 1), np.zeros(len(totals))])
    predicted_ids = np.where(totals > 0, scores.argmax(axis=1), len(languages))
    second_best, best = np.sort(scores, axis=1)[:, -2:].T
    labels = pa.array([*languages, UNDETERMINED]).take(predicted_ids)
    return pa.StructArray.from_arrays(
        [labels, best.copy(), best - second_best], ["lang_pred", "score", "margin"]
    )

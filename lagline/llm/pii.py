"""Detect and redact PII using regex rules, plus a boosted-tree classifier for additional candidate spans."""

import random
from collections.abc import Iterable, Iterator
from itertools import cycle, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    split,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lagline.functions.draws import Draws
from lagline.llm.documents import sample_rows, utf8_text
from lagline.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)
from lagline.llm.pii_examples import generate_annotated_line
from lagline.llm.ragged import Ragged, lengths_to_offsets, iter_text_batches
from lagline.llm.span_classifier import (
    BoostedTrees,
    find_best_threshold,
    fit_calibration,
    sigmoid,
)

_FINDINGS_SCHEMA = """struct<
    spans: array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>, redacted: string>"""
_CANDIDATE_BATCH_SIZE = 2**14

AnnotatedLine = tuple[str, list[Span]]


class Detector(NamedTuple):
    """PII span classifier: boosted trees, sigmoid calibration parameters and a decision threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: list[float]

    @staticmethod
    def fit(lines: list[AnnotatedLine], recall_weight: float = 1.0) -> "Detector":
        """Train the trees, holding out every fourth line for calibration and threshold tuning.

        A candidate is positive only if it exactly matches an annotated span. Without positive training examples, the
        detector rejects every candidate.
        """
        feature_matrix, labels, _ = _labelled_candidates(
            line for i, line in enumerate(lines) if i % 4
        )
        trees = BoostedTrees.fit(feature_matrix, labels)
        if not labels.any():
            return Detector(trees, 0.0, 0.0, [np.inf] * len(PII_KINDS))
        feature_matrix, labels, kinds = _labelled_candidates(lines[::4])
        slope, intercept = fit_calibration(trees.margins(feature_matrix), labels)
        probs = sigmoid(slope * trees.margins(feature_matrix) + intercept)
        kind_masks = [kinds == kind for kind in range(len(PII_KINDS))]
        thresholds = [
            find_best_threshold(probs[mask], labels[mask], recall_weight)
            for mask in kind_masks
        ]
        return Detector(trees, slope, intercept, thresholds)

    def accepted(self, lines: list[str]) -> Iterator[tuple[int, Span, float]]:
        """Yield (line index, span, probability) for each candidate that meets its kind's threshold, in line order."""
        candidates = (
            (line_idx, span)
            for line_idx, line in enumerate(lines)
            for span in find_candidate_spans(line)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                _build_feature_matrix(
                    (lines[line_idx], span) for line_idx, span in batch
                )
            )
            for (line_idx, span), prob in zip(
                batch, sigmoid(self.slope * margins + self.intercept).tolist()
            ):
                if prob >= self.thresholds[span.kind]:
                    yield line_idx, span, prob


def fit_detector(
    annotated_df: DataFrame, max_lines: int = 20_000, seed: int = 0
) -> Detector:
    """Train a detector on annotated lines with ``text`` and ``spans`` (``kind``, and code point ``start`` and ``end``).

    Collects a random sample of at most ``max_lines`` rows to the driver. Null ``spans`` are treated as empty.
    """
    sample = sample_rows(
        annotated_df.select(utf8_text().alias("text"), "spans"),
        Draws(seed, "text"),
        max_lines,
    )
    return Detector.fit(
        [
            (text, [Span(PII_KINDS.index(s.kind), s.start, s.end) for s in spans or []])
            for text, spans in sample.collect()
        ]
    )


def bootstrap_detector(
    documents: DataFrame,
    n_lines: int = 6000,
    max_contexts: int = 500,
    context_chars: int = 120,
    seed: int = 0,
) -> Detector:
    """Train a detector without annotations, on ``n_lines`` synthetic lines that mix fake identifiers with corpus words.

    Context words come from a random window of ``context_chars`` characters in each of at most ``max_contexts``
    randomly sampled documents, which bounds the data collected to the driver.
    """
    draws, text = Draws(seed, "doc_id"), utf8_text()
    start = (
        draws.fork("start")
        .integer(greatest(length(text) - context_chars, lit(0)) + 1)
        .cast("int")
    )
    words = split(substring(text, start + 1, context_chars), r"\s+")
    sample = sample_rows(
        documents.select("doc_id", words.alias("words")), draws, max_contexts
    )
    # Drop words that could be PII themselves, since they would become mislabelled training examples.
    filtered = sample.select(
        F.filter("words", lambda word: (word != "") & ~word.rlike("[0-9@]"))
    )
    contexts = [row[0] for row in filtered.collect()] or [[]]
    rng = random.Random(seed)
    return Detector.fit(
        [
            generate_annotated_line(context, rng)
            for context in islice(cycle(contexts), n_lines)
        ]
    )


def detect_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans`` (the PII found in each row's full ``text``) and ``redacted`` (the text with PII replaced by tags).

    Each span has ``kind``, ``start`` and exclusive ``end`` in code points, ``base`` and ``probability``. Spans are
    sorted by kind (email, ip, card, phone), then by start. Base spans are validated regex matches and are always kept,
    even if two kinds overlap. Accepted candidates are added unless they overlap an already selected span, prioritised
    by highest probability, then longest span, then earliest start.

    Null texts are treated as empty. Rows are processed independently, so ids may be null or duplicated. Existing
    ``spans`` and ``redacted`` columns are overwritten. Even a very long text is processed by a single task, which
    holds a few copies of it in memory.
    """
    result_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches, 2**23):
            yield pa.array(_scan_texts(texts, detector), arrow_type)

    findings = documents.withColumn(
        "spans", arrow_udf(scan_batches, result_type)(utf8_text())
    )
    return findings.withColumns(
        {
            "redacted": coalesce("spans.redacted", utf8_text()),
            "spans": col("spans.spans"),
        }
    )


def _scan_texts(texts: pa.Array, detector: Detector) -> list[dict]:
    """Detect and redact PII. Spans never cross lines, so only lines matching the prefilter become Python strings."""
    text_bytes = Ragged.of(texts)
    line_offsets = np.union1d(
        np.flatnonzero(text_bytes.values == ord("\n")) + 1, text_bytes.offsets
    )
    all_lines = Ragged(text_bytes.values, line_offsets).as_binary().view(pa.string())
    matched = np.flatnonzero(
        pc.match_substring_regex(all_lines, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(all_lines).to_numpy())
    doc_indices = (
        np.searchsorted(text_bytes.offsets, line_offsets[matched], "right") - 1
    )
    shifts = (
        char_offsets[matched]
        - char_offsets[np.searchsorted(line_offsets, text_bytes.offsets[doc_indices])]
    ).tolist()
    lines = all_lines.take(matched).to_pylist()
    accepted = {
        i: list(group)
        for i, group in groupby(detector.accepted(lines), lambda finding: finding[0])
    }

    spans_by_doc = [[] for _ in range(len(texts))]
    for i, (line, doc_idx, shift) in enumerate(zip(lines, doc_indices, shifts)):
        for (kind, start, end), is_base, prob in _resolve_overlaps(
            line, [finding[1:] for finding in accepted.get(i, [])]
        ):
            spans_by_doc[doc_idx].append(
                (kind, start + shift, end + shift, is_base, prob)
            )
    return [
        {
            "spans": [(PII_KINDS[kind], *rest) for kind, *rest in sorted(spans)],
            "redacted": (
                _redact(texts[doc_idx].as_py(), [Span(*span[:3]) for span in spans])
                if spans
                else None
            ),
        }
        for doc_idx, spans in enumerate(spans_by_doc)
    ]


def _resolve_overlaps(
    line: str, accepted: list[tuple[Span, float]]
) -> Iterator[tuple[Span, bool, float]]:
    ranked = sorted(
        accepted,
        key=lambda finding: (
            -finding[1],
            finding[0].start - finding[0].end,
            finding[0].start,
        ),
    )
    covered = bytearray(len(line))
    for span, is_base, prob in [(span, True, 1.0) for span in find_base_spans(line)] + [
        (s, False, p) for s, p in ranked
    ]:
        if is_base or not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            yield span, is_base, prob


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if end > cursor:
            parts += [text[cursor:start], f"[{PII_KINDS[kind].upper()}]"]
            cursor = end
    return "".join(parts) + text[cursor:]


def _build_feature_matrix(candidates: Iterable[tuple[str, Span]]) -> np.ndarray:
    n_features = len(features("", Span(0, 0, 0)))
    return np.fromiter(
        (features(line, span) for line, span in candidates),
        np.dtype((np.int32, n_features)),
    )


def _labelled_candidates(
    lines: Iterable[AnnotatedLine],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, labels and kinds of all candidate spans in the lines."""
    candidates = [
        (line, span, span in true_spans)
        for line, true_spans in lines
        for span in find_candidate_spans(line)
    ]
    labels = np.array([row[2] for row in candidates], bool)
    kinds = np.array([row[1].kind for row in candidates])
    return _build_feature_matrix(row[:2] for row in candidates), labels, kinds

"""Utilities for merging byte spans and removing them from texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, struct

from lagline.arrow import list_offsets
from lagline.llm.ragged import Ragged, lengths_to_offsets, portions

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row. Offsets index the concatenated bytes of all rows."""
    order = np.argsort(starts, kind="stable")
    row_ids = row_ids[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > max_ends[:-1]) | (row_ids[1:] != row_ids[:-1])
    return (
        row_ids[is_run_start],
        starts[is_run_start],
        max_ends[np.roll(is_run_start, -1)],
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping ``spans`` (``doc_id``, ``start``, exclusive ``end``) from binary ``texts``.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the merged removed spans)
    and ``kept`` (the remaining bytes).
    """
    doc_spans = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).cast(_SPANS_SCHEMA).alias("spans")
    )
    joined = texts.join(doc_spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_SCHEMA))
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in portions(Ragged.of(batch["text"]).offsets, 2**22):
                yield _remove_batch_spans(batch[row_slice])

    return joined.mapInArrow(
        process_partition,
        f"doc_id long, n_bytes long, n_removed long, spans {_SPANS_SCHEMA}, kept binary",
    )


def _remove_batch_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Ragged.of(batch["text"])
    flat_spans = batch["spans"].flatten()
    row_ids = np.repeat(np.arange(len(batch)), np.diff(list_offsets(batch["spans"])))
    starts, ends = (
        flat_spans.field(name).to_numpy() + texts.offsets[row_ids]
        for name in ("start", "end")
    )
    row_ids, starts, ends = merge_spans(row_ids, starts, ends)
    span_offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(texts.values)
    )
    remaining_bytes = texts.values[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    doc_starts = texts.offsets[row_ids]
    merged_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": texts.lengths,
            "n_removed": np.diff(cumulative_removed),
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), merged_spans
            ),
            "kept": Ragged(
                remaining_bytes, texts.offsets - cumulative_removed
            ).as_binary(),
        }
    )

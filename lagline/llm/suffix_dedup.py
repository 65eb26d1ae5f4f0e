"""Exact substring deduplication across documents, using suffix sorting with bucket-pointer refinement.

Whether a byte is removed depends only on the first ``length`` bytes of each suffix, called its window. A global suffix
array would be many times the size of the corpus, so suffixes are first partitioned across the cluster by their anchor:
the q-gram with the smallest hash in the window (its minimizer). Equal windows have equal anchors and therefore share a
bucket. Consecutive windows with the same anchor are shuffled as a single text fragment, and only if the anchor occurs
at least twice in the corpus. Each task then refines its buckets into suffix order, where equal windows are adjacent.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lagline.llm.blocks import (
    BLOCK_BYTES,
    MAX_HASH_COUNT,
    TextBlocks,
    route_to_buckets,
    assign_buckets,
    lookup_hash_counts,
)
from lagline.llm.documents import split_into_chunks, get_unique_id_texts
from lagline.llm.ragged import (
    Ragged,
    min_per_group,
    lengths_to_offsets,
    portions,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from lagline.llm.spans import merge_spans, remove_spans
from lagline.llm.words import hash_windows, sliding_argmin, mix64
from lagline.workspace import releases_scratch

_INITIAL_PREFIX_BYTES = 7
_BATCH_BYTES = 2**18
_SUFFIXES_AT_ONCE = 2**15
_FRAGMENT_BATCH_SIZE = 2**18


def suffix_dedup(
    documents: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded: int = 2**14,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the merged removed spans) and
    ``kept`` (the remaining UTF-8 bytes, which may include partial characters). Matches are evaluated on the original
    input, never cross document boundaries, and may overlap; repeats within the earliest document are retained. Null
    texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows with a null id are dropped, and
    duplicate ids resolve to the greatest text. Matching compares bytes, not hashes.

    To mitigate skew, windows whose anchor occurs at least ``crowded`` times are distributed individually across all
    buckets, so no bucket is too large for a task. Neither ``crowded`` nor ``block_bytes`` affects the result.
    """
    if length < 1 or not 2 <= crowded <= MAX_HASH_COUNT:
        raise ValueError(
            f"Expected a positive length and crowded from 2 to {MAX_HASH_COUNT}, got {length} and {crowded}"
        )
    texts = get_unique_id_texts(documents)
    return remove_spans(
        texts, _find_duplicate_spans(texts, WindowMatcher(length, crowded), block_bytes)
    )


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are first bucketed by their leading q-gram,
    and each has a pointer to its bucket. A bucket whose suffixes share a prefix of ``offset`` bytes is sorted by the
    pointers of the suffixes ``offset`` bytes later. Its own pointers are updated immediately, so subsequent buckets
    sort by the refined values.
    """
    size = len(data)
    symbols = np.append(
        data.astype(np.int64) + 1, np.zeros(_INITIAL_PREFIX_BYTES, np.int64)
    )
    qgrams = sum(
        symbols[i : i + size] << 9 * (_INITIAL_PREFIX_BYTES - 1 - i)
        for i in range(_INITIAL_PREFIX_BYTES)
    )
    order = np.arange(size)
    pointers = np.zeros(size + depth, np.int64)

    def refine_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets by ``keys`` and return the slots whose new bucket still contains multiple suffixes."""
        key_order = np.argsort(keys)
        order[slots] = suffixes = order[slots][key_order]
        bucket_offsets = run_offsets(keys[key_order])
        bucket_sizes = np.diff(bucket_offsets)
        pointers[suffixes] = np.repeat(slots[bucket_offsets[:-1]] + 1, bucket_sizes)
        return slots[np.repeat(bucket_sizes > 1, bucket_sizes)]

    tied_slots = refine_buckets(np.arange(size), qgrams)
    offset = _INITIAL_PREFIX_BYTES
    while offset < depth and len(tied_slots):
        buckets = Ragged(tied_slots, run_offsets(pointers[order[tied_slots]]))
        remaining_ties = []
        for bucket_slice in portions(buckets.offsets, _SUFFIXES_AT_ONCE):
            slots = buckets.part(bucket_slice).values
            suffixes = order[slots]
            remaining_ties.append(
                refine_buckets(
                    slots, pointers[suffixes] * (size + 1) + pointers[suffixes + offset]
                )
            )
        tied_slots = np.concatenate(remaining_ties)
        offset = 2 * offset
    return order


class Fragments(NamedTuple):
    """Runs of consecutive windows in a block, each described by its byte offset, window count and anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Fragments":
        return Fragments(*(column[selection] for column in self))


class WindowMatcher:
    """Executor-side logic for finding duplicate windows of ``length`` bytes."""

    def __init__(self, length: int, crowded: int):
        self.length, self.crowded = length, crowded
        # Longer anchors produce fewer chance matches; shorter ones produce fewer fragments. A fragment has at most
        # ``choices`` windows, whose duplicate flags must fit in a 32-bit mask.
        self.choices = min(32, length * 3 // 8 + 1)
        self.anchor_bytes = length - self.choices + 1

    def fragments(self, texts: Ragged) -> Fragments:
        """Split texts into fragments so that every window belongs to exactly one fragment."""
        results = []
        for row_slice in portions(texts.offsets, _BATCH_BYTES // 4):
            batch = texts.part(row_slice)
            qgram_hashes = hash_windows(batch.values, self.anchor_bytes)
            starts = concat_ranges(
                batch.offsets[:-1], np.maximum(batch.lengths - self.length + 1, 0)
            )
            anchor_positions = sliding_argmin(qgram_hashes, self.choices)[starts]
            runs = run_offsets(anchor_positions)
            # Anchor hashes are window minima, so rehash them to avoid skew towards the first buckets.
            hashes = mix64(qgram_hashes[anchor_positions[runs[:-1]]])
            results.append(
                (
                    starts[runs[:-1]] + texts.offsets[row_slice.start],
                    np.diff(runs),
                    hashes,
                )
            )
        return Fragments(*map(np.concatenate, zip(*results)))

    def triage(self, rows: pa.Table, counts: np.ndarray) -> tuple[Fragments, Fragments]:
        """Return fragments fully duplicated in an earlier document of the block, and those that need a bucket lookup.

        The latter are sorted by bucket, with their routing hash in ``anchors``.
        """
        texts = Ragged.of(rows["text"])
        fragments = self.fragments(texts)
        freqs = lookup_hash_counts(fragments.anchors, counts)
        fragments, freqs = fragments.take(freqs > 1), freqs[freqs > 1]
        ids = _fragment_doc_ids(rows, fragments)
        is_duplicate = np.zeros(len(freqs), bool)
        for start in range(0, len(freqs), _FRAGMENT_BATCH_SIZE):
            batch = slice(start, start + _FRAGMENT_BATCH_SIZE)
            distinct, inverse = _deduplicate_fragments(
                self.text_of(texts.values, fragments.take(batch))
            )
            is_duplicate[batch] = (
                min_per_group(inverse, ids[batch], len(distinct.lengths))[inverse]
                < ids[batch]
            )
        regular, skewed = (
            fragments.take(~is_duplicate & mask)
            for mask in (freqs < self.crowded, freqs >= self.crowded)
        )
        starts = concat_ranges(skewed.starts, skewed.windows)
        hashes = (
            hash_windows(texts.values, self.length)[starts]
            if len(starts)
            else skewed.anchors
        )
        lookups = Fragments(
            *map(np.concatenate, zip(regular, (starts, np.ones_like(starts), hashes)))
        )
        return fragments.take(is_duplicate), lookups.take(
            np.argsort(lookups.anchors, kind="stable")
        )

    def text_of(self, data: np.ndarray, fragments: Fragments) -> Ragged:
        max_length = self.length + self.choices - 1
        lengths = fragments.windows + self.length - 1
        padded = sliding_window_view(
            np.append(data, np.zeros(max_length, np.uint8)), max_length
        )[fragments.starts]
        return Ragged(
            padded[np.arange(max_length) < lengths[:, None]],
            lengths_to_offsets(lengths),
        )

    def question(self, rows: pa.Table, counts: np.ndarray, n_buckets: int) -> pa.Table:
        """Build one compressed lookup request per bucket with its fragments' document ids, window counts and bytes."""
        _, lookups = self.triage(rows, counts)
        routing_columns, offsets = route_to_buckets(
            rows, assign_buckets(lookups.anchors, n_buckets)
        )
        data = Ragged.of(rows["text"]).values
        ids = _fragment_doc_ids(rows, lookups)
        compressor = zstandard.ZstdCompressor(1)
        payloads = []
        for bucket_slice in portions(offsets, _FRAGMENT_BATCH_SIZE):
            bounds, start = (
                offsets[bucket_slice.start : bucket_slice.stop + 1],
                offsets[bucket_slice.start],
            )
            text = self.text_of(data, lookups.take(slice(start, bounds[-1])))
            fields = Ragged(ids, bounds), Ragged(
                lookups.windows.astype(np.uint8), bounds
            )
            requests = zip(
                *(
                    field.rows()
                    for field in (
                        *fields,
                        Ragged(text.values, text.offsets[bounds - start]),
                    )
                )
            )
            payloads += [compressor.compress(b"".join(request)) for request in requests]
        return pa.table(
            {
                **routing_columns,
                "fragments": np.diff(offsets),
                "packed": pa.array(payloads, pa.binary()),
            }
        )

    def answer(self, requests: pa.Table) -> Ragged:
        """Return a bitmask per fragment marking the windows that also occur in a document with a smaller id."""
        counts = requests["fragments"].to_numpy()
        decompressor = zstandard.ZstdDecompressor()
        fields = [
            np.split(
                np.frombuffer(decompressor.decompress(payload), np.uint8),
                [8 * count, 9 * count],
            )
            for count, payload in zip(counts, Ragged.of(requests["packed"]).rows())
        ]
        ids, window_counts, data = map(np.concatenate, zip(*fields))
        ids = ids.view(np.int64)
        window_counts = window_counts.astype(np.int64)
        distinct, inverse = _deduplicate_fragments(
            Ragged(data, lengths_to_offsets(window_counts + self.length - 1))
        )
        min_ids = min_per_group(inverse, ids, len(distinct.lengths))
        bitmasks = np.where(
            min_ids[inverse] < ids,
            (1 << window_counts) - 1,
            self._verdicts(distinct, min_ids)[inverse],
        )
        return Ragged(bitmasks.astype(np.uint32), lengths_to_offsets(counts))

    def spans(
        self, rows: pa.Table, counts: np.ndarray, bitmasks: np.ndarray
    ) -> pa.Table:
        """Return the spans to remove from a block's chunks, as byte offsets into the full documents."""
        duplicates, lookups = self.triage(rows, counts)
        bitmasks = bitmasks.view(np.uint32)
        is_full = bitmasks == (1 << lookups.windows) - 1
        partial_idx = np.flatnonzero((bitmasks != 0) & ~is_full)
        bits = np.unpackbits(
            bitmasks[partial_idx, None].astype("<u4").view(np.uint8),
            axis=1,
            bitorder="little",
        )
        fragment, window = np.nonzero(bits)
        starts = np.concatenate(
            (
                duplicates.starts,
                lookups.starts[is_full],
                lookups.starts[partial_idx][fragment] + window,
            )
        )
        window_counts = np.concatenate(
            (duplicates.windows, lookups.windows[is_full], np.ones_like(window))
        )
        offsets = Ragged.of(rows["text"]).offsets
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        row_ids, starts, ends = merge_spans(
            row_ids, starts, starts + window_counts + self.length - 1
        )
        shift = rows["start"].to_numpy()[row_ids] - offsets[row_ids]
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(row_ids),
                "start": starts + shift,
                "end": ends + shift,
            }
        )

    def _verdicts(self, fragments: Ragged, ids: np.ndarray) -> np.ndarray:
        """Compute duplicate-window bitmasks for distinct fragments, skipping anchor buckets with a single fragment."""
        anchors = self._anchors(fragments)
        order = np.argsort(anchors)
        buckets = Ragged(order, run_offsets(anchors[order]))
        buckets = buckets.take(np.flatnonzero(buckets.lengths > 1))
        bitmasks = np.zeros(len(ids), np.int64)
        for bucket_slice in portions(buckets.offsets, _BATCH_BYTES // self.length + 1):
            fragment_idx = buckets.part(bucket_slice).values
            text = fragments.take(fragment_idx)
            suffixes = sort_suffixes(text.values, self.length)
            row_ids = text.owners()[suffixes]
            in_bounds = suffixes + self.length <= text.offsets[row_ids + 1]
            suffixes = suffixes[in_bounds]
            row_ids = row_ids[in_bounds]
            windows = (
                sliding_window_view(text.values, self.length)[suffixes]
                .view(f"V{self.length}")
                .ravel()
            )
            group_ids = np.cumsum(run_start_mask(windows)) - 1
            doc_ids = ids[fragment_idx[row_ids]]
            is_duplicate = (
                min_per_group(group_ids, doc_ids, group_ids[-1] + 1)[group_ids]
                < doc_ids
            )
            np.add.at(
                bitmasks,
                fragment_idx[row_ids[is_duplicate]],
                1 << (suffixes - text.offsets[row_ids])[is_duplicate],
            )
        return bitmasks

    def _anchors(self, fragments: Ragged) -> np.ndarray:
        """Recompute each fragment's anchor hash from its first window."""
        first_windows = sliding_window_view(fragments.values, self.length)[
            fragments.offsets[:-1]
        ]
        return self.fragments(
            Ragged(
                first_windows.ravel(), np.arange(len(first_windows) + 1) * self.length
            )
        ).anchors


@releases_scratch
def _find_duplicate_spans(
    texts: DataFrame, windows: WindowMatcher, block_bytes: int
) -> DataFrame:
    chunks = split_into_chunks(
        texts, max(block_bytes // 16, windows.length), overlap=windows.length - 1
    )
    blocks = TextBlocks(chunks.drop("n_bytes"), ["doc_id", "start"], block_bytes)
    n_buckets = blocks.count
    anchor_counts = blocks.count_hashes(
        lambda rows: windows.fragments(Ragged.of(rows["text"])).anchors
    )
    requests = blocks.apply(
        lambda rows, counts: windows.question(rows, counts, n_buckets),
        "block int, bucket int, fragments long, packed binary",
        anchor_counts,
    )
    bitmasks = blocks.ask(requests, windows.answer)
    return blocks.apply(
        windows.spans, "doc_id long, start long, end long", anchor_counts, bitmasks
    )


def _fragment_doc_ids(rows: pa.Table, fragments: Fragments) -> np.ndarray:
    return rows["doc_id"].to_numpy()[
        np.searchsorted(Ragged.of(rows["text"]).offsets, fragments.starts, "right") - 1
    ]


def _deduplicate_fragments(fragments: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct byte strings and the inverse indices that map each input fragment to one of them."""
    encoded = fragments.as_binary().dictionary_encode()
    return Ragged.of(encoded.dictionary), encoded.indices.to_numpy()

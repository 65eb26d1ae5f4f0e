"""Vectorized 64-bit hashing of words, shingles and content-defined anchors over batches of texts."""

from typing import NamedTuple

import numpy as np

from lagline.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_start_mask

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


class Words(NamedTuple):
    """Word hashes for each text, with each word's start and end byte offsets in the concatenated texts."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def split_words(texts: Ragged) -> Words:
    """Split texts on ASCII whitespace and hash each word, ignoring ASCII case."""
    data = texts.values
    is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
    lowercased = data | ((data - ord("A") < 26).view(np.uint8) * 0x20)
    hashes = hash_spans(lowercased, starts, ends - starts)
    return Words(Ragged(hashes, np.searchsorted(starts, texts.offsets)), starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    chunk_starts = np.repeat(starts - (offsets[:-1] << 3), chunk_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining_bytes = np.repeat(starts + lengths, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] << (
        np.maximum(8 - remaining_bytes, 0) << 3
    ).view(np.uint64)
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(
        mix64(mix64(chunks) + remaining_bytes.view(np.uint64)), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[offsets])


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values in O(log width) passes."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in zip(
        _doubling_shifts(width), mix64(np.arange(1, 65, dtype=np.uint64)) | 1
    ):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return mix64(hashes + GOLDEN)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, taking the first on ties.

    The result depends only on the window's contents, so identical spans in two texts select the same anchor.
    """
    sort_keys = (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_min(sort_keys, width) & 0xFFFFFFFF).view(np.int64)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each row's shingles of ``width`` words. A shorter row produces one shingle, and an empty row none."""
    lengths = words.lengths
    offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = words.values
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return Ragged(
        hash_windows(padded, width)[concat_ranges(offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )


def to_sorted_sets(rows: Ragged) -> Ragged:
    """Return each row's distinct values in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in sorted_rows.rows():
        row.sort()
    distinct_mask = run_start_mask(sorted_rows.values)
    distinct_mask[rows.offsets[:-1][rows.lengths > 0]] = True
    return sorted_rows.where(distinct_mask)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``width`` values, at most doubling it at each step."""
    shifts, current_width = [], 1
    while current_width < width:
        shifts.append(min(current_width, width - current_width))
        current_width += shifts[-1]
    return shifts

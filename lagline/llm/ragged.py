"""Ragged arrays for use within a task: variable-length rows stored as a flat value array plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Return a view of the list elements, or the string or binary bytes, of an Arrow column without nulls."""
        if isinstance(column, pa.ChunkedArray):
            column = (
                column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
            )
        if not len(column) and not pa.types.is_list(column.type):
            return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        if pa.types.is_list(column.type):
            values = column.values.to_numpy(zero_copy_only=False)
            offsets = column.offsets.to_numpy()
        else:
            is_large = pa.types.is_large_string(
                column.type
            ) or pa.types.is_large_binary(column.type)
            _, offsets_buffer, data_buffer = column.buffers()
            offsets = np.frombuffer(
                offsets_buffer,
                np.int64 if is_large else np.int32,
                column.offset + len(column) + 1,
            )
            values = np.frombuffer(data_buffer or b"", np.uint8)
            offsets = offsets[column.offset :]
        return Ragged(
            values[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def part(self, row_slice: slice) -> "Ragged":
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        return gather(self.values, self.offsets[indices], self.lengths[indices])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def as_lists(self) -> pa.Array:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def as_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, offsets.buffers()[1], data_buffer]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    return Ragged(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point in UTF-8 data."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def min_per_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def portions(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_values`` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    batches: Iterable[pa.Array], max_bytes: int = 2**21
) -> Iterator[pa.Array]:
    """Split Arrow text batches on row boundaries to fit ``max_bytes``, which bounds the size of derived arrays."""
    for batch in batches:
        for row_slice in portions(Ragged.of(batch).offsets, max_bytes):
            yield batch[row_slice]

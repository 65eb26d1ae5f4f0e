"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022), and its inverse.

Each text is split into a prefix, a middle and a suffix, and the middle is moved to the end so that a left-to-right
model learns to infill. All bytes in a segment shift by the same offset, so a whole batch can be rearranged at once:
the changes in offset go into a difference array, whose cumulative sum gives each byte's output position.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    concat,
    conv,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sha2,
    substring,
    when,
)

from lagline.llm.documents import utf8_text
from lagline.llm.ragged import Ragged, character_starts, lengths_to_offsets

WINDOW_BYTES = 2**17
# Segment order for each format: prefix (0), middle (1) and suffix (2).
FIM_FORMATS = {"plain": (0, 1, 2), "psm": (0, 2, 1), "spm": (2, 0, 1)}


class Sentinels(NamedTuple):
    """Sentinel tokens inserted before each segment."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def encoded(self) -> list[bytes]:
        """Encode as UTF-8. Raises if sentinels can overlap, since adjacent text could then form a false match."""
        for (i, first), (j, second) in product(enumerate(self), repeat=2):
            overlaps = any(
                second.startswith(first[start:]) for start in range(1, len(first))
            )
            if overlaps or (i != j and first in second):
                raise ValueError(f"The sentinels {first!r} and {second!r} can overlap")
        return [sentinel.encode() for sentinel in self]


def fill_in_middle(
    documents: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
    window_bytes: int = WINDOW_BYTES,
    ids: Sequence[str] = ("doc_id",),
    whole_lines: bool = False,
) -> DataFrame:
    """Apply FIM to ``percent`` of the documents, using the suffix-first (SPM) format for ``spm_percent`` of those.

    Adds or replaces ``n`` (text length in code points), ``form`` (a key of ``FIM_FORMATS``), ``prefix_chars`` and
    ``middle_chars`` (null if plain), and ``output`` (the transformed text). The two split points are sampled uniformly
    from code point boundaries, or line boundaries if ``whole_lines`` is set. They may coincide, so a segment may be
    empty. Split points and format are derived from the SHA-256 digest of the colon-joined seed and ``ids``, so reruns
    and duplicate rows give the same output. Include a copy number in ``ids`` to split each copy independently.

    A row stays plain if any id is null, or if its text is null (treated as empty), empty or contains a sentinel.
    Requires no shuffle. Bytes are copied ``window_bytes`` at a time, so a long text only needs memory for its output.
    """
    sentinel_bytes = sentinels.encoded()
    text = utf8_text()
    key_parts = [part for name in ids for part in (lit(":"), col(name).cast("string"))]
    digest = sha2(concat(lit(str(seed)), *key_parts), 256)
    rand_a, rand_b, rand_fim, rand_spm = (
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    splits = [
        _sample_line_boundary(text, r) if whole_lines else r % (col("n") + 1)
        for r in (rand_a, rand_b)
    ]
    middle_start = least(*splits)
    middle_end = greatest(*splits)
    use_fim = (rand_fim % 100 < percent) & (text != "")
    for sentinel in sentinels:
        use_fim &= ~text.contains(sentinel)
    fim_format = when(
        use_fim, when(rand_spm % 100 < spm_percent, "spm").otherwise("psm")
    ).otherwise("plain")
    sizes = {"prefix_chars": middle_start, "middle_chars": middle_end - middle_start}

    def apply_fim(
        texts: pa.Array,
        formats: pa.Array,
        n: pa.Array,
        prefix: pa.Array,
        middle: pa.Array,
    ) -> pa.Array:
        prefix, middle = (size.fill_null(0).to_numpy() for size in (prefix, middle))
        source = Ragged.of(texts).values
        char_lengths = np.column_stack([prefix, middle, n.to_numpy() - prefix - middle])
        byte_offsets = _char_to_byte_offsets(
            source, lengths_to_offsets(char_lengths.ravel()), window_bytes
        )
        layout = _Layout.of(
            np.diff(byte_offsets).reshape(-1, 3),
            _format_indices(formats),
            sentinel_bytes,
        )
        output = np.empty(layout.row_offsets[-1], np.uint8)
        for window, positions in layout.displacements(window_bytes):
            output[positions] = source[window]
        for token, starts in zip(sentinel_bytes, layout.starts[layout.is_cut].T):
            output[starts[:, None] + np.arange(-len(token), 0)] = np.frombuffer(
                token, np.uint8
            )
        return Ragged(output, layout.row_offsets).as_binary().view(pa.string())

    return (
        documents.withColumns({"n": length(text).cast("long"), "form": fim_format})
        .withColumns(
            {name: when(col("form") != "plain", size) for name, size in sizes.items()}
        )
        .withColumn("output", arrow_udf(apply_fim, "string")(text, "form", "n", *sizes))
    )


def restore_order(
    df: DataFrame, sentinels: Sentinels = Sentinels(), window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Invert :func:`fill_in_middle` using only ``output`` and ``form``, adding or replacing the ``restored`` column.

    The result is null if either input is null, the format is unknown, or the output does not start with the format's
    first sentinel and contain the others in order. Rows are independent and cost the same as the forward transform.
    """
    sentinel_bytes = sentinels.encoded()

    def invert_fim(outputs: pa.Array, formats: pa.Array) -> pa.Array:
        known = pc.and_(
            outputs.is_valid(), pc.is_in(formats, pa.array(FIM_FORMATS))
        ).to_numpy(zero_copy_only=False)
        outputs, format_ids = outputs.fill_null(""), _format_indices(formats)
        encoded = Ragged.of(outputs)
        sentinel_offsets = np.column_stack(
            [pc.find_substring(outputs, token).to_numpy() for token in sentinel_bytes]
        )
        order = _segment_orders(format_ids)
        ordered_offsets = np.take_along_axis(sentinel_offsets, order, axis=1)
        spans = np.diff(ordered_offsets, axis=1, append=encoded.lengths[:, None])
        lengths = np.take_along_axis(spans, order.argsort(axis=1), axis=1) - list(
            map(len, sentinel_bytes)
        )
        is_fim = (
            (format_ids > 0) & (ordered_offsets[:, 0] == 0) & (lengths >= 0).all(axis=1)
        )
        plain_lengths = np.outer(encoded.lengths, [0, 0, 1])
        layout = _Layout.of(
            np.where(is_fim[:, None], lengths, plain_lengths),
            format_ids * is_fim,
            sentinel_bytes,
        )
        restored = np.empty(layout.cuts[-1], np.uint8)
        for window, positions in layout.displacements(window_bytes):
            restored[window] = encoded.values[positions]
        texts = Ragged(restored, layout.cuts[::3]).as_binary().view(pa.string())
        is_valid = known & (is_fim | (format_ids == 0))
        return texts if is_valid.all() else pc.if_else(is_valid, texts, None)

    return df.withColumn("restored", arrow_udf(invert_fim, "string")("output", "form"))


class _Layout(NamedTuple):
    """Segment byte offsets for a batch: input boundaries (``cuts``) and three output offsets per row (``starts``)."""

    cuts: np.ndarray
    starts: np.ndarray
    row_offsets: np.ndarray
    is_cut: np.ndarray

    @staticmethod
    def of(
        lengths: np.ndarray, format_ids: np.ndarray, sentinel_bytes: list[bytes]
    ) -> "_Layout":
        """Build a layout from the byte ``lengths`` of each row's prefix, middle and suffix."""
        order = _segment_orders(format_ids)
        is_fim = format_ids > 0
        output_lengths = np.take_along_axis(
            lengths + np.outer(is_fim, list(map(len, sentinel_bytes))), order, axis=1
        )
        offsets = lengths_to_offsets(output_lengths.ravel())
        ends = np.take_along_axis(
            offsets[1:].reshape(-1, 3), order.argsort(axis=1), axis=1
        )
        return _Layout(
            lengths_to_offsets(lengths.ravel()), ends - lengths, offsets[::3], is_fim
        )

    def displacements(self, window_bytes: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each window of input bytes as a slice, along with the output positions of those bytes."""
        input_starts = self.cuts[:-1]
        shifts = self.starts.ravel() - input_starts
        shift_deltas = np.diff(shifts, prepend=0)
        for start in range(0, self.cuts[-1], window_bytes):
            stop = min(start + window_bytes, self.cuts[-1])
            in_window = slice(*np.searchsorted(input_starts, [start + 1, stop]))
            differences = np.ones(stop - start, np.int64)
            differences[0] = start + shifts[in_window.start - 1]
            np.add.at(
                differences, input_starts[in_window] - start, shift_deltas[in_window]
            )
            yield slice(start, stop), np.cumsum(differences, out=differences)


def _sample_line_boundary(text: Column, rand: Column) -> Column:
    """Return the code point offset of a random line boundary: the start, the end, or just after a line feed."""
    n_lines = regexp_count(text, lit("\n")) + (~text.endswith("\n")).cast("int")
    line_idx = (rand % (n_lines + 1)).cast("int")
    offset = length(call_function("substring_index", text, lit("\n"), line_idx)) + (
        line_idx > 0
    ).cast("long")
    return least(offset, length(text))


def _format_indices(formats: pa.Array) -> np.ndarray:
    """Map format names to their indices in ``FIM_FORMATS``. Null or unknown formats are treated as plain."""
    return pc.index_in(formats, pa.array(FIM_FORMATS)).fill_null(0).to_numpy()


def _segment_orders(format_ids: np.ndarray) -> np.ndarray:
    return np.array(list(FIM_FORMATS.values()))[format_ids]


def _char_to_byte_offsets(
    data: np.ndarray, char_offsets: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Convert ascending code point offsets to byte offsets in UTF-8 ``data``. The end offset maps to ``len(data)``."""
    byte_offsets = np.full(len(char_offsets), len(data))
    chars_seen = 0
    for window_start in range(0, len(data), window_bytes):
        char_starts = character_starts(data[window_start : window_start + window_bytes])
        in_window = slice(
            *np.searchsorted(char_offsets, [chars_seen, chars_seen + len(char_starts)])
        )
        byte_offsets[in_window] = (
            window_start + char_starts[char_offsets[in_window] - chars_seen]
        )
        chars_seen += len(char_starts)
    return byte_offsets

"""Shard file format for token ids: fixed-size blocks, transposed into independently compressed planes.

All numbers are little-endian. A shard contains, in order:

* for each block of ``block_ids`` unsigned 32-bit ids (the last may be shorter), one Zstandard frame per plane, least
  significant first: 4 byte planes or 32 bit planes. High-order planes are nearly constant and compress very well;
* the chunk index: the byte offset of every frame, plus the end offset of the last one, as 64-bit integers;
* the document ids, then each document's token offset, plus the end offset of the last one, as 64-bit integers;
* the trailer: ``block_ids`` and the plane, block and document counts as 64-bit integers, followed by ``MAGIC``.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from lagline.llm.ragged import Ragged, lengths_to_offsets

MAGIC = b"LAGTOK01"
PLANES = {"byte": 4, "bit": 32}
_TRAILER_FORMAT = "<4q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


class ShardWriter:
    """Streaming shard writer that buffers one block of token ids and the indexes in memory."""

    def __init__(self, stream: BinaryIO, block_ids: int, planes: str, level: int):
        self._stream = stream
        self._block_ids = block_ids
        self._planes = PLANES[planes]
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.zeros(0, "<u4")
        self._frame_sizes = []
        self._doc_ids = []
        self._lengths = []

    def add(self, doc_ids: np.ndarray, tokens: Ragged) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(tokens.lengths)
        token_ids = np.concatenate((self._waiting, tokens.values.astype("<u4")))
        aligned_length = len(token_ids) - len(token_ids) % self._block_ids
        for start in range(0, aligned_length, self._block_ids):
            self._write_block(token_ids[start : start + self._block_ids])
        self._waiting = token_ids[aligned_length:]

    def finish(self) -> dict[str, int]:
        """Flush and finalize the shard. Return its first and last document ids and its document and token counts."""
        if len(self._waiting):
            self._write_block(self._waiting)
        doc_ids = np.concatenate(self._doc_ids)
        token_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for index in (
            lengths_to_offsets(np.array(self._frame_sizes, np.int64)),
            doc_ids,
            token_offsets,
        ):
            self._stream.write(index.astype("<i8").tobytes())
        num_blocks = len(self._frame_sizes) // self._planes
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT,
                self._block_ids,
                self._planes,
                num_blocks,
                len(doc_ids),
                MAGIC,
            )
        )
        return {
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            "n_documents": len(doc_ids),
            "n_tokens": token_offsets[-1],
        }

    def _write_block(self, token_ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(token_ids.view(np.uint8).reshape(-1, 4).T)
        if self._planes == PLANES["bit"]:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        for plane in planes:
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_sizes.append(len(frame))


class ShardReader:
    """Random-access shard reader. Document ``doc_ids[i]`` spans token offsets ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        trailer = self._read(max(file_size - _TRAILER_BYTES, 0), file_size)
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token shard")
        self._block_ids, self._planes, num_blocks, num_docs, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        num_frame_offsets = num_blocks * self._planes + 1
        index_end = file_size - _TRAILER_BYTES
        indexes = np.frombuffer(
            self._read(
                index_end - 8 * (num_frame_offsets + 2 * num_docs + 1), index_end
            ),
            "<i8",
        )
        self._frames, self.doc_ids, self.starts = np.split(
            indexes, [num_frame_offsets, num_frame_offsets + num_docs]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        blocks = [
            self._read_block(block_index)
            for block_index in range(start_block, stop_block)
        ]
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[
            start - start_block * self._block_ids :
        ][: stop - start]

    def _read_block(self, block_index: int) -> np.ndarray:
        offsets = self._frames[
            block_index * self._planes : (block_index + 1) * self._planes + 1
        ]
        frames = Ragged(
            np.frombuffer(self._read(offsets[0], offsets[-1]), np.uint8),
            offsets - offsets[0],
        )
        planes = np.stack(
            [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames.rows()
            ]
        )
        if self._planes == PLANES["bit"]:
            num_tokens = min(
                self._block_ids, self.starts[-1] - block_index * self._block_ids
            )
            bits = np.unpackbits(planes, axis=1, count=num_tokens, bitorder="little")
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view("<u4").ravel()

    def _read(self, start: int, stop: int) -> bytes:
        self._stream.seek(int(start))
        return self._stream.read(int(stop - start))

"""Tokenize each distinct word once by splitting texts at safe token boundaries and caching each piece's token ids."""

import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from lagline.llm.ragged import Ragged
from lagline.llm.words import hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 2**26
_PIECE_BATCH_SIZE = 2**12
_UNSURE, _BLANK, _LETTER, _MARK, _OTHER = range(5)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

Built = TypeVar("Built")


def read_tokenizer(path: str | None) -> str:
    """Read a ``tokenizer.json`` file on the driver, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def cache_per_worker(
    spark: SparkSession, tokenizer: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``build(tokenizer)`` once per Python worker and reuses it across tasks."""
    broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["tokenizer"])
        return cache["built"]

    return get_or_build


def is_plain_byte_level(tokenizer: dict) -> bool:
    """Return whether the tokenizer uses the standard byte-level split regex with no other preprocessing."""
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    return (
        not tokenizer.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in tokenizer["added_tokens"]
        )
    )


class PieceEncoder:
    """Caching encoder for a plain byte-level tokenizer. ``encode`` maps pieces to packed 32-bit token ids.

    The pre-tokenizer regex always starts a word at the last whitespace character before a visible one in the same
    text, and at punctuation after a letter or digit. Splitting there leaves the token ids unchanged, provided that
    characters used in added tokens are avoided.
    """

    def __init__(self, tokenizer: dict, encode: Callable[[list[str]], list[bytes]]):
        self._encode, self._memory = encode, _PieceCache()
        reserved = set(
            "".join(token["content"] for token in tokenizer["added_tokens"]).encode()
        )
        byte_classes = np.full(256, _OTHER, np.uint8)
        byte_classes[[*range(0x21), *_UNICODE_SPACE_LEAD_BYTES]] = _UNSURE
        byte_classes[list((string.ascii_letters + string.digits).encode())] = _LETTER
        byte_classes[list(set(string.punctuation.encode()) - reserved)] = _MARK
        byte_classes[list(set(string.whitespace.encode()) - reserved)] = _BLANK
        # The regex treats whitespace before an added token as trailing whitespace, so it must not be split.
        byte_classes[
            [token["content"].encode()[0] for token in tokenizer["added_tokens"]]
        ] = _UNSURE
        self._kinds = byte_classes.tobytes()

    def __call__(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of(texts)
        byte_classes = np.frombuffer(
            text_bytes.values.tobytes().translate(self._kinds), np.uint8
        )
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[:-2] = (byte_classes[:-1] == _BLANK) & (byte_classes[1:] > _BLANK)
        is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _MARK
        )
        is_boundary[text_bytes.offsets - 1] = False
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = Ragged(text_bytes.values, boundaries).as_binary().dictionary_encode()
        packed = Ragged.of(self._ids_of(pieces.dictionary).take(pieces.indices))
        return Ragged(
            packed.values.view(np.int32),
            packed.offsets[np.searchsorted(boundaries, text_bytes.offsets)] // 4,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._memory.nbytes > _REMEMBERED_BYTES:
            self._memory = _PieceCache()
        return self._memory.look_up(pieces, self._encode)


class _PieceCache:
    """Hash-indexed cache of token ids per piece, stored in flat arrays that use a third of the memory of a dict."""

    def __init__(self):
        self._pieces = pa.array([b""])
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self._pieces, self._ids, self._hashes, self._places)
        )

    def look_up(
        self, pieces: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return token ids for distinct ``pieces``. Cache misses, detected by comparing bytes, are encoded and stored."""
        piece_bytes = Ragged.of(pieces)
        hashes = hash_spans(
            piece_bytes.values, piece_bytes.offsets[:-1], piece_bytes.lengths
        )
        order = np.argsort(hashes)
        cache_indices = np.empty(len(pieces), np.int32)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices[order] = self._places[slots]
        is_miss = pc.not_equal(self._pieces.take(cache_indices), pieces).to_numpy(
            zero_copy_only=False
        )[order]
        miss_indices = order[is_miss]
        slots = slots[is_miss]
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        misses = pieces.take(miss_indices)
        batches = (
            misses[i : i + _PIECE_BATCH_SIZE].view(pa.string())
            for i in range(0, len(misses), _PIECE_BATCH_SIZE)
        )
        encoded = [
            pa.array(
                encode(batch.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()
            )
            for batch in batches
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        self._hashes = np.insert(self._hashes, slots, hashes[miss_indices])
        self._places = np.insert(self._places, slots, cache_indices[miss_indices])
        return self._ids.take(cache_indices)

"""Byte-level BPE encoding and decoding from a ``tokenizer.json`` file."""

import heapq
import json
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from lagline.llm.documents import utf8_text
from lagline.llm.pieces import (
    PieceEncoder,
    is_plain_byte_level,
    cache_per_worker,
    read_tokenizer,
)
from lagline.llm.ragged import Ragged, portions, iter_text_batches

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in the vocabulary. The rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SHORT_WORD_BYTES = 256
_NO_MERGE = sys.maxsize
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

MergeRanks = dict[tuple[bytes, bytes], int]


def bpe_encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each row's full ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    No special tokens are added, but any that appear in the text map to their ids. Null and empty texts produce an empty
    array. Rows are encoded independently, so document ids may be null or duplicated. Ties between pairs merge leftmost
    first. A very long text is encoded by a single task, which holds all its words and token ids in memory.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession,
        _read_validated_tokenizer(tokenizer_path),
        _build_encoder,
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield get_encoder()(texts).as_lists()

    return documents.withColumn(
        "token_ids", arrow_udf(encode, "array<int>")(utf8_text())
    )


def bpe_decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    Special tokens are included in the output. Unknown and null ids are skipped, a null array decodes to an empty
    string, and invalid UTF-8 bytes become replacement characters.
    """
    get_decode_table = cache_per_worker(
        encoded_df.sparkSession,
        _read_validated_tokenizer(tokenizer_path),
        _build_decode_table,
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(Ragged.of, batches):
            for rows in portions(ids.offsets, 2**20):
                chunk = ids.part(rows)
                yield _decode_ids(
                    chunk.where(
                        (chunk.values >= 0) & (chunk.values < len(get_decode_table()))
                    ),
                    get_decode_table(),
                )

    return encoded_df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def bpe_round_trip(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Fuse :func:`bpe_encode` and :func:`bpe_decode` into one UDF, using one Python worker per task instead of two."""
    tokenizer_json = _read_validated_tokenizer(tokenizer_path)
    get_codec = cache_per_worker(
        documents.sparkSession,
        tokenizer_json,
        lambda text: (_build_encoder(text), _build_decode_table(text)),
    )

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            encoder, decode_table = get_codec()
            ids = encoder(texts)
            yield pa.StructArray.from_arrays(
                [ids.as_lists(), _decode_ids(ids, decode_table)], ["ids", "text"]
            )

    round_trip = arrow_udf(encode_and_decode, "struct<ids: array<int>, text: string>")(
        utf8_text()
    )
    fields = {"token_ids": col("decoded.ids"), "decoded": col("decoded.text")}
    return documents.withColumn("decoded", round_trip).withColumns(fields)


def merge_short_word(word: bytes, ranks: MergeRanks) -> list[bytes]:
    """Apply BPE merges to a word using two flat arrays: token boundaries and the merge ranks of adjacent pairs.

    Each step scans for the lowest rank, deletes that boundary, and recomputes only the two neighbouring ranks.
    """
    get_rank = ranks.get
    bounds = list(range(len(word) + 1))
    pair_ranks = [
        get_rank((word[i : i + 1], word[i + 1 : i + 2]), _NO_MERGE)
        for i in range(len(word) - 1)
    ]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        i = pair_ranks.index(min_rank)
        del bounds[i + 1], pair_ranks[i]
        merged = word[bounds[i] : bounds[i + 1]]
        if i > 0:
            pair_ranks[i - 1] = get_rank(
                (word[bounds[i - 1] : bounds[i]], merged), _NO_MERGE
            )
        if i < len(pair_ranks):
            pair_ranks[i] = get_rank(
                (merged, word[bounds[i + 1] : bounds[i + 2]]), _NO_MERGE
            )
    return [word[start:end] for start, end in pairwise(bounds)]


def merge_long_word(word: bytes, ranks: MergeRanks) -> list[bytes]:
    """Return the same tokens as :func:`merge_short_word`, using a heap to avoid quadratic time on long words."""
    size = len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def get_pair_rank(start: int) -> int:
        middle = ends[start]
        return (
            ranks.get((word[start:middle], word[middle : ends[middle]]), _NO_MERGE)
            if middle < size
            else _NO_MERGE
        )

    def push_candidate(start: int) -> None:
        if start >= 0 and (rank := get_pair_rank(start)) != _NO_MERGE:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_candidate(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if prev_starts[ends[start]] == start and get_pair_rank(start) == rank:
            ends[start] = ends[ends[start]]
            prev_starts[ends[start]] = start
            push_candidate(prev_starts[start])
            push_candidate(start)
    tokens, start = [], 0
    while start < size:
        tokens.append(word[start : ends[start]])
        start = ends[start]
    return tokens


def _read_validated_tokenizer(tokenizer_path: str | None) -> str:
    text = read_tokenizer(tokenizer_path)
    tokenizer = json.loads(text)
    model = tokenizer["model"]
    if (
        model["type"] != "BPE"
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or not is_plain_byte_level(tokenizer)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return text


def _token_bytes(tokenizer: dict) -> dict[str, bytes]:
    """Map each vocabulary token to its raw bytes."""
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 256))
    return {
        token: token.translate(byte_decoder).encode("latin-1", "ignore")
        for token in tokenizer["model"]["vocab"]
    }


def _build_encoder(text: str) -> PieceEncoder:
    tokenizer = json.loads(text)
    model = tokenizer["model"]
    token_to_bytes = _token_bytes(tokenizer)
    bytes_to_id = {
        token_to_bytes[token]: token_id for token, token_id in model["vocab"].items()
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        (token_to_bytes[left], token_to_bytes[right]): rank
        for rank, (left, right) in enumerate(merges)
    }
    added_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }
    split_on_added = (
        regex.compile(r"(\L<added>)", added=list(added_tokens)).split
        if added_tokens
        else lambda piece: [piece]
    )
    find_words = regex.compile(WORD_PATTERN).findall
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def pre_tokenize(segment: str) -> list[str]:
        if segment.isprintable() or "Cn" not in map(unicodedata.category, segment):
            return find_words(segment)
        # Regex engines disagree on which recently added code points are letters, so defer to the tokenizers library.
        return [
            segment[start:end]
            for _, (start, end) in pre_tokenizer.pre_tokenize_str(segment)
        ]

    def encode(piece: str) -> bytes:
        token_ids = array("i")
        for i, segment in enumerate(split_on_added(piece)):
            if i % 2:
                token_ids.append(added_tokens[segment])
                continue
            for word in map(str.encode, pre_tokenize(segment)):
                merge = (
                    merge_short_word
                    if len(word) <= SHORT_WORD_BYTES
                    else merge_long_word
                )
                token_ids.extend(map(bytes_to_id.__getitem__, merge(word, ranks)))
        return token_ids.tobytes()

    return PieceEncoder(tokenizer, lambda pieces: [encode(piece) for piece in pieces])


def _decode_ids(ids: Ragged, decode_table: pa.Array) -> pa.Array:
    tokens = Ragged.of(decode_table.take(ids.values.astype(np.int32, copy=False)))
    texts = Ragged(tokens.values, tokens.offsets[ids.offsets])
    return pa.array(
        [str(text, "utf-8", "replace") for text in texts.rows()], pa.string()
    )


def _build_decode_table(text: str) -> pa.Array:
    tokenizer = json.loads(text)
    vocabulary = tokenizer["model"]["vocab"]
    id_to_bytes = {
        vocabulary[token]: raw_bytes
        for token, raw_bytes in _token_bytes(tokenizer).items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )

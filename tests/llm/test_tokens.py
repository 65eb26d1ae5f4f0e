"""Compare BPE output and token files with the ``tokenizers`` library."""

import io
import random
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lagline.arrow import create_local_dataframe
from lagline.llm import bpe, pieces
from lagline.llm.bpe import (
    bpe_decode,
    bpe_encode,
    bpe_round_trip,
    merge_long_word,
    merge_short_word,
)
from lagline.llm.ragged import Ragged
from lagline.llm.token_files import read_token_files, write_token_files
from lagline.llm.token_shards import ShardReader, ShardWriter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_random_ids,
    tokenizer_file,
    create_dirty_documents_df,
    generate_words,
)
from tests.support import collect_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,'<|>_a1éß語🙂\u0558",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(8)
    docs = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(600)]
    docs += [
        " ".join(generate_words(rng, 30_000)),
        "".join(generate_words(rng, 10_000)),
        "a" * 50_001,
        " " * 3000 + "x",
    ]
    docs += ["two breaks\n\n<|endoftext|>"]
    docs += [
        "".join(
            f"a{chr(code_point)}1{chr(code_point)} "
            for code_point in [*range(0x3100), *range(0x10000, 0x32500, 23)]
        )
    ]
    return assign_random_ids(docs + EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "code",
    [lambda df: bpe_decode(bpe_encode(df)), bpe_round_trip],
    ids=["apart", "at once"],
)
def test_encoding_and_decoding_match_library_on_dirty_rows(spark, library, texts, code):
    dirty_df = create_dirty_documents_df(spark, texts)
    result_df = code(dirty_df)
    assert (
        result_df.columns == dirty_df.columns and result_df.count() == dirty_df.count()
    )
    for row in collect_rows(result_df):
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_decoding_arbitrary_ids_matches_library(spark, library):
    rng = random.Random(9)
    id_lists = [rng.choices([*range(300), 50256, 60000], k=20) for _ in range(200)] + [
        [],
        None,
        [64, None, 65],
    ]
    df = create_local_dataframe(
        spark, [{"token_ids": ids} for ids in id_lists], "token_ids array<int>"
    )
    for row in collect_rows(bpe_decode(df)):
        non_null_ids = [
            token_id for token_id in row["token_ids"] or [] if token_id is not None
        ]
        assert row["decoded"] == library.decode(non_null_ids, skip_special_tokens=False)


def test_text_splitting_and_cache_eviction_preserve_token_ids(library, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 60_000)
    encode = bpe._build_encoder(pieces.read_tokenizer(tokenizer_file()))
    for first in FRAGMENTS:
        batch = [
            "".join((first, *rest)) for rest in product([*FRAGMENTS, ""], repeat=2)
        ]
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encode(pa.array(batch)).as_lists().to_pylist() == expected


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=60),
    st.permutations(list(product((b"a", b"b", b"aa", b"ab"), repeat=2))),
)
def test_short_and_long_word_merges_match_for_any_ranks(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    assert merge_short_word(word.encode(), ranks) == merge_long_word(
        word.encode(), ranks
    )


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe_encode(create_documents_df(spark, {}), tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "name, planes", [("byte_bpe_50k.json", "byte"), ("word_bpe_49k.json", "bit")]
)
def test_token_files_round_trip_in_document_order(spark, texts, tmp_path, name, planes):
    write_token_files(create_documents_df(spark, {1: "an earlier run"}), str(tmp_path))
    options = {
        "tokenizer_path": tokenizer_file(name),
        "planes": planes,
        "block_ids": 1001,
    }
    manifest = write_token_files(
        create_dirty_documents_df(spark, texts), str(tmp_path), **options
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    ids = {
        i: tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        for i in sorted(texts)
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = {
        i: {"start": start, "token_ids": ids[i]} for i, start in zip(ids, starts)
    }
    assert collect_by_id(read_token_files(spark, str(tmp_path))) == expected
    sizes = [
        Path(tmp_path, row["file"]).stat().st_size for row in collect_rows(manifest)
    ]
    assert len(sizes) > 1 and sum(sizes) < 3 * sum(map(len, ids.values()))


def test_empty_tables(spark, tmp_path):
    assert bpe_decode(bpe_encode(create_documents_df(spark, {}))).count() == 0
    assert write_token_files(create_documents_df(spark, {}), str(tmp_path)).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_shard_reader_supports_range_reads_and_detects_corruption(planes):
    ids = np.random.default_rng(0).integers(0, 2**32, 100, dtype=np.uint32)
    stream = io.BytesIO()
    writer = ShardWriter(stream, 13, planes, level=1)
    writer.add(np.array([4, 9]), Ragged(ids[:30], np.array([0, 5, 30])))
    writer.add(np.array([11]), Ragged(ids[30:], np.array([0, 70])))
    assert writer.finish() == {
        "first_id": 4,
        "last_id": 11,
        "n_documents": 3,
        "n_tokens": 100,
    }
    reader = ShardReader(stream)
    for start, stop in [(0, 100), (0, 0), (13, 26), (12, 27), (99, 100)]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    # Flip one bit to simulate corruption.
    corrupted = bytearray(stream.getvalue())
    corrupted[10] ^= 1
    with pytest.raises(zstandard.ZstdError):
        ShardReader(io.BytesIO(corrupted)).tokens(0, 5)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(io.BytesIO(corrupted[:-3]))

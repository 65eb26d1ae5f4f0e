"""Test exact deduplication against a reference implementation that groups by full text."""

import random

import pytest

from lagline.llm.documents import get_unique_id_texts
from lagline.llm.exact_dedup import BASES, MODULUS, exact_dedup, compute_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_random_ids,
    create_dirty_documents_df,
    generate_words,
)


def expected_duplicate_groups(texts: dict) -> dict[int, dict]:
    groups = {
        i: [
            other_id
            for other_id in texts
            if (texts[other_id] or "") == (texts[i] or "")
        ]
        for i in texts
    }
    return {
        i: {"keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids)}
        for i, ids in groups.items()
    }


def test_groups_duplicates_with_dirty_rows_skew_and_long_texts(spark):
    long_text = " ".join(generate_words(random.Random(4), 40_000))
    texts = assign_random_ids(
        ["crowd"] * 200
        + [long_text, long_text, long_text[:-1] + "!", "!" + long_text[1:]]
        + EDGE_CASE_TEXTS * 2
    )
    assert collect_by_id(
        exact_dedup(create_dirty_documents_df(spark, texts))
    ) == expected_duplicate_groups(texts)


def test_resolves_fingerprint_collisions_by_comparing_bytes(spark):
    texts = assign_random_ids(
        ["shared start " + suffix for suffix in ("ab", "ba", "ad", "bb")] * 3
    )
    fingerprints = collect_by_id(
        compute_fingerprints(
            get_unique_id_texts(create_documents_df(spark, texts)), 4, modulus=2
        )
    )
    assert len({tuple(row["fingerprint"]) for row in fingerprints.values()}) == 2
    assert collect_by_id(
        exact_dedup(
            create_documents_df(spark, texts),
            chunk_bytes=4,
            modulus=2,
            copies_per_task=2,
        )
    ) == expected_duplicate_groups(texts)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_combined_chunk_hashes_match_full_polynomial_hash(spark, chunk_bytes):
    texts = assign_random_ids(EDGE_CASE_TEXTS)
    for doc_id, row in collect_by_id(
        compute_fingerprints(
            get_unique_id_texts(create_documents_df(spark, texts)), chunk_bytes
        )
    ).items():
        text_bytes = (texts[doc_id] or "").encode()
        expected_hashes = [
            sum(byte * base**i for i, byte in enumerate(text_bytes)) % MODULUS
            for base in BASES
        ]
        assert row["fingerprint"] == [len(text_bytes), *expected_hashes]


def test_empty_table(spark):
    assert exact_dedup(create_documents_df(spark, {})).count() == 0

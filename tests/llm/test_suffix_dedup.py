"""Compare substring deduplication with a reference that tracks all previously seen substrings in a set."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagline.llm import suffix_dedup as module
from lagline.llm.suffix_dedup import sort_suffixes, suffix_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    assign_random_ids,
    create_dirty_documents_df,
    generate_words,
)


def reference_suffix_dedup(texts: dict, length: int) -> dict[int, dict]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + length] = b"\1" * length
        seen.update(windows)
        result[doc_id] = {
            "n_bytes": len(data),
            "n_removed": sum(removal_mask),
            "spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, removed in zip(data, removal_mask) if not removed
            ),
        }
    return result


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(5)
    passage = " ".join(generate_words(rng, 80))
    long_doc = generate_words(rng, 50_000)
    docs = [
        " ".join(apply_random_edits(rng, passage.split(), rng.randint(0, 8)))
        for _ in range(30)
    ]
    docs += [
        f"{rng.random()}{passage[offset : offset + size]}{rng.random()}"
        for offset in (0, 7)
        for size in range(30, 70)
    ]
    docs += [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 2000)),
        "a" * 49,
        "a" * 50,
        "a" * 700,
        "ab" * 300,
        "ba" * 40,
    ]
    docs += ["".join(rng.choices("ab", [12, 1], k=200)) for _ in range(20)]
    docs += ["é" * 30 + "è", "é" * 30 + "ê", "q" * 30, "q" * 30]
    return assign_random_ids(docs + EDGE_CASE_TEXTS * 2)


def test_removes_duplicate_50_byte_substrings_from_dirty_rows(spark, texts):
    assert collect_by_id(
        suffix_dedup(create_dirty_documents_df(spark, texts))
    ) == reference_suffix_dedup(texts, 50)


@pytest.mark.parametrize("length", [1, 13, 50, 120])
def test_matches_reference_with_small_blocks_and_skewed_anchors(spark, texts, length):
    result_df = suffix_dedup(
        create_documents_df(spark, texts), length, block_bytes=16_000, crowded=6
    )
    assert collect_by_id(result_df) == reference_suffix_dedup(texts, length)


@pytest.mark.parametrize("few", [{}, {1: None, 2: "short"}])
def test_handles_empty_input_and_texts_shorter_than_window(spark, few):
    assert collect_by_id(
        suffix_dedup(create_documents_df(spark, few))
    ) == reference_suffix_dedup(few, 50)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"a" * 20, b"ab" * 9, b"\xff"]), max_size=40
    ),
    st.integers(1, 90),
)
def test_sorts_suffixes_lexicographically_up_to_depth(parts, depth):
    data = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "_SUFFIXES_AT_ONCE", 4)
        order = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    assert sorted(order) == list(range(len(data)))
    assert [data[offset : offset + depth] for offset in order] == sorted(
        data[offset : offset + depth] for offset in order
    )

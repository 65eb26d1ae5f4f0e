"""Compare paragraph deduplication with a brute-force reference over all pairs of lines and passages."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations

import pytest

from lagline.llm.paragraph_dedup import Banding, ParagraphRules, paragraph_dedup
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    assign_random_ids,
    create_dirty_documents_df,
    generate_words,
)


def reference_passages(counts: list[int]) -> list[range]:
    """Return each passage's word range by checking every run of shingles, given their occurrence ``counts``."""
    padded_counts = [*counts, 1]
    runs = [
        range(start, stop)
        for start in range(len(counts))
        for stop, min_count in enumerate(accumulate(counts[start:], min), start + 1)
        if stop - start >= 46
        and min_count > max(padded_counts[start - 1], padded_counts[stop])
    ]

    def has_intermediate_length(run: range) -> bool:
        similar_lengths = [
            len(other)
            for other in runs
            if len(other).bit_length() == len(run).bit_length() and {*other} & {*run}
        ]
        return min(similar_lengths) < len(run) < max(similar_lengths)

    return [
        range(run.start, run.stop + 4)
        for run in runs
        if not has_intermediate_length(run)
    ]


def brute_force_paragraph_dedup(texts: dict, min_words: int = 1) -> dict[int, str]:
    data = {i: (text or "").encode() for i, text in texts.items()}
    word_matches = {
        i: list(re.finditer(rb"\S+", text.lower())) for i, text in data.items()
    }
    shingles = {
        i: list(
            zip(
                *([word[0] for word in word_matches[i][offset:]] for offset in range(5))
            )
        )
        for i in data
    }
    counts, spans = Counter(shingle for i in data for shingle in shingles[i]), set()
    for i, text in data.items():
        lines = [
            line
            for line in re.finditer(rb"\S(.*\S)?", text)
            if len(line[0].split()) >= min_words
        ]
        passages = reference_passages([counts[shingle] for shingle in shingles[i]])
        spans |= {(i, *line.span()) for line in lines}
        spans |= {
            (i, word_matches[i][run[0]].start(), word_matches[i][run[-1]].end())
            for run in passages
        }
    sets = {
        (i, start, end): corpus.shingle_set(data[i][start:end].decode())
        for i, start, end in spans
    }
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    roots = corpus.find_connected_components(sets, links)
    removed_offsets = {
        (i, offset)
        for (i, start, end), root in roots.items()
        if root[0] < i
        for offset in range(start, end)
    }
    return {
        i: bytes(
            byte
            for offset, byte in enumerate(data[i])
            if (i, offset) not in removed_offsets
        ).decode()
        for i in data
    }


def run_paragraph_dedup(
    spark, texts: dict, rules: ParagraphRules = ParagraphRules()
) -> dict[int, str]:
    return {
        i: row["text"]
        for i, row in collect_by_id(
            paragraph_dedup(create_documents_df(spark, texts), rules)
        ).items()
    }


@pytest.mark.parametrize(
    "min_words, sizes", [(1, {}), (20, {"block_bytes": 5000, "tile_load": 700})]
)
def test_near_duplicate_removal_matches_brute_force(spark, min_words, sizes):
    rng = random.Random(6)
    originals = [generate_words(rng, size) for size in (2, 19, 20, 45, 70, 110, 110)]
    chain_words = generate_words(rng, 200)
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 2))
        for _ in range(200)
    ]
    lines += [generate_words(rng, rng.randint(1, 60)) for _ in range(80)]
    lines += [chain_words[offset : offset + 90] for offset in range(0, 100, 6)]
    lines += [
        generate_words(rng, 30)
        + apply_random_edits(rng, originals[-1], n)
        + generate_words(rng, 30)
        for n in (0, 0, 1, 1, 2)
    ]
    rng.shuffle(lines)
    texts = assign_random_ids(
        [
            "\n".join(map(" ".join, lines[offset : offset + 3]))
            for offset in range(0, len(lines), 3)
        ]
        + EDGE_CASE_TEXTS * 2
    )
    actual = collect_by_id(
        paragraph_dedup(
            create_dirty_documents_df(spark, texts), ParagraphRules(min_words), **sizes
        )
    )
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == brute_force_paragraph_dedup(texts, min_words)
    assert all(
        row["n_removed"] == row["n_bytes"] - len(row["text"].encode())
        for row in actual.values()
    )


def test_removes_only_duplicate_passages_embedded_in_lines(spark):
    rng = random.Random(7)
    texts = {}
    passages = [
        generate_words(rng, size, "ü ba de fi go") for size in (50, 50, 51, 60, 200)
    ]
    for doc_id in range(40):
        before = generate_words(rng, 30_000 if doc_id == 7 else 80)
        after = generate_words(rng, 80)
        texts[doc_id] = (
            " ".join(before + passages[doc_id % 5] * (doc_id < 30) + after)
            + "\nAll rights reserved."
        )
    for doc_id, row in collect_by_id(
        paragraph_dedup(create_documents_df(spark, texts), ParagraphRules(min_words=20))
    ).items():
        removed = [
            texts[doc_id].encode()[span["start"] : span["end"]].decode()
            for span in row["spans"]
        ]
        passage = passages[doc_id % 5]
        if 5 <= doc_id < 30:
            assert len(removed) == 1 and " ".join(passage) in removed[0]
            assert " ".join(removed[0].split()[1:-1]) in " ".join(passage)
        else:
            assert row["text"] == texts[doc_id]


def test_detects_passage_in_duplicated_document_and_matches_edited_line(spark):
    rng = random.Random(8)
    passage = generate_words(rng, 60)
    before = generate_words(rng, 70, "ba de fi")
    after = generate_words(rng, 70, "go hu ji")
    source = " ".join(generate_words(rng, 100) + passage + generate_words(rng, 100))
    line = " ".join(passage[:30] + ["edited"] + passage[31:])
    texts = {1: source, 2: source, 3: " ".join(before + passage + after), 4: line}
    assert run_paragraph_dedup(spark, texts) == {
        1: source,
        2: "",
        3: " ".join([*before, "", *after]),
        4: "",
    }


def test_growing_document_versions_and_threshold_boundary(spark):
    rng = random.Random(9)
    full_doc = generate_words(rng, 400)
    line = generate_words(rng, 14, "ba de fi go")
    texts = {size: " ".join(full_doc[:size]) for size in range(49, 400, 9)}
    # Sharing 8 of 10 shingles exactly meets the Jaccard threshold; 6 of 8 is below it.
    texts |= {
        1: " ".join(line),
        2: " ".join(line[:12]),
        3: " ".join(line[:10]),
        4: "Home\nOne",
        5: "HOME\nTwo",
    }
    actual = run_paragraph_dedup(spark, texts)
    assert actual == brute_force_paragraph_dedup(texts)
    assert [actual[i] for i in range(1, 6)] == [
        texts[1],
        "",
        texts[3],
        texts[4],
        "\nTwo",
    ]


def test_banding_meets_target_recall():
    banding = Banding.tuned(0.8, 0.999, 64)
    assert banding == (14, 4)
    assert banding.collision_chance(0.8) >= 0.999 > Banding(13, 4).collision_chance(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999, 4)


@pytest.mark.parametrize("few", [{}, {1: None, 2: "short"}])
def test_handles_input_without_duplicates(spark, few):
    assert run_paragraph_dedup(spark, few) == brute_force_paragraph_dedup(few)

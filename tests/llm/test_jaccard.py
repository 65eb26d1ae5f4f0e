"""Compare the Jaccard join with a brute-force all-pairs reference implementation."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from lagline.llm import jaccard
from lagline.llm.cells import Cell, JaccardThreshold, link_sets
from lagline.llm.jaccard import jaccard_join, signature_tree_links
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    assign_random_ids,
    generate_words,
)


def brute_force_jaccard_components(
    texts: dict, shingle_size: int = 5, threshold_percent: int = 80
) -> dict[int, dict]:
    sets = {
        doc_id: corpus.shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    links = [
        (left, right)
        for left, right in combinations(sets, 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= threshold_percent * len(sets[left] | sets[right])
    ]
    roots = corpus.find_connected_components(sets, links)
    degrees = Counter(node for link in links for node in link)
    return {
        i: {"n_shingles": len(sets[i]), "component_id": roots[i], "n_links": degrees[i]}
        for i in sets
    }


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(3)
    base_doc = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    boundary_doc = generate_words(rng, 14)
    docs = [apply_random_edits(rng, base_doc, rng.randint(0, 3)) for _ in range(90)]
    docs += [generate_words(rng, rng.randint(0, 25)) + passage for _ in range(40)]
    docs += [generate_words(rng, rng.randint(1, 80)) for _ in range(40)]
    docs += [long_doc[offset : offset + 100] for offset in range(0, 200, 8)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
    ]
    docs += [
        boundary_doc,
        boundary_doc[:12],
        boundary_doc[:11],
        ["a", "b"],
        ["A", "", "b"],
        ["ab"],
        ["x"] * 5,
        ["x"] * 300,
        ["É"],
        ["é"],
    ]
    return assign_random_ids([" ".join(words) for words in docs] + EDGE_CASE_TEXTS * 2)


def test_links_match_brute_force_on_dirty_rows(spark, texts):
    assert collect_by_id(
        jaccard_join(corpus.create_dirty_documents_df(spark, texts))
    ) == brute_force_jaccard_components(texts)


def test_cluster_split_across_small_tiles_preserves_all_links(spark, texts):
    result_df = jaccard_join(
        corpus.create_documents_df(spark, texts),
        3,
        0.55,
        block_bytes=20_000,
        tile_load=4000,
    )
    assert collect_by_id(result_df) == brute_force_jaccard_components(texts, 3, 55)


def test_components_are_exact_when_skipping_already_connected_clusters(spark, texts):
    result_df = jaccard_join(
        corpus.create_documents_df(spark, texts), count_links=False, tile_load=1500
    )
    expected = {
        i: {name: row[name] for name in ("n_shingles", "component_id")}
        for i, row in brute_force_jaccard_components(texts).items()
    }
    assert collect_by_id(result_df) == expected


def test_link_count_is_linear_in_cluster_size(spark):
    cluster_df = spark.range(600).selectExpr(
        "id AS set_id",
        "array(0L) AS keys",
        "51L AS size",
        "1L AS copies",
        "sequence(0L, 49L) AS tokens",
    )
    find_links = partial(signature_tree_links, similar=JaccardThreshold(0.8))
    assert (
        link_sets(cluster_df, find_links, tile_load=10 * 307, every_link=False).count()
        < 3 * 600
    )


@pytest.mark.parametrize("few", [{}, {1: None, 2: " "}])
def test_handles_empty_or_blank_input(spark, few):
    assert collect_by_id(
        jaccard_join(corpus.create_documents_df(spark, few))
    ) == brute_force_jaccard_components(few)


def test_signature_trees_prune_dissimilar_sets(monkeypatch):
    count = 256
    comparison_counts = []
    common_bits = jaccard.common_bits
    bitmaps = np.zeros((count, count // 2), np.uint64)
    bitmaps[np.arange(count), np.arange(count) // 2] = 2**64 - 1
    monkeypatch.setattr(
        jaccard,
        "common_bits",
        lambda *args: comparison_counts.append(len(args[1])) or common_bits(*args),
    )
    cell = Cell(
        bitmaps,
        np.full(count, 70),
        None,
        np.arange(count),
        np.arange(count),
        single_tile=True,
    )
    actual = [
        pair
        for links in signature_tree_links(cell, JaccardThreshold(0.8))
        for pair in zip(*links)
    ]
    assert sorted(actual) == [(i, i + 1) for i in range(0, count, 2)]
    assert sum(comparison_counts) < 3 * count

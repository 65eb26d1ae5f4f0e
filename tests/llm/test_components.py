"""Tests for connected components and the corpus-wide counts that several operators depend on."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lagline.llm import components
from lagline.llm.blocks import TextBlocks, lookup_hash_counts
from lagline.llm.documents import get_unique_id_texts
from lagline.llm.ragged import Ragged
from lagline.llm.words import split_words
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    find_connected_components,
    assign_random_ids,
    generate_words,
)


def test_finds_path_and_star_components_spanning_multiple_tasks(spark, monkeypatch):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 5000), 260)
    edges = [
        *pairwise(nodes[:70]),
        *pairwise(sorted(nodes[70:110])),
        *((nodes[110], node) for node in nodes[111:200]),
    ]
    edges += (
        [tuple(rng.choices(nodes[200:], k=2)) for _ in range(40)]
        + edges[:5]
        + [(nodes[0], nodes[0])]
    )
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 30)
    actual = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_each_block_receives_global_word_counts(spark):
    rng = random.Random(2)
    texts = assign_random_ids(
        [" ".join(generate_words(rng, rng.randint(0, 40))) for _ in range(60)]
    )
    blocks = TextBlocks(
        get_unique_id_texts(create_documents_df(spark, texts)),
        ["doc_id"],
        block_bytes=300,
    )

    def hash_words(block: pa.Table) -> Ragged:
        return split_words(Ragged.of(block["text"])).hashes

    def lookup_word_counts(block: pa.Table, hash_counts: np.ndarray) -> pa.Table:
        counts = Ragged(
            lookup_hash_counts(hash_words(block).values, hash_counts).astype(np.int64),
            hash_words(block).offsets,
        )
        return pa.table({"doc_id": block["doc_id"], "counts": counts.as_lists()})

    actual_df = blocks.apply(
        lookup_word_counts,
        "doc_id long, counts array<long>",
        blocks.count_hashes(lambda block: hash_words(block).values),
    )
    word_counts = Counter(word for text in texts.values() for word in text.split())
    assert collect_by_id(actual_df) == {
        doc_id: {"counts": [word_counts[w] for w in text.split()]}
        for doc_id, text in texts.items()
    }

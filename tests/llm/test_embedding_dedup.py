"""Test near-duplicate vector detection against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from lagline.arrow import create_local_dataframe
from lagline.llm.embedding_dedup import SearchSettings, embedding_dedup
from lagline.llm.small_world import Graph
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.fixture(scope="module")
def planted() -> tuple[list[dict], dict]:
    """Return synthetic embedding rows and the expected degree and component ID of each.

    Includes random vectors, pairs on both sides of the threshold, a dense cluster, exact duplicates and a chain.
    """
    rng = np.random.default_rng(13)
    base_vectors = l2_normalize(rng.standard_normal((1500, 48)))
    near_duplicates = base_vectors[:400] + l2_normalize(
        rng.standard_normal((400, 48))
    ) * rng.uniform(0.05, 0.5, (400, 1))
    cluster = base_vectors[400] + 0.2 * l2_normalize(rng.standard_normal((500, 48)))
    angles = np.arange(0, 3, 0.15)[:, None]
    chain = np.cos(angles) * base_vectors[401] + np.sin(angles) * base_vectors[402]
    vectors = np.vstack(
        (
            base_vectors,
            3 * near_duplicates,
            cluster,
            np.tile(base_vectors[403], (100, 1)),
            chain,
        )
    )
    labels = np.arange(len(vectors)) % 2
    edges = np.argwhere(
        np.triu(
            (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
            & (labels[:, None] == labels),
            1,
        )
    ).tolist()
    roots = find_connected_components(range(len(vectors)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    rows = [
        {"vec_id": i, "embedding": vectors[i].tolist(), "label": int(labels[i])}
        for i in range(len(vectors))
    ]
    return rows, {i: (degrees[i], roots[i]) for i in roots}


@pytest.mark.parametrize(
    "settings", [SearchSettings(), SearchSettings(shard_rows=400, degree=4, beam=2)]
)
def test_matches_have_no_false_positives_and_high_recall(spark, planted, settings):
    rows, expected = planted
    actual = collect_by_id(
        embedding_dedup(create_local_dataframe(spark, rows, SCHEMA), settings=settings),
        "vec_id",
    )
    assert actual.keys() == expected.keys()
    for vec_id, row in actual.items():
        assert (
            row["n_links"] <= expected[vec_id][0]
            and expected[row["component_id"]][1] == expected[vec_id][1]
        )
        assert (
            row["kept"] == (row["component_id"] == vec_id)
            and row["audited_recall"] >= settings.recall
        )
    assert (
        np.mean(
            [
                actual[i]["n_links"] / degree
                for i, (degree, _) in expected.items()
                if degree
            ]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [actual[i]["component_id"] == root for i, (_, root) in expected.items()]
        )
        >= 0.99
    )


def test_invalid_or_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, 1e299], 1),
        (32, [1e-300, 0.0], 1),
    ]
    rows += [
        (40, [1.0, 0.0], 2),
        (41, [1.0, 0.0, 0.0], 1),
        (42, [1.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = {
        i: (row["n_links"], row["component_id"])
        for i, row in collect_by_id(embedding_dedup(df), "vec_id").items()
    }
    assert actual == {
        i: (2, 30) if i in (30, 31, 32) else (0, i) for i, _, _ in rows if i is not None
    }


@pytest.mark.parametrize("shard_rows", [1, 9, 10])
def test_compares_each_shard_pair_once_with_odd_even_or_empty_shards(spark, shard_rows):
    rows = [
        {"vec_id": i - 5, "embedding": [1000.0, float(i)], "label": 1}
        for i in range(40)
    ]
    settings = SearchSettings(shard_rows=shard_rows, visitors=20 // shard_rows)
    actual = collect_by_id(
        embedding_dedup(create_local_dataframe(spark, rows, SCHEMA), settings=settings),
        "vec_id",
    )
    assert [(row["n_links"], row["component_id"]) for row in actual.values()] == [
        (39, -5)
    ] * 40


def test_similarity_threshold_is_inclusive(spark):
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [1.0, 1.0, 1.0, 1.0],
        [1 - 1e-12, -1.0, -1.0, -1.0],
    ]
    df = create_local_dataframe(
        spark,
        [
            {"vec_id": i, "embedding": vector, "label": 1}
            for i, vector in enumerate(vectors)
        ],
        SCHEMA,
    )
    actual = collect_by_id(embedding_dedup(df, threshold=0.5), "vec_id")
    assert {i: row["component_id"] for i, row in actual.items()} == {0: 0, 1: 0, 2: 2}


def test_empty_table(spark):
    assert embedding_dedup(create_local_dataframe(spark, [], SCHEMA)).count() == 0


def test_graph_search_finds_nearest_neighbours():
    rng = np.random.default_rng(14)
    vectors = l2_normalize(rng.standard_normal((3000, 24)))
    queries = l2_normalize(rng.standard_normal((100, 24)))
    graph = Graph.build(vectors, degree=12, beam=32)
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20, 1]
    exact_neighbours = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact_neighbours, graph.search(queries, 48))
            ]
        )
        >= 0.9
    )

"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from lagline.operators.relational import join_statistics
from lagline.workspace import materialize

_LINKS_AT_ONCE = 2**20


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Large-star and small-star rounds (Kiveris et al., 2014) shorten all paths in a
    logarithmic number of steps without adding edges. Between rounds, each task contracts its edges locally.
    """
    links = links.toDF("node", "root")
    # Larger partitions allow more local contraction, so fill each one up to the edge limit.
    num_partitions = links.count() // _LINKS_AT_ONCE + 1
    stars = materialize(_contract_edges(links, num_partitions))
    while not _are_stars_disjoint(stars):
        stars = materialize(
            _contract_edges(
                _small_star(materialize(_large_star(stars))).distinct(), num_partitions
            )
        )
    return stars


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given edges into ``roots`` with vectorized union-find, returning each node's smallest reachable node."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_edges(links: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the edges evenly, then replace each partition's edges with stars that connect the same nodes."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            endpoints = np.concatenate(
                [
                    batch[name].to_numpy()
                    for name in ("node", "root")
                    for batch in buffered
                ]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[
                union_roots(np.arange(len(nodes)), *np.split(node_indices, 2))
            ]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    return (
        links.where("node != root")
        .repartition(num_partitions)
        .mapInArrow(contract_partition, "node long, root long")
    )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints_by_node = stars.selectExpr(
        "stack(2, node, 1, root, 0) AS (node, below)"
    ).groupBy("node")
    degrees = endpoints_by_node.agg(
        F.sum("below").alias("roots"), count("*").alias("links")
    )
    return degrees.where("roots > 0 AND links > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return join_statistics(links, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_statistics(
        links, links.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")

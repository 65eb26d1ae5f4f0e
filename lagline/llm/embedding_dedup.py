"""Near-duplicate detection for embeddings, using a small-world graph index per shard and recall-audited searches."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    exists,
    floor,
    forall,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lagline.arrow import iter_rows, to_arrow, to_numpy
from lagline.functions.values import is_finite
from lagline.llm.components import connected_components, union_roots
from lagline.llm.ragged import lengths_to_offsets, portions, run_start_mask
from lagline.llm.small_world import NO_NODE, Graph, pair_cosines
from lagline.llm.words import mix64
from lagline.operators.relational import join_statistics
from lagline.session import shuffle_partitions
from lagline.sources.named_files import resolve_filesystem
from lagline.workspace import materialize, releases_scratch, scratch_folder

_QUERY_BATCH_SIZE = 512
_HOP_BATCH_SIZE = 2**20
_MAX_TASKS = 2**17
# Vectors are compared only within a space: those with the same group and dimension.
_SHARD_KEYS = ["space", "shard"]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the graph indexes.

    Shards hold about ``shard_rows`` distinct vectors, each with ``degree`` neighbours (twice that in the bottom layer).
    Before a shard is searched, ``audit_rows`` of the queries are also run by brute force, along with the same number of
    probes that lie just within the threshold of one of its vectors. The ``beam`` width doubles until the search reaches
    the target ``recall`` on them. A beam as wide as the shard is an exhaustive search, so it always passes.
    A task keeps one shard in memory and compares it with up to ``visitors`` other shards, loaded one at a time.
    """

    shard_rows: int = 8192
    degree: int = 16
    beam: int = 32
    audit_rows: int = 128
    recall: float = 0.99
    visitors: int = 8


@releases_scratch
def embedding_dedup(
    embeddings: DataFrame,
    threshold: float = 0.93,
    group_column: str | None = "label",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``threshold``.

    Only vectors with the same dimension and the same non-null ``group_column`` value (if given) are compared. Null and
    zero vectors, and those with a null or non-finite element, are never linked. Every link is verified, but a few may
    be missed. Rows with a null id are dropped, and for duplicate ids the vector that sorts last is used.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of other vectors directly linked), ``component_id``
    (the smallest id in its connected component), ``kept`` (whether that is its own id) and ``audited_recall`` (the
    minimum over the searches involving it, or null). Identical vectors are indexed once, and each distinct vector
    queries every shard of its group.

    Each graph is written once to the shared folder and read from there by the search tasks, so shuffle volume scales
    with the number of vectors and links rather than the number of shard pairs.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, got {threshold}")
    group = col(group_column) if group_column else lit(0)
    row = struct(
        col("embedding").cast("array<double>").alias("vector"), group.alias("group")
    )
    grouped_by_id = embeddings.where(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vectors = materialize(
        grouped_by_id.agg(F.max(row).alias("row")).select("vec_id", "row.*")
    )
    all_finite = forall("vector", lambda value: is_finite(value).eqNullSafe(True))
    valid_vectors = vectors.where(
        col("group").isNotNull()
        & all_finite
        & exists("vector", lambda value: value != 0)
    )
    grouped_by_vector = valid_vectors.groupBy("group", "vector")
    nodes = materialize(
        grouped_by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    nodes = _assign_shards(nodes, settings.shard_rows)
    shards = materialize(nodes.select(*_SHARD_KEYS, "shards").distinct())

    graph_dir = _build_and_write_graphs(nodes, _get_task_count(shards), settings)
    search_results = materialize(_search_shards(shards, graph_dir, threshold, settings))
    linked_nodes = search_results.where("links > 0")
    node_stats = (
        nodes.join(
            search_results.groupBy(*_SHARD_KEYS).agg(
                F.min("recall").alias("audited_recall")
            ),
            _SHARD_KEYS,
        )
        .join(
            linked_nodes.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(linked_nodes.select("node", "root")), "node", "left")
    )
    return join_statistics(vectors, node_stats, ["group", "vector"]).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(root, node, vec_id) AS component_id",
        "coalesce(root, node, vec_id) = vec_id AS kept",
        "audited_recall",
    )


def _assign_shards(nodes: DataFrame, shard_rows: int) -> DataFrame:
    """Add each node's ``space``, the number of ``shards`` in that space, and its hash-assigned ``shard``."""
    with_width = nodes.withColumn("width", F.size("vector"))
    space_keys = ["group", "width"]
    spaces = with_width.groupBy(*space_keys).agg(
        F.min("node").alias("space"), ceil(count("*") / shard_rows).alias("shards")
    )
    return join_statistics(with_width, spaces, space_keys).withColumn(
        "shard", pmod(xxhash64("node"), col("shards"))
    )


def _get_task_count(work_units: DataFrame) -> int:
    return max(
        shuffle_partitions(work_units.sparkSession), min(work_units.count(), _MAX_TASKS)
    )


def _build_and_write_graphs(
    nodes: DataFrame, num_partitions: int, settings: SearchSettings
) -> str:
    """Build each shard's graph, write the graphs to a shared folder partitioned by shard, and return its path."""

    def build_graph(rows: pa.Table) -> pa.Table:
        rows = _sort_by_node_hash(rows)
        layers = Graph.build(_unit_vectors(rows), settings.degree, settings.beam).layers
        padded = [
            np.pad(
                layer, ((0, len(rows) - len(layer)), (0, 0)), constant_values=NO_NODE
            )
            for layer in layers
        ]
        return rows.append_column("neighbours", to_arrow(np.hstack(padded)))

    graph_dir = f"{scratch_folder(nodes.sparkSession)}/graphs"
    members = nodes.select(*_SHARD_KEYS, "node", "copies", "vector")
    schema = members.withColumn(
        "neighbours", array().cast("array<int>")
    ).schema.toNullable()
    graphs = (
        members.repartition(num_partitions, *_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(build_graph, schema)
    )
    graphs.write.partitionBy(*_SHARD_KEYS).parquet(graph_dir)
    return graph_dir


def _search_shards(
    shards: DataFrame, graph_dir: str, threshold: float, settings: SearchSettings
) -> DataFrame:
    """Search every pair of shards in a space, including self-pairs. Only shard ids are sent to the tasks.

    To balance the load, shards are arranged in a ring and each is paired with the half of the ring that follows it.
    """
    ring_offsets = shards.selectExpr("*", "explode(sequence(0, shards div 2)) AS step")
    unique_pairs = ring_offsets.where(
        "2 * step < shards OR 2 * shard < shards"
    ).selectExpr("*", "(shard + step) % shards AS other")
    valid_pairs = unique_pairs.join(
        shards.selectExpr("space", "shard AS other"), ["space", "other"], "left_semi"
    )
    batch_index = floor(col("step") / settings.visitors).alias("turn")
    work_units = materialize(
        valid_pairs.groupBy(*_SHARD_KEYS, batch_index).agg(
            collect_list("other").alias("others")
        )
    )

    def load_shard(space: int, shard: int) -> _Shard:
        filesystem, base_path = resolve_filesystem(graph_dir)
        rows = parquet.read_table(
            f"{base_path}/space={space}/shard={shard}",
            filesystem=filesystem,
            partitioning=None,
        )
        return _Shard(space, shard, _sort_by_node_hash(rows), threshold, settings)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            shard = load_shard(row["space"], row["shard"])
            for other_id in row["others"]:
                yield _link_shards(
                    [shard]
                    if other_id == shard.number
                    else [shard, load_shard(shard.space, other_id)]
                )

    partitioned = work_units.repartitionByRange(
        _get_task_count(work_units), "turn", *_SHARD_KEYS
    )
    return partitioned.mapInArrow(
        search_partition,
        "space long, shard long, node long, root long, links long, recall double",
    )


class _Shard:
    """One shard's vectors and graph index, loaded into a task's memory."""

    def __init__(
        self,
        space: int,
        number: int,
        rows: pa.Table,
        threshold: float,
        settings: SearchSettings,
    ):
        self.space, self.number = space, number
        self.ids = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.vectors = _unit_vectors(rows)
        self._threshold = threshold
        self._settings = settings
        self._graph = Graph.empty(self.vectors, settings.degree)
        neighbours = to_numpy(rows["neighbours"])
        for layer in self._graph.layers:
            layer[:], neighbours = (
                neighbours[: len(layer), : layer.shape[1]],
                neighbours[:, layer.shape[1] :],
            )
        self._adjacent = self._graph.both_ways()

    def audited_beam(self, queries: np.ndarray) -> tuple[int, float]:
        """Return the smallest beam width that passes the audit, and its recall. ``queries`` must be in random order."""
        sample_size = self._settings.audit_rows
        beam = self._settings.beam
        sample = np.vstack(
            (
                queries[-sample_size:],
                _generate_probes(self.vectors[-sample_size:], self._threshold),
            )
        )
        ground_truth = self.links(sample, len(self.ids))
        sample = sample[ground_truth.any(axis=1)]
        ground_truth = ground_truth[ground_truth.any(axis=1)]
        while (
            recall := np.mean(
                self.links(sample, beam).sum(axis=1) / ground_truth.sum(axis=1)
            )
        ) < self._settings.recall:
            if beam >= len(self.ids):
                break
            beam *= 2
        return beam, recall

    def links(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return a boolean matrix of the vectors linked to each query. The search expands breadth-first from each
        match until it finds no new ones, so the beam width does not limit the number of matches.
        """
        size = len(self.ids)
        if beam >= size:
            return queries @ self.vectors.T >= self._threshold
        linked, visited, reached = (
            np.zeros((len(queries), size + 1), bool) for _ in range(3)
        )
        visited[:, NO_NODE] = reached[
            np.arange(len(queries))[:, None], self._graph.search(queries, beam)
        ] = True
        while len(frontier := np.flatnonzero(reached & ~visited)):
            visited |= reached
            query_indices, nodes = np.divmod(frontier, size + 1)
            is_match = (
                pair_cosines(queries, query_indices, self.vectors, nodes)
                >= self._threshold
            )
            query_indices = query_indices[is_match]
            nodes = nodes[is_match]
            linked[query_indices, nodes] = True
            for batch in portions(
                lengths_to_offsets(self._adjacent.lengths[nodes]), _HOP_BATCH_SIZE
            ):
                neighbours = self._adjacent.take(nodes[batch])
                reached[
                    np.repeat(query_indices[batch], neighbours.lengths),
                    neighbours.values,
                ] = True
        return linked[:, :size]


def _link_shards(shards: list[_Shard]) -> pa.RecordBatch:
    """Find the links within one shard or between two. A pair found in either direction counts as one link.

    Returns a row for each linked vector, and for each shard's first vector so that audited recall is always reported.
    """
    left_shard, right_shard = shards[0], shards[-1]
    linked = np.zeros((len(left_shard.ids), len(right_shard.ids)), bool)
    recall = 1.0
    for source, target, adjacency in (
        (left_shard, right_shard, linked),
        (right_shard, left_shard, linked.T),
    )[: len(shards)]:
        beam, measured_recall = target.audited_beam(source.vectors)
        recall = min(recall, measured_recall)
        for batch in portions(np.arange(len(source.ids) + 1), _QUERY_BATCH_SIZE):
            query_indices, match_indices = np.nonzero(
                target.links(source.vectors[batch], beam)
            )
            adjacency[query_indices + batch.start, match_indices] = True
            if left_shard is right_shard:
                adjacency[match_indices, query_indices + batch.start] = True
    ids = np.concatenate([shard.ids for shard in shards])
    copies = np.concatenate([shard.copies for shard in shards])
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for batch in portions(np.arange(len(linked) + 1), _QUERY_BATCH_SIZE // 4):
        left, right = np.nonzero(linked[batch])
        left = left + batch.start
        right = right + len(ids) - len(right_shard.ids)
        left, right = left[left < right], right[left < right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_roots(roots, ranks[left], ranks[right])
    shard_ids = np.concatenate(
        [np.full(len(shard.ids), shard.number) for shard in shards]
    )
    columns = {
        "node": ids,
        "root": sorted_ids[roots[ranks]],
        "links": link_counts,
        "recall": np.full(len(ids), recall),
    }
    rows = pa.record_batch(
        {"space": np.full(len(ids), left_shard.space), "shard": shard_ids, **columns}
    )
    return rows.filter((link_counts > 0) | run_start_mask(shard_ids))


def _sort_by_node_hash(rows: pa.Table) -> pa.Table:
    return rows.take(np.argsort(mix64(rows["node"].to_numpy().view(np.uint64))))


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = to_numpy(rows["vector"])
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _generate_probes(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Generate a worst-case query for each vector by rotating it in a random direction to just within ``threshold``."""
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal -= vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    probes = vectors + orthogonal * math.tan(0.99 * math.acos(threshold))
    return probes / np.linalg.norm(probes, axis=1, keepdims=True)

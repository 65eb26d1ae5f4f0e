"""Compare token sets that share a blocking key, in bounded-size tasks and without materializing candidate pairs.

Sets that share keys are partitioned into tiles of bounded load, with similar sets co-located. A cell is a pair of
tiles, and receives the sets of each tile that share a key with the other tile's group. Two sets that share a key are
therefore compared in exactly one cell, however many keys they share, and a hot key is spread across many cells. A cell
emits one row per set, never one per link.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lagline.llm.components import connected_components, union_roots
from lagline.llm.ragged import Ragged
from lagline.operators.relational import join_statistics, union_all
from lagline.session import shuffle_partitions
from lagline.workspace import materialize

# A set's load is its token count plus this overhead, which also bounds the number of sets per tile.
_BASE_SET_LOAD = 256
TILE_LOAD = 2**19
# Small groups of similar sets are pooled into tiles sized at this fraction of the tile load.
_POOL_LOAD_FRACTION = 1 / 4
_CELLS_PER_TASK = 16
# For groups of up to this many tiles, comparing all tile pairs is cheaper than an extra pass.
_SMALL_GROUP_TILES = 8
_HOME_TILE_EXPR = "pmod(xxhash64(set_id), group.tiles)"


class Cell(NamedTuple):
    """The sets of one cell, ordered so that similar sets are adjacent. ``left`` sets are compared with ``right`` sets.

    ``bitmaps`` has one row per set and one bit per token that occurs in at least two sets of the cell, so the bits
    common to two rows give their exact overlap. In a single-tile cell, both sides list all sets.
    """

    bitmaps: np.ndarray
    sizes: np.ndarray
    keys: Ragged
    left: np.ndarray
    right: np.ndarray
    single_tile: bool


LinkFinder = Callable[[Cell], Iterator[tuple[np.ndarray, np.ndarray]]]


class JaccardThreshold:
    """A Jaccard threshold, evaluated in integer arithmetic so that pairs exactly at the threshold are linked."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, got {threshold}"
            )
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return overlap * self._whole >= self._part * (size + other_size - overlap)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of ``size`` tokens and any set linked to it."""
        return -(-size * self._part // self._whole)


def set_digests(sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each sorted set, used to deduplicate identical sets before comparison."""
    return pa.array([xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary())


def common_bits(
    bitmaps: np.ndarray,
    rows: np.ndarray,
    other_bitmaps: np.ndarray,
    other_rows: np.ndarray,
) -> np.ndarray:
    """Count the bits set in both rows of each given pair."""
    counts = np.zeros(len(rows), np.int64)
    batch_size = 2**17 // bitmaps.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            bitmaps[rows[batch]] & other_bitmaps[other_rows[batch]]
        ).sum(axis=1)
    return counts


def link_sets(
    sets: DataFrame, find_links: LinkFinder, tile_load: int, every_link: bool
) -> DataFrame:
    """Co-locate sets that share a key and run ``find_links``, which must yield each link of a cell once.

    ``sets`` has a unique ``set_id``, ``keys``, ``size``, ``copies`` and ``tokens`` (at least those that may occur in
    another set). Returns one row per set and cell in which it is linked: ``set_id``, ``root`` (the smallest set id
    reachable within the cell) and ``links`` (the total copies of the sets directly linked to it within the cell).

    A large near-duplicate cluster has quadratically many links. Unless ``every_link`` is set, its tiles are initially
    compared only with its first tile, and sets found to be connected are not compared again. The components are the
    same, but ``links`` is then not meaningful.
    """
    assigned_sets = _assign_home_groups(sets, tile_load)
    pool_load = tile_load * _POOL_LOAD_FRACTION
    num_pools = math.ceil(
        (assigned_sets.agg(F.sum("load")).first()[0] or 1) / pool_load
    )
    num_partitions = max(
        shuffle_partitions(sets.sparkSession), num_pools // _CELLS_PER_TASK
    )

    def build_group(
        name: Column, load_column: str, is_connected: bool = False
    ) -> Column:
        """Build a group struct with enough tiles for the load in ``load_column``."""
        num_tiles = ceil(col(load_column) / tile_load)
        return struct(
            name.alias("name"),
            num_tiles.alias("tiles"),
            lit(is_connected).alias("is_connected"),
        )

    def group_by_home(rows: DataFrame) -> DataFrame:
        name = when(
            col("home_load") <= pool_load, pmod(xxhash64("home"), lit(num_pools))
        )
        return _with_total_load(rows, "home").withColumn(
            "group", build_group(name.otherwise(xxhash64("home")), "home_load")
        )

    grouped = group_by_home(assigned_sets)
    link_dfs = []
    if (
        not every_link
        and not (
            large_groups := grouped.where(f"group.tiles > {_SMALL_GROUP_TILES}")
        ).isEmpty()
    ):
        other_tile_expr = f"explode(sequence(0, if({_HOME_TILE_EXPR} = 0, group.tiles - 1, 0))) AS other_tile"
        link_dfs.append(
            _link_cells(
                large_groups.selectExpr("*", "group AS other", other_tile_expr),
                sets,
                find_links,
                num_partitions,
            )
        )
        roots = connected_components(
            link_dfs[0].select("set_id", "root")
        ).withColumnRenamed("node", "set_id")
        with_roots = assigned_sets.join(roots, "set_id", "left").withColumn(
            "root", coalesce("root", "set_id")
        )
        with_roots = materialize(_with_total_load(with_roots, "root"))
        is_large = col("root_load") > tile_load
        connected = with_roots.where(is_large).withColumn(
            "group", build_group(xxhash64("root", lit(1)), "root_load", True)
        )
        grouped = union_all([connected, group_by_home(with_roots.where(~is_large))])

    postings = grouped.select("set_id", "home", "group", explode("keys").alias("key"))
    key_groups = postings.groupBy("key").agg(
        sort_array(collect_set("group")).alias("groups")
    )
    cell_assignments = (
        join_statistics(postings, key_groups, ["key"])
        .groupBy("set_id", "home", "group")
        .agg(explode(array_distinct(flatten(collect_set("groups")))).alias("other"))
        .where("NOT (other = group AND group.is_connected)")
        .selectExpr("*", "explode(sequence(0, other.tiles - 1)) AS other_tile")
    )
    return union_all(
        [*link_dfs, _link_cells(cell_assignments, sets, find_links, num_partitions)]
    )


def _assign_home_groups(sets: DataFrame, tile_load: int) -> DataFrame:
    """Return the sets that share a key, with ``load``, ``home`` (the smallest set id sharing a key) and ``keys``."""
    # A set cannot be split, so cap its load at one tile regardless of its size.
    load = least(col("size") + _BASE_SET_LOAD, lit(tile_load)).alias("load")
    postings = sets.select("set_id", load, explode("keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.min("set_id").alias("first"),
        count("*").alias("sets"),
        bit_xor(xxhash64("set_id")).alias("which"),
    )
    # Near-duplicates share most of their keys. One key per distinct posting list is enough to co-locate them.
    required_keys = (
        key_stats.where("sets > 1")
        .groupBy("first", "sets", "which")
        .agg(F.min("key").alias("key"))
    )
    return materialize(
        postings.join(materialize(required_keys.select("key", "first")), "key")
        .groupBy("set_id", "load")
        .agg(F.min("first").alias("home"), collect_list("key").alias("keys"))
    )


def _with_total_load(rows: DataFrame, column: str) -> DataFrame:
    return join_statistics(
        rows, rows.groupBy(column).agg(F.sum("load").alias(f"{column}_load")), [column]
    )


def _link_cells(
    cell_assignments: DataFrame,
    sets: DataFrame,
    find_links: LinkFinder,
    num_partitions: int,
) -> DataFrame:
    """Shuffle each set to the cells pairing its tile with each assigned ``other_tile``, and find each cell's links."""
    home_tile = xxhash64("group.name", expr(_HOME_TILE_EXPR))
    other_tile = xxhash64("other.name", "other_tile")
    cell_key = [
        least(home_tile, other_tile).alias("low"),
        greatest(home_tile, other_tile).alias("high"),
    ]
    members = cell_assignments.select(
        "set_id", "home", home_tile.alias("tile"), *cell_key
    ).join(sets, "set_id")

    def link_cell(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("home", "ascending"), ("size", "ascending"), ("set_id", "ascending")]
        )
        ids = rows["set_id"].to_numpy()
        copies = rows["copies"].to_numpy()
        sorted_ids, ranks = np.unique(ids, return_inverse=True)
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        cell = _build_cell(rows)
        for left, right in (
            find_links(cell) if len(cell.left) and len(cell.right) else ()
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_roots(roots, ranks[left], ranks[right])
        return pa.table(
            {"set_id": ids, "root": sorted_ids[roots[ranks]], "links": link_counts}
        ).filter(link_counts > 0)

    cells = members.repartition(num_partitions, "low", "high").groupBy("low", "high")
    return materialize(
        cells.applyInArrow(link_cell, "set_id long, root long, links long")
    )


def _build_cell(rows: pa.Table) -> Cell:
    tokens = Ragged.of(rows["tokens"])
    _, token_ids, token_counts = np.unique(
        tokens.values, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bit_positions = Ragged((np.cumsum(is_shared) - 1)[token_ids], tokens.offsets).where(
        is_shared[token_ids]
    )
    bitmaps = np.zeros((len(rows), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = bit_positions.owners() * bitmaps.shape[1] + (
        bit_positions.values >> 6
    )
    np.add.at(
        bitmaps.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_positions.values & 63).view(np.uint64),
    )
    tiles = rows["tile"].to_numpy()
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    sides = np.flatnonzero(tiles == low), np.flatnonzero(tiles == high)
    return Cell(
        bitmaps,
        rows["size"].to_numpy(),
        Ragged.of(rows["keys"]),
        *sides,
        single_tile=low == high,
    )

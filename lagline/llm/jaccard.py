"""An exact Jaccard self-join on word shingles, using dual-tree traversal of signature trees."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from lagline.llm.blocks import BLOCK_BYTES, TextBlocks, lookup_hash_counts
from lagline.llm.cells import (
    TILE_LOAD,
    Cell,
    JaccardThreshold,
    common_bits,
    link_sets,
    set_digests,
)
from lagline.llm.components import connected_components
from lagline.llm.documents import get_unique_id_texts
from lagline.llm.ragged import Ragged, gather
from lagline.llm.words import to_sorted_sets, shingles, split_words
from lagline.workspace import materialize, releases_scratch

FANOUT = 4
_PAIR_BATCH_SIZE = 2**13


@releases_scratch
def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    tile_load: int = TILE_LOAD,
) -> DataFrame:
    """Link all documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other documents directly linked to it). Text is split on ASCII
    whitespace, ignoring ASCII case. A text with fewer than ``shingle_words`` words yields one shingle; a null text or
    one with no words yields none and is never linked. The threshold is inclusive. Rows with a null id are dropped,
    and duplicate ids resolve to the maximum text. Shingles are compared as 64-bit hashes.

    Uses prefix filtering: with shingles sorted by ascending document frequency, two linked sets must share a prefix
    token. Identical sets are deduplicated, then grouped into tasks by prefix token, and each task finds its links
    with signature trees. ``block_bytes`` and ``tile_load`` control task size and do not affect the result. Texts are
    never split, so one that exceeds a block needs about twenty times its size in task memory.

    Counting links requires visiting every link between distinct near-duplicates. With ``count_links=False``,
    ``n_links`` is omitted and the work on a near-duplicate cluster is linear in its size.
    """
    similar = JaccardThreshold(threshold)

    def build_shingle_sets(block: pa.Table) -> Ragged:
        return to_sorted_sets(
            shingles(split_words(Ragged.of(block["text"])).hashes, shingle_words)
        )

    def build_set_records(block: pa.Table, counts: np.ndarray) -> pa.Table:
        sets = build_shingle_sets(block)
        tokens, prefixes = _get_shared_tokens_and_prefixes(
            sets, lookup_hash_counts(sets.values, counts), similar
        )
        columns = {
            "size": sets.lengths,
            "digest": set_digests(sets),
            "tokens": tokens.as_lists(),
        }
        return pa.table(
            {"doc_id": block["doc_id"], **columns, "keys": prefixes.as_lists()}
        )

    blocks = TextBlocks(get_unique_id_texts(documents), ["doc_id"], block_bytes)
    schema = (
        "doc_id long, size long, digest binary, tokens array<long>, keys array<long>"
    )
    sets = materialize(
        blocks.apply(
            build_set_records,
            schema,
            blocks.count_hashes(lambda block: build_shingle_sets(block).values),
        )
    )

    eligible = sets.where(size("keys") > 0)
    groups = materialize(
        eligible.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
    )
    distinct = eligible.selectExpr("doc_id AS set_id", "size", "tokens", "keys").join(
        groups.drop("digest"), "set_id"
    )
    linked = link_sets(
        distinct,
        partial(signature_tree_links, similar=similar),
        tile_load,
        every_link=count_links,
    )
    components = connected_components(
        linked.select("set_id", "root")
    ).withColumnRenamed("node", "set_id")
    degrees = linked.groupBy("set_id").agg(F.sum("links").alias("links"))
    group_stats = materialize(
        groups.join(components, "set_id", "left").join(degrees, "set_id", "left")
    )
    link_count_exprs = (
        ["coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"]
        if count_links
        else []
    )
    return sets.join(group_stats, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, set_id, doc_id) AS component_id",
        *link_count_exprs
    )


def _get_shared_tokens_and_prefixes(
    sets: Ragged, doc_freqs: np.ndarray, similar: JaccardThreshold
) -> tuple[Ragged, Ragged]:
    """Return each set's shared tokens and its prefix: the rarest of them, which any linked set must intersect.

    Both are empty for a set that shares too few tokens with the rest of the corpus to reach the threshold.
    """
    slack = sets.where(doc_freqs > 1).lengths - similar.least_overlap(sets.lengths)
    token_mask = (doc_freqs > 1) & np.repeat(slack >= 0, sets.lengths)
    tokens = sets.where(token_mask)
    tokens_by_freq = tokens.values[np.lexsort((doc_freqs[token_mask], tokens.owners()))]
    return tokens, gather(
        tokens_by_freq, tokens.offsets[:-1], np.clip(slack + 1, 0, tokens.lengths)
    )


class Level(NamedTuple):
    """One level of a signature tree. Each node stores the token union and set size range of its subtree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.bitmaps), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def signature_tree_links(
    cell: Cell, similar: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find the cell's linked pairs by traversing its left and right signature trees together.

    For a pair of nodes, set overlap is bounded by their common bit count and by each node's largest set size. The
    pair is pruned if that upper bound misses the threshold even for their smallest sets. At the leaves it is exact.
    """
    levels = [
        tuple(
            Level(cell.bitmaps[side], cell.sizes[side], cell.sizes[side])
            for side in (cell.left, cell.right)
        )
    ]
    while any(len(level.bitmaps) > 1 for level in levels[-1]):
        levels.append(tuple(level.parents() for level in levels[-1]))
    left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)

    def traverse(
        height: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left_level, right_level = levels[height]
        is_valid = (left < len(left_level.bitmaps)) & (right < len(right_level.bitmaps))
        if cell.single_tile:
            is_valid &= left <= right if height else left < right
        left, right = left[is_valid], right[is_valid]
        n_common = common_bits(left_level.bitmaps, left, right_level.bitmaps, right)
        max_overlap = np.minimum.reduce(
            [n_common, left_level.largest[left], right_level.largest[right]]
        )
        is_candidate = similar.reached(
            max_overlap, left_level.smallest[left], right_level.smallest[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if not height:
            yield cell.left[left], cell.right[right]
            return
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            children = (
                left[batch, None] * FANOUT + left_child,
                right[batch, None] * FANOUT + right_child,
            )
            yield from traverse(height - 1, children[0].ravel(), children[1].ravel())

    return traverse(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))

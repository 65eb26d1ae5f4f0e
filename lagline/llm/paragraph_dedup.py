"""Remove paragraphs that are near-duplicates of one in an earlier document, using MinHash LSH."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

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
from lagline.llm.ragged import (
    Ragged,
    gather,
    lengths_to_offsets,
    portions,
    concat_ranges,
    run_start_mask,
)
from lagline.llm.spans import remove_spans
from lagline.llm.words import (
    Words,
    to_sorted_sets,
    mix64,
    shingles,
    split_words,
    sliding_min,
)
from lagline.operators.relational import join_statistics
from lagline.workspace import materialize, releases_scratch

_COLLISION_BATCH_SIZE = 2**20
_BATCH_BYTES = 2**20


class Banding(NamedTuple):
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any of ``bands`` bands."""

    bands: int
    rows: int

    @staticmethod
    def tuned(threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` where a pair at the threshold collides with
        probability at least ``recall``. More similar pairs collide more often."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if Banding(bands, rows).collision_chance(threshold) >= recall:
                    return Banding(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: Ragged) -> Ragged:
        """Compute one LSH bucket key per band for each set. The sets must not be empty."""
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        tokens = (sets.values >> 32).astype(np.uint32)
        keys = np.repeat(seeds[:, :1], len(sets.lengths), axis=1)
        for band, multipliers in enumerate(seeds.astype(np.uint32) | 1):
            for multiplier in multipliers:
                keys[band] = mix64(
                    keys[band]
                    + np.minimum.reduceat(tokens * multiplier, sets.offsets[:-1])
                )
        return Ragged(keys.T.ravel(), np.arange(len(sets.offsets)) * self.bands)


@dataclass(frozen=True)
class ParagraphRules:
    """Settings for paragraph extraction and near-duplicate matching.

    Every line of at least ``min_words`` words is a paragraph. Increase it to keep lines that legitimately repeat, such
    as headings. A line shorter than a shingle is treated as a single shingle.

    A passage embedded in a line or spanning several lines is not delimited by line breaks, so its boundaries are
    inferred from drops in corpus-wide shingle frequency. A run of at least ``passage_words`` words also counts as a
    paragraph if each of its shingles occurs more than once, and more often than the shingles just before and after
    the run. Runs can be nested. Among nested runs whose shingle counts have the same bit length, only the innermost
    and outermost are kept, so each word belongs to O(log n) paragraphs.
    """

    min_words: int = 1
    passage_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self):
        if (
            min(self.min_words, self.shingle_words) < 1
            or self.passage_words <= self.shingle_words
        ):
            raise ValueError(
                "Numbers of words must be positive, and a passage longer than a shingle"
            )


def paragraph_dedup(
    documents: DataFrame,
    rules: ParagraphRules = ParagraphRules(),
    block_bytes: int = BLOCK_BYTES,
    tile_load: int = TILE_LOAD,
) -> DataFrame:
    """Remove paragraphs that are direct or transitive near-duplicates of one in a document with a lower id.

    Two paragraphs (lines or passages) are linked if they share an LSH bucket and the exact Jaccard similarity of their
    shingles is at least the threshold. In each connected component, the earliest document keeps its paragraphs,
    including repeats; those in other documents are removed from their first word to their last. Words are split on
    ASCII whitespace and compared ignoring ASCII case.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the removed UTF-8 byte ranges)
    and the remaining ``text``. Null texts are treated as empty. Rows with a null id are dropped, and duplicate ids
    keep the text that sorts last. ``block_bytes`` and ``tile_load`` control task size. About one shingle in several
    thousand is overcounted (see :meth:`TextBlocks.count_hashes`), which can shift a passage boundary but never links
    dissimilar paragraphs. Texts are never split, so one larger than a block needs about 20x its size in task memory.
    """
    texts = get_unique_id_texts(documents)
    deduplicated = remove_spans(
        texts, _find_duplicate_paragraphs(texts, rules, block_bytes, tile_load)
    )
    return deduplicated.withColumn("text", col("kept").cast("string")).drop("kept")


@releases_scratch
def _find_duplicate_paragraphs(
    texts: DataFrame, rules: ParagraphRules, block_bytes: int, tile_load: int
) -> DataFrame:
    banding = Banding.tuned(rules.threshold, rules.recall, rules.max_hashes)
    blocks = TextBlocks(texts, ["doc_id"], block_bytes)
    schema = "doc_id long, start long, end long, digest binary"
    counts = blocks.count_hashes(
        lambda rows: _ShingledBlock(rows, rules).shingles.values
    )
    spans = materialize(
        blocks.apply(
            lambda rows, lookup: _ShingledBlock(rows, rules).paragraphs(lookup),
            schema,
            counts,
        )
    )
    # Exact duplicates share one graph node. Materialize the ids before use so that task retries cannot change them.
    first = F.min(struct("doc_id", "start", "end")).alias("first")
    grouped = spans.groupBy("digest").agg(first, F.count("*").alias("copies"))
    distinct = materialize(
        grouped.select(
            "digest", "first.*", "copies", monotonically_increasing_id().alias("set_id")
        )
    )
    sets = materialize(_build_lsh_sets(texts, distinct, rules.shingle_words, banding))
    verify = partial(verified_collisions, similar=JaccardThreshold(rules.threshold))
    edges = link_sets(sets, verify, tile_load, every_link=False)
    roots = connected_components(edges.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    members = distinct.join(roots, "set_id", "left").selectExpr(
        "digest", "doc_id", "coalesce(root, set_id) AS root"
    )
    owners = join_statistics(
        members, members.groupBy("root").agg(F.min("doc_id").alias("owner")), ["root"]
    )
    spans_with_owner = join_statistics(
        spans, owners.select("digest", "owner"), ["digest"]
    )
    return spans_with_owner.where("doc_id > owner").select("doc_id", "start", "end")


def _build_lsh_sets(
    texts: DataFrame, paragraphs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Extract each distinct paragraph and compute its shingle set (``tokens``) and LSH bucket ``keys``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_bytes = Ragged.of(batch["text"])
            for rows in portions(text_bytes.offsets, _BATCH_BYTES):
                sets = to_sorted_sets(
                    shingles(split_words(text_bytes.part(rows)).hashes, shingle_words)
                )
                lsh_columns = {
                    "size": sets.lengths,
                    "tokens": sets.as_lists(),
                    "keys": banding.keys(sets).as_lists(),
                }
                yield pa.record_batch(
                    {
                        "set_id": batch["set_id"][rows],
                        "copies": batch["copies"][rows],
                        **lsh_columns,
                    }
                )

    spans = paragraphs.groupBy("doc_id").agg(
        expr("collect_list(struct(set_id, copies, start, end)) AS parts")
    )
    part_expr = "struct(p.set_id, p.copies, substring(text, int(p.start) + 1, int(p.end - p.start)) AS text)"
    parts = texts.join(spans, "doc_id").selectExpr(
        f"inline(transform(parts, p -> {part_expr})) AS (set_id, copies, text)"
    )
    return parts.mapInArrow(
        hash_batches,
        "set_id long, copies long, size long, tokens array<long>, keys array<long>",
    )


def verified_collisions(
    cell: Cell, similar: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cell's pairs that share an LSH bucket and whose exact Jaccard similarity meets the threshold."""
    left_keys = cell.keys.take(cell.left)
    right_keys = cell.keys.take(cell.right)
    order = np.argsort(right_keys.values)
    right_rows = right_keys.owners()[order]
    starts, ends = (
        np.searchsorted(right_keys.values[order], left_keys.values, side)
        for side in ("left", "right")
    )
    for batch in portions(
        lengths_to_offsets(ends - starts)[left_keys.offsets], _COLLISION_BATCH_SIZE
    ):
        key_slice = slice(left_keys.offsets[batch.start], left_keys.offsets[batch.stop])
        matches = gather(
            right_rows, starts[key_slice], ends[key_slice] - starts[key_slice]
        )
        collision_mask = np.zeros((batch.stop - batch.start, len(cell.right)), bool)
        collision_mask[
            np.repeat(left_keys.part(batch).owners(), matches.lengths), matches.values
        ] = True
        left, right = np.nonzero(
            np.triu(collision_mask, batch.start + 1)
            if cell.single_tile
            else collision_mask
        )
        left = cell.left[left + batch.start]
        right = cell.right[right]
        overlap = common_bits(cell.bitmaps, left, cell.bitmaps, right)
        is_similar = similar.reached(overlap, cell.sizes[left], cell.sizes[right])
        yield left[is_similar], right[is_similar]


class _ShingledBlock:
    """Words and shingles for one block of texts. Paragraphs are represented by first word index and word count."""

    def __init__(self, rows: pa.Table, rules: ParagraphRules):
        self._ids, self._rules = rows["doc_id"], rules
        self._texts = Ragged.of(rows["text"])
        self._words = split_words(self._texts)
        self.shingles = shingles(self._words.hashes, rules.shingle_words)

    def paragraphs(self, lookup: np.ndarray) -> pa.Table:
        """Return the byte span and word digest of each paragraph with enough repeated shingles to be a near-duplicate."""
        words, rules = self._words.hashes, self._rules
        counts = np.zeros(len(words.values), np.uint16)
        counts[concat_ranges(words.offsets[:-1], self.shingles.lengths)] = (
            lookup_hash_counts(self.shingles.values, lookup)
        )
        starts, lengths = np.hstack(
            (
                self._linkable_lines(counts),
                _find_passages(Ragged(counts, words.offsets), rules),
            )
        )
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        return pa.table(
            {
                "doc_id": self._ids.take(doc_indices),
                "start": self._words.starts[starts] - self._texts.offsets[doc_indices],
                "end": self._words.ends[starts + lengths - 1]
                - self._texts.offsets[doc_indices],
                "digest": set_digests(gather(words.values, starts, lengths)),
            }
        )

    def _linkable_lines(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate lines, pruning those with too many unique shingles to meet the similarity threshold."""
        starts, lengths = _find_lines(self._texts, self._words, self._rules.min_words)
        sizes = np.maximum(lengths - self._rules.shingle_words + 1, 0)
        repeated_cumsum = lengths_to_offsets(counts > 1)
        n_repeated = repeated_cumsum[starts + sizes] - repeated_cumsum[starts]
        is_candidate = n_repeated >= JaccardThreshold(
            self._rules.threshold
        ).least_overlap(sizes)
        return starts[is_candidate], lengths[is_candidate]


def _find_lines(
    texts: Ragged, words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    breaks = np.searchsorted(words.starts, np.flatnonzero(texts.values == ord("\n")))
    bounds = np.sort(np.concatenate((breaks, words.hashes.offsets)))
    lengths = np.diff(bounds)
    return bounds[:-1][lengths >= min_words], lengths[lengths >= min_words]


def _find_passages(
    counts: Ragged, rules: ParagraphRules
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeated passages, given the corpus frequency of the shingle starting at each word."""
    window_starts = concat_ranges(
        counts.offsets[:-1], np.maximum(counts.lengths - rules.passage_words + 1, 0)
    )
    min_counts = np.ones(len(counts.values), counts.values.dtype)
    min_counts[window_starts] = sliding_min(
        counts.values, rules.passage_words - rules.shingle_words + 1
    )[window_starts]
    starts, stops = (
        np.array(list(_find_plateaus(min_counts)), np.int64).reshape(-1, 2).T
    )
    lengths = stops - starts + rules.passage_words - 1
    bit_lengths = np.frexp(lengths - rules.shingle_words + 1)[1]
    order = np.argsort(bit_lengths, kind="stable")
    is_innermost = run_start_mask(bit_lengths[order]) | (
        np.diff(starts[order], prepend=0) > 0
    )
    selected = order[is_innermost | np.roll(is_innermost, -1)]
    return starts[selected], lengths[selected]


def _find_plateaus(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield each range whose counts all exceed 1 and both adjacent counts, innermost first. The last count must be 1."""
    stack = [(1, 0)]
    run_starts = np.flatnonzero(run_start_mask(counts))
    for position, count in zip(run_starts.tolist(), counts[run_starts].tolist()):
        start = position
        while stack[-1][0] > count:
            _, start = stack.pop()
            yield start, position
        if stack[-1][0] < count:
            stack.append((count, start))

"""Corpus-wide hash lookups that avoid shuffling one row per hash.

Texts are partitioned into blocks of a few megabytes. Each block sends each bucket one packed request containing its
distinct hashes in that bucket's range, and receives one packed response in the same order. No ids or positions are
shuffled, and a hot hash reaches its bucket only once per block. All passes over the blocks in a query plan reuse
a single shuffle of the texts.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from lagline.llm.ragged import Ragged, run_offsets
from lagline.session import shuffle_partitions

BLOCK_BYTES = 2**22
# Hash counts saturate at this value.
MAX_HASH_COUNT = 2**16 - 1
_BLOCKS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 32


class TextBlocks:
    """Rows with a binary ``text`` column, hash-partitioned into blocks by their unique ``key`` columns."""

    def __init__(
        self, texts_df: DataFrame, key: list[str], block_bytes: int = BLOCK_BYTES
    ):
        spark = texts_df.sparkSession
        total_bytes = (
            texts_df.agg(
                F.sum(length("text").cast("long") + _ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 0
        )
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            2 * spark.sparkContext.defaultParallelism,
        )
        self._tasks = max(
            math.ceil(self.count / _BLOCKS_PER_TASK), shuffle_partitions(spark)
        )
        self._key = key
        self._rows = texts_df.withColumn(
            "block", pmod(xxhash64(*key), lit(self.count)).cast("int")
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block's rows, sorted by key, and its response bytes from each of ``response_dfs``."""
        sort_keys = [(name, "ascending") for name in self._key]
        num_rounds = len(response_dfs)
        # New attribute ids avoid self-join ambiguity when cogrouping the blocks with responses derived from them.
        blocks = (
            self._rows.repartition(self._tasks, "block")
            .toDF(*self._rows.columns)
            .groupBy("block")
        )

        def process_group(rows: pa.Table) -> pa.Table:
            return func(rows.sort_by(sort_keys))

        def process_cogroup(rows: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by(
                [("round", "ascending"), ("bucket", "ascending")]
            )
            packed = Ragged.of(messages["answer"])
            round_offsets = packed.offsets[
                np.searchsorted(messages["round"].to_numpy(), np.arange(1, num_rounds))
            ]
            return func(
                rows.sort_by(sort_keys), *np.split(packed.values, round_offsets)
            )

        if not response_dfs:
            return blocks.applyInArrow(process_group, schema)
        union_df, *remaining_dfs = [
            df.withColumn("round", lit(i)) for i, df in enumerate(response_dfs)
        ]
        for df in remaining_dfs:
            union_df = union_df.unionByName(df)
        return blocks.cogroup(
            union_df.repartition(self._tasks, "block").groupBy("block")
        ).applyInArrow(process_cogroup, schema)

    def ask(
        self, requests_df: DataFrame, handler: Callable[[pa.Table], Ragged]
    ) -> DataFrame:
        """Group requests by bucket and call ``handler`` on each group to produce one response per request.

        ``requests_df`` must have ``block`` and ``bucket`` columns.
        """

        def process_bucket(messages: pa.Table) -> pa.Table:
            return messages.select(["block", "bucket"]).append_column(
                "answer", handler(messages).as_binary()
            )

        buckets = requests_df.repartition(self._tasks, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            process_bucket, "block int, bucket int, answer binary"
        )

    def count_hashes(self, hash_func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return the corpus-wide counts of each block's hashes, as responses for :func:`lookup_hash_counts`.

        Apart from the bits that select the bucket, only 32 bits of each hash are shuffled. About one hash in several
        thousand collides as a result, so counts may be too high, but are never too low and are the same in every block.
        """
        num_buckets = self.count

        def build_requests(rows: pa.Table) -> pa.Table:
            hashes = np.sort(hash_func(rows))
            run_bounds = run_offsets(hashes)
            distinct_hashes = hashes[run_bounds[:-1]]
            routing_columns, offsets = route_to_buckets(
                rows, assign_buckets(distinct_hashes, num_buckets)
            )
            low_bits = Ragged(distinct_hashes.astype(np.uint32), offsets)
            counts = Ragged(
                np.minimum(np.diff(run_bounds), MAX_HASH_COUNT).astype(np.uint16),
                offsets,
            )
            return pa.table(
                {
                    **routing_columns,
                    "tails": low_bits.as_binary(),
                    "counts": counts.as_binary(),
                }
            )

        return self.ask(
            self.apply(
                build_requests, "block int, bucket int, tails binary, counts binary"
            ),
            _sum_hash_counts,
        )


def lookup_hash_counts(hashes: np.ndarray, response: np.ndarray) -> np.ndarray:
    """Look up the count of each of a block's ``hashes`` in its response from :meth:`TextBlocks.count_hashes`."""
    return response.view(np.uint16)[np.unique(hashes, return_inverse=True)[1]]


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so sorted hashes produce sorted bucket ids."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.int32)


def route_to_buckets(
    rows: pa.Table, sorted_buckets: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``block`` and ``bucket`` columns for a block's requests, and the offsets of each request's items."""
    offsets = run_offsets(sorted_buckets)
    block_ids = np.full(len(offsets) - 1, rows["block"][0].as_py(), np.int32)
    return {"block": block_ids, "bucket": sorted_buckets[offsets[:-1]]}, offsets


def _sum_hash_counts(messages: pa.Table) -> Ragged:
    counts = Ragged.of(messages["counts"])
    _, group_ids = np.unique(
        Ragged.of(messages["tails"]).values.view(np.uint32), return_inverse=True
    )
    totals = np.minimum(
        np.bincount(group_ids, counts.values.view(np.uint16)), MAX_HASH_COUNT
    ).astype(np.uint16)
    return Ragged(totals[group_ids], counts.offsets // 2)

"""Training batch sampling. Results are deterministic for a given seed, regardless of partitioning.

Positions are sampled first and then joined to the rows, so all batches share one pass instead of needing a sort each.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from lagline.functions.batched import make_batch_udf
from lagline.functions.draws import Draws
from lagline.operators.ordering import Ordering, number_rows


def sample_distinct(
    numbered_df: DataFrame,
    keys: Sequence[str],
    num_batches: int,
    batch_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample independent batches per key, each of ``batch_size`` rows chosen uniformly without replacement.

    Adds ``batch`` and ``slot``. Keys with fewer than ``batch_size`` rows are skipped.
    """

    def sample_positions(lengths: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(seeds.view(np.uint64))
        return np.array(
            [
                [
                    rng.choice(lengths[0], batch_size, replace=False)
                    for _ in range(num_batches)
                ]
            ]
        )

    positions = make_batch_udf(sample_positions, "array<array<bigint>>", 1)(
        "length", Draws(seed, *keys).bits()
    )
    positions_df = (
        numbered_df.where(f"position = 0 AND length >= {batch_size}")
        .select(*keys, posexplode(positions).alias("batch", "positions"))
        .selectExpr(*keys, "batch", "posexplode(positions) AS (slot, position)")
    )
    return _join_sampled_rows(positions_df, numbered_df, keys)


def sample_blocks(
    numbered_df: DataFrame,
    keys: Sequence[str],
    num_blocks: int,
    block_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``num_blocks`` blocks of ``block_size`` consecutive rows per key, with uniformly random start positions.

    Adds ``draw`` and ``slot``. If a key has fewer than ``block_size`` rows, each block contains all of them.
    """
    positions_df = (
        numbered_df.where("position = 0")
        .selectExpr(
            *keys,
            "length",
            f"least(length, {block_size}) AS size",
            f"explode(sequence(0, {num_blocks - 1})) AS draw",
        )
        .withColumn(
            "start", Draws(seed, *keys, "draw").integer(expr("length - size + 1"))
        )
        .selectExpr(
            *keys,
            "draw",
            "posexplode(sequence(start, start + size - 1)) AS (slot, position)",
        )
    )
    return _join_sampled_rows(positions_df, numbered_df, keys)


def assign_epoch_batches(
    ids_df: DataFrame, epochs: int, batch_size: int, seed: int | None = 0
) -> DataFrame:
    """Assign each distinct row a ``position`` and ``batch`` per ``epoch``, reshuffling unless ``seed`` is None."""
    epochs_df = ids_df.selectExpr(f"explode(sequence(0, {epochs - 1})) AS epoch", "*")
    sort_key = lit(0) if seed is None else Draws(seed, *epochs_df.columns).bits()
    ordering = Ordering(("epoch",), ("_lot", *ids_df.columns), has_copies=False)
    shuffled_df = number_rows(epochs_df.withColumn("_lot", sort_key), ordering)
    return shuffled_df.selectExpr(
        *epochs_df.columns, "position", f"position div {batch_size} AS batch"
    )


def _join_sampled_rows(
    positions_df: DataFrame, numbered_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join sampled positions to their rows without broadcasting, since Spark underestimates the size of both sides."""
    return positions_df.hint("shuffle_hash").join(
        numbered_df.drop("length"), [*keys, "position"]
    )

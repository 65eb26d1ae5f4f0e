"""Discounted returns and advantage estimation."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from lagline.arrow import list_offsets, to_numpy
from lagline.functions.values import ColumnOrName

# Added to the standard deviation when normalising advantages and baseline targets.
ADVANTAGE_EPSILON = 1e-6
TARGET_EPSILON = 1e-5

# Batch size is bounded by the step budget and the episode length limit, so partitioning a window by batch is safe.
BATCH_WINDOW_SQL = "OVER (PARTITION BY run_id, batch)"


def rewards_to_go(rewards: ColumnOrName, gamma: ColumnOrName) -> Column:
    """Compute the discounted returns ``q[t] = reward[t] + gamma * q[t + 1]`` for an episode's array of rewards."""
    return arrow_udf(_compute_discounted_returns, "array<double>")(rewards, gamma)


def standardize_in_batch(value: str, epsilon: float) -> Column:
    """Compute ``(value - mean) / (stddev + epsilon)`` per batch, or exactly 0 if ``value`` is constant in the batch."""
    zscore_sql = f"({value} - avg({value}) {BATCH_WINDOW_SQL}) / (stddev_pop({value}) {BATCH_WINDOW_SQL} + {epsilon}D)"
    return expr(
        f"if(min({value}) {BATCH_WINDOW_SQL} = max({value}) {BATCH_WINDOW_SQL}, 0D, {zscore_sql})"
    )


def add_advantages(
    steps_df: DataFrame, q: str, baseline: str | None, own_moments: bool = False
) -> DataFrame:
    """Add ``raw_advantage`` and its normalised form ``advantage``.

    The baseline predicts standardised returns, so it is first rescaled to the batch mean and stddev of ``q``.
    The advantage is normalised with the same statistics, or with its own if ``own_moments`` is set.
    """

    def build_moments_sql(value: str) -> tuple[str, str]:
        return (
            f"avg({value}) {BATCH_WINDOW_SQL}",
            f"stddev_pop({value}) {BATCH_WINDOW_SQL}",
        )

    mean, stddev = build_moments_sql(q)
    raw_df = steps_df.withColumn(
        "raw_advantage",
        expr(f"{q} - ({baseline} * {stddev} + {mean})" if baseline else q),
    )
    mean, stddev = build_moments_sql("raw_advantage" if own_moments else q)
    return raw_df.withColumn(
        "advantage",
        expr(f"(raw_advantage - {mean}) / ({stddev} + {ADVANTAGE_EPSILON}D)"),
    )


def _compute_discounted_returns(episodes: pa.Array, gamma: pa.Array) -> pa.Array:
    """Accumulate returns backwards, vectorized across episodes. This avoids powers of gamma, which would underflow."""
    offsets = list_offsets(episodes)
    returns = to_numpy(episodes.flatten()).copy()
    gamma = to_numpy(gamma)
    starts, indices = offsets[:-1], offsets[1:] - 1
    while (active_mask := indices > starts).any():
        starts = starts[active_mask]
        indices = indices[active_mask] - 1
        gamma = gamma[active_mask]
        returns[indices] += gamma * returns[indices + 1]
    return pa.ListArray.from_arrays(offsets, returns)

"""Bootstrap confidence intervals for the means of many groups of any size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from lagline.arrow import to_arrow, to_numpy
from lagline.functions.draws import Draws
from lagline.operators.relational import join_statistics
from lagline.session import shuffle_partitions
from lagline.workspace import materialize

# Equal-sized groups are co-located in chunks of about this many values so they can share resample weights.
_VALUES_PER_CHUNK = 2**21


def bootstrap_means(
    rows: DataFrame,
    keys: Sequence[str],
    member_col: str,
    value: str,
    quantiles: tuple[float, float] = (0.16, 0.84),
    resamples: int = 2000,
    seed: int = 0,
    shard_rows: int = 2048,
) -> DataFrame:
    """Return each group's size (``members``), ``mean`` and bootstrap interval (``band_low``, ``band_high``).

    Null values are excluded. A group's values are ranked by a hash of ``member_col`` and split into shards of about
    ``shard_rows``. Resample weights are independent of shard boundaries, so sharding does not affect the intervals.
    The weights are also independent of the values, so they are reused across groups of the same size.
    """
    rows = rows.where(col(value).isNotNull())
    group_stats = materialize(
        rows.groupBy(*keys).agg(
            expr("count(*) AS members"),
            expr(
                f"if(min({value}) = max({value}), min({value}), avg({value})) AS mean"
            ),
            expr(f"min({value}) < max({value}) AS _varies"),
        )
    )
    varying_groups = group_stats.where("_varies")
    sort_key = Draws(seed, member_col).uniform()
    total_rows, max_group_size = (
        size or 0
        for size in varying_groups.agg(F.sum("members"), F.max("members")).first()
    )
    num_partitions = max(
        min(shuffle_partitions(rows.sparkSession), total_rows // shard_rows + 1),
        total_rows // _VALUES_PER_CHUNK,
    )
    chunk_counts = varying_groups.groupBy("members").agg(
        expr(f"ceil(sum(least(members, {shard_rows})) / {_VALUES_PER_CHUNK}) _parts")
    )
    salted_groups = join_statistics(
        varying_groups, chunk_counts, ["members"]
    ).withColumn("_part", pmod(xxhash64(*keys), "_parts"))
    values = rows.join(salted_groups, list(keys)).select(
        *keys, "members", "_part", sort_key.alias("_lot"), value
    )
    ranked_values = sort_array(collect_list(struct("_lot", col(value).alias("value"))))[
        "value"
    ].alias("_values")
    small_group_rows = values.where(f"members <= {shard_rows}").repartition(
        num_partitions, "members", "_part"
    )
    small_groups = (
        small_group_rows.groupBy("members", "_part", *keys)
        .agg(ranked_values)
        .sortWithinPartitions("members")
    )
    bands_udf = arrow_udf(
        lambda groups: _single_shard_bands(groups, quantiles, resamples, seed),
        "array<double>",
    )
    bands = small_groups.select(*keys, bands_udf("_values").alias("_band"))
    if max_group_size > shard_rows:
        shard_id = floor(col("_lot") * ceil(col("members") / shard_rows)).alias(
            "_shard"
        )
        shards = (
            values.where(f"members > {shard_rows}")
            .groupBy(*keys, "members", "_part", shard_id)
            .agg(ranked_values)
        )
        rank_ranges = _split_rank_ranges(
            materialize(shards), keys, shard_rows, num_partitions
        )
        bands = bands.union(
            _multi_shard_bands(rank_ranges, keys, quantiles, resamples, seed)
        )
    return group_stats.join(bands, list(keys), "left").selectExpr(
        *keys,
        "members",
        "mean",
        "coalesce(_band[0], mean) AS band_low",
        "coalesce(_band[1], mean) AS band_high",
    )


def _resample_shares(
    members: int, ranks: range, resamples: int, seed: int
) -> np.ndarray:
    """Return one row of weights per rank: the fraction of each resample's ``members`` draws that select it.

    Draw counts are split recursively over a binary tree of all ranks. Each node has its own seed, so any rank range
    can be computed independently.
    """

    def split_draws(low: int, high: int, draws: np.ndarray) -> list[np.ndarray]:
        if high <= ranks.start or low >= ranks.stop:
            return []
        if high - low == 1:
            return [draws]
        middle = (low + high) // 2
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, (middle - low) / (high - low)
        )
        return split_draws(low, middle, left_draws) + split_draws(
            middle, high, draws - left_draws
        )

    return np.array(split_draws(0, members, np.full(resamples, members))) / members


def _single_shard_bands(
    groups: pa.Array, quantiles: tuple[float, float], resamples: int, seed: int
) -> pa.Array:
    """Compute intervals for single-shard groups without a shuffle, using one weight matrix per group size."""
    sizes = to_numpy(groups.value_lengths())
    bands = np.empty((len(groups), 2))
    for size in np.unique(sizes).tolist():
        weights = _resample_shares(size, range(size), resamples, seed)
        indices = np.flatnonzero(sizes == size)
        for chunk in np.array_split(indices, len(indices) // 512 + 1):
            bands[chunk] = np.quantile(
                to_numpy(groups.take(chunk)) @ weights,
                quantiles,
                axis=1,
                method="inverted_cdf",
            ).T
    return to_arrow(bands)


def _split_rank_ranges(
    shards: DataFrame, keys: Sequence[str], length: int, num_partitions: int
) -> DataFrame:
    """Realign shards to ranges of ``length`` ranks, clustered by ``members`` and starting rank (``_first``)."""
    cumulative_size = F.sum(F.size("_values")).over(
        Window.partitionBy(*keys).orderBy("_shard")
    )
    with_offsets = shards.join(
        shards.select(*keys, "_shard", cumulative_size.alias("_end")), [*keys, "_shard"]
    )
    range_starts = (
        f"explode(sequence(_start - _start % {length}, _end - 1, {length}L)) AS _first"
    )
    overlap_start = "greatest(_start, _first)"
    overlap_end = f"least(_end, _first + {length})"
    overlap = f"slice(_values, int({overlap_start} - _start + 1), int({overlap_end} - {overlap_start})) AS _values"
    partition_cols = ["members", "_first", "_part"]
    return (
        with_offsets.selectExpr("*", "_end - size(_values) AS _start")
        .selectExpr("*", range_starts)
        .select(*keys, *partition_cols, "_shard", expr(overlap))
        .repartition(num_partitions, *partition_cols)
        .groupBy(*partition_cols, *keys)
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(_shard, _values)))._values) AS _values"
            )
        )
        .sortWithinPartitions("members", "_first")
    )


def _partial_means(
    range_values: pa.Array,
    members: pa.Array,
    range_starts: pa.Array,
    resamples: int,
    seed: int,
) -> pa.Array:
    """Compute each rank range's contribution to every resampled mean of its group."""
    range_keys, key_indices = np.unique(
        np.column_stack([to_numpy(members), to_numpy(range_starts)]),
        axis=0,
        return_inverse=True,
    )
    contributions = np.empty((len(range_values), resamples))
    for key_index, (size, start) in enumerate(range_keys.tolist()):
        values = to_numpy(
            range_values.take(indices := np.flatnonzero(key_indices == key_index))
        )
        contributions[indices] = values @ _resample_shares(
            size, range(start, start + values.shape[1]), resamples, seed
        )
    return to_arrow(contributions)


def _multi_shard_bands(
    rank_ranges: DataFrame,
    keys: Sequence[str],
    quantiles: tuple[float, float],
    resamples: int,
    seed: int,
):
    """Compute intervals for multi-shard groups by summing each resample's partial means across rank ranges."""
    partial_means_udf = arrow_udf(
        lambda *columns: _partial_means(*columns, resamples, seed), "array<double>"
    )
    return (
        rank_ranges.select(
            *keys,
            posexplode(partial_means_udf("_values", "members", "_first")).alias(
                "_resample", "_part"
            ),
        )
        .groupBy(*keys, "_resample")
        .agg(F.sum("_part").alias("_mean"))
        .groupBy(*keys)
        .agg(
            array(
                *[
                    expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY _mean)")
                    for quantile in quantiles
                ]
            )
        )
    )

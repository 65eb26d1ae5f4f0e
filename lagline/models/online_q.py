"""Online Q-learning that replays each logged run's updates as its agent would have applied them.

Updates within a run depend on each other and are applied sequentially. Everything else is parallel: Spark samples and
assembles the batches, and all runs train concurrently. A task processes one *wave* (a bounded range of a run's updates)
and then checkpoints the networks, so neither its memory usage nor its retry cost grows with the length of the run.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagline.arrow import create_local_dataframe, to_numpy
from lagline.models.networks import Weights
from lagline.models.optimizers import GradientDescent, ModelState
from lagline.models.q_learning import TRANSITION, QNetwork
from lagline.session import shuffle_partitions
from lagline.workspace import materialize, save_table, scratch_folder

# A wave outputs one row per update and one row per checkpointed tensor.
_ERRORS_SCHEMA = (
    "run_id bigint, updates bigint, error_before double, error_after double"
)
_WAVE_SCHEMA = f"{_ERRORS_SCHEMA}, network string, tensor string, shape array<int>, weights array<double>, is_last boolean"
# Runs are hash-partitioned. Over-partitioning by this factor limits skew, as few tasks get several long runs.
_TASKS_PER_LOAD = 4


def compute_wave_loads(updates_df: DataFrame, wave_updates: int) -> list[int]:
    """Return ceil(update count across all runs / ``wave_updates``) for each wave, or ``[1]`` for empty input."""
    wave_counts = (
        updates_df.groupBy(expr(f"(updates - 1) div {wave_updates}")).count().collect()
    )
    return [math.ceil(count / wave_updates) for _, count in sorted(wave_counts)] or [1]


def replay_updates(
    batches: DataFrame,
    loads: Sequence[int],
    wave_updates: int,
    model: QNetwork,
    initial: Weights,
    optimizer: Callable[[float], GradientDescent],
    refresh_every: int,
) -> tuple[DataFrame, DataFrame]:
    """Train a copy of the ``initial`` weights per run, syncing the target network every ``refresh_every`` updates.

    ``batches`` has one row per sampled ``TRANSITION``, with its ``run_id``, batch number ``updates`` (from 1 to the
    run's ``last_update``), ``learning_rate``, and position ``slot`` in the batch. Returns the sum of squared errors
    before and after each update, and the tensors of each run's ``final`` (online) and ``frozen`` (target) networks.

    The partition count scales with the ``loads`` from :func:`compute_wave_loads`, so adding runs increases the number
    of tasks rather than their size.
    """
    spark = batches.sparkSession
    schema = StructType.fromDDL(_WAVE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def train_wave(transitions: pa.Table, checkpoint: pa.Table) -> pa.Table:
        if not len(transitions):
            return arrow_schema.empty_table()
        transitions = transitions.sort_by(
            [("updates", "ascending"), ("slot", "ascending")]
        )
        run_id, first_update, last_update = (
            transitions[name][0].as_py()
            for name in ("run_id", "updates", "last_update")
        )
        networks = {
            "final": deepcopy(initial),
            "frozen": dict(initial),
            "optimizer": {},
        }
        for row in checkpoint.to_pylist():
            networks[row["network"]][row["tensor"]] = np.reshape(
                row["weights"], row["shape"]
            )
        state = ModelState(networks["final"], networks["optimizer"], first_update - 1)
        error_rows = list(
            _apply_updates(
                transitions, model, state, networks["frozen"], optimizer, refresh_every
            )
        )
        tensor_rows = [
            {
                "network": network,
                "tensor": name,
                "shape": tensor.shape,
                "weights": tensor.ravel(),
            }
            for network, weights in networks.items()
            for name, tensor in weights.items()
        ]
        metadata = {
            "run_id": run_id,
            "updates": state.updates,
            "is_last": state.updates == last_update,
        }
        return pa.Table.from_pylist(
            [metadata | row for row in error_rows + tensor_rows], arrow_schema
        )

    def group_by_run(df: DataFrame, load: int):
        return df.repartition(
            max(shuffle_partitions(spark), _TASKS_PER_LOAD * load), "run_id"
        ).groupBy("run_id")

    waves_df = batches.selectExpr("*", f"(updates - 1) div {wave_updates} AS wave")
    if len(loads) > 1:
        # Frames compress so well that shuffle size is a poor estimate of the memory needed to sort them.
        load, partition_end = (
            lit(list(values))[col("wave").cast("int")]
            for values in (loads, accumulate(loads))
        )
        partition_id = partition_end - 1 - pmod(F.hash("run_id", "updates"), load)
        waves_df = materialize(
            waves_df.repartitionById(sum(loads), partition_id), partition_by=["wave"]
        )
    checkpoint_dir = scratch_folder(spark)
    checkpoint_df = create_local_dataframe(spark, [], schema)
    for wave, load in enumerate(loads):
        active_state_df = checkpoint_df.where("tensor IS NOT NULL AND NOT is_last")
        cogrouped = group_by_run(waves_df.where(f"wave = {wave}"), load).cogroup(
            group_by_run(active_state_df, load)
        )
        checkpoint_df = save_table(
            cogrouped.applyInArrow(train_wave, schema), f"{checkpoint_dir}/wave={wave}"
        )
    results_df = spark.read.schema(schema).parquet(checkpoint_dir)
    tensors_df = results_df.where("is_last AND network != 'optimizer'")
    errors_df = results_df.where("tensor IS NULL").select(
        *StructType.fromDDL(_ERRORS_SCHEMA).names
    )
    return errors_df, tensors_df.select(
        "run_id", "updates", "network", "tensor", "shape", "weights"
    )


def _apply_updates(
    batches: pa.Table,
    model: QNetwork,
    state: ModelState,
    target_weights: Weights,
    optimizer: Callable[[float], GradientDescent],
    refresh_every: int,
) -> Iterator[dict]:
    """Train on the sorted batches, updating ``state`` and ``target_weights`` in place, and yield per-batch errors."""
    batch_starts = np.flatnonzero(to_numpy(batches["slot"]) == 0)
    columns = [
        np.split(to_numpy(batches[name]), batch_starts[1:]) for name in TRANSITION
    ]
    for lr, observation, action, *outcome in zip(
        to_numpy(batches["learning_rate"])[batch_starts], *columns
    ):
        loss_args = observation, action, model.targets(target_weights, *outcome)
        error_before, compute_gradients = model.squared_gaps(state.weights, *loss_args)
        optimizer(lr).step(state, compute_gradients())
        error_after, _ = model.squared_gaps(state.weights, *loss_args)
        if state.updates % refresh_every == 0:
            target_weights.update(deepcopy(state.weights))
        yield {
            "updates": state.updates,
            "error_before": error_before,
            "error_after": error_after,
        }

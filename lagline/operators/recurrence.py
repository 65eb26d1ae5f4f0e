"""Parallel evaluation of a stateful model over sequences of any length.

Sequences are split into overlapping blocks, each run from a fresh initial state through a warm-up prefix. A stable
model converges to the correct state during the warm-up. This is verified by comparing each block's entry state with
the previous block's exit state. Blocks that fail the check are rerun in parallel from that exit state. If they
still have not converged after the retries, evaluation falls back to a sequential pass.
"""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from lagline.arrow import list_offsets, to_arrow, to_numpy
from lagline.operators.framing import collect_blocks
from lagline.operators.ordering import fold_sections
from lagline.session import shuffle_partitions
from lagline.workspace import materialize

STATE_TOLERANCE = 1e-10
PARALLEL_RETRIES = 2
BLOCKS_PER_BATCH = 128
_RESULT_SCHEMA = "output array<double>, entry array<double>, exit array<double>"


class RecurrentModel(Protocol):
    """A batched recurrent model. Inputs have shape (sequence, time, value) and states (sequence, value)."""

    def start(self, first_inputs: np.ndarray) -> np.ndarray:
        """Return the initial state of each sequence."""

    def run(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one output per sequence and time step, along with the final state."""


def unroll(
    numbered_df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    model: RecurrentModel,
    block_rows: int = 2048,
    warm_up: int = 512,
) -> DataFrame:
    """Run the model over each sequence, replacing ``input_col`` (scalar or array) and ``position`` with ``output``."""
    passthrough_cols = numbered_df.drop(*keys, input_col, "position").columns
    blocks_df = collect_blocks(
        numbered_df,
        keys,
        [input_col, *passthrough_cols],
        warm_up + block_rows,
        block_rows,
    )
    converged_df = _compute_converged_blocks(
        blocks_df.where(f"block = 0 OR size({input_col}) > {warm_up}"),
        keys,
        input_col,
        model,
        warm_up,
    )
    zipped_sql = f"arrays_zip({', '.join([*passthrough_cols, 'output'])})"
    return converged_df.selectExpr(
        *keys,
        f"inline(slice({zipped_sql}, if(block = 0, 1, {warm_up + 1}), size(output)))",
    )


def pair_adjacent_chunks(
    chunks_df: DataFrame, keys: Sequence[str], input_col: str
) -> DataFrame:
    """Concatenate each chunk (``stretch``) with the next into a ``block``, materialized for reuse across models."""
    next_df = chunks_df.selectExpr(
        *keys, "stretch - 1 AS stretch", f"{input_col} AS _next"
    ).hint("merge")
    pairs_df = chunks_df.join(next_df, [*keys, "stretch"], "left").where(
        "stretch = 0 OR _next IS NOT NULL"
    )
    concat_sql = f"coalesce(concat({input_col}, _next), {input_col}) AS {input_col}"
    return materialize(pairs_df.selectExpr(*keys, "stretch AS block", concat_sql))


def compute_entry_states(
    pairs_df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    model: RecurrentModel,
    chunk_size: int,
) -> DataFrame:
    """Return the model's entry ``state`` for every chunk except the first, from :func:`pair_adjacent_chunks` output."""
    converged_df = _compute_converged_blocks(
        pairs_df, keys, input_col, model, chunk_size, keep_output=False
    )
    return converged_df.selectExpr(*keys, "block + 1 AS stretch", "entry AS state")


def _compute_converged_blocks(
    input_df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    model: RecurrentModel,
    warm_up: int,
    keep_output: bool = True,
) -> DataFrame:
    """Compute each block's ``output`` and its ``entry`` and ``exit`` states, rerunning unconverged blocks."""
    passthrough_cols = input_df.drop(*keys, input_col, "block").columns
    block_keys = [*keys, "block"]
    model_udf = arrow_udf(
        lambda blocks, entry_states: _run_blocks(
            model, blocks, entry_states, warm_up, keep_output
        ),
        _RESULT_SCHEMA,
    )

    def run_model(pending_df: DataFrame) -> DataFrame:
        partitioned_df = pending_df.repartition(
            shuffle_partitions(input_df.sparkSession), *block_keys
        )
        return partitioned_df.withColumn("_run", model_udf(input_col, "_entry")).select(
            *block_keys, input_col, *passthrough_cols, "_run.*"
        )

    blocks_df = materialize(
        run_model(input_df.withColumn("_entry", lit(None).cast("array<double>")))
    )
    for retries_left in reversed(range(PARALLEL_RETRIES + 1)):
        unconverged_df = _find_unconverged_blocks(blocks_df, keys)
        if unconverged_df.isEmpty():
            break
        if retries_left:
            blocks_df = blocks_df.join(unconverged_df, block_keys, "left_anti").union(
                run_model(blocks_df.join(unconverged_df, block_keys))
            )
        else:
            blocks_df = _rerun_sequentially(
                blocks_df, unconverged_df, keys, input_col, model, warm_up
            )
        blocks_df = materialize(blocks_df)
    return blocks_df


def _find_unconverged_blocks(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find blocks whose entry state differs from the previous block's exit state, which is returned as ``_entry``."""
    mismatch_sql = f"(a, b) -> a != b AND NOT abs(a - b) <= {STATE_TOLERANCE} * (1 + least(abs(a), abs(b)))"
    return (
        blocks_df.selectExpr(*keys, "block + 1 AS block", "exit AS _entry")
        .join(blocks_df.select(*keys, "block", "entry"), [*keys, "block"])
        .where(f"array_contains(zip_with(entry, _entry, {mismatch_sql}), true)")
        .drop("entry")
    )


def _run_blocks(
    model: RecurrentModel,
    blocks: pa.Array,
    entry_overrides: pa.Array,
    warm_up: int,
    keep_output: bool,
) -> pa.Array:
    """Run the model on batches of similar-length blocks, so each time step is one matrix product per batch."""
    offsets, inputs = list_offsets(blocks), to_numpy(blocks.flatten())
    inputs, lengths, flat_output = (
        inputs.reshape(len(inputs), -1),
        np.diff(offsets),
        np.empty(len(inputs)),
    )
    entry_states, exit_states = (
        model.start(inputs[offsets[:-1]]).copy() for _ in range(2)
    )
    for batch in np.array_split(
        np.argsort(lengths), len(lengths) // BLOCKS_PER_BATCH + 1
    ):
        time_steps = np.arange(lengths[batch].max())
        valid_mask = time_steps < lengths[batch, None]
        indices = offsets[batch, None] + time_steps
        padded = inputs[np.minimum(indices, len(inputs) - 1)]
        outputs, warm_up_states = model.run(padded[:, :warm_up], entry_states[batch])
        entry_states[batch] = (
            warm_up_states
            if entry_overrides.null_count
            else to_numpy(entry_overrides)[batch]
        )
        if len(time_steps) > warm_up:
            remaining_outputs, exit_states[batch] = model.run(
                padded[:, warm_up:], entry_states[batch]
            )
            outputs = np.hstack([outputs, remaining_outputs])
        flat_output[indices[valid_mask]] = outputs[valid_mask]
    output_array = (
        pa.ListArray.from_arrays(offsets, flat_output)
        if keep_output
        else pa.nulls(len(blocks), pa.list_(pa.float64()))
    )
    field_arrays = [output_array, to_arrow(entry_states), to_arrow(exit_states)]
    return pa.StructArray.from_arrays(field_arrays, ["output", "entry", "exit"])


def _rerun_sequentially(
    blocks_df: DataFrame,
    unconverged_df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    model: RecurrentModel,
    warm_up: int,
) -> DataFrame:
    """Propagate state through the blocks in order, recomputing only those with an incorrect entry state."""

    def update_state(previous: dict | None, block: dict) -> dict:
        if previous is None or np.allclose(
            block["entry"], previous["exit"], STATE_TOLERANCE, STATE_TOLERANCE
        ):
            return {"exit": block["exit"], "corrected": None}
        output, state = model.run(
            np.atleast_3d([block[input_col][warm_up:]]), np.array([previous["exit"]])
        )
        return {
            "exit": state[0],
            "corrected": np.concatenate([np.zeros(warm_up), output[0]]),
        }

    affected_df = blocks_df.select(*keys, "block", input_col, "entry", "exit").join(
        unconverged_df, list(keys), "left_semi"
    )
    corrections_df = fold_sections(
        affected_df,
        keys,
        "block",
        update_state,
        "exit array<double>, corrected array<double>",
    )
    joined_df = blocks_df.join(corrections_df.drop("exit"), [*keys, "block"], "left")
    return joined_df.withColumn("output", coalesce("corrected", "output"))

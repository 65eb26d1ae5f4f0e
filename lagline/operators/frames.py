"""Preprocess console frames into network inputs: frame skipping, max pooling, downsampling and stacking."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagline.arrow import to_arrow, to_numpy
from lagline.functions.batched import make_batch_udf
from lagline.functions.values import clip_reward, has_bytes
from lagline.operators.episodes import STEP_ORDERING, label_lives
from lagline.operators.ordering import Shift, number_rows
from lagline.workspace import materialize

AGENT_STEPS = replace(STEP_ORDERING, has_copies=False, span_rows=1024)
FRAME_SKIP = 4
# RGB-to-greyscale weights, in thousandths (ITU-R BT.601).
LUMA_WEIGHTS = (299, 587, 114)
# Broadcast up to this many blocks (about 100 bytes each) to avoid shuffling the frames.
MAX_BROADCAST_BLOCKS = 250_000
FRAME_JOIN_KEYS = ["run_id", "seen_at"]
# Per-task buffer limit for unpaired frames whose partner may arrive in a later batch.
_MAX_PENDING_BYTES = 2**26


@dataclass(frozen=True)
class RamFrameFormat:
    """Console RAM snapshots, used without preprocessing."""

    column: str = "ram"
    size: int = 128

    def process(self, frames: np.ndarray) -> np.ndarray:
        return frames


@dataclass(frozen=True)
class ScreenFrameFormat:
    """RGB screens, converted to greyscale, resized bilinearly and cropped to the playing area."""

    column: str = "screen"
    shape: tuple[int, int] = (210, 160)
    resized: tuple[int, int] = (110, 84)
    kept_rows: range = range(18, 102)

    @property
    def size(self) -> int:
        return self.shape[0] * self.shape[1] * len(LUMA_WEIGHTS)

    def process(self, frames: np.ndarray) -> np.ndarray:
        """Convert to greyscale, resize and crop. Integer weights and one final division give an exact floor."""
        grey = frames.reshape(-1, *self.shape, len(LUMA_WEIGHTS)) @ np.array(
            LUMA_WEIGHTS, np.float32
        )
        rows = _resample(grey, 1, self.resized[0], self.kept_rows)
        pixels = _resample(rows, 2, self.resized[1], range(self.resized[1]))
        return (
            pixels.astype(np.int64)
            // (sum(LUMA_WEIGHTS) * 2 * self.resized[0] * 2 * self.resized[1])
        ).astype(np.uint8)


def validate_frame_sizes(
    steps: DataFrame, kind: RamFrameFormat | ScreenFrameFormat
) -> DataFrame:
    """Materialize the steps that logged a frame, setting the frame to null unless its size is invalid."""
    with_frames = steps.where(col(kind.column).isNotNull())
    return materialize(
        with_frames.withColumn(
            kind.column, when(~has_bytes(kind.column, kind.size), col(kind.column))
        )
    )


def build_agent_steps(
    steps: DataFrame,
    kind: RamFrameFormat | ScreenFrameFormat,
    frame_skip: int = FRAME_SKIP,
    validated: DataFrame | None = None,
) -> DataFrame:
    """Merge every ``frame_skip`` logged steps of a life into one, with the sign of their summed rewards.

    Each ``frame`` is the processed bytewise maximum of the last two frames observed before acting, which removes
    flicker. Steps with an invalid frame size are dropped. Blocks are computed without frame data, from the output of
    :func:`validate_frame_sizes`. Frames are then pooled and downsampled map-side, and only those whose partner is
    not available locally are shuffled raw.
    """
    metadata_cols = ["run_id", "step", "action", "reward", "lives", "done"]
    validated = (
        validate_frame_sizes(steps.select(*metadata_cols, kind.column), kind)
        if validated is None
        else validated
    )
    blocks = aggregate_step_blocks(
        validated.where(col(kind.column).isNull()).select(*metadata_cols), frame_skip
    )
    required_frames = explode_required_frames(blocks)
    raw_frames = steps.where(has_bytes(kind.column, kind.size)).selectExpr(
        "run_id", "step AS seen_at", f"{kind.column} AS seen", "done AS ends_game"
    )
    # Frames compress so well that on-disk size estimates are misleading, so always hint the join's build side.
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        pairing_lookup = required_frames.groupBy(*FRAME_JOIN_KEYS).agg(
            expr(
                "max(if(seen_at = step, coalesce(previous_step, step), NULL)) AS partner"
            ),
            expr("bool_or(seen_at != step) AS is_awaited"),
        )
        raw_frames = raw_frames.join(broadcast(pairing_lookup), FRAME_JOIN_KEYS)
        required_frames = broadcast(required_frames)
    else:
        # Downsampling every frame is cheaper than shuffling them all to determine which are required.
        raw_frames = raw_frames.selectExpr(
            "*", "seen_at - 1 AS partner", "NOT ends_game AS is_awaited"
        )
        required_frames = required_frames.hint("shuffle_hash")
    return attach_frames(
        required_frames, pool_frames_within_partitions(raw_frames, kind), kind
    )


def aggregate_step_blocks(steps: DataFrame, frame_skip: int = FRAME_SKIP) -> DataFrame:
    """Aggregate logged steps into a materialized table of agent steps, without frame data."""
    return materialize(
        label_lives(steps)
        .groupBy("run_id", "episode", expr(f"t div {frame_skip}").alias("t"))
        .agg(
            expr("min(step) AS step"),
            expr("min_by(previous_step, step) AS previous_step"),
            expr("int(count(*)) AS n_steps"),
            expr("min_by(action, step) AS action"),
            clip_reward(F.sum("reward")).alias("reward"),
            expr("bool_or(ends_episode) AS done"),
            expr("bool_or(done) AS game_over"),
        )
    )


def explode_required_frames(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per frame to pool, with that frame's step as ``seen_at``."""
    return blocks.selectExpr(
        "*", "explode(array(step, previous_step)) AS seen_at"
    ).where("seen_at IS NOT NULL")


def attach_frames(
    required_frames: DataFrame,
    frames: DataFrame,
    kind: RamFrameFormat | ScreenFrameFormat,
) -> DataFrame:
    """Add each block's ``frame``: its step's ``pooled`` frame, falling back to pooling the raw ``seen`` frames."""
    # Taking the min and max recovers both frames of a block, even if either has duplicates.
    pairs = frames.join(required_frames, FRAME_JOIN_KEYS).groupBy(
        *required_frames.drop("seen_at").columns
    )
    pairs = pairs.agg(
        expr("max(if(seen_at = step, pooled, NULL)) AS pooled"),
        F.min("seen"),
        F.max("seen"),
    )
    pool_udf = make_batch_udf(
        partial(_max_pool_frames, kind), "binary", _frame_batch_size(kind)
    )
    return pairs.select(
        *[
            "run_id",
            "step",
            "episode",
            "t",
            "n_steps",
            "action",
            "reward",
            "done",
            "game_over",
        ],
        expr("previous_step IS NULL AS opens_game"),
        coalesce(
            "pooled",
            pool_udf(expr("if(pooled IS NULL, `min(seen)`, NULL)"), "max(seen)"),
        ).alias("frame"),
    )


def pool_frames_within_partitions(
    raw_frames: DataFrame, kind: RamFrameFormat | ScreenFrameFormat
) -> DataFrame:
    """Max-pool each frame with its ``partner`` step's frame in the same partition, without a shuffle.

    Each output row holds either a step's ``pooled`` frame or its raw ``seen`` frame. The raw frame is emitted when
    its partner, or a step that depends on it (``is_awaited``), was not found. The first frame after a game ends is
    pooled with itself.
    """
    schema = StructType.fromDDL(
        "run_id bigint, seen_at bigint, pooled binary, seen binary"
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def to_output_batches(table: pa.Table) -> list[pa.RecordBatch]:
        return pa.concat_tables(
            [empty_table, table], promote_options="default"
        ).to_batches()

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            table = pa.table(batch.columns, batch.column_names)
            table = table if pending is None else pa.concat_tables([pending, table])
            indices = np.lexsort(
                [to_numpy(table[name]) for name in reversed(FRAME_JOIN_KEYS)]
            )
            run, step, ends_game, is_awaited = (
                to_numpy(table[name])[indices]
                for name in (*FRAME_JOIN_KEYS, "ends_game", "is_awaited")
            )
            dedup_mask = np.append(
                True, (run[1:] != run[:-1]) | (step[1:] != step[:-1])
            )
            indices, run, step, ends_game, is_awaited = (
                a[dedup_mask] for a in (indices, run, step, ends_game, is_awaited)
            )
            needs_partner = to_numpy(table["partner"].is_valid())[indices]
            partner = to_numpy(table["partner"].fill_null(0))[indices]
            follows_partner = needs_partner & np.append(
                False, (run[1:] == run[:-1]) & (partner[1:] == step[:-1])
            )
            is_paired = follows_partner | (needs_partner & (partner == step))
            partner_indices = np.where(
                follows_partner & ~np.roll(ends_game, 1), np.roll(indices, 1), indices
            )
            frames = to_numpy(table["seen"])
            for chunk in np.array_split(
                np.flatnonzero(is_paired),
                is_paired.sum() // _frame_batch_size(kind) + 1,
            ):
                if len(chunk):
                    pooled = to_arrow(
                        _max_pool_frames(
                            kind, frames[indices[chunk]], frames[partner_indices[chunk]]
                        )
                    )
                    yield from to_output_batches(
                        table.select(FRAME_JOIN_KEYS)
                        .take(indices[chunk])
                        .append_column("pooled", pooled)
                    )
            needs_partner, is_awaited = (
                needs_partner & ~is_paired,
                is_awaited & ~np.roll(follows_partner, -1),
            )
            is_pending = needs_partner | is_awaited
            pending = table.drop_columns(["partner", "is_awaited"]).take(
                indices[is_pending]
            )
            pending = pending.append_column(
                "partner",
                pa.array(partner[is_pending], mask=~needs_partner[is_pending]),
            )
            pending = pending.append_column(
                "is_awaited", pa.array(is_awaited[is_pending])
            )
            if len(pending) * kind.size > _MAX_PENDING_BYTES:
                yield from to_output_batches(pending.select([*FRAME_JOIN_KEYS, "seen"]))
                pending = None
        if pending is not None:
            yield from to_output_batches(pending.select([*FRAME_JOIN_KEYS, "seen"]))

    return raw_frames.select(
        *FRAME_JOIN_KEYS, "seen", "ends_game", "partner", "is_awaited"
    ).mapInArrow(pool_batches, schema)


def stack_frames(agent_steps: DataFrame, depth: int) -> DataFrame:
    """Add ``frames``: the episode's last ``depth`` frames, oldest first, left-padded with zeros and pixel-interleaved."""
    shifted = number_rows(agent_steps, AGENT_STEPS, _frame_shifts(range(1 - depth, 1)))
    real_frames = expr(f"int(least(t + 1, {depth})) AS real_frames")
    return shifted.select(
        *agent_steps.columns,
        real_frames,
        _build_frame_stack("t", 0, depth).alias("frames"),
    )


def build_stacked_transitions(agent_steps: DataFrame, depth: int) -> DataFrame:
    """Return the agent steps that have a successor, replacing ``frame`` with the current and next frame stacks."""
    shifted = number_rows(
        agent_steps,
        AGENT_STEPS,
        {**_frame_shifts(range(1 - depth, 2)), "next_t": Shift("t", 1)},
    )
    return shifted.where("next_t IS NOT NULL").select(
        *agent_steps.drop("frame").columns,
        _build_frame_stack("t", 0, depth).alias("observation"),
        _build_frame_stack("next_t", 1, depth).alias("next_observation"),
    )


def _max_pool_frames(
    kind: RamFrameFormat | ScreenFrameFormat, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return kind.process(np.maximum(one, other))


def _frame_batch_size(kind: RamFrameFormat | ScreenFrameFormat) -> int:
    return max(2**20 // kind.size, 1)


def _frame_column_name(offset: int) -> str:
    return f"_frame_{'back' if offset < 0 else 'ahead'}{abs(offset)}"


def _frame_shifts(offsets: range) -> dict[str, Shift]:
    return {_frame_column_name(offset): Shift("frame", offset) for offset in offsets}


def _build_frame_stack(timestep_col: str, latest_offset: int, depth: int) -> Column:
    if depth == 1:
        return col(_frame_column_name(latest_offset))

    def interleave(t: np.ndarray, *frames: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                frame * (t[:, None] >= depth - 1 - index)
                for index, frame in enumerate(frames)
            ],
            axis=2,
        )

    frames = [
        coalesce(
            _frame_column_name(latest_offset - lag), _frame_column_name(latest_offset)
        )
        for lag in reversed(range(depth))
    ]
    return make_batch_udf(interleave, "binary", 32)(timestep_col, *frames)


def _resample(
    values: np.ndarray, axis: int, output_size: int, output_indices: range
) -> np.ndarray:
    """Linearly resample ``axis`` to ``output_size`` pixels, evaluating only the centres of ``output_indices``.

    The result is scaled by ``2 * output_size``.
    """
    last_index = values.shape[axis] - 1
    centres = np.clip(
        (2 * np.array(output_indices) + 1) * values.shape[axis] - output_size,
        0,
        2 * output_size * last_index,
    )
    lower_index, upper_weight = np.divmod(centres, 2 * output_size)
    upper_weight = upper_weight.reshape(-1, *[1] * (values.ndim - 1 - axis))
    return (
        values.take(lower_index, axis) * (2 * output_size - upper_weight)
        + values.take(np.minimum(lower_index + 1, last_index), axis) * upper_weight
    )

"""Compute partial results (digests) for episodes, games and frames per range of steps, and merge them across ranges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, posexplode

from lagline.arrow import to_numpy
from lagline.operators.episodes import EPISODE, RUN, STEP
from lagline.operators.frames import ScreenFrameFormat
from lagline.operators.relational import join_statistics
from lagline.streaming.ranges import IS_NEW

# A segment groups consecutive steps known to belong to the same episode or game. Each array has one value per segment.
_SEGMENT_FIELDS = {
    "first_step": "bigint",
    "last_step": "bigint",
    "n_steps": "bigint",
    "reward": "double",
    "done": "boolean",
}
GAME_DIGEST_SCHEMA = ", ".join(
    f"{name} array<{data_type}>" for name, data_type in _SEGMENT_FIELDS.items()
)
# Per-range counts: all steps, steps through the first terminal step, steps after the last one, and episodes in between.
RANGE_SUMMARY_COLUMNS = ["size", "head", "tail", "between_ends"]
EPISODE_DIGEST_SCHEMA = ", ".join(
    [GAME_DIGEST_SCHEMA, *(f"{name} bigint" for name in RANGE_SUMMARY_COLUMNS)]
)
FRAME_DIGEST_SCHEMA = "step bigint, action int, reward double, lives int, done boolean, pooled binary, seen binary"


def digest_games(rows: pa.RecordBatch) -> dict:
    return _pieces(rows, np.append(True, to_numpy(rows["done"])[:-1]))


def digest_episodes(rows: pa.RecordBatch, cap: int) -> dict:
    """Aggregate a range into episode segments and summary counts.

    Up to the first terminal step, ``cap`` boundaries depend on earlier ranges, so each step is its own segment.
    """
    indices = np.arange(len(rows))
    done = to_numpy(rows["done"])
    reset_indices = np.maximum.accumulate(
        np.where(np.append(False, done[:-1]), indices, 0)
    )
    start_mask = (reset_indices == 0) | ((indices - reset_indices) % cap == 0)
    ends = np.flatnonzero(done) + 1
    summary = (
        [ends[0], len(rows) - ends[-1], start_mask[ends[0] : ends[-1]].sum()]
        if len(ends)
        else [None] * 3
    )
    return _pieces(rows, start_mask) | dict(
        zip(RANGE_SUMMARY_COLUMNS, [len(rows), *summary])
    )


def digest_frames(rows: pa.RecordBatch, kind: ScreenFrameFormat) -> dict:
    """Return new steps and their immediate successors, with max-pooled, downsampled frames in ``pooled``.

    The first and last frames of a range are pooled with frames from adjacent ranges, so those two steps also carry
    their raw frame in ``seen``.
    """
    is_new = to_numpy(rows[IS_NEW])
    done = to_numpy(rows["done"])
    frames = rows[kind.column]
    changed_indices = np.flatnonzero(is_new | np.append(False, is_new[:-1]))

    def pool_frame(index: int) -> bytes:
        return kind.process(
            to_numpy(frames[index - (not done[index - 1]) : index + 1]).max(axis=0)
        ).tobytes()

    return rows.select(["step", "action", "reward", "lives", "done"]).take(
        changed_indices
    ).to_pydict() | {
        "pooled": [pool_frame(index) if index else None for index in changed_indices],
        "seen": [
            frames[index].as_py() if index in (0, len(rows) - 1) else None
            for index in changed_indices
        ],
    }


def explode_segments(digests: DataFrame) -> DataFrame:
    """Explode digests into one row per segment, with its index within the range as ``place``."""
    segments = posexplode(arrays_zip(*_SEGMENT_FIELDS)).alias("place", "piece")
    return (
        digests.select(*digests.drop(*_SEGMENT_FIELDS).columns, segments)
        .select("*", "piece.*")
        .drop("piece")
    )


def find_ranges_to_recompute(
    summaries: DataFrame, is_changed: str, cap: int
) -> DataFrame:
    """Return the ranges that may overlap an episode extending into or beyond its run's first changed range.

    Adds ``open`` (steps between the previous terminal step and the range), ``closed`` (episodes completed through that
    terminal step) and ``is_past`` (whether the range is at or after the first changed range). The window functions
    process only one small row per few thousand steps.
    """
    window_prefix = (
        "PARTITION BY run_id ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    preceding_window = f"OVER ({window_prefix} 1 PRECEDING)"
    full_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    return (
        summaries.selectExpr(
            "*", f"coalesce(sum(size) {preceding_window}, 0) AS offset"
        )
        .selectExpr(
            "*",
            f"offset - coalesce(max(offset + size - tail) {preceding_window}, 0) AS open",
        )
        .selectExpr(
            "*",
            f"coalesce(sum(ceil((open + head) / {cap}) + between_ends) {preceding_window}, 0) AS closed",
        )
        .selectExpr(
            "*", f"min(if({is_changed}, offset, NULL)) {full_window} AS changed_from"
        )
        .where(f"offset + size > changed_from - {cap}")
        .withColumn("is_past", expr("offset >= changed_from"))
        .drop(*RANGE_SUMMARY_COLUMNS)
    )


def assemble_completed_episodes(affected_digests: DataFrame, cap: int) -> DataFrame:
    """Merge the segments of the ranges selected by :func:`find_ranges_to_recompute` into episodes.

    Returns only completed episodes that end in or after the first changed range.
    """
    in_head = "head IS NULL OR place < head"
    preceding_steps = "(open + place)"
    episode_sql = f"closed + if({in_head}, {preceding_steps} div {cap}, ceil((open + head) / {cap}) + place - head) AS episode"
    aggregations = [
        "min(first_step) AS first_step",
        "max(last_step) AS last_step",
        "int(sum(n_steps)) AS n_steps",
        "sum(reward) AS total_reward",
        f"CASE WHEN any(done) THEN 'done' WHEN sum(n_steps) = {cap} THEN 'cap' END AS ending",
        "any(is_past) AS is_past",
    ]
    episodes = (
        explode_segments(affected_digests)
        .selectExpr("*", episode_sql)
        .groupBy(*EPISODE)
        .agg(*map(expr, aggregations))
    )
    return episodes.where("ending IS NOT NULL AND is_past")


def find_game_steps_to_recompute(
    steps: DataFrame, changed_steps: DataFrame
) -> DataFrame:
    """Return each run's steps from the last game start that precedes all of its ``changed_steps``.

    A game start is a step that directly follows a terminal step. Runs without such a start are returned in full.
    """
    first_changes = changed_steps.groupBy(*RUN).agg(F.min("step").alias("changed_from"))
    unchanged_steps = join_statistics(steps, first_changes, RUN).where(
        "step < changed_from"
    )
    candidate_starts = unchanged_steps.where("done").selectExpr(
        *RUN, "step + 1 AS step"
    )
    latest_starts = (
        unchanged_steps.join(candidate_starts, STEP, "left_semi")
        .groupBy(*RUN)
        .agg(F.max("step").alias("start"))
    )
    return (
        join_statistics(steps, latest_starts, RUN)
        .where("(step < start) IS NOT TRUE")
        .drop("start")
    )


def _pieces(rows: pa.RecordBatch, start_mask: np.ndarray) -> dict:
    steps = to_numpy(rows["step"])
    first_indices = np.flatnonzero(start_mask)
    last_indices = np.append(first_indices[1:], len(rows)) - 1
    rewards = np.add.reduceat(to_numpy(rows["reward"]), first_indices)
    arrays = [
        steps[first_indices],
        steps[last_indices],
        last_indices - first_indices + 1,
        rewards,
        to_numpy(rows["done"])[last_indices],
    ]
    return {name: [values] for name, values in zip(_SEGMENT_FIELDS, arrays)}

"""Reference implementation of game frame preprocessing, used to validate the batch and streaming jobs."""

from fractions import Fraction
from functools import cache

import numpy as np

from tests.support import group_sorted_rows, read_table_rows

FRAME_BYTES = {"ram": 128, "screen": 100_800}


def to_uint8_array(frame: bytes) -> np.ndarray:
    return np.frombuffer(frame, np.uint8)


@cache
def interpolation_matrix(source: int, target: int) -> np.ndarray:
    """Return bilinear interpolation weights, scaled by ``2 * target`` to make them integers."""
    centres = [
        Fraction(2 * target_index + 1, 2) * Fraction(source, target) - Fraction(1, 2)
        for target_index in range(target)
    ]
    return np.array(
        [
            [
                int(max(1 - abs(centre - source_index), 0) * 2 * target)
                for source_index in range(source)
            ]
            for centre in centres
        ]
    )


def downsample_screen(screen: np.ndarray) -> np.ndarray:
    grey = screen.reshape(210, 160, 3).astype(np.int64) @ [299, 587, 114]
    resized = interpolation_matrix(210, 110) @ grey @ interpolation_matrix(160, 84).T
    return (resized[18:102] // (1000 * 220 * 168)).astype(np.uint8)


@cache
def agent_runs(folder: str, column: str) -> dict[int, list[dict]]:
    valid_rows = [
        row
        for row in read_table_rows(folder, "game_steps")
        if len(row[column] or b"") == FRAME_BYTES[column]
    ]
    return {
        run_id: list(_merge_skipped_frames(rows, column))
        for run_id, rows in group_sorted_rows(valid_rows, "run_id", "step").items()
    }


def stack(steps: list[dict], index: int, depth: int) -> tuple[int, bytes]:
    """Return the number of non-padding frames and the zero-padded frame stack for ``steps[index]``."""
    recent_steps = steps[max(index - depth + 1, 0) : index + 1]
    episode_frames = [
        step["frame"]
        for step in recent_steps
        if step["episode"] == steps[index]["episode"]
    ]
    frames = [bytes(len(episode_frames[0]))] * (
        depth - len(episode_frames)
    ) + episode_frames
    return len(episode_frames), bytes(
        value for pixel in zip(*frames) for value in pixel
    )


def stacked_transitions(folder: str, column: str, depth: int) -> list[dict]:
    return [
        {
            name: steps[i][name]
            for name in ("run_id", "step", "action", "reward", "done")
        }
        | {
            "observation": stack(steps, i, depth)[1],
            "next_observation": stack(steps, i + 1, depth)[1],
        }
        for steps in agent_runs(folder, column).values()
        for i in range(len(steps) - 1)
    ]


def _merge_skipped_frames(rows: list[dict], column: str):
    episode, block, previous = 0, [], None
    for row in rows:
        if not block:
            pooled = np.maximum(
                to_uint8_array(row[column]), to_uint8_array((previous or row)[column])
            )
        block.append(row)
        is_terminal = row["done"] or bool(
            previous and 0 < (row["lives"] or 0) < (previous["lives"] or 0)
        )
        if is_terminal or len(block) == 4 or row is rows[-1]:
            yield {
                **{name: block[0][name] for name in ("run_id", "step", "action")},
                "episode": episode,
                "n_steps": len(block),
                "reward": float(np.sign(sum(step["reward"] for step in block))),
                "done": is_terminal,
                "game_over": row["done"],
                "frame": (
                    downsample_screen(pooled) if column == "screen" else pooled
                ).tobytes(),
            }
            episode, block = episode + is_terminal, []
        previous = None if row["done"] else row

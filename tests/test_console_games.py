import json
import math
from collections import Counter

import numpy as np
import pytest

from lagline.models.optimizers import GradientDescent
from lagline.models.training import Schedule
from lagline.operators.frames import RamFrameFormat, pool_frames_within_partitions
from lagline.plans import console_games
from lagline.sources.checkpoints import CheckpointStore
from tests.plain_games import (
    FRAME_BYTES,
    agent_runs,
    to_uint8_array,
    stack,
    stacked_transitions,
)
from tests.plain_networks import dense_forward, relu
from tests.support import (
    assert_rows_equal,
    query_reference_rows,
    load_latest_weights,
    get_physical_plan,
    collect_rows,
    load_checkpoints,
    group_sorted_rows,
    query_rows,
)


@pytest.mark.parametrize("column, broadcast_blocks", [("ram", 0), ("screen", 10**6)])
def test_preprocessing_matches_reference(
    spark, tables, tmp_path, monkeypatch, column, broadcast_blocks
):
    monkeypatch.setattr(
        "lagline.operators.frames.MAX_BROADCAST_BLOCKS", broadcast_blocks
    )
    actual_df = getattr(console_games, f"{column}_preprocess")(
        spark, tables, str(tmp_path)
    )
    expected = [step for steps in agent_runs(tables, column).values() for step in steps]
    assert_rows_equal(actual_df.withColumnRenamed("observation", "frame"), expected)
    wrong_size_rows = query_rows(
        tables,
        f"SELECT DISTINCT run_id, step FROM game_steps WHERE octet_length({column}) != {FRAME_BYTES[column]}",
    )
    assert json.loads((tmp_path / "wrong_size.json").read_text()) == {
        "rows": len(wrong_size_rows)
    }


def test_frame_stacks_do_not_cross_episode_boundaries(spark, tables):
    expected = [
        {name: step[name] for name in ("run_id", "step", "episode")}
        | dict(zip(["real_frames", "frames"], stack(steps, i, 4)))
        for steps in agent_runs(tables, "screen").values()
        for i, step in enumerate(steps)
    ]
    assert_rows_equal(console_games.frame_stacks(spark, tables), expected)


def test_replay_batches_sample_buffer_uniformly_without_replacement(spark, tables):
    transitions = group_sorted_rows(
        query_reference_rows(tables, "replay_transitions"), "run_id", "step"
    )
    buffers = {run: rows[-199:] for run, rows in transitions.items() if len(rows) >= 32}
    samples = group_sorted_rows(
        collect_rows(console_games.replay_sample(spark, tables, capacity=200)),
        "run_id",
        "batch",
        "slot",
    )
    assert samples.keys() == buffers.keys()
    for run, rows in samples.items():
        index_by_step = {row["step"]: i for i, row in enumerate(buffers[run])}
        assert [(row["batch"], row["slot"]) for row in rows] == [
            divmod(i, 32) for i in range(3200)
        ]
        assert len({(row["batch"], row["step"]) for row in rows}) == 3200
        for row in rows:
            transition = buffers[run][index_by_step[row["step"]]]
            assert all(
                row[name] == transition[name] for name in row.keys() - {"batch", "slot"}
            )
        empirical_cdf = (
            np.cumsum(
                np.bincount(
                    [index_by_step[row["step"]] for row in rows],
                    minlength=len(index_by_step),
                )
            )
            / 3200
        )
        assert (
            np.abs(
                empirical_cdf
                - np.arange(1, len(index_by_step) + 1) / len(index_by_step)
            ).max()
            < 0.04
        )


def test_bellman_errors(spark, tables, tmp_path):
    *_, target_weights, online_weights = load_checkpoints(tables, "q_ram").values()
    expected, sse_by_run = [], Counter()
    for row in query_reference_rows(tables, "replay_transitions"):
        if 0 <= row["action"] <= 5:
            q_taken = dense_forward(
                online_weights, to_uint8_array(row["observation"]) / 255, relu
            )[row["action"]]
            max_next_q = (
                0
                if row["done"]
                else dense_forward(
                    target_weights, to_uint8_array(row["next_observation"]) / 255, relu
                ).max()
            )
            target = np.sign(row["reward"]) + 0.99 * max_next_q
            abs_error = abs(q_taken - target)
            errors = {
                "squared_error": abs_error**2,
                "huber": abs_error**2 / 2 if abs_error < 1 else abs_error - 0.5,
            }
            expected.append(
                {
                    "run_id": row["run_id"],
                    "step": row["step"],
                    "q_taken": q_taken,
                    "target": target,
                    **errors,
                }
            )
            sse_by_run[row["run_id"]] += abs_error**2
    assert_rows_equal(
        console_games.bellman_errors(spark, tables, str(tmp_path)), expected
    )
    assert dict(
        spark.read.parquet(f"{tmp_path}/run_errors").collect()
    ) == pytest.approx(sse_by_run)


def test_epsilon_greedy_explores_at_scheduled_rate(spark, tables):
    weights = load_latest_weights(tables, "q_ram")
    actions_df = console_games.epsilon_greedy_actions(spark, tables)
    expected = [
        {
            "run_id": row["run_id"],
            "step": row["step"],
            "epsilon": np.interp(
                row["step"], [0, 1e6, 5e6], [0.2, 0.1, 0.01], left=0.01
            ),
            "greedy": dense_forward(
                weights, to_uint8_array(row["ram"]) / 255, relu
            ).argmax(),
        }
        for row in query_reference_rows(tables, "memory_steps")
    ]
    assert_rows_equal(actions_df.drop("explored", "chosen"), expected)
    rows = collect_rows(actions_df)
    expected_explorations = sum(row["epsilon"] for row in expected)
    assert all(row["explored"] or row["chosen"] == row["greedy"] for row in rows)
    assert abs(
        sum(row["explored"] for row in rows) - expected_explorations
    ) < 4 * math.sqrt(expected_explorations)


def test_actions_are_uniformly_distributed_without_model(spark, tables):
    counts = Counter(
        row["chosen"]
        for row in collect_rows(
            console_games.epsilon_greedy_actions(spark, tables, model=None)
        )
    )
    assert sorted(counts) == list(range(6))
    assert all(
        abs(count - counts.total() / 6) < 1.5 * math.sqrt(counts.total())
        for count in counts.values()
    )


@pytest.mark.parametrize(
    "column, depth, model",
    [
        ("ram", 1, console_games.MEMORY_Q_NETWORK),
        ("screen", 2, console_games.SCREEN_Q_NETWORK),
    ],
)
def test_q_learning_reduces_error_and_checkpoints_reproduce_q_values(
    spark, learning_tables, tmp_path, column, depth, model
):
    actual = collect_rows(
        getattr(console_games, f"q_learning_{column}")(
            spark, learning_tables, str(tmp_path)
        )
    )
    online_weights, target_weights = (
        CheckpointStore(spark, f"{tmp_path}/weights").restore(name).weights
        for name in ("final", "frozen")
    )

    def predict_q_values(weights, observation):
        return model.network.predict(
            weights, to_uint8_array(observation).reshape(1, *model.input_shape) / 255
        )[0]

    expected = [
        row
        for row in stacked_transitions(learning_tables, column, depth)
        if 0 <= row["action"] <= 5
    ]
    for row in expected:
        row["q_values"], row["next_value"] = (
            predict_q_values(online_weights, row.pop("observation")),
            predict_q_values(target_weights, row.pop("next_observation")).max(),
        )
        row["target"] = row["reward"] + (0 if row["done"] else 0.99 * row["next_value"])
    assert_rows_equal(actual, expected)
    assert sum(
        (row["q_values"][row["action"]] - row["target"]) ** 2 for row in actual
    ) < sum(row["target"] ** 2 for row in actual)
    history = json.loads((tmp_path / "training.json").read_text())["history"]
    assert len(history) > 1 and history[0]["error_after"] < history[0]["error_before"]


def test_target_network_refresh_interval_is_independent_of_table_size(spark):
    def get_update_counts(num_rows: int) -> list[int]:
        frame_expr = "unhex(repeat(md5(string(id)), 8))"
        transitions_df = spark.range(num_rows).selectExpr(
            "id", "0L run_id", "id step", "1 action", "1D reward", "false done"
        )
        transitions_df = transitions_df.selectExpr(
            "*", f"{frame_expr} AS observation", f"{frame_expr} AS next_observation"
        )
        schedule = Schedule(cycles=2, batch_size=4, min_batches=16, shards=2)
        fitted = console_games.MEMORY_Q_NETWORK.fit(
            transitions_df, GradientDescent(1e-4), schedule, refresh_every=25
        )
        return [entry["updates"] for entry in fitted.history]

    assert get_update_counts(40) == [16, 25, 32]
    assert get_update_counts(560) == [16, 25, 50, 70]


@pytest.mark.parametrize("rows_per_batch", [5, 10_000])
def test_pooling_keeps_raw_frames_only_at_partition_boundaries(spark, rows_per_batch):
    frames_df = spark.range(0, 120, 1, 3).selectExpr(
        "id % 2 AS run_id",
        "id div 2 AS seen_at",
        "unhex(repeat(lpad(hex(id * 37 % 256), 2, '0'), 128)) AS seen",
        "id div 2 = 7 AS ends_game",
        "greatest(id div 2 - 1, 0) AS partner",
        "id < 118 AS is_awaited",
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        pooled_df = pool_frames_within_partitions(frames_df, RamFrameFormat())
        actual = collect_rows(pooled_df)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "Exchange" not in get_physical_plan(pooled_df)
    assert sorted(row["seen_at"] for row in actual if row["seen"]) == [
        19,
        19,
        20,
        20,
        39,
        39,
        40,
        40,
    ]
    assert {
        2 * row["seen_at"] + row["run_id"]: row["pooled"][0]
        for row in actual
        if row["pooled"]
    } == {
        i: max(i * 37 % 256, 0 if i // 2 in (0, 8) else (i - 2) * 37 % 256)
        for i in range(120)
        if i // 2 not in (20, 40)
    }

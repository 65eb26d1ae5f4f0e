"""Test online Q-learning against a sequential reference implementation for each run."""

import numpy as np
from pyspark.sql.functions import spark_partition_id
from lagline.operators.replay import ReplayWindow
from lagline.plans import console_games
from tests.awkward_tables import write_table
from tests.plain_games import agent_runs, to_uint8_array
from tests.plain_networks import dense_forward, relu
from tests.support import (
    assert_rows_equal,
    load_latest_weights,
    collect_rows,
    group_sorted_rows,
    read_table_rows,
)


def expected_update_schedule(steps: list[dict], window: ReplayWindow, stop):
    """Yield the row, timestep and candidate indices for each update, simulating a bounded replay buffer."""
    for i, row in enumerate(steps):
        t = steps[0]["step"] // 4 + i
        if stop(t, row["step"]):
            return
        candidates = [
            j for j in range(i)[1 - window.capacity :] if 0 <= steps[j]["action"] <= 5
        ]
        if (
            t > window.warm_up
            and t % window.update_every == 0
            and len(candidates) >= window.batch_size
        ):
            yield row, t, candidates


def clipped_gradient_step(weights, x, actions, targets, learning_rate):
    """Backpropagate the sum of squared errors through four dense layers and apply a norm-clipped gradient step."""
    inputs = [x]
    for layer in (1, 2, 3):
        inputs.append(relu(inputs[-1] @ weights[f"w{layer}"] + weights[f"b{layer}"]))
    delta = (
        2 * (dense_forward(weights, x, relu) - targets[:, None]) * np.eye(6)[actions]
    )
    new_weights = {}
    for layer in (4, 3, 2, 1):
        for name, gradient in {
            f"w{layer}": inputs[layer - 1].T @ delta,
            f"b{layer}": delta.sum(axis=0),
        }.items():
            new_weights[name] = weights[name] - learning_rate * gradient * 10 / max(
                np.linalg.norm(gradient), 10
            )
        delta = delta @ weights[f"w{layer}"].T * (inputs[layer - 1] > 0)
    return new_weights


def assert_matches_reference_training(
    actual, tensors_df, tables, window, refresh_every, stop, discount=0.99
):
    by_run, final_weights = group_sorted_rows(actual, "run_id", "updates"), {}
    for run, steps in agent_runs(tables, "ram").items():
        weights = target_weights = load_latest_weights(tables, "q_ram")
        frames, step_ids = np.array(
            [to_uint8_array(row["frame"]) for row in steps]
        ) / 255, [row["step"] for row in steps]
        expected = enumerate(expected_update_schedule(steps, window, stop), start=1)
        for (update_count, (row, t, candidates)), update in zip(
            expected, by_run.get(run, []), strict=True
        ):
            indices = np.searchsorted(step_ids, update["drawn"])
            assert len(set(indices)) == window.batch_size and set(indices) <= set(
                candidates
            )
            x, batch = frames[indices], [steps[i] for i in indices]
            actions, rewards, done = (
                np.array([step[name] for step in batch])
                for name in ("action", "reward", "done")
            )
            targets = rewards + discount * ~done * dense_forward(
                target_weights, frames[indices + 1], relu
            ).max(axis=1)
            lr = np.interp(t, [0, 1e6, 5e6], [1e-4, 1e-4, 5e-3]) if t < 5e6 else 5e-5
            snapshots = weights, (
                weights := clipped_gradient_step(weights, x, actions, targets, lr)
            )
            errors = [
                (
                    (dense_forward(w, x, relu)[range(len(x)), actions] - targets) ** 2
                ).sum()
                for w in snapshots
            ]
            target_weights = (
                weights if update_count % refresh_every == 0 else target_weights
            )
            values = [
                run,
                row["step"],
                t,
                update_count,
                len(candidates),
                lr,
                [step_ids[i] for i in indices],
                *errors,
            ]
            assert_rows_equal([update], [dict(zip(update, values, strict=True))], 1e-7)
            final_weights |= {(run, "final"): weights, (run, "frozen"): target_weights}
    expected = [
        {
            "run_id": run,
            "network": network,
            "tensor": name,
            "shape": list(tensor.shape),
            "weights": tensor.ravel(),
        }
        for (run, network), weights in final_weights.items()
        for name, tensor in weights.items()
    ]
    assert_rows_equal(tensors_df.drop("updates"), expected, 1e-7)


def test_default_replay_matches_reference(spark, learning_tables, tmp_path):
    actual = collect_rows(
        console_games.q_learning_replay(spark, learning_tables, str(tmp_path))
    )
    tensors_df = spark.read.parquet(f"{tmp_path}/weights")
    assert_matches_reference_training(
        actual,
        tensors_df,
        learning_tables,
        ReplayWindow(),
        500,
        lambda t, step: step >= 40_000_000,
    )


def test_small_window_evicts_old_steps_and_stop_persists_across_waves(
    spark, tables, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    timestamp = read_table_rows(tables, "game_steps")[0]["ts"]
    steps = [
        (
            run,
            first_step + i,
            timestamp,
            rng.bytes(128),
            None,
            int(rng.integers(-1, 7)),
            rng.normal(),
            3,
            i % 61 == 60,
        )
        for run, first_step, count in [(1, -9, 700), (2, 1_000_003, 400), (3, 2000, 15)]
        for i in range(count)
    ]
    write_table(tmp_path, "game_steps", steps + steps[::9])
    write_table(
        tmp_path,
        "model_weights",
        [tuple(row.values()) for row in read_table_rows(tables, "model_weights")],
    )
    monkeypatch.setattr(console_games, "WAVE_BYTES", 10 * 2 * 8 * 128)
    options = {
        "window": ReplayWindow(capacity=13, warm_up=25, update_every=3, batch_size=8),
        "refresh_every": 7,
        "stop": lambda t, step: t == 160,
        "discount": 0.5,
    }
    actual = collect_rows(
        console_games.q_learning_replay(
            spark, str(tmp_path), f"{tmp_path}/out", **options
        )
    )
    assert_matches_reference_training(
        actual, spark.read.parquet(f"{tmp_path}/out/weights"), str(tmp_path), **options
    )
    assert max(row["updates"] for row in actual) > 30 and {
        row["run_id"] for row in actual
    } == {1, 2}
    refreshes = [
        {name: row[name] for name in row if name != "drawn"}
        for row in actual
        if row["updates"] % 7 == 0
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/refreshes"), refreshes)


def test_partition_size_stays_bounded_with_many_runs(
    spark, tables, tmp_path, monkeypatch
):
    timestamp = read_table_rows(tables, "game_steps")[0]["ts"]
    wave_draws = 10 * 8
    partition_sizes = []
    steps = [
        (run, step, timestamp, bytes(128), None, 1, 1.0, 3, False)
        for run in range(24)
        for step in range(96)
    ]
    write_table(tmp_path, "game_steps", steps)
    original_replay = console_games.replay_updates

    def count_and_replay(batches_df, *args):
        partition_sizes.extend(
            size
            for _, size in batches_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_replay(batches_df, *args)

    monkeypatch.setattr(console_games, "WAVE_BYTES", wave_draws * 2 * 128)
    monkeypatch.setattr(console_games, "replay_updates", count_and_replay)
    updates_df = console_games.q_learning_replay(
        spark, str(tmp_path), model=None, window=ReplayWindow(13, -1, 1, 8)
    )
    assert (
        sum(partition_sizes) == 8 * updates_df.count() > 30 * wave_draws
        and max(partition_sizes) < 3 * wave_draws
    )

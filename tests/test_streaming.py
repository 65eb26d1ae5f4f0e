"""Test that streaming results match their batch definitions despite late rows, duplicates and job crashes."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from lagline.operators.episodes import STEP_ORDERING
from lagline.operators.ordering import Shift
from lagline.plans import console_games
from lagline.sources.tables import read_table_stream
from lagline.streaming import jobs
from lagline.streaming.neighbours import shift_stream
from lagline.streaming.tables import KeyedTable
from tests.plain_games import stacked_transitions
from tests.plain_networks import dense_forward, softmax
from tests.support import (
    is_finite_vector,
    assert_rows_equal,
    query_reference_rows,
    load_latest_weights,
    collect_rows,
)


@pytest.fixture(autouse=True)
def short_ranges(monkeypatch):
    """Shrink the step ranges so that many fill up and episodes, games and blocks all cross range boundaries."""
    monkeypatch.setattr(jobs, "STEP_RANGE_BITS", 5)
    monkeypatch.setattr(jobs, "SCREEN_RANGE_BITS", 3)


def deliver(folder: Path, batches: list[list[dict]]) -> str:
    """Write one Parquet file per batch, with increasing modification times, and return the input directory."""
    (folder / "inbox").mkdir()
    for i, rows in enumerate(batches, start=1):
        pq.write_table(pa.Table.from_pylist(rows), folder / f"inbox/{i}.parquet")
        os.utime(folder / f"inbox/{i}.parquet", (i, i))
    return f"{folder}/inbox"


def replay_stream(spark, tables: str, table: str, order: list[str], job, folder: Path):
    """Replay each sequence in three micro-batches, jittering 10% of arrival times and crashing in the second batch."""
    rows = pq.read_table(f"{tables}/{table}.parquet").sort_by(
        [(name, "ascending") for name in order]
    )
    _, offsets, key_ids, counts = np.unique(
        rows[order[0]], return_index=True, return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(0)
    progress = (np.arange(len(rows)) - offsets[key_ids]) / counts[key_ids]
    batch_ids = np.clip(
        3 * progress + (rng.random(len(rows)) < 0.1) * rng.normal(0, 0.3, len(rows)),
        0,
        2,
    ).astype(int)
    batch_ids[rng.choice(len(rows), 3)] = 2
    input_dir = folder / "inbox"
    input_dir.mkdir()

    def build_stream() -> jobs.LiveTable:
        return job(
            read_table_stream(spark, str(input_dir), table, files_per_trigger=1),
            f"{folder}/job",
        )

    def update_then_crash(batch_df, batch_id):
        build_stream().update(batch_df, batch_id)
        assert batch_id == 0, "crash before the batch is recorded as done"

    for i in (0, 1):
        pq.write_table(rows.filter(batch_ids == i), input_dir / f"{i}.parquet")
    with pytest.raises(StreamingQueryException, match="crash before"):
        replace(build_stream(), update=update_then_crash).catch_up()
    pq.write_table(rows.filter(batch_ids == 2), input_dir / "2.parquet")
    return build_stream().catch_up()


@pytest.mark.parametrize(
    "job, table, order",
    [
        (jobs.stream_item_means, "daily_sales", ["store_nbr", "id"]),
        (jobs.stream_lag_features, "meter_readings", ["meter_id", "ts"]),
        (jobs.stream_episodes, "policy_steps", ["run_id", "step"]),
        (jobs.stream_transitions, "game_steps", ["run_id", "step"]),
        (jobs.stream_reward_monitor, "game_steps", ["run_id", "step"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_reference_query(spark, tables, tmp_path, job, table, order):
    assert_rows_equal(
        replay_stream(spark, tables, table, order, job, tmp_path),
        query_reference_rows(tables, job.__name__),
    )


def test_replay_store_evicts_by_step(spark, tables, tmp_path):
    actual_df = replay_stream(
        spark,
        tables,
        "game_steps",
        ["run_id", "step"],
        partial(jobs.stream_replay_store, capacity=110),
        tmp_path,
    )
    assert_rows_equal(
        actual_df,
        collect_rows(
            console_games.replay_retention(spark, tables, capacity=110).select(
                actual_df.columns
            )
        ),
    )


def test_late_screens_shift_stored_transitions(spark, tables, tmp_path):
    actual_df = replay_stream(
        spark,
        tables,
        "game_steps",
        ["run_id", "step"],
        jobs.stream_stacked_transitions,
        tmp_path,
    )
    assert_rows_equal(actual_df, stacked_transitions(tables, "screen", 2))


def test_policy_scoring_quarantines_invalid_observations(spark, tables, tmp_path):
    weights = load_latest_weights(tables, "policy_discrete")
    expected = []
    action_rows = [
        row
        for row in query_reference_rows(tables, "episode_steps")
        if row["action"] is not None
    ]
    for row in action_rows:
        if is_finite_vector(row["observation"], 4):
            probs = softmax(dense_forward(weights, row["observation"], np.tanh))
            prediction = {
                "probabilities": probs,
                "best_action": probs.argmax(),
                "agrees": probs.argmax() == row["action"],
            }
            expected.append(
                {"run_id": row["run_id"], "step": row["step"], **prediction}
            )
    job = partial(jobs.stream_policy_scoring, weights=weights)
    assert_rows_equal(
        replay_stream(spark, tables, "policy_steps", ["run_id", "step"], job, tmp_path),
        expected,
    )
    assert jobs.open_invalid_observations_table(
        spark, f"{tmp_path}/job"
    ).read().count() == len(action_rows) - len(expected)


def test_keyed_table_compacts_and_ignores_uncommitted_batches(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], compact_every=2
    )
    for batch in range(3):
        table.merge(
            batch,
            spark.range(batch, batch + 2).selectExpr("id", f"{batch} AS version"),
            deletes=spark.range(2),
        )
    spark.sql("SELECT 9L id, 9 version, false _deleted").write.parquet(
        f"{tmp_path}/changes/batch=3"
    )
    assert dict(table.read().collect()) == {2: 2, 3: 2}
    assert dict(table.read(before=2).collect()) == {1: 1, 2: 1}
    assert spark.read.parquet(f"{tmp_path}/snapshots").count() == 2


@pytest.mark.parametrize("grows", [False, True])
def test_keyed_table_removes_superseded_versions(spark, tmp_path, grows):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint", ["id"], compact_every=2, grows=grows
    )
    for batch in range(14):
        table.merge(
            batch,
            spark.range(batch, batch + 1, 1, 1),
            deletes=spark.range(batch - 5, batch - 4, 1, 1),
        )
    assert sorted(row["id"] for row in table.read().collect()) == [9, 10, 11, 12, 13]
    assert sorted(folder.name for folder in tmp_path.glob("changes/*")) == [
        "batch=12",
        "batch=13",
    ]
    assert len(list(tmp_path.glob("snapshots/*"))) == (3 if grows else 2)


def test_late_step_rewrites_only_episodes_from_its_range_onward(spark, tmp_path):
    """Terminal steps are rare, so most episodes are truncated at the length cap, across range boundaries."""
    steps = [
        {"run_id": 1, "step": i, "reward": i / 4, "done": i in (-40, 3, 4, 95, 200)}
        for i in range(-70, 330)
    ]
    del steps[150:200]
    batches = [
        [row for row in steps if row["step"] not in (-69, 291)],
        [steps[-39], steps[0]],
        [steps[1]],
    ]
    stream = jobs.stream_episodes(
        read_table_stream(spark, deliver(tmp_path, batches), "policy_steps", 1),
        str(tmp_path),
        7,
    )
    expected, step_ids = [], []
    for row in steps:
        step_ids.append(row["step"])
        if row["done"] or len(step_ids) == 7:
            stats = {
                "first_step": step_ids[0],
                "last_step": step_ids[-1],
                "n_steps": len(step_ids),
                "total_reward": sum(step_ids) / 4,
            }
            expected.append(
                dict(
                    stats,
                    run_id=1,
                    episode=len(expected),
                    ending="done" if row["done"] else "cap",
                )
            )
            step_ids = []
    assert_rows_equal(stream.catch_up(), expected)
    assert (
        288
        <= min(row["last_step"] for row in stream.table.upserted_by(1).collect())
        < 295
    )


def test_state_uses_rocksdb_and_retains_only_values_adjacent_to_gaps(spark, tmp_path):
    rng = np.random.default_rng(0)
    steps = [
        dict(run_id=1, step=i, ram=rng.bytes(128), reward=0.0, done=False)
        for i in range(20_000)
        if i % 5000
    ]
    stream = jobs.stream_transitions(
        read_table_stream(spark, deliver(tmp_path, [steps]), "game_steps"),
        str(tmp_path),
    )
    query = stream.start(availableNow=True)
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert all(spark.conf.get(name, None) is None for name in jobs.STATE_STORE_SETTINGS)
    state_df = spark.read.format("statestore").load(f"{tmp_path}/progress")
    assert (
        0
        < state_df.selectExpr("sum(length(value.groupState.rows))").first()[0]
        < 128 * len(steps) / 10
    )
    assert stream.table.read().count() == len(steps) - 1


@pytest.mark.parametrize("is_dense", [False, True])
def test_late_row_updates_only_its_neighbours_regardless_of_delay_or_gap(
    spark, tmp_path, is_dense
):
    steps = sorted(
        {
            sign * 7**power + offset
            for sign in (-1, 1)
            for power in range(22)
            for offset in range(power % 5)
        }
    )
    steps = sorted({*steps, *range(900, 3000)})
    batches = [
        steps[1::3],
        steps[::3] + steps[3:9],
        steps[5::3],
        [steps[2]],
        [steps[700]],
    ]
    input_dir = deliver(
        tmp_path, [[{"run_id": 1, "step": step} for step in batch] for batch in batches]
    )
    source_df = read_table_stream(
        spark, input_dir, "game_steps", files_per_trigger=1
    ).selectExpr("run_id", "step", "string(step) label")
    shifts = {"earlier": Shift("label", -2), "later": Shift("label", 1)}
    changes_df = shift_stream(
        source_df, STEP_ORDERING, None if is_dense else col("step"), shifts
    )
    emitted = []
    writer = changes_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer = writer.foreachBatch(lambda batch_df, _: emitted.append(batch_df.collect()))
    writer.trigger(availableNow=True).start().awaitTermination()
    actual = {
        row["step"]: (int(row["earlier"]), int(row["later"]))
        for rows in emitted
        for row in rows
    }
    assert actual == dict(zip(steps[2:], zip(steps, steps[3:])))
    assert sorted(row["step"] for row in emitted[3]) == steps[2:5] and not emitted[4]

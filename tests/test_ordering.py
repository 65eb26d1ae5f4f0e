"""Test sequence operators against reference loops, using small sections and blocks to exercise their boundaries."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lagline.arrow import create_local_dataframe
from lagline.operators import episodes
from lagline.operators.batching import pack_batches, rank_elites
from lagline.operators.framing import (
    add_lag_features,
    build_sliding_windows,
    build_supervised_frame,
)
from lagline.operators.ordering import (
    SPAN,
    SPAN_ROWS_SETTING,
    Ordering,
    Shift,
    partition_by_span,
    number_rows,
    add_running_aggregates,
    assign_segments,
)
from lagline.operators.recurrence import unroll
from lagline.operators.smoothing import add_exponential_moving_average
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    group_sorted_rows,
)

BY_TIME = Ordering(("key",), ("time",))
SCHEMA = "key string, time bigint, x double"


@pytest.fixture(scope="module")
def series():
    rng = Random(3)
    lengths = {"hot": 700, "warm": 90, "three": 3, "two": 2, "one": 1, None: 40}
    rows = [
        {
            "key": key,
            "time": time**3,
            "x": rng.choice([None, *map(float, range(-3, 9))]),
        }
        for key, length in lengths.items()
        for time in rng.sample(range(-500, 500), length)
    ]
    return group_sorted_rows(rows, "key", "time")


@pytest.fixture(params=[4, 10_000], ids=["cut", "whole"])
def table(request, spark, series):
    rows = [row for group in series.values() for row in group]
    original_span_rows = spark.conf.get(SPAN_ROWS_SETTING)
    spark.conf.set(SPAN_ROWS_SETTING, request.param)
    yield create_local_dataframe(spark, rows[::-1] + rows[::7], SCHEMA)
    spark.conf.set(SPAN_ROWS_SETTING, original_span_rows)


def test_positions_and_shifts_cross_span_boundaries(table, series):
    shifts = {
        "far_back": Shift("x", -9),
        "ahead": Shift("x", 6),
        "rotated": Shift("x", -5, wrap=True),
    }
    expected = []
    for rows in series.values():
        x = [row["x"] for row in rows]
        for i, row in enumerate(rows):
            shifted = {
                "far_back": ([None] * 9 + x)[i],
                "ahead": (x + [None] * 6)[i + 6],
                "rotated": x[(i - 5) % len(x)],
            }
            expected.append(row | shifted | {"position": i, "length": len(rows)})
    assert_rows_equal(number_rows(table, BY_TIME, shifts), expected)


def test_running_totals_skip_nulls(table, series):
    expected = []
    for rows in series.values():
        for i, row in enumerate(rows):
            values = [
                prefix_row["x"]
                for prefix_row in rows[: i + 1]
                if prefix_row["x"] is not None
            ]
            expected.append(
                row
                | {
                    "total": sum(values) if values else None,
                    "peak": max(values, default=None),
                }
            )
    assert_rows_equal(
        add_running_aggregates(
            table, BY_TIME, sums={"total": "x"}, maxima={"peak": "x"}
        ),
        expected,
    )


@pytest.mark.parametrize("cap", [None, 1, 7])
def test_segments_end_on_flag_or_at_max_length(table, series, cap):
    expected = []
    for rows in series.values():
        segment = t = 0
        for row in rows:
            expected.append(row | {"segment": segment, "t": t})
            segment, t = (
                (segment + 1, 0) if row["x"] == 8 or t + 1 == cap else (segment, t + 1)
            )
    assert_rows_equal(assign_segments(table, BY_TIME, col("x") == 8, cap), expected)


def test_hot_keys_and_duplicates_do_not_skew_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 20000, 0, id) AS key", "if(id < 10000, 0, id * id) AS time"
    )
    partitioned_df = partition_by_span(
        df, Ordering(("key",), ("time",), has_copies=False)
    )
    assert (
        partitioned_df.groupBy("key", SPAN).count().agg(F.max("count")).first()[0]
        < 2000
    )
    assert (
        partitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 6000
    )


def test_unskewed_keys_need_one_shuffle_and_no_join(spark):
    df = spark.range(100_000).selectExpr("id div 3 AS key", "id AS time", "rand() AS x")
    plan = get_physical_plan(
        number_rows(df, BY_TIME, {"before": Shift("x", -1)})
    ).split("\n\n")[0]
    assert (plan.count("Exchange"), plan.count("Join"), plan.count("Python")) == (
        1,
        0,
        0,
    )


def test_supervised_frame_sliding_windows_and_lag_features(spark):
    df = spark.range(1, 11).selectExpr("'a' AS key", "id AS time", "double(id) AS x")
    supervised_df = build_supervised_frame(
        df.where("x <= 5"), BY_TIME, ["x"], lags=1, leads=1
    )
    assert sorted(
        map(tuple, supervised_df.select("var1_lag1", "var1_t", "var1_lead1").collect())
    ) == [(1, 2, 3), (2, 3, 4), (3, 4, 5)]
    assert (
        build_supervised_frame(df, BY_TIME, ["x"], 1, 1, drop_missing=False).count()
        == 10
    )
    assert (
        build_sliding_windows(
            number_rows(df, BY_TIME), ["key"], "x", 3, 2, skip_tail=2
        ).count()
        == 4
    )
    assert (
        add_lag_features(df, BY_TIME, "x", ["a", "b"], skip_head=1)
        .agg(F.min("x"))
        .first()[0]
        == 4
    )


@pytest.mark.parametrize("decay", [1e-200, 0.01, 0.5, 0.999])
def test_moving_average_is_stable_for_long_series_and_large_spikes(spark, decay):
    values = [1e300 if i == 5 else float(i % 17) for i in range(1500)]
    rows = [{"key": 1, "position": i, "x": x} for i, x in enumerate(values)]
    smoothed = list(
        accumulate(
            values, lambda state, x: decay * state + (1 - decay) * x, initial=3.0
        )
    )[1:]
    actual_df = add_exponential_moving_average(
        create_local_dataframe(spark, rows, "key int, position bigint, x double"),
        ["key"],
        {"s": ("x", 3.0)},
        decay,
    )
    assert_rows_equal(
        actual_df, [row | {"s": value} for row, value in zip(rows, smoothed)]
    )


class LeakyAccumulator:
    """Recurrent model that scales its state by ``share`` before adding each input; 1 means no decay."""

    def __init__(self, share):
        self.share = share

    def start(self, first_inputs):
        return np.zeros((len(first_inputs), 1))

    def run(self, inputs, state):
        states = list(
            accumulate(
                inputs.swapaxes(0, 1),
                lambda acc, x: self.share * acc + x,
                initial=state,
            )
        )
        return np.hstack(states[1:]), states[-1]


@pytest.mark.parametrize(
    "share",
    [0.01, 0.5, 1.0],
    ids=["settles at once", "settles on a retry", "never settles"],
)
def test_unroll_is_exact_for_any_state_decay(spark, share):
    rows, expected = [], []
    for key, length in enumerate([200, 38, 39, 8, 1]):
        values = np.random.default_rng(key).random(length)
        rows += [
            {"key": key, "position": i, "at": i, "inputs": [x]}
            for i, x in enumerate(values)
        ]
        outputs = accumulate(values, lambda acc, x: share * acc + x)
        expected += [
            {"key": key, "at": i, "output": output} for i, output in enumerate(outputs)
        ]
    df = create_local_dataframe(
        spark, rows, "key int, position bigint, at int, inputs array<double>"
    )
    assert_rows_equal(
        unroll(
            df, ["key"], "inputs", LeakyAccumulator(share), block_rows=30, warm_up=8
        ),
        expected,
    )


def test_batch_packing_and_elite_ranking_cross_section_boundaries(spark):
    rng, rows, elites = Random(5), [], []
    for run, count in enumerate([300, 32, 5]):
        batch, batch_steps, run_rows = 0, 0, []
        for episode in range(count):
            length = rng.choice([1, 2, 5, 30])
            reward = float(rng.randrange(episode + 4))
            run_rows.append(
                {
                    "run_id": run,
                    "episode": episode,
                    "n_steps": length,
                    "total_reward": reward,
                    "batch": batch,
                }
            )
            batch, batch_steps = (
                (batch + 1, 0)
                if batch_steps + length > 10
                else (batch, batch_steps + length)
            )
        for batch in range(run_rows[-1]["batch"] + 1):
            best = sorted(
                (row for row in run_rows if row["batch"] <= batch),
                key=lambda row: -row["total_reward"],
            )[:3]
            elites += [
                {name: row[name] for name in ("run_id", "episode", "total_reward")}
                | {"batch": batch, "place": rank, "is_new": row["batch"] == batch}
                for rank, row in enumerate(best, start=1)
            ]
        rows += run_rows
    df = create_local_dataframe(
        spark, rows, "run_id bigint, episode bigint, n_steps int, total_reward double"
    )
    packed_df = pack_batches(df, budget=10, section_episodes=16)
    assert_rows_equal(packed_df, rows)
    assert_rows_equal(rank_elites(packed_df, keep=3, section_batches=4), elites)


def test_rolling_mean_includes_rows_from_previous_block(spark, monkeypatch):
    monkeypatch.setattr(episodes, "GAMES_PER_BLOCK", 8)
    games_df = spark.range(50).selectExpr(
        "1 AS run_id", "id AS game", "double(id * id % 11) AS game_return"
    )
    rows = collect_rows(games_df)
    windows = [[row["game_return"] for row in rows[: i + 1][-5:]] for i in range(50)]
    expected = [
        row | {"recent_returns": recent, "mean_return": np.mean(recent)}
        for row, recent in zip(rows, windows)
    ]
    assert_rows_equal(episodes.add_rolling_mean_return(games_df, window=5), expected)

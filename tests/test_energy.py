import datetime
import json
import math

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lagline.models.networks import ForwardContext, to_float64
from lagline.models.optimizers import Adagrad
from lagline.models.recurrent import LSTM, Recurrent, lstm_cell
from lagline.models.training import Schedule
from lagline.plans import energy_forecasts, energy_series
from lagline.sources.tables import read_table
from tests.awkward_tables import write_table
from tests.plain_networks import dense_forward, relu
from tests.support import (
    assert_rows_equal,
    query_reference_rows,
    load_latest_weights,
    get_physical_plan,
    collect_rows,
    group_sorted_rows,
    read_table_rows,
)


def load_meter_series(data_dir: str) -> dict[int, list[dict]]:
    return group_sorted_rows(
        query_reference_rows(data_dir, "meter_series"), "meter_id", "place"
    )


def squared_error(rows: list[dict], predict) -> float:
    return sum((row["actual"] - predict(row)) ** 2 for row in rows)


def test_exponential_moving_average_matches_recurrence(spark, tables):
    expected = []
    for series in load_meter_series(tables).values():
        smoothed = 0.0
        for row in series:
            smoothed = 0.96 * smoothed + 0.04 * row["energy"]
            expected.append(
                {name: row[name] for name in ("reading_id", "meter_id", "energy")}
                | {"smoothed": smoothed}
            )
    assert_rows_equal(energy_series.series_moving_average(spark, tables), expected)


def test_positional_split_is_exact_and_random_split_is_within_tolerance(spark, tables):
    splits_by_id = {
        row["reading_id"]: row
        for row in collect_rows(energy_series.series_splits(spark, tables))
    }
    readings = query_reference_rows(tables, "meter_series")
    assert len(splits_by_id) == len(readings)
    for row in readings:
        assert (splits_by_id[row["reading_id"]]["by_position"] == "train") == (
            row["place"] < row["n"] * 4 // 5
        )
    random_train_count = sum(
        row["by_chance"] == "train" for row in splits_by_id.values()
    )
    assert abs(random_train_count - 0.8 * len(splits_by_id)) < 1.6 * math.sqrt(
        len(splits_by_id)
    )


def test_backtest_feeds_predictions_back_as_lag_features(spark, tables):
    weights = load_latest_weights(tables, "energy_mlp")
    vectors = {
        row["reading_id"]: row
        for row in query_reference_rows(tables, "series_feature_vectors")
    }
    expected = []
    for meter, series in load_meter_series(tables).items():
        rows = [
            row | vectors[row["reading_id"]]
            for row in series
            if row["reading_id"] in vectors
        ]
        train, predictions, lags = (
            [row["energy"] for row in rows if row["split"] == "train"],
            [],
            None,
        )
        for row in rows[len(train) :]:
            if not lags:
                mean = np.mean(train)
                std = np.std(train) if np.ptp(train) else 1
                lags = row["features"][80:82]
            output = dense_forward(
                weights, row["features"][:80] + lags + row["features"][82:], relu
            )[0]
            lags = [output, lags[0]]
            predictions.append(
                {
                    "reading_id": row["reading_id"],
                    "actual": row["energy"],
                    "predicted": output * std + mean,
                }
            )
        sse = squared_error(predictions, lambda row: row["predicted"])
        expected += [
            row | {"meter_id": meter, "mse": sse / len(predictions)}
            for row in predictions
        ]
    assert_rows_equal(energy_forecasts.walk_forward_backtest(spark, tables), expected)


def test_saved_rnn_scores_every_chunk(spark, tables):
    weights = load_latest_weights(tables, "energy_rnn")
    expected = []
    for chunk in query_reference_rows(tables, "series_chunks"):
        state, outputs = np.zeros(150), []
        for value in chunk["inputs"]:
            state = relu(
                value * weights["w1"][0] + state @ weights["u1"] + weights["b1"]
            )
            outputs.append((state @ weights["w2"] + weights["b2"]).item())
        sse = np.square(np.subtract(outputs, chunk["targets"])).sum()
        expected.append(
            {
                "meter_id": chunk["meter_id"],
                "chunk_no": chunk["chunk_no"],
                "predicted": outputs,
                "sse": sse,
                "mse": sse / 50,
            }
        )
    assert_rows_equal(energy_forecasts.rnn_sequence_scoring(spark, tables), expected)


def test_mlp_forecaster_beats_train_mean(spark, learning_tables, tmp_path):
    predictions = collect_rows(
        energy_forecasts.energy_mlp_forecast(spark, learning_tables, str(tmp_path))
    )
    lagged = {
        meter: [row["energy"] for row in series[7:]]
        for meter, series in load_meter_series(learning_tables).items()
    }
    means = {
        meter: np.mean(values[: len(values) * 4 // 5])
        for meter, values in lagged.items()
        if len(values) > 1
    }
    assert squared_error(
        predictions, lambda row: row["one_step"]
    ) < 0.6 * squared_error(predictions, lambda row: means[row["meter_id"]])
    reported_mse = json.loads((tmp_path / "test.json").read_text())["mse"]
    assert reported_mse == pytest.approx(
        squared_error(predictions, lambda row: row["predicted"]) / len(predictions)
    )


def test_rnn_forecaster_beats_historical_mean(spark, learning_tables):
    series = {
        meter: rows
        for meter, rows in load_meter_series(learning_tables).items()
        if len(rows) >= 101
    }
    forecast_df = energy_forecasts.energy_rnn_forecast(spark, learning_tables)
    held_out = [
        {
            "reading_id": row["reading_id"],
            "meter_id": meter,
            "position": position,
            "actual": row["energy"],
        }
        for meter, rows in series.items()
        for position, row in enumerate(rows[-50:])
    ]
    assert_rows_equal(forecast_df.drop("predicted"), held_out)
    assert_beats_historical_mean(collect_rows(forecast_df), series)


def test_multistep_forecaster_beats_historical_mean(spark, learning_tables):
    series = {
        meter: rows
        for meter, rows in load_meter_series(learning_tables).items()
        if len(rows) >= 89
    }
    forecast_df = energy_forecasts.energy_rnn_multistep_forecast(spark, learning_tables)
    held_out = [
        {
            "meter_id": meter,
            "window_no": window,
            "horizon": horizon,
            "reading_id": row["reading_id"],
            "actual": row["energy"],
        }
        for meter, rows in series.items()
        for window in range(20)
        for horizon, row in enumerate(rows[-50:][window + 15 : window + 20], start=1)
    ]
    assert_rows_equal(forecast_df.drop("predicted"), held_out)
    assert_beats_historical_mean(collect_rows(forecast_df), series)


def assert_beats_historical_mean(
    predictions: list[dict], series: dict[int, list[dict]]
) -> None:
    means = {
        meter: np.mean([row["energy"] for row in rows[:-50]])
        for meter, rows in series.items()
    }
    assert squared_error(predictions, lambda row: row["predicted"]) < squared_error(
        predictions, lambda row: means[row["meter_id"]]
    )


def test_lstm_learns_one_step_delay(spark, learning_tables):
    expected = []
    for meter, series in load_meter_series(learning_tables).items():
        values, lane_length = (
            np.array([row["energy"] for row in series]),
            len(series) // 5,
        )
        if not np.ptp(values):
            continue
        targets = np.roll((values - values.mean()) / values.std(), 1)
        expected += [
            {
                "reading_id": series[index]["reading_id"],
                "meter_id": meter,
                "lane": lane,
                "slice_no": offset // 15,
                "target": targets[index],
            }
            for lane in range(5)
            for offset, index in enumerate(
                range(lane * lane_length, lane * lane_length + lane_length // 15 * 15)
            )
        ]
    predictions_df = energy_forecasts.energy_lstm_delay_fit(spark, learning_tables)
    assert_rows_equal(predictions_df.drop("predicted"), expected)
    assert (
        predictions_df.selectExpr(
            "sum(pow(predicted - target, 2)) / sum(target * target)"
        ).first()[0]
        < 0.8
    )


def test_held_out_value_affects_only_later_forecasts(spark, tables, tmp_path):
    target_reading = max(load_meter_series(tables).values(), key=len)[-20]
    readings = read_table_rows(tables, "meter_readings")
    modified_rows = [
        (
            row | {"appliances": 9000.0}
            if row["reading_id"] == target_reading["reading_id"]
            else row
        )
        for row in readings
    ]
    write_table(
        tmp_path, "meter_readings", [tuple(row.values()) for row in modified_rows]
    )
    short_schedule = Schedule(cycles=1, batch_size=8)
    before_df, after_df = (
        energy_forecasts.energy_rnn_forecast(
            spark, str(data_dir), schedule=short_schedule
        )
        for data_dir in (tables, tmp_path)
    )
    changed_df = before_df.join(after_df, ["meter_id", "position"]).where(
        F.abs(before_df["predicted"] - after_df["predicted"]) > 1e-6
    )
    assert tuple(
        changed_df.selectExpr("collect_set(meter_id)", "min(position)").first()
    ) == ([target_reading["meter_id"]], 31)


def test_lstm_training_carries_state_across_all_slices_in_lane(spark, tmp_path):
    """With a zero learning rate and no dropout, training loss matches a single forward pass over 300-slice lanes."""
    values = np.sin(np.arange(22_500) / 40) * 50 + 80
    start = datetime.datetime(2016, 3, 1)
    readings = [
        (i, 1, start + datetime.timedelta(minutes=i), value, 0.0)
        for i, value in enumerate(values)
    ]
    write_table(tmp_path, "meter_readings", readings)
    schedule = Schedule(cycles=1, batch_size=8)
    energy_forecasts.energy_lstm_delay_fit(
        spark, str(tmp_path), f"{tmp_path}/out", Adagrad(0.0), schedule, dropout_rate=0
    )
    scaled = (values - values.mean()) / values.std()
    network = energy_forecasts.DELAY_NETWORK
    single_pass_outputs = network.predict(
        network.initial_weights(schedule.seed), scaled.reshape(5, -1, 1)
    ).ravel()
    (epoch,) = json.loads((tmp_path / "out/training.json").read_text())["history"]
    assert epoch["total_loss"] == pytest.approx(
        ((single_pass_outputs - np.roll(scaled, 1)) ** 2).sum(), rel=1e-7
    )


def test_training_write_count_does_not_grow_with_lane_length(spark, monkeypatch):
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda *args: written_dfs.append(args[1]) or original_init(*args),
    )

    def count_writes(length: int) -> int:
        written_dfs.clear()
        lane_df = spark.range(length).selectExpr(
            "1 meter_id", "0 lane", "id position", "sin(id) value", "cos(id) target"
        )
        energy_forecasts._fit_lanes(
            lane_df,
            energy_forecasts.DELAY_NETWORK,
            Adagrad(0.1),
            Schedule(1, batch_size=32),
        )
        return len(written_dfs)

    assert count_writes(4500) == count_writes(45_000)


def test_restored_forecaster_matches_trained_forecaster(spark, tables, tmp_path):
    trained_df = energy_forecasts.energy_mlp_forecast(
        spark, tables, str(tmp_path), schedule=Schedule(1, batch_size=50)
    )
    restored_df = energy_forecasts.walk_forward_backtest(
        spark, tables, model_dir=f"{tmp_path}/model"
    )
    assert_rows_equal(restored_df, collect_rows(trained_df.drop("one_step")))


def test_lanes_are_aggregated_once_across_epochs(spark, monkeypatch):
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda *args: written_dfs.append(args[1]) or original_init(*args),
    )
    lane_df = spark.range(1500).selectExpr(
        "1 meter_id", "0 lane", "id position", "sin(id) value", "cos(id) target"
    )
    energy_forecasts._fit_lanes(
        lane_df,
        energy_forecasts.DELAY_NETWORK,
        Adagrad(0.1),
        Schedule(2, batch_size=32),
    )
    assert sum("collect_list" in get_physical_plan(df) for df in written_dfs) == 1


@pytest.mark.parametrize("times", [1, 3, 40])
def test_inference_only_lstm_matches_network_forward_pass(times):
    rng = np.random.default_rng(0)
    network = energy_forecasts.DELAY_NETWORK
    weights = {
        name: rng.normal(tensor)
        for name, tensor in to_float64(network.initial_weights(0)).items()
    }
    inputs = rng.normal(size=(5, times, 1))
    state = rng.normal(size=(5, 32))
    outputs, final_state = energy_forecasts.DelayRecallLSTM(weights).run(inputs, state)
    context = ForwardContext(
        weights, state=dict(enumerate(np.hsplit(state, 4), start=1))
    )
    assert outputs == pytest.approx(
        network.forward(inputs, context)[0][:, :, 0], abs=1e-12
    )
    assert final_state == pytest.approx(
        np.hstack(list(context.state.values())), abs=1e-12
    )


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_lstm_layer_exactly_matches_unrolled_cell(precision):
    rng, results = np.random.default_rng(0), []
    weights = {
        name: rng.normal(size=shape).astype(precision)
        for name, shape in LSTM(1, 3, 4).shapes.items()
    }
    x, dy, state = (
        rng.normal(size=shape).astype(precision)
        for shape in [(7, 15, 3), (7, 15, 4), (7, 8)]
    )
    for layer in (LSTM(1, 3, 4), Recurrent(1, 3, 4, lstm_cell)):
        context = ForwardContext(weights, state={1: state})
        gradients = {}
        output, backward = layer(x, context)
        results.append(
            [output, context.state[1], backward(dy, gradients), *gradients.values()]
        )
    assert all(map(np.array_equal, *results))

"""Train and backtest forecasting models on meter time series. Each network is shared across all meters."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
)

from lagline.functions.arrays import pad_array
from lagline.functions.batched import make_batch_udf
from lagline.functions.calendar import CALENDAR_FIELD_SIZES, calendar_indices
from lagline.functions.losses import mean_squared_error, squared_distance
from lagline.functions.values import is_finite
from lagline.models.linear import fit_lines
from lagline.models.networks import (
    Dense,
    Network,
    Weights,
    dense_network,
    dropout,
    to_float64,
    relu,
)
from lagline.models.objectives import (
    mean_squares,
    truncated_bptt_objective,
    summed_squares,
    supervised_objective,
)
from lagline.models.optimizers import Adagrad, Adam, GradientDescent, ModelState
from lagline.models.recurrent import LSTM, Recurrent, relu_cell, run_lstm_stack
from lagline.models.training import (
    TrainingDataset,
    Fit,
    Schedule,
    log_epoch,
    fit,
    train_cycle,
)
from lagline.operators.framing import (
    assign_lanes,
    collect_blocks,
    collect_tail,
    lag_column_names,
    build_sequence_chunks,
)
from lagline.operators.ordering import Shift, number_rows
from lagline.operators.recurrence import (
    compute_entry_states,
    pair_adjacent_chunks,
    unroll,
)
from lagline.operators.relational import join_statistics
from lagline.operators.scaling import ColumnScaler, fit_scaling
from lagline.operators.splits import split_by_position, split_by_tail, train_count
from lagline.plans.energy_series import (
    CHUNK_LENGTH,
    LAGS,
    LANES,
    METER_KEYS,
    READING_INTERVAL_MINUTES,
    READING_ORDERING,
    SLICE_LENGTH,
    WINDOW_INPUTS,
    WINDOW_TARGETS,
    select_valid_readings,
    build_lag_table,
    lag_table_name,
    read_series,
    standardize_lags,
)
from lagline.session import shuffle_partitions
from lagline.sources.checkpoints import load_latest_weights
from lagline.sources.exports import ModelExport
from lagline.sources.tables import read_table
from lagline.workspace import JobOutput, materialize, scratch_scope

ENERGY_SCALER = ColumnScaler("energy", keep_constant=True)
LANE_KEYS = ["meter_id", "lane"]
HOLDOUT_ROWS = 50
WINDOWS_PER_SEQUENCE = 20
LSTM_LAYERS, LSTM_UNITS = 4, 4
# Lanes are split into chunks of this many rows for training.
LANE_CHUNK_ROWS = 32 * SLICE_LENGTH

LAG_LAYERS = [sum(CALENDAR_FIELD_SIZES) + LAGS, 30, 30, 20, 1]
LAG_NETWORK = dense_network(LAG_LAYERS, relu)
NEXT_VALUE_NETWORK = Network(Recurrent(1, 1, 150, relu_cell), Dense(2, 150, 1))
WINDOW_NETWORK = Network(
    Recurrent(1, WINDOW_INPUTS, 100, relu_cell), Dense(2, 100, WINDOW_TARGETS)
)


def build_delay_network(dropout_rate: float) -> Network:
    input_sizes = [1] + [LSTM_UNITS] * (LSTM_LAYERS - 1)
    layers = [
        LSTM(index, input_size, LSTM_UNITS)
        for index, input_size in enumerate(input_sizes, start=1)
    ]
    return Network(
        *[[layer, dropout(dropout_rate)] for layer in layers],
        Dense(LSTM_LAYERS + 1, LSTM_UNITS, 1),
    )


DELAY_NETWORK = build_delay_network(0.5)


def expand_inputs(compact: np.ndarray) -> np.ndarray:
    """One-hot encode the five calendar indices and append the lags. Runs inside the task to keep Spark rows small."""
    num_fields = len(CALENDAR_FIELD_SIZES)
    one_hot = np.zeros((len(compact), sum(CALENDAR_FIELD_SIZES)))
    np.put_along_axis(
        one_hot,
        compact[:, :num_fields].astype(int)
        + np.cumsum((0, *CALENDAR_FIELD_SIZES[:-1])),
        1,
        axis=1,
    )
    return np.hstack([one_hot, compact[:, num_fields:]])


@dataclass(frozen=True)
class AutoregressiveForecaster:
    """Lag network that replaces the ``fed_back`` most recent lags with its own previous predictions."""

    weights: Weights
    fed_back: int = 2

    def start(self, first_inputs):
        return first_inputs[:, -LAGS:][:, : self.fed_back]

    def run(self, inputs, state):
        outputs = []
        for step_inputs in inputs.swapaxes(0, 1):
            features = expand_inputs(step_inputs)
            features[:, -LAGS:][:, : self.fed_back] = state
            outputs.append(LAG_NETWORK.predict(self.weights, features))
            state = np.hstack([outputs[-1], state[:, :-1]])
        return np.hstack(outputs), state


@dataclass(frozen=True)
class DelayRecallLSTM:
    """Stacked LSTM whose per-layer states are concatenated into one state vector."""

    weights: Weights

    def start(self, first_inputs):
        return np.zeros((len(first_inputs), LSTM_LAYERS * 2 * LSTM_UNITS))

    def run(self, inputs, state):
        hidden, state = run_lstm_stack(self.weights, LSTM_LAYERS, inputs, state)
        w, b = (self.weights[f"{name}{LSTM_LAYERS + 1}"] for name in "wb")
        return hidden @ w[:, 0] + b, state


def energy_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of energy on temperature to each meter's first 80% of readings and test on the rest.

    The coefficients and both errors are null for meters with fewer than two distinct training temperatures.
    """
    readings_df = read_table(spark, data_dir, "meter_readings").where(
        is_finite("appliances") & is_finite("temperature")
    )
    numbered_df = number_rows(readings_df, READING_ORDERING)
    return fit_lines(
        numbered_df,
        METER_KEYS,
        x="temperature",
        y="appliances",
        is_train=split_by_position() == "train",
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, fed_back: int = 2, model_dir: str | None = None
) -> DataFrame:
    """Backtest the saved ``energy_mlp`` on every meter's test rows, feeding its predictions back as lags.

    The ``fed_back`` most recent lags of each row are the model's own predictions, which shows how errors accumulate
    when the latest readings have not arrived yet. Values are in watt-hours, and ``mse`` is per meter. Weights are
    loaded from ``model_dir`` (a training job's ``model`` directory) if given, otherwise from ``data_dir``.
    """
    (weights,) = load_latest_weights(spark, data_dir, "energy_mlp", model_dir=model_dir)
    examples_df, stats_df = _build_lag_examples(
        materialize(build_lag_table(read_table(spark, data_dir, "meter_readings")))
    )
    return _backtest(
        examples_df.where("split = 'test'"),
        stats_df,
        AutoregressiveForecaster(weights, fed_back),
    )


def energy_mlp_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = Adam(0.001),
    schedule: Schedule = Schedule(cycles=3, batch_size=50, min_batches=400),
) -> DataFrame:
    """Train a feed-forward forecaster on calendar and lag features, and backtest it autoregressively.

    Reuses the lag table in ``output_dir`` if ``energy_lag_table`` or an earlier run already wrote it.
    """
    output = JobOutput(spark, output_dir, "energy_mlp_forecast")
    lag_df = output.load(lag_table_name())
    if lag_df is None:
        lag_df = output.save(
            lag_table_name(),
            build_lag_table(read_table(spark, data_dir, "meter_readings")),
        )
    examples_df, stats_df = _build_lag_examples(lag_df)
    fit_result = _fit_lag_network(examples_df, optimizer, schedule)
    _export_lag_network(fit_result, examples_df, stats_df, output)

    weights = fit_result.weights
    predict_udf = make_batch_udf(
        lambda compact: LAG_NETWORK.predict(weights, expand_inputs(compact))[:, 0],
        "double",
    )
    test_df = examples_df.where("split = 'test'").withColumn(
        "one_step", predict_udf("inputs")
    )
    results_df = _backtest(
        test_df, stats_df, AutoregressiveForecaster(weights), also_scaled=["one_step"]
    )
    output.report(
        "test", mse=results_df.agg(mean_squared_error("actual", "predicted")).first()[0]
    )
    return results_df


def energy_forecast_ahead(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 5,
    optimizer: GradientDescent = Adam(0.001),
    schedule: Schedule = Schedule(cycles=3, batch_size=50, min_batches=400),
) -> DataFrame:
    """Train and export the feed-forward forecaster, then use the export to forecast from every later reading.

    Trains on the first 80% of each meter's rows. :func:`forecast_from_export` scores the rest as new readings.
    """
    output = JobOutput(spark, output_dir, "energy_forecast_ahead")
    readings_df = read_table(spark, data_dir, "meter_readings")
    with scratch_scope(spark):
        examples_df, stats_df = _build_lag_examples(
            materialize(build_lag_table(readings_df))
        )
        _export_lag_network(
            _fit_lag_network(examples_df, optimizer, schedule),
            examples_df,
            stats_df,
            output,
        )
    return forecast_from_export(output.path("model"), readings_df, horizon)


def forecast_from_export(
    model_dir: str, readings_df: DataFrame, horizon: int
) -> DataFrame:
    """Forecast 1 to ``horizon`` ten-minute steps ahead from each raw reading after the model's training cutoff.

    Inference only: the network and each meter's scaling statistics and training cutoff are loaded from ``model_dir``.
    A reading needs six preceding readings, and its meter must be known to the model. Forecasting is recursive: each
    step uses the earlier steps' forecasts as its most recent lags, so no future values leak in. ``predicted`` is in
    watt-hours, and ``actual`` is the series value that many readings later, or null if there is none yet.
    """
    _, layer_sizes, weights, stats_df = ModelExport.load(
        readings_df.sparkSession, model_dir
    )
    network = dense_network(layer_sizes, relu)
    lag_cols = lag_column_names("prev_energy", LAGS)
    steps = range(1, horizon + 1)
    lag_shifts = {
        name: Shift("energy", -offset) for offset, name in enumerate(lag_cols)
    }
    lead_shifts = {f"actual{step}": Shift("energy", step) for step in steps}

    def forecast(
        calendar_features: np.ndarray,
        lags: np.ndarray,
        means: np.ndarray,
        stddevs: np.ndarray,
    ) -> np.ndarray:
        stddevs = np.where(stddevs > 0, stddevs, 1)
        forecasts = []
        for step_calendar in calendar_features.swapaxes(0, 1):
            inputs = expand_inputs(
                np.hstack([step_calendar, (lags - means[:, 1:]) / stddevs[:, 1:]])
            )
            forecasts.append(
                network.predict(weights, inputs) * stddevs[:, :1] + means[:, :1]
            )
            lags = np.hstack([forecasts[-1], lags[:, :-1]])
        return np.hstack(forecasts)

    ts_cols = {
        f"ts{step}": expr(f"ts + INTERVAL {READING_INTERVAL_MINUTES * step} MINUTES")
        for step in steps
    }
    stat_cols = [
        array(*[f"{name}_{stat}" for name in ("energy", *lag_cols)])
        for stat in ("mean", "deviation")
    ]
    calendar_col = array(
        *[array(*calendar_indices(ts_col)) for ts_col in ts_cols]
    ).cast("array<array<int>>")
    forecast_col = make_batch_udf(forecast, "array<double>", forbid_nan=True)(
        calendar_col, array(*lag_cols), *stat_cols
    )
    return (
        number_rows(
            select_valid_readings(readings_df),
            READING_ORDERING,
            lag_shifts | lead_shifts,
        )
        .join(stats_df, METER_KEYS)
        .where(f"position >= {LAGS - 1} AND (ts, reading_id) > trained_until")
        .withColumns(ts_cols)
        .select("*", posexplode(forecast_col).alias("ahead", "predicted"))
        .selectExpr(
            "reading_id",
            "ahead + 1 AS horizon",
            "meter_id",
            f"array({', '.join(ts_cols)})[ahead] AS forecast_ts",
            "predicted",
            f"array({', '.join(lead_shifts)})[ahead] AS actual",
        )
    )


def rnn_sequence_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every chunk of every series with the saved ``energy_rnn``, returning predictions and squared error.

    Inputs are not scaled, and the hidden state is reset to zero for each chunk.
    """
    (weights,) = load_latest_weights(spark, data_dir, "energy_rnn")
    predict_udf = make_batch_udf(
        lambda x: NEXT_VALUE_NETWORK.predict(weights, x[:, :, None])[:, :, 0],
        "array<double>",
        64,
    )
    chunks_df = build_sequence_chunks(
        read_series(spark, data_dir), METER_KEYS, "energy", CHUNK_LENGTH
    )
    return (
        chunks_df.repartition(shuffle_partitions(spark), "meter_id", "chunk_no")
        .withColumn("predicted", predict_udf("inputs"))
        .withColumn("sse", squared_distance("predicted", "targets"))
        .selectExpr(
            "meter_id", "chunk_no", "predicted", "sse", f"sse / {CHUNK_LENGTH} AS mse"
        )
    )


def energy_rnn_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = Adam(0.001),
    schedule: Schedule = Schedule(
        cycles=3, batch_size=8, min_batches=64, min_shard_rows=64
    ),
) -> DataFrame:
    """Train an RNN to forecast the next value, and test it on the last 50 values of each series.

    Returns one row per held-out reading, predicted from earlier readings only. Meters with too few readings for a
    training chunk plus the holdout are dropped. Writes the ``model`` and its ``training`` history.
    """
    output = JobOutput(spark, output_dir, "energy_rnn_forecast")
    sequence_spec = _WindowedSequences(
        NEXT_VALUE_NETWORK, windows=CHUNK_LENGTH, inputs=1, targets=1
    )
    forecasts_df = _forecast_tails(
        read_series(spark, data_dir),
        sequence_spec,
        HOLDOUT_ROWS + 1,
        optimizer,
        schedule,
        output,
    )
    return forecasts_df.selectExpr(
        "reading_id", "meter_id", "window_no AS position", "actual", "predicted"
    )


def energy_rnn_multistep_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = Adam(0.001),
    schedule: Schedule = Schedule(
        cycles=3, batch_size=16, min_batches=150, min_shard_rows=128
    ),
) -> DataFrame:
    """Train an RNN to forecast five values from the previous fifteen, and test it within each series' last 50 values.

    Returns one row per meter, window and ``horizon`` for the first twenty windows of the holdout. Writes the ``model``
    and its ``training`` history.
    """
    output = JobOutput(spark, output_dir, "energy_rnn_multistep_forecast")
    sequence_spec = _WindowedSequences(
        WINDOW_NETWORK, WINDOWS_PER_SEQUENCE, WINDOW_INPUTS, WINDOW_TARGETS
    )
    return _forecast_tails(
        read_series(spark, data_dir),
        sequence_spec,
        HOLDOUT_ROWS,
        optimizer,
        schedule,
        output,
    )


def energy_lstm_delay_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = Adagrad(0.3),
    schedule: Schedule = Schedule(
        cycles=3, batch_size=32, min_batches=5, max_batches=64, min_shard_rows=64
    ),
    dropout_rate: float = 0.5,
) -> DataFrame:
    """Train a stacked, stateful LSTM to output each standardized value one step later, and score every lane.

    The task has a known answer, so it verifies that state is carried between slices across the whole of each lane,
    in both training and inference. Constant series are skipped.
    Writes the ``model`` and its ``training`` history.
    """
    output = JobOutput(spark, output_dir, "energy_lstm_delay_fit")
    series_df = materialize(
        read_series(spark, data_dir, {"previous": Shift("energy", -1, wrap=True)}).drop(
            "ts"
        )
    )
    nonconstant_df = join_statistics(
        series_df, fit_scaling(series_df, METER_KEYS, ["energy"]), METER_KEYS
    ).where("energy_deviation > 0")
    scaled_df = nonconstant_df.withColumns(
        {"value": ENERGY_SCALER.zscore(), "target": ENERGY_SCALER.zscore("previous")}
    )
    lanes_df = assign_lanes(scaled_df, LANES, SLICE_LENGTH)
    weights = _fit_lanes(
        lanes_df, build_delay_network(dropout_rate), optimizer, schedule
    ).deliver(output, "energy_lstm")
    inputs_df = lanes_df.selectExpr(
        *LANE_KEYS, "position", "value AS inputs", "reading_id", "slice_no", "target"
    )
    predictions_df = unroll(inputs_df, LANE_KEYS, "inputs", DelayRecallLSTM(weights))
    return predictions_df.selectExpr(
        "reading_id", *LANE_KEYS, "slice_no", "target", "output AS predicted"
    )


def _fit_lanes(
    lanes_df: DataFrame,
    network: Network,
    optimizer: GradientDescent,
    schedule: Schedule,
) -> Fit:
    """Train on all lane chunks in parallel, recomputing each chunk's initial state every epoch.

    A lane therefore never has to fit in one task, and a long lane needs no more Spark jobs than a short one. Chunks are
    repeated if there are too few for the schedule's ``min_batches``; the epoch loss still counts every value once.
    """
    chunk_keys = [*LANE_KEYS, "stretch"]
    zero_state = array_repeat(lit(0.0), LSTM_LAYERS * 2 * LSTM_UNITS)
    grouped_df = lanes_df.groupBy(
        *LANE_KEYS, expr(f"position div {LANE_CHUNK_ROWS} AS stretch")
    ).agg(expr("sort_array(collect_list((position, value, target))) AS rows"))
    objective = truncated_bptt_objective(network, SLICE_LENGTH, schedule.batch_size)
    state = ModelState(network.initial_weights(schedule.seed))
    history = []
    with scratch_scope(lanes_df.sparkSession):
        chunks_df = materialize(
            grouped_df.selectExpr(
                *chunk_keys, "size(rows) AS length", "rows.value", "rows.target"
            )
        )
        max_chunk_index, num_values = chunks_df.agg(
            F.max("stretch"), F.sum("length")
        ).first()
        pairs_df = (
            pair_adjacent_chunks(chunks_df, LANE_KEYS, "value")
            if max_chunk_index
            else None
        )
        padded_df = chunks_df.withColumns(
            {name: pad_array(name, LANE_CHUNK_ROWS) for name in ("value", "target")}
        )
        for epoch in range(max(schedule.cycles, schedule.epochs) if num_values else 0):
            train_df = padded_df.withColumn("state", zero_state)
            if max_chunk_index:
                entry_states_df = compute_entry_states(
                    pairs_df,
                    LANE_KEYS,
                    "value",
                    DelayRecallLSTM(to_float64(state.weights)),
                    LANE_CHUNK_ROWS,
                )
                train_df = padded_df.join(
                    entry_states_df, chunk_keys, "left"
                ).withColumn("state", coalesce("state", zero_state))
            epoch_schedule = replace(schedule, cycles=1, epochs=1)
            dataset, total_loss = (
                TrainingDataset(
                    train_df,
                    chunk_keys,
                    ["length", "state", "value", "target"],
                    epoch_schedule,
                ),
                0.0,
            )
            with dataset.dealt() as get_cycle_data:
                for cycle in dataset.cycles():
                    state, losses = train_cycle(
                        dataset, get_cycle_data(cycle), objective, state, optimizer
                    )
                    total_loss += losses[-1]
            history.append(log_epoch(epoch, total_loss, num_values))
    return Fit.of(state, history)


def _fit_lag_network(
    rows: DataFrame, optimizer: GradientDescent, schedule: Schedule
) -> Fit:
    dataset = TrainingDataset(
        rows.where("split = 'train'"), ["reading_id"], ["inputs", "label"], schedule
    )
    objective = supervised_objective(LAG_NETWORK, mean_squares, expand_inputs)
    return fit(
        dataset, objective, LAG_NETWORK.initial_weights(schedule.seed), optimizer
    )


def _export_lag_network(
    fit_result: Fit, rows: DataFrame, stats_df: DataFrame, output: JobOutput
) -> None:
    """Write the ``training`` history and the ``model``, with each meter's scaling statistics and training cutoff."""
    cutoff_df = rows.where(col("position") == train_count() - 1).selectExpr(
        *METER_KEYS, "(ts, reading_id) AS trained_until"
    )
    output.report("training", history=fit_result.history)
    model = ModelExport(
        "energy_mlp",
        LAG_LAYERS,
        fit_result.weights,
        stats_df.join(cutoff_df, METER_KEYS),
    )
    model.save(output.path("model"), fit_result.updates)


def _build_lag_examples(lag_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the standardized rows with ``inputs`` (calendar indices and lags), and the per-meter statistics."""
    scaled_df, stats_df = standardize_lags(lag_df)
    calendar_col = array(*calendar_indices("ts")).cast("array<double>")
    return scaled_df.withColumn("inputs", concat(calendar_col, "lags")), stats_df


def _backtest(
    test_df: DataFrame,
    stats_df: DataFrame,
    model: AutoregressiveForecaster,
    also_scaled: Sequence[str] = (),
) -> DataFrame:
    """Run a walk-forward backtest, convert predictions back to watt-hours and add each meter's mean squared error."""
    test_position = (col("position") - train_count()).alias("position")
    inputs_df = test_df.select(
        "meter_id", test_position, "inputs", "reading_id", "energy", *also_scaled
    )
    predictions_df = unroll(inputs_df, METER_KEYS, "inputs", model)
    results_df = predictions_df.join(stats_df, METER_KEYS, "left").select(
        "reading_id",
        "meter_id",
        col("energy").alias("actual"),
        ENERGY_SCALER.from_zscore("output").alias("predicted"),
        *[ENERGY_SCALER.from_zscore(name).alias(name) for name in also_scaled],
    )
    results_df = materialize(results_df)
    mse_df = results_df.groupBy(*METER_KEYS).agg(
        mean_squared_error("actual", "predicted").alias("mse")
    )
    return join_statistics(results_df, mse_df, METER_KEYS).select(
        *results_df.columns, "mse"
    )


@dataclass(frozen=True)
class _WindowedSequences:
    """An RNN and its input layout: ``windows`` consecutive sliding windows, stored as the flat array they span."""

    network: Network
    windows: int
    inputs: int
    targets: int

    @property
    def span(self) -> int:
        return self.windows + self.inputs + self.targets - 1

    def cut(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(
            sliding_window_view(values, self.inputs + self.targets, axis=1),
            [self.inputs],
            axis=2,
        )

    def objective(self, weights, batch, rng):
        return supervised_objective(self.network, summed_squares)(
            weights, self.cut(*batch), rng
        )


def _forecast_tails(
    numbered_df: DataFrame,
    sequence_spec: _WindowedSequences,
    tail_length: int,
    optimizer: GradientDescent,
    schedule: Schedule,
    output: JobOutput,
) -> DataFrame:
    """Train on all but the holdout, then score one sequence per series, starting ``tail_length`` values from its end.

    Values are standardized per meter using only the training rows, to avoid leaking holdout data.
    """
    eligible_df = numbered_df.where(f"length >= {sequence_spec.span + HOLDOUT_ROWS}")
    series_df = materialize(eligible_df.drop("ts")).withColumn(
        "split", split_by_tail(HOLDOUT_ROWS)
    )
    stats_df = materialize(
        fit_scaling(series_df.where("split = 'train'"), METER_KEYS, ["energy"])
    )
    scaled_df = series_df.join(stats_df, METER_KEYS, "left").withColumn(
        "value", ENERGY_SCALER.zscore()
    )

    blocks_df = collect_blocks(
        scaled_df.where("split = 'train'"),
        METER_KEYS,
        ["value"],
        sequence_spec.span,
        sequence_spec.windows,
    )
    dataset = TrainingDataset(
        blocks_df.where(f"size(value) = {sequence_spec.span}"),
        [*METER_KEYS, "block"],
        ["value"],
        schedule,
    )
    fit_result = fit(
        dataset,
        sequence_spec.objective,
        sequence_spec.network.initial_weights(schedule.seed),
        optimizer,
    )
    weights = fit_result.deliver(output, "energy_rnn")

    def forecast(values: np.ndarray) -> np.ndarray:
        return sequence_spec.network.predict(weights, sequence_spec.cut(values)[0])

    predict_udf = make_batch_udf(forecast, "array<array<double>>", 64)
    target_index = f"window_no + {sequence_spec.inputs} + ahead"
    return (
        collect_tail(
            scaled_df, METER_KEYS, ["reading_id", "energy", "value"], tail_length
        )
        .join(stats_df, METER_KEYS, "left")
        .select(
            "*",
            posexplode(predict_udf(F.slice("value", 1, sequence_spec.span))).alias(
                "window_no", "outputs"
            ),
        )
        .selectExpr("*", "posexplode(outputs) AS (ahead, output)")
        .select(
            "meter_id",
            "window_no",
            expr("ahead + 1 AS horizon"),
            expr(f"reading_id[{target_index}] AS reading_id"),
            expr(f"energy[{target_index}] AS actual"),
            ENERGY_SCALER.from_zscore("output").alias("predicted"),
        )
    )

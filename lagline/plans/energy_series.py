"""Build training datasets from meter readings: lag tables, windows, chunks, scaling and train/test splits.

A meter's *series* is its finite energy values in time order. Rows are deduplicated, and gaps are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, hour, minute

from lagline.functions.calendar import calendar_vector, date_parts
from lagline.functions.draws import Draws
from lagline.functions.values import is_finite
from lagline.operators.framing import (
    collect_tail,
    add_lag_features,
    lag_column_names,
    build_lane_slices,
    build_sequence_chunks,
    build_sliding_windows,
    build_supervised_frame,
)
from lagline.operators.ordering import Ordering, Shift, number_rows
from lagline.operators.scaling import ColumnScaler, fit_scaling
from lagline.operators.smoothing import add_exponential_moving_average
from lagline.operators.splits import (
    TRAIN_FRACTION,
    split_randomly,
    split_by_position,
    train_count,
)
from lagline.sources.csv_files import check_header, read_csv
from lagline.sources.tables import SCHEMAS, read_table
from lagline.workspace import JobOutput, materialize

METER_KEYS = ["meter_id"]
READING_ORDERING = Ordering(("meter_id",), ("ts", "reading_id"))
LAGS = 7
READING_INTERVAL_MINUTES = 10
CHUNK_LENGTH = 50
WINDOW_INPUTS, WINDOW_TARGETS = 15, 5
LANES, SLICE_LENGTH = 5, 15


def select_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Select readings with a finite ``appliances`` value, renamed to ``energy``."""
    return readings_df.where(is_finite("appliances")).selectExpr(
        "reading_id", "meter_id", "ts", "appliances AS energy"
    )


def read_series(
    spark: SparkSession, data_dir: str, shifts: dict[str, Shift] | None = None
) -> DataFrame:
    """Read every meter's series and number its rows in time order."""
    return number_rows(
        select_valid_readings(read_table(spark, data_dir, "meter_readings")),
        READING_ORDERING,
        shifts,
    )


def build_lag_table(readings_df: DataFrame, lags: int = LAGS) -> DataFrame:
    """Return readings with calendar fields, lags (``prev_energy1`` etc.) and their position among the retained rows."""
    lag_cols = lag_column_names("prev_energy", lags)
    calendar_cols = date_parts("ts")
    return add_lag_features(
        select_valid_readings(readings_df), READING_ORDERING, "energy", lag_cols
    ).select(
        "reading_id",
        "meter_id",
        "ts",
        "energy",
        *[calendar_cols[part].alias(part) for part in ("month", "day", "weekday")],
        hour("ts").alias("hour"),
        minute("ts").alias("minutes"),
        *lag_cols,
        "position",
        "length",
    )


def lag_table_name(lags: int = LAGS) -> str:
    return f"energy_lags_{lags}"


def standardize_lags(lag_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized lag table by position and standardize it using each meter's training rows.

    Returns the rows with ``split``, ``label`` and the ``lags`` array, and the per-meter statistics.
    """
    lag_cols = lag_column_names("prev_energy", LAGS)
    split_df = lag_df.where(train_count() > 0).withColumn("split", split_by_position())
    stats_df = materialize(
        fit_scaling(
            split_df.where("split = 'train'"), METER_KEYS, ["energy", *lag_cols]
        )
    )
    scaled_df = split_df.join(stats_df, METER_KEYS, "left").select(
        "reading_id",
        "meter_id",
        "ts",
        "energy",
        "position",
        "length",
        "split",
        ColumnScaler("energy", keep_constant=True).zscore().alias("label"),
        array(
            *[ColumnScaler(name, keep_constant=True).zscore() for name in lag_cols]
        ).alias("lags"),
    )
    return scaled_df, stats_df


def energy_lag_table(
    spark: SparkSession, csv_path: str, output_dir: str | None = None, lags: int = LAGS
) -> DataFrame:
    """Read raw meter CSV files and save each reading with its calendar and lag features.

    ``prev_energy1`` is the most recent lag, and readings with incomplete lags are dropped. The table is written
    as ``energy_lags_<lags>`` so that ``energy_mlp_forecast`` can reuse it.
    """
    readings_df = read_csv(spark, csv_path, SCHEMAS["meter_readings"])
    check_header(spark, csv_path, readings_df.columns)
    output = JobOutput(spark, output_dir, "energy_lag_table")
    return output.save(
        lag_table_name(lags), build_lag_table(materialize(readings_df), lags)
    ).drop("position", "length")


def series_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled feature vectors for one-step forecasting: 80 one-hot calendar features and 7 standardized lags.

    The first 80% of each meter's rows form the training set. Means and standard deviations use only those rows, to
    avoid leaking test data. Meters without training rows are dropped.
    """
    scaled_df, _ = standardize_lags(
        materialize(build_lag_table(read_table(spark, data_dir, "meter_readings")))
    )
    return scaled_df.select(
        "reading_id",
        "meter_id",
        "split",
        "label",
        concat(calendar_vector("ts"), "lags").alias("features"),
    )


def series_supervised_frame(
    spark: SparkSession, data_dir: str, lags: int = 1, leads: int = 2
) -> DataFrame:
    """Build lag and lead columns for energy (``var1``) and temperature (``var2``), keeping only complete rows.

    Readings with missing values keep their position in the ordering, so lags and leads never silently skip over them.
    """
    readings_df = read_table(spark, data_dir, "meter_readings")
    return build_supervised_frame(
        readings_df, READING_ORDERING, ["appliances", "temperature"], lags, leads
    ).drop("ts")


def series_sliding_windows(
    spark: SparkSession,
    data_dir: str,
    inputs: int = WINDOW_INPUTS,
    targets: int = WINDOW_TARGETS,
) -> DataFrame:
    """Build sliding windows of input values, each paired with the target values that follow it."""
    windows_df = build_sliding_windows(
        read_series(spark, data_dir),
        METER_KEYS,
        "energy",
        inputs,
        targets,
        at_target=["ts"],
    )
    return windows_df.withColumnRenamed("ts", "target_ts")


def series_chunks(
    spark: SparkSession, data_dir: str, length: int = CHUNK_LENGTH, horizon: int = 1
) -> DataFrame:
    """Split each series into non-overlapping training sequences, with targets ``horizon`` steps ahead."""
    chunks_df = build_sequence_chunks(
        read_series(spark, data_dir),
        METER_KEYS,
        "energy",
        length,
        horizon,
        at_start=["ts"],
    )
    return chunks_df.withColumnRenamed("ts", "start_ts")


def series_tail_holdout(
    spark: SparkSession, data_dir: str, length: int = CHUNK_LENGTH, horizon: int = 1
) -> DataFrame:
    """Return the last ``length`` values of each series as a test sequence, with inputs lagged by ``horizon`` steps."""
    return collect_tail(
        read_series(spark, data_dir), METER_KEYS, ["ts", "energy"], length + horizon
    ).selectExpr(
        "meter_id",
        f"length - {length} AS train_values",
        f"ts[{horizon}] AS holdout_ts",
        f"slice(energy, 1, {length}) AS inputs",
        f"slice(energy, {1 + horizon}, {length}) AS targets",
    )


def series_delayed_targets(
    spark: SparkSession, data_dir: str, echo: int = 3, rotation: int = 1
) -> DataFrame:
    """Build targets that test a model's memory: a zero-filled lag and a circular shift of the series."""
    shifts = {
        "echo": Shift("energy", -echo),
        "circular": Shift("energy", -rotation, wrap=True),
    }
    delayed_df = read_series(spark, data_dir, shifts).fillna({"echo": 0.0})
    return delayed_df.select(
        "reading_id", "meter_id", "position", "energy", "echo", "circular"
    )


def series_lanes(
    spark: SparkSession,
    data_dir: str,
    lanes: int = LANES,
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Split each series into parallel lanes of consecutive slices, for models that carry state between batches."""
    return build_lane_slices(
        read_series(spark, data_dir), METER_KEYS, "energy", lanes, slice_length
    )


def series_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply z-score and min-max scaling and their inverse transforms to each value. Writes ``statistics`` for reuse.

    Statistics are computed per meter. A constant series has zero variance and range, so its results are null.
    """
    readings_df = select_valid_readings(
        read_table(spark, data_dir, "meter_readings")
    ).dropDuplicates(["reading_id"])
    stats_df = JobOutput(spark, output_dir, "series_scaling").save(
        "statistics", fit_scaling(readings_df, METER_KEYS, ["energy"])
    )
    scaler = ColumnScaler("energy")
    scaled_df = readings_df.join(stats_df, METER_KEYS, "left").withColumns(
        {"zscore": scaler.zscore(), "minmax": scaler.minmax()}
    )
    return scaled_df.select(
        "reading_id",
        "meter_id",
        "zscore",
        "minmax",
        scaler.from_zscore("zscore").alias("from_zscore"),
        scaler.from_minmax("minmax").alias("from_minmax"),
    )


def series_splits(
    spark: SparkSession, data_dir: str, share: float = TRAIN_FRACTION, seed: int = 0
) -> DataFrame:
    """Assign each reading to train or test using both a chronological split and a random split."""
    return read_series(spark, data_dir).select(
        "reading_id",
        "meter_id",
        split_by_position(share).alias("by_position"),
        split_randomly(Draws(seed, "reading_id"), share).alias("by_chance"),
    )


def series_moving_average(
    spark: SparkSession, data_dir: str, decay: float = 0.96
) -> DataFrame:
    """Compute the exponential moving average of each series over its full history, initialized to 0."""
    smoothed_df = add_exponential_moving_average(
        materialize(read_series(spark, data_dir)),
        METER_KEYS,
        {"smoothed": ("energy", 0.0)},
        decay,
    )
    return smoothed_df.select("reading_id", "meter_id", "energy", "smoothed")

"""Experiment tracking: run settings, progress logs, learning curves and checkpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, max_by

from lagline.operators.bootstrap import bootstrap_means
from lagline.operators.logs import (
    LOG_COLUMNS,
    parse_calls,
    parse_log_lines,
    parse_logs,
    pivot_calls,
)
from lagline.operators.ordering import Ordering, number_rows
from lagline.operators.relational import join_statistics
from lagline.sources.checkpoints import CheckpointStore
from lagline.sources.run_folders import (
    CALLS_FILE,
    LOG_FILE,
    LOG_LINE_ORDERING,
    SETTINGS_FILE,
    parse_settings,
    read_run_folders,
    write_run_logs,
)
from lagline.sources.tables import read_table
from lagline.workspace import JobOutput, materialize

DIAGNOSTIC_METRICS = ("AverageReturn", "StdReturn", "EpLenMean", "Loss")
RUN_ORDERING = Ordering(("experiment",), ("run_id", "run"))


def run_params_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's settings into typed columns, with a flag for whether the file is valid JSON.

    A setting that is missing or has the wrong JSON type becomes null without affecting the other columns.
    """
    files_df = _filter_by_file_name(
        read_table(spark, data_dir, "run_files"), SETTINGS_FILE
    )
    return files_df.select(
        "run_id", parse_settings("content").alias("settings")
    ).select("run_id", "settings.*")


def experiment_log_scan(
    spark: SparkSession,
    roots: str | Sequence[str],
    output_dir: str | None = None,
    legends: Sequence[str] | None = None,
) -> DataFrame:
    """Return all log lines under ``roots``, with each run's condition and its index in the experiment (``unit``).

    ``legends`` gives each root a label that overrides its runs' ``exp_name``. Runs with missing or malformed
    settings are written to ``settings_problems``.
    """
    output = JobOutput(spark, output_dir, "experiment_log_scan")
    logs_df, lines_df = _read_experiment_logs(spark, roots, legends)
    problem_expr = "CASE WHEN valid IS NULL THEN 'missing' WHEN NOT valid THEN 'broken' END AS problem"
    output.set_aside(
        "settings_problems",
        logs_df.selectExpr("folder", "run_id", problem_expr).where(
            "problem IS NOT NULL"
        ),
    )
    run_indices_df = number_rows(
        logs_df.select("experiment", "run_id", "run"), RUN_ORDERING
    ).selectExpr("run", "position AS unit")
    return join_statistics(
        lines_df, logs_df.join(run_indices_df, "run"), ["run"]
    ).select(
        "run_id",
        "line_no",
        "experiment",
        "unit",
        "condition_name",
        *[name for name, _ in LOG_COLUMNS.values()],
    )


def compare_experiments(
    spark: SparkSession,
    roots: str | Sequence[str],
    legends: Sequence[str] | None = None,
    metrics: Sequence[str] = ("AverageReturn",),
) -> DataFrame:
    """Compute the mean across runs and a 68% confidence interval per ``legend``, metric and iteration.

    Logs are discovered recursively under ``roots``, and ``metrics`` must match their header names. If given,
    ``legends`` must have one label per root; otherwise each run is labeled by its ``exp_name``.
    """
    logs_df, lines_df = _read_experiment_logs(spark, roots, legends)
    # Identify a run by its last two path components so the intervals do not depend on the location of the roots.
    return compute_metric_curves(
        lines_df.join(logs_df, "run"), metrics, "substring_index(run, '/', -2)"
    ).selectExpr(
        "condition_name AS legend",
        "metric",
        "iteration",
        "runs",
        "mean AS mean_value",
        "band_low",
        "band_high",
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return per condition and iteration from ``run_files``, with a 68% bootstrap confidence interval.

    A condition is a run's ``exp_name``, falling back to its experiment. The interval shows how much the mean
    varies with the random seeds.
    """
    curves_df = run_metric_curves(spark, data_dir, ["AverageReturn"])
    return curves_df.drop("metric").withColumnRenamed("mean", "mean_return")


def run_metric_curves(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = DIAGNOSTIC_METRICS
) -> DataFrame:
    """Compute several metric curves with confidence intervals in one pass, to diagnose differences in learning speed."""
    files_df = read_table(spark, data_dir, "run_files").selectExpr(
        "*", "run_id AS run", "string(NULL) AS legend"
    )
    return compute_metric_curves(parse_logs(_logs_with_conditions(files_df)), metrics)


def compute_metric_curves(
    lines_df: DataFrame, metrics: Sequence[str], run_key_expr: str = "run"
) -> DataFrame:
    """Compute the mean across runs and its confidence interval per condition, iteration and metric.

    Duplicate iterations in a run keep the last logged value. ``run_key_expr`` is a SQL expression for the key that
    determines how a run is drawn in the bootstrap resamples.
    """
    if unknown_metrics := set(metrics) - set(LOG_COLUMNS):
        raise ValueError(
            f"Unknown metrics {sorted(unknown_metrics)}; choose from {list(LOG_COLUMNS)}"
        )
    group_keys = ["condition_name", "iteration", "metric"]
    stack_args = ", ".join(
        f"'{metric}', double({LOG_COLUMNS[metric][0]})" for metric in metrics
    )
    metrics_df = (
        lines_df.selectExpr(
            "condition_name",
            "iteration",
            "run",
            "line_no",
            f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
        )
        .dropna()
        .groupBy(*group_keys, "run")
        .agg(max_by("value", "line_no").alias("value"))
    )
    keyed_df = materialize(metrics_df.withColumn("run", expr(run_key_expr)))
    return bootstrap_means(keyed_df, group_keys, "run", "value").withColumnRenamed(
        "members", "runs"
    )


def metrics_log_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each run's metric calls into log lines. Writes ``runs/<run_id>/log.txt`` and ``rejected_calls``.

    The first iteration defines a run's schema. Keys introduced later and duplicate keys are counted and rejected,
    and missing keys produce an empty field.
    """
    output = JobOutput(spark, output_dir, "metrics_log_write")
    lines_df, rejected_df = pivot_calls(
        parse_calls(
            _filter_by_file_name(read_table(spark, data_dir, "run_files"), CALLS_FILE)
        )
    )
    write_run_logs(lines_df, output.path("runs"))
    output.set_aside("rejected_calls", rejected_df)
    return lines_df


def checkpoint_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all of ``model_weights`` to a checkpoint store, and restore every model's latest checkpoint from it.

    Saving an existing step overwrites it, and a partially written checkpoint is never restored.
    """
    store = CheckpointStore(
        spark, JobOutput(spark, output_dir, "checkpoint_restore").path("checkpoints")
    )
    store.save(read_table(spark, data_dir, "model_weights"))
    return store.latest().select(
        "model_name", "tensor", "train_step", "checkpoints", "shape", "weights"
    )


def _read_experiment_logs(
    spark: SparkSession, roots: str | Sequence[str], legends: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Return the log metadata, including each run's condition, and the parsed log lines."""
    files_df, lines_df = read_run_folders(
        spark, [roots] if isinstance(roots, str) else roots, legends
    )
    return materialize(
        _logs_with_conditions(files_df).drop("content")
    ), parse_log_lines(lines_df, LOG_LINE_ORDERING)


def _filter_by_file_name(files: DataFrame, name: str) -> DataFrame:
    return files.where(col("file_name") == name)


def _logs_with_conditions(files: DataFrame) -> DataFrame:
    """Return each log with its ``condition_name`` and a ``valid`` flag for its settings (null if there are none)."""
    settings_df = _filter_by_file_name(files, SETTINGS_FILE).withColumn(
        "settings", parse_settings("content", ["exp_name"])
    )
    logs_df = _filter_by_file_name(files, LOG_FILE).join(
        settings_df.select("run", "settings.*"), "run", "left"
    )
    return logs_df.select(
        *files.columns,
        "valid",
        coalesce("legend", "exp_name", "experiment").alias("condition_name"),
    )

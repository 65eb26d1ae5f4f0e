"""Run a job from the command line: ``python -m lagline <job> <input> [options]``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lagline.plans import (
    action_values,
    console_games,
    demonstrations,
    digits,
    energy_forecasts,
    energy_series,
    experiments,
    imitation,
    policy_runs,
    retail_diagnostics,
    retail_exports,
    retail_features,
    retail_forecasts,
)
from lagline.session import create_session
from lagline.sources.checkpoints import load_latest_weights
from lagline.sources.tables import read_table_stream
from lagline.streaming import jobs as live
from lagline.workspace import JobOutput, scratch_scope

_BATCH_MODULES = (
    retail_features,
    retail_forecasts,
    retail_exports,
    retail_diagnostics,
    energy_series,
    energy_forecasts,
    policy_runs,
    action_values,
    console_games,
    demonstrations,
    imitation,
    digits,
    experiments,
)

# Batch jobs are the public functions in these modules that take ``spark`` first and return a DataFrame.
BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in _BATCH_MODULES
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(func).parameters), None) == "spark"
    and inspect.signature(func).return_annotation is DataFrame
}

# Maps each streaming job name to its function and source table.
STREAM_JOBS = {
    "stream_item_means": (live.stream_item_means, "daily_sales"),
    "stream_lag_features": (live.stream_lag_features, "meter_readings"),
    "stream_episodes": (live.stream_episodes, "policy_steps"),
    "stream_policy_scoring": (live.stream_policy_scoring, "policy_steps"),
    "stream_transitions": (live.stream_transitions, "game_steps"),
    "stream_stacked_transitions": (live.stream_stacked_transitions, "game_steps"),
    "stream_reward_monitor": (live.stream_reward_monitor, "game_steps"),
    "stream_replay_store": (live.stream_replay_store, "game_steps"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lagline").setLevel(logging.INFO)
    spark = spark or create_session(args.master)
    output = JobOutput(spark, args.output, args.job)
    settings = dict(args.set)
    if args.job in STREAM_JOBS:
        job, table = STREAM_JOBS[args.job]
        if "weights" in settings:
            (settings["weights"],) = load_latest_weights(
                spark, settings["weights"], "policy_discrete"
            )
        stream = job(
            read_table_stream(spark, args.input, table), output.folder, **settings
        )
        if args.follow:
            stream.start().awaitTermination()
        result_df = stream.catch_up()
    else:
        job = BATCH_JOBS[args.job]
        if "output_dir" in inspect.signature(job).parameters:
            settings["output_dir"] = output.folder
        source = (
            _parse_literal(args.input) if args.input.startswith("[") else args.input
        )
        with scratch_scope(spark):
            result_df = output.save("result", job(spark, source, **settings))
    result_df.show(args.show, truncate=40)


def add_settings_argument(parser: argparse.ArgumentParser) -> None:
    """Add the repeatable ``--set`` option for passing job parameters."""
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )


def _build_parser() -> argparse.ArgumentParser:
    jobs = BATCH_JOBS | {name: job for name, (job, _) in STREAM_JOBS.items()}
    jobs_help = "\n".join(
        f"  {name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="lagline",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "input",
        help="the data folder, or for a streaming job the folder that files arrive in",
    )
    parser.add_argument(
        "--output",
        help="where to deliver; by default a new folder under spark.checkpoint.dir",
    )
    add_settings_argument(parser)
    parser.add_argument(
        "--follow",
        action="store_true",
        help="keep a streaming job running once it has caught up",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=10, help="how many result rows to print"
    )
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, _parse_literal(value)


def _parse_literal(text: str) -> object:
    """Parse a Python literal such as ``0.9`` or ``['a', 'b']``, falling back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text

"""Segment logged agent steps into episodes, lives and games.

Steps have ``run_id``, ``step``, ``reward`` and ``done``. Repeated steps are deduplicated, and gaps are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lagline.operators.ordering import (
    Ordering,
    Shift,
    partition_by_span,
    number_rows,
    add_running_aggregates,
    assign_segments,
)
from lagline.workspace import materialize

RUN = ["run_id"]
STEP = ["run_id", "step"]
EPISODE = ["run_id", "episode"]
STEP_ORDERING = Ordering(("run_id",), ("step",))
GAME_ORDERING = Ordering(("run_id",), ("game",), has_copies=False)
MAX_EPISODE_STEPS = 200
RECENT_GAMES = 100
GAMES_PER_BLOCK = 2048


def label_episodes(steps: DataFrame, cap: int = MAX_EPISODE_STEPS) -> DataFrame:
    """Add ``episode``, the step index ``t`` within it, and ``ending`` on its last row: done, or cap if truncated."""
    return assign_segments(steps, STEP_ORDERING, col("done"), cap).selectExpr(
        *steps.columns,
        "segment AS episode",
        "int(t) AS t",
        f"CASE WHEN done THEN 'done' WHEN t = {cap - 1} THEN 'cap' END AS ending",
    )


def summarize_episodes(
    labelled_steps: DataFrame, collect_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per capped episode, with ``collect_cols`` collected into arrays in step order.

    ``ending`` is null for a final episode that is still in progress.
    """
    agg_exprs = [
        "min(step) AS first_step",
        "max(step) AS last_step",
        "int(count(*)) AS n_steps",
        "sum(reward) AS total_reward",
        "max(if(ending IS NULL, NULL, done)) AS ending",
    ]
    collect_exprs = (
        [f"sort_array(collect_list(struct(t, {', '.join(collect_cols)}))) AS _rows"]
        if collect_cols
        else []
    )
    summary = labelled_steps.groupBy("run_id", "episode").agg(
        *map(expr, agg_exprs + collect_exprs)
    )
    arrays = {name: col(f"_rows.{name}") for name in collect_cols}
    ending = expr("CASE ending WHEN true THEN 'done' WHEN false THEN 'cap' END")
    return summary.withColumns({"ending": ending, **arrays}).drop("_rows")


def label_lives(steps: DataFrame) -> DataFrame:
    """Label each life as an ``episode`` that ends at game over, or when ``lives`` decreases but stays above 0.

    Also adds ``t``, ``ends_episode`` and the ``previous_step`` of the same game, null at a game's start.
    """
    lag_shifts = {
        f"previous_{name}": Shift(name, -1) for name in ("step", "lives", "done")
    }
    lost_life = "NOT previous_done AND lives > 0 AND lives < previous_lives"
    flagged = number_rows(
        partition_by_span(steps, STEP_ORDERING), STEP_ORDERING, lag_shifts
    ).withColumn("ends_episode", expr(f"done OR coalesce({lost_life}, false)"))
    return assign_segments(flagged, STEP_ORDERING, col("ends_episode")).selectExpr(
        *steps.columns,
        "segment AS episode",
        "t",
        "ends_episode",
        "if(previous_done, NULL, previous_step) AS previous_step",
    )


def summarize_lives(labelled_steps: DataFrame) -> DataFrame:
    """Return one row per life, with its ``game`` and an ``ending`` of game_over, life_lost or open."""
    lives = labelled_steps.groupBy(*EPISODE).agg(
        F.min("step").alias("first_step"),
        count("*").alias("n_steps"),
        F.sum("reward").alias("total_reward"),
        expr(
            "CASE WHEN any(done) THEN 'game_over' WHEN any(ends_episode) THEN 'life_lost' ELSE 'open' END ending"
        ),
    )
    episode_ordering = Ordering(("run_id",), ("episode",), has_copies=False)
    ends_game = "int(ending = 'game_over')"
    with_game_counts = add_running_aggregates(
        materialize(lives), episode_ordering, sums={"ended": ends_game}
    )
    return with_game_counts.selectExpr(
        *EPISODE,
        f"ended - {ends_game} AS game",
        "first_step",
        "n_steps",
        "total_reward",
        "ending",
    )


def finished_games(steps: DataFrame) -> DataFrame:
    """Return the ``game`` number, ``end_step`` and ``game_return`` of each game that reached a done row."""
    with_game_counts = add_running_aggregates(
        steps.select("run_id", "step", "reward", "done"),
        STEP_ORDERING,
        sums={"ends": "int(done)"},
    )
    return (
        with_game_counts.groupBy("run_id", expr("ends - int(done)").alias("game"))
        .agg(
            expr("max(if(done, step, NULL)) AS end_step"),
            expr("sum(reward) AS game_return"),
        )
        .where("end_step IS NOT NULL")
    )


def add_rolling_mean_return(games: DataFrame, window: int = RECENT_GAMES) -> DataFrame:
    """Add ``recent_returns`` and their ``mean_return`` over each game and the preceding ``window - 1`` games.

    The window is partitioned by block, with each block's trailing games replicated into the next as overlap.
    """
    block_size = max(GAMES_PER_BLOCK, window)
    window_spec = (
        f"PARTITION BY run_id, _block ORDER BY game ROWS {window - 1} PRECEDING"
    )
    return (
        games.selectExpr(
            "*",
            f"explode(sequence(game div {block_size}, (game + {window - 1}) div {block_size})) AS _block",
        )
        .selectExpr(
            "*",
            f"collect_list(game_return) OVER ({window_spec}) AS recent_returns",
            f"avg(game_return) OVER ({window_spec}) AS mean_return",
        )
        .where(f"_block = game div {block_size}")
        .drop("_block")
    )


def best_mean(games: DataFrame, window: int = RECENT_GAMES) -> DataFrame:
    """Add the running maximum of ``mean_return``, ignoring the first ``window`` games."""
    return add_running_aggregates(
        games,
        GAME_ORDERING,
        maxima={"best_mean": f"if(game >= {window}, mean_return, NULL)"},
    )

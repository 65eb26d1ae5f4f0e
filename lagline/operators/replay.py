"""Transitions and fixed-capacity replay buffers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, transform

from lagline.functions.draws import Draws
from lagline.operators.episodes import RUN, STEP, STEP_ORDERING
from lagline.operators.frames import AGENT_STEPS, FRAME_SKIP
from lagline.operators.ordering import Shift, number_rows, add_running_aggregates
from lagline.operators.relational import join_statistics
from lagline.workspace import materialize

REPLAY_CAPACITY = 50_000

# Returns whether a run stops at a row, given the agent timestep ``t`` and the console ``step`` before that row.
StopCondition = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class ReplayWindow:
    """Replay buffer size and training update schedule.

    Attributes:
        capacity: Buffer size in rows, including the current row, which is not yet a complete transition.
        warm_up: Updates start only after the agent timestep exceeds this value.
        update_every: Updates run when the agent timestep is a multiple of this value.
        batch_size: Distinct transitions sampled per update. The update is skipped if fewer are available.
    """

    capacity: int = REPLAY_CAPACITY
    warm_up: int = 50_000
    update_every: int = 4
    batch_size: int = 32


def step_limit(limit: int) -> StopCondition:
    return lambda t, step: step >= limit


def pair_with_next(steps_df: DataFrame, observation_col: str) -> DataFrame:
    """Number the steps of each run and add ``next_step`` and ``next_observation``, which are null on the last step."""
    lead_shifts = {
        "next_step": Shift("step", 1),
        "next_observation": Shift("observation", 1),
    }
    return number_rows(
        steps_df.withColumnRenamed(observation_col, "observation"),
        STEP_ORDERING,
        lead_shifts,
    )


def build_transitions(steps_df: DataFrame, observation_col: str) -> DataFrame:
    """Pair each step with the next observation, even across episode boundaries, and drop each run's last step."""
    return (
        pair_with_next(steps_df, observation_col)
        .where("next_step IS NOT NULL")
        .drop("position", "length")
    )


def retain_latest_rows(
    numbered_df: DataFrame, capacity: int = REPLAY_CAPACITY
) -> DataFrame:
    """Keep the latest ``capacity`` rows per run, adding each row's ``age`` and the retained count as ``stored``."""
    with_age_df = numbered_df.withColumns(
        {
            "age": expr("length - 1 - position"),
            "stored": expr(f"least(length, {capacity})"),
        }
    )
    return with_age_df.where(f"age < {capacity}").drop("position", "length")


def build_step_clock(
    agent_steps_df: DataFrame, is_usable: str, frame_skip: int = FRAME_SKIP
) -> DataFrame:
    """Compute each agent step's ``position``, timestep ``t``, ``usable`` flag and count of ``earlier`` usable steps.

    ``t`` is offset by the number of agent steps taken before the log begins, inferred from the console step count.
    """
    flagged_df = agent_steps_df.selectExpr(
        *STEP, f"coalesce({is_usable}, false) AS usable"
    )
    counts_df = add_running_aggregates(
        flagged_df,
        AGENT_STEPS,
        sums={"rows": "1", "stored": "int(usable)"},
        maxima={"before": "-step"},
    )
    timestep_sql = (
        f"(-before - pmod(-before, {frame_skip})) div {frame_skip} + rows - 1 AS t"
    )
    return counts_df.selectExpr(
        *STEP,
        "rows - 1 AS position",
        timestep_sql,
        "usable",
        "stored - int(usable) AS earlier",
    )


def plan_updates(
    clock_df: DataFrame, window: ReplayWindow, should_stop: StopCondition, seed: int = 0
) -> DataFrame:
    """Select the update steps from the materialized output of :func:`build_step_clock`, until ``should_stop`` is true.

    ``updates`` numbers them from 1 to each run's ``last_update``. ``candidates`` counts the usable rows in the buffer,
    and ``draws`` lists the sampled rows by their ``earlier`` index. These indices are contiguous within a buffer,
    so one join finds its bounds and its contents never need to be built.
    """
    stops_df = (
        clock_df.where(should_stop(col("t"), col("step")))
        .groupBy(*RUN)
        .agg(F.min("position").alias("stopped_at"))
    )
    is_due = f"t > {window.warm_up} AND t % {window.update_every} = 0 AND (position >= stopped_at) IS NOT TRUE"
    evictions_df = clock_df.selectExpr(
        *RUN, f"position + {window.capacity - 1} AS position", "earlier AS evicted"
    )
    scheduled_df = (
        join_statistics(clock_df, stops_df, RUN)
        .where(is_due)
        .join(evictions_df, [*RUN, "position"], "left")
        .fillna({"evicted": 0})
    )
    counts_df = scheduled_df.selectExpr(
        *STEP, "t", "evicted", "earlier - evicted AS candidates"
    )
    numbered_df = number_rows(
        materialize(counts_df.where(f"candidates >= {window.batch_size}")), AGENT_STEPS
    )
    sample_offsets = Draws(seed, *STEP).distinct_integers(
        window.batch_size, col("candidates")
    )
    sampled_df = numbered_df.withColumn(
        "draws", transform(sample_offsets, lambda offset: offset + col("evicted"))
    )
    return sampled_df.selectExpr(
        *STEP,
        "t",
        "position + 1 AS updates",
        "length AS last_update",
        "candidates",
        "draws",
    )


def sample_update_steps(
    updates_df: DataFrame, clock_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per planned update and batch ``slot``, with ``step`` identifying the sampled row."""
    slots_df = updates_df.select(
        *updates_df.drop("step", "draws").columns,
        posexplode("draws").alias("slot", "earlier"),
    )
    usable_df = clock_df.where("usable").select(*STEP, "earlier")
    slots_df, usable_df = (
        df.repartition(num_partitions, *RUN, "earlier") for df in (slots_df, usable_df)
    )
    # Spark underestimates the size of the exploded samples, so force a shuffle hash join to avoid broadcasting them.
    return slots_df.join(usable_df.hint("shuffle_hash"), [*RUN, "earlier"])

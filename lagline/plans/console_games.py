"""Jobs for console game logs: preprocessing, replay buffers, reward metrics, exploration and Q-learning."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, get, lit

from lagline.functions.arrays import argmax
from lagline.functions.draws import Draws, epsilon_greedy
from lagline.functions.losses import huber
from lagline.functions.schedules import linear_schedule, piecewise_schedule
from lagline.functions.values import clip_reward, has_bytes
from lagline.models.networks import Weights, to_float64
from lagline.models.online_q import replay_updates, compute_wave_loads
from lagline.models.optimizers import Adam, GradientDescent
from lagline.models.q_learning import TRANSITION, QLayers, QNetwork, bellman_target
from lagline.models.stopping import EpochCheckpoints, Patience, StopRule, ValidatedFit
from lagline.models.training import Schedule
from lagline.operators.episodes import (
    RECENT_GAMES,
    RUN,
    STEP,
    STEP_ORDERING,
    best_mean,
    finished_games,
    label_lives,
    add_rolling_mean_return,
    summarize_lives,
)
from lagline.operators.frames import (
    FRAME_SKIP,
    RamFrameFormat,
    ScreenFrameFormat,
    build_agent_steps,
    validate_frame_sizes,
    stack_frames,
    build_stacked_transitions,
)
from lagline.operators.ordering import number_rows
from lagline.operators.replay import (
    REPLAY_CAPACITY,
    ReplayWindow,
    StopCondition,
    build_step_clock,
    sample_update_steps,
    pair_with_next,
    plan_updates,
    retain_latest_rows,
    step_limit,
    build_transitions,
)
from lagline.operators.sampling import sample_distinct
from lagline.session import ensure_scan_parallelism, shuffle_partitions
from lagline.sources.checkpoints import (
    export_weights,
    load_latest_weights,
    load_checkpoints,
)
from lagline.sources.tables import read_table
from lagline.workspace import JobOutput, materialize, scratch_scope

ACTIONS = 6
BATCH_SIZE = 32
SCREEN_HISTORY = 2

# Piecewise schedules: a list of (step, value) knots and the default value outside their range.
SCREEN_EXPLORATION = [(0, 1.0), (1_000_000, 0.1), (5_000_000, 0.01)], 0.01
MEMORY_EXPLORATION = [(0, 0.2), (1_000_000, 0.1), (5_000_000, 0.01)], 0.01
SCREEN_LEARNING_RATE = [(0, 1e-3), (1_000_000, 1e-3), (5_000_000, 5e-4)], 5e-5
MEMORY_LEARNING_RATE = [(0, 1e-4), (1_000_000, 1e-4), (5_000_000, 5e-3)], 5e-5
STEPS_PER_UPDATE = 4
STEP_LIMIT = 40_000_000
# Approximate bytes of batch data per task in one wave (a group of a run's updates).
WAVE_BYTES = 2**26

MEMORY_Q_NETWORK = QLayers(hidden=(128, 64, 32)).network(
    [RamFrameFormat().size], ACTIONS
)
SCREEN_LAYERS = QLayers(
    hidden=(512,), convolutions=((32, 8, 4), (64, 4, 2), (64, 3, 1)), padded=False
)
SCREEN_Q_NETWORK = SCREEN_LAYERS.network([84, 84, SCREEN_HISTORY], ACTIONS)


def make_learning_rate_schedule(
    knots: Sequence[tuple[int, float]], outside: float
) -> Callable[[int], float]:
    """Return a function mapping update count to learning rate, with ``STEPS_PER_UPDATE`` agent steps per update."""
    steps, rates = zip(*knots)
    return lambda num_updates: float(
        np.interp(num_updates * STEPS_PER_UPDATE, steps, rates, right=outside)
    )


def memory_steps(steps: DataFrame) -> DataFrame:
    """Return the steps that have a complete RAM snapshot."""
    return steps.where(has_bytes("ram", RamFrameFormat().size)).select(
        *STEP, "ram", "action", "reward", "done"
    )


def ram_preprocess(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip: int = FRAME_SKIP,
) -> DataFrame:
    """Convert RAM steps to agent steps with per-life episodes, frame skipping, frame pooling and reward clipping.

    Ending an episode on each lost life teaches the agent to avoid losing lives; ``game_over`` marks the actual end
    of the game. Writes ``agent_steps`` and quarantines steps with an invalid RAM size in ``wrong_size``.
    """
    agent_steps = _preprocess(
        spark,
        data_dir,
        RamFrameFormat(),
        JobOutput(spark, output_dir, "ram_preprocess"),
        skip,
    )
    return agent_steps.drop("t", "opens_game").withColumnRenamed("frame", "observation")


def screen_preprocess(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip: int = FRAME_SKIP,
) -> DataFrame:
    """Convert screen steps to agent steps with pooled 84x84 greyscale frames.

    Steps are merged as in :func:`ram_preprocess`. Each frame is stored once and stacked on demand.
    """
    agent_steps = _preprocess(
        spark,
        data_dir,
        ScreenFrameFormat(),
        JobOutput(spark, output_dir, "screen_preprocess"),
        skip,
    )
    return agent_steps.drop("t", "opens_game")


def frame_stacks(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """Stack each agent step's latest preprocessed frames from the same episode into one network input."""
    stacked = stack_frames(
        materialize(
            build_agent_steps(_read_game_steps(spark, data_dir), ScreenFrameFormat())
        ),
        depth,
    )
    return stacked.select(*STEP, "episode", "real_frames", "frames")


def life_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one episode per life, with its game and whether it ended in game over, a lost life or neither."""
    return summarize_lives(
        label_lives(
            _read_game_steps(spark, data_dir).select(*STEP, "reward", "lives", "done")
        )
    )


def rolling_game_reward(
    spark: SparkSession, data_dir: str, window: int = RECENT_GAMES
) -> DataFrame:
    """Compute each run's rolling mean return and best rolling mean after every finished game.

    Uses full games and unclipped rewards because this measures game performance, not the training signal.
    """
    rolling_means = add_rolling_mean_return(
        finished_games(_read_game_steps(spark, data_dir)), window
    )
    return best_mean(materialize(rolling_means.drop("recent_returns")), window)


def replay_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transitions from RAM steps, each with its action, reward, done flag and next observation."""
    return build_transitions(memory_steps(_read_game_steps(spark, data_dir)), "ram")


def replay_retention(
    spark: SparkSession,
    data_dir: str,
    capacity: int = REPLAY_CAPACITY,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return each run's replay buffer of latest steps, flagging whether it has enough transitions for a batch."""
    replay_buffer = retain_latest_rows(
        number_rows(memory_steps(_read_game_steps(spark, data_dir)), STEP_ORDERING),
        capacity,
    )
    return replay_buffer.withColumn("can_sample", col("stored") > batch_size)


def replay_sample(
    spark: SparkSession,
    data_dir: str,
    capacity: int = REPLAY_CAPACITY,
    batches: int = 100,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample mini-batches of distinct transitions uniformly from each run's replay buffer.

    A run's latest step has no successor and is never sampled. Runs with too few transitions for a batch produce
    no rows.
    """
    replay_buffer = retain_latest_rows(
        pair_with_next(memory_steps(_read_game_steps(spark, data_dir)), "ram"), capacity
    )
    transition_cols = [
        "step",
        "observation",
        "action",
        "reward",
        "done",
        "next_observation",
    ]
    candidates = materialize(
        replay_buffer.where("age > 0").selectExpr(
            "run_id", *transition_cols, "age - 1 AS position", "stored - 1 AS length"
        )
    )
    return sample_distinct(candidates, RUN, batches, batch_size, seed).select(
        "run_id", "batch", "slot", *transition_cols
    )


def training_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled exploration and learning rates for every logged step."""
    return (
        _read_game_steps(spark, data_dir)
        .select(*STEP)
        .distinct()
        .withColumn("exploration", piecewise_schedule("step", *SCREEN_EXPLORATION))
        .withColumn("learning_rate", piecewise_schedule("step", *SCREEN_LEARNING_RATE))
        .withColumn("linear_exploration", linear_schedule("step", 1_000_000, final=0.1))
    )


def epsilon_greedy_actions(
    spark: SparkSession, data_dir: str, model: str | None = "q_ram", seed: int = 0
) -> DataFrame:
    """Select an action for each RAM step using a scheduled epsilon-greedy policy, or at random without a model."""
    if model is None:
        greedy_action = lit(None).cast("int")
    else:
        greedy_action = argmax(
            MEMORY_Q_NETWORK.action_values(
                *load_latest_weights(spark, data_dir, model), "ram"
            )
        )
    epsilon = piecewise_schedule("step", *MEMORY_EXPLORATION)
    steps = memory_steps(_read_game_steps(spark, data_dir)).dropDuplicates(STEP)
    scored = steps.select(
        *STEP, epsilon.alias("epsilon"), greedy_action.alias("greedy")
    )
    return scored.withColumns(
        epsilon_greedy("greedy", "epsilon", ACTIONS, Draws(seed, *STEP))
    )


def bellman_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "q_ram",
) -> DataFrame:
    """Compute temporal-difference errors for the latest checkpoint, using the previous one as the target network.

    Writes each run's sum of squared errors to ``run_errors``.
    """
    output = JobOutput(spark, output_dir, "bellman_errors")
    latest, previous = load_checkpoints(
        read_table(spark, data_dir, "model_weights"), [model], newest=2
    )[model]
    next_value = array_max(
        MEMORY_Q_NETWORK.action_values(previous.weights, "next_observation")
    )
    scored = (
        replay_transitions(spark, data_dir)
        .where(_valid_action_sql(MEMORY_Q_NETWORK))
        .select(
            *STEP,
            get(
                MEMORY_Q_NETWORK.action_values(latest.weights, "observation"), "action"
            ).alias("q_taken"),
            bellman_target(clip_reward("reward"), "done", next_value).alias("target"),
        )
    )
    td_error = expr("q_taken - target")
    errors = output.save(
        "errors",
        scored.withColumns(
            {"squared_error": td_error * td_error, "huber": huber(td_error)}
        ),
    )
    output.save(
        "run_errors",
        errors.groupBy(*RUN).agg(F.sum("squared_error").alias("squared_error")),
    )
    return errors


def q_learning_ram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = GradientDescent(
        make_learning_rate_schedule(*MEMORY_LEARNING_RATE), clip_norm=10
    ),
    schedule: Schedule = Schedule(
        cycles=3, batch_size=BATCH_SIZE, min_batches=500, max_batches=500
    ),
    refresh_every: int = 500,
    network: QNetwork = MEMORY_Q_NETWORK,
) -> DataFrame:
    """Train a dense Q-network on RAM transitions from all runs and return their Q-values and targets.

    Each row has ``q_values`` from the final network, and ``next_value`` and ``target`` from the last target
    network. Both networks are written to ``weights`` and can be used to reproduce those values.
    """
    output = JobOutput(spark, output_dir, "q_learning_ram")
    agent_steps = _preprocess(spark, data_dir, RamFrameFormat(), output)
    return _train_q_network(
        build_stacked_transitions(agent_steps, 1),
        network,
        optimizer,
        schedule,
        refresh_every,
        output,
    )


def q_learning_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = Adam(
        make_learning_rate_schedule(*SCREEN_LEARNING_RATE), clip_norm=10, epsilon=1e-4
    ),
    schedule: Schedule = Schedule(
        cycles=2, batch_size=BATCH_SIZE, min_batches=16, max_batches=3000
    ),
    refresh_every: int = 3000,
    network: QNetwork = SCREEN_Q_NETWORK,
) -> DataFrame:
    """Train a convolutional Q-network on screen transitions from all runs and return their Q-values and targets.

    The input stacks the episode's previous and current frames to capture motion; a ``network`` with more input
    channels receives more frames. The output is as in :func:`q_learning_ram`.
    """
    output = JobOutput(spark, output_dir, "q_learning_screen")
    agent_steps = _preprocess(spark, data_dir, ScreenFrameFormat(), output)
    transitions = build_stacked_transitions(agent_steps, network.input_shape[-1])
    return _train_q_network(
        transitions, network, optimizer, schedule, refresh_every, output
    )


def q_learning_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: QNetwork = MEMORY_Q_NETWORK,
    model: str | None = "q_ram",
    optimizer: Callable[[float], GradientDescent] = partial(
        GradientDescent, clip_norm=10
    ),
    rates: tuple[Sequence[tuple[int, float]], float] = MEMORY_LEARNING_RATE,
    discount: float | None = None,
    window: ReplayWindow = ReplayWindow(),
    refresh_every: int = 500,
    stop: StopCondition = step_limit(STEP_LIMIT),
    seed: int = 0,
) -> DataFrame:
    """Replay each logged run as online Q-learning, so that no update uses a future or evicted transition.

    Each run trains its own copy of the saved ``model``, or starts from random weights if none is given. An image
    ``network`` trains on screen frames, and any other on RAM. ``window`` controls update timing and the sampling
    range, ``optimizer`` builds an optimizer for each learning rate in ``rates`` (indexed by agent step ``t``), and
    ``stop`` ends a run.

    Returns one row per update, with the sampled steps in ``drawn`` and their sum of squared errors before and after
    the update. Writes these rows to ``updates``, those followed by a target network refresh to ``refreshes``, and
    each run's ``final`` and ``frozen`` (target) networks to ``weights``. A run with no updates produces no rows;
    both of its networks keep the initial weights.
    """
    output = JobOutput(spark, output_dir, "q_learning_replay")
    network = network if discount is None else replace(network, discount=discount)
    frame_format, stack_depth = _get_observation_spec(network)
    (initial_weights,) = (
        load_latest_weights(spark, data_dir, model)
        if model
        else [network.network.initial_weights(seed)]
    )
    updates_per_wave = max(
        WAVE_BYTES // (2 * window.batch_size * math.prod(network.input_shape)), 1
    )
    with scratch_scope(spark):
        agent_steps = _preprocess(spark, data_dir, frame_format, output)
        step_clock = materialize(
            build_step_clock(agent_steps, _valid_action_sql(network))
        )
        update_plan = plan_updates(step_clock, window, stop, seed).withColumn(
            "learning_rate", piecewise_schedule("t", *rates)
        )
        update_plan = materialize(update_plan)
        wave_loads = compute_wave_loads(update_plan, updates_per_wave)
        # Size partitions so that no task gets more samples or candidate rows than one run samples in a wave.
        num_partitions = max(
            shuffle_partitions(spark),
            sum(wave_loads),
            step_clock.count() // (updates_per_wave * window.batch_size),
        )
        samples = materialize(
            sample_update_steps(
                update_plan.drop("t", "candidates"), step_clock, num_partitions
            )
        )
        transitions = (
            build_stacked_transitions(agent_steps, stack_depth)
            .select(*STEP, *TRANSITION)
            .repartition(num_partitions, *STEP)
        )
        batches = (
            samples.repartition(num_partitions, *STEP)
            .hint("shuffle_hash")
            .join(transitions, STEP)
        )
        float64_weights = to_float64(initial_weights)
        errors, tensors = replay_updates(
            batches,
            wave_loads,
            updates_per_wave,
            network,
            float64_weights,
            optimizer,
            refresh_every,
        )
        output.save("weights", tensors)
        samples_by_update = samples.repartition(
            num_partitions, *RUN, "updates"
        ).groupBy(*RUN, "updates")
        sampled_steps = samples_by_update.agg(
            expr("sort_array(collect_list(struct(slot, step))).step AS drawn")
        )
        update_metadata = update_plan.drop("last_update", "draws")
        joined = update_metadata.join(sampled_steps, [*RUN, "updates"]).join(
            errors, [*RUN, "updates"]
        )
        updates = output.save(
            "updates",
            joined.select(
                *update_metadata.columns, "drawn", "error_before", "error_after"
            ),
        )
    output.save(
        "refreshes", updates.where(f"updates % {refresh_every} = 0").drop("drawn")
    )
    return updates


def q_learning_validated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: QNetwork = MEMORY_Q_NETWORK,
    stop: StopRule = Patience(),
    validation_share: float = 0.2,
    optimizer: GradientDescent = GradientDescent(
        make_learning_rate_schedule(*MEMORY_LEARNING_RATE), clip_norm=10
    ),
    schedule: Schedule = Schedule(
        cycles=1, batch_size=BATCH_SIZE, min_batches=200, max_batches=500
    ),
) -> DataFrame:
    """Train a Q-network with early stopping on held-out episodes and keep the weights from the best epoch.

    The validation split is by episode because adjacent transitions share an observation. After each epoch, ``stop``
    receives the history of mean squared temporal-difference errors on that split. An image ``network`` trains on
    screen frames.

    Returns one row per validation transition, as in :func:`q_learning_ram` but with the best network as its own
    target network, plus all ``costs`` and the ``best_epoch``. Writes that network to ``weights`` and saves
    ``checkpoints`` so that a rerun with the same output directory resumes training. If either split is empty, no
    rows are returned and no weights are written.
    """
    output, (frame_format, stack_depth) = JobOutput(
        spark, output_dir, "q_learning_validated"
    ), _get_observation_spec(network)
    agent_steps = _preprocess(spark, data_dir, frame_format, output)
    splits = agent_steps.select(
        *STEP,
        (Draws(schedule.seed, *RUN, "episode").uniform() < validation_share).alias(
            "held_out"
        ),
    )
    transitions = materialize(
        build_stacked_transitions(agent_steps, stack_depth)
        .where(_valid_action_sql(network))
        .join(splits, STEP)
    )
    validation = materialize(ensure_scan_parallelism(transitions.where("held_out")))
    checkpoints = EpochCheckpoints(spark, output.path("checkpoints"))
    if fit_result := network.fit_until(
        stop,
        transitions.where("NOT held_out"),
        validation,
        optimizer,
        schedule,
        checkpoints,
    ):
        output.report(
            "training", costs=fit_result.costs, best_epoch=fit_result.best_epoch
        )
        export_weights(
            spark,
            output.path("weights"),
            {"best": fit_result.weights},
            fit_result.best_epoch,
        )
    else:
        fit_result = ValidatedFit([], 0, network.network.initial_weights(schedule.seed))
        validation = validation.limit(0)
    metric_cols = {
        "costs": lit(fit_result.costs).cast("array<double>"),
        "best_epoch": lit(fit_result.best_epoch),
    }
    return _add_q_targets(
        validation, network, fit_result.weights, fit_result.weights
    ).withColumns(metric_cols)


def _get_observation_spec(
    network: QNetwork,
) -> tuple[RamFrameFormat | ScreenFrameFormat, int]:
    """Return the frame format and frame stack depth that the network expects."""
    return (
        (ScreenFrameFormat(), network.input_shape[-1])
        if len(network.input_shape) == 3
        else (RamFrameFormat(), 1)
    )


def _read_game_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_steps")


def _valid_action_sql(network: QNetwork) -> str:
    return f"action BETWEEN 0 AND {network.actions - 1}"


def _preprocess(
    spark: SparkSession,
    data_dir: str,
    kind: RamFrameFormat | ScreenFrameFormat,
    output: JobOutput,
    skip: int = FRAME_SKIP,
) -> DataFrame:
    """Build and write ``agent_steps``, quarantining steps with an invalid frame size in ``wrong_size``."""
    steps = _read_game_steps(spark, data_dir)
    size_checked_steps = validate_frame_sizes(
        steps.select(*STEP, "ts", kind.column, "action", "reward", "lives", "done"),
        kind,
    )
    output.set_aside(
        "wrong_size",
        size_checked_steps.where(col(kind.column).isNotNull()).dropDuplicates(STEP),
    )
    return output.save(
        "agent_steps", build_agent_steps(steps, kind, skip, size_checked_steps)
    )


def _train_q_network(
    transitions: DataFrame,
    model: QNetwork,
    optimizer: GradientDescent,
    schedule: Schedule,
    refresh_every: int,
    output: JobOutput,
) -> DataFrame:
    """Train a Q-network on transitions with valid actions and return their Q-values and targets.

    Reports the errors around each target network refresh as ``training``, and writes the final and target networks
    to ``weights``.
    """
    valid_transitions = materialize(transitions.where(_valid_action_sql(model)))
    fit_result = model.fit(valid_transitions, optimizer, schedule, refresh_every)
    output.report("training", history=fit_result.history)
    weights_by_name = {"final": fit_result.weights, "frozen": fit_result.frozen}
    export_weights(
        output.spark, output.path("weights"), weights_by_name, fit_result.updates
    )
    return _add_q_targets(
        valid_transitions, model, fit_result.weights, fit_result.frozen
    )


def _add_q_targets(
    transitions: DataFrame, model: QNetwork, weights: Weights, frozen: Weights
) -> DataFrame:
    scored = ensure_scan_parallelism(transitions).select(
        *STEP,
        "action",
        "reward",
        "done",
        model.action_values(weights, "observation").alias("q_values"),
        array_max(model.action_values(frozen, "next_observation")).alias("next_value"),
    )
    return scored.withColumn(
        "target", bellman_target("reward", "done", "next_value", model.discount)
    )

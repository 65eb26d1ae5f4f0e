"""Logged policy-gradient runs: episodes, returns, batches, advantages, progress logs and training.

An episode ends at a done step or after ``cap`` steps. A batch accumulates a run's finished episodes until its step
count exceeds ``budget``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from lagline.functions.arrays import is_finite_vector, length_mask, pad_array, softmax
from lagline.functions.batched import make_batch_udf
from lagline.functions.draws import Draws, sample_categorical, sample_gaussian
from lagline.functions.losses import (
    categorical_neg_log_prob,
    gaussian_neg_log_prob,
    policy_loss,
)
from lagline.models.networks import Network, Weights
from lagline.models.policy_gradient import (
    ACTION_SIZE,
    BASELINE,
    BASELINE_NETWORK,
    DISCRETE,
    GAUSSIAN,
    LOSS_COLUMNS,
    MODELS,
    OBSERVATION_SIZE,
    POLICY_NETWORK,
    VARIANT_FLAGS,
    RUN_VARIANT_KEYS,
    PolicyGradientVariant,
    layer_sizes,
    encode_step,
    train_runs,
)
from lagline.operators.batching import (
    BATCH_STEPS,
    ELITE_EPISODES,
    summarize_batches,
    pack_batches,
    rank_elites,
)
from lagline.operators.episodes import (
    EPISODE,
    MAX_EPISODE_STEPS,
    RUN,
    STEP,
    label_episodes,
    summarize_episodes,
)
from lagline.operators.logs import format_log
from lagline.operators.relational import first_per_key, union_all
from lagline.operators.returns import (
    ADVANTAGE_EPSILON,
    BATCH_WINDOW_SQL,
    TARGET_EPSILON,
    add_advantages,
    rewards_to_go,
    standardize_in_batch,
)
from lagline.session import run_concurrently
from lagline.sources.checkpoints import load_latest_weights
from lagline.sources.run_folders import (
    SETTINGS_FILE,
    WEIGHTS_FILE,
    parse_settings,
    write_run_logs,
)
from lagline.sources.tables import read_table
from lagline.workspace import JobOutput, materialize, scratch_scope


@dataclass(frozen=True)
class PolicyLog:
    """The logged steps in a data directory, with the transformations shared by this module's jobs."""

    spark: SparkSession
    data_dir: str
    cap: int = MAX_EPISODE_STEPS
    budget: int = BATCH_STEPS

    @cached_property
    def steps(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "policy_steps")

    @cached_property
    def labelled_steps(self) -> DataFrame:
        return label_episodes(self.steps, self.cap)

    @cached_property
    def discounts(self) -> DataFrame:
        files = read_table(self.spark, self.data_dir, "run_files").where(
            col("file_name") == SETTINGS_FILE
        )
        return materialize(
            files.select(
                "run_id", parse_settings("content", ["gamma"])["gamma"].alias("gamma")
            )
        )

    def with_discount(self, rows: DataFrame) -> DataFrame:
        """Add each run's discount factor ``gamma``, defaulting to 1 if the setting is missing or invalid."""
        joined = rows.join(self.discounts, RUN, "left")
        return joined.withColumn("gamma", expr("if(gamma BETWEEN 0 AND 1, gamma, 1D)"))

    def with_returns(self, episodes: DataFrame) -> DataFrame:
        return self.with_discount(episodes).withColumn(
            "reward_to_go", rewards_to_go("reward", "gamma")
        )

    def batches(self, episodes: DataFrame | None = None) -> DataFrame:
        """Return the length, total reward and batch of each finished episode."""
        episodes = (
            summarize_episodes(self.labelled_steps) if episodes is None else episodes
        )
        finished = episodes.where("ending IS NOT NULL").select(
            *EPISODE, "n_steps", "total_reward"
        )
        return pack_batches(finished, self.budget)

    def batched_episodes(
        self, labelled_steps: DataFrame, collect_columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the finished episodes and the materialized :meth:`batches`.

        Each episode includes its batch, its returns and one array per column in ``collect_columns``.
        """
        episodes = materialize(
            summarize_episodes(labelled_steps, [*collect_columns, "reward"]).where(
                "ending IS NOT NULL"
            )
        )
        batches = materialize(self.batches(episodes))
        return (
            self.with_returns(
                episodes.join(batches.select(*EPISODE, "batch"), EPISODE, "left")
            ),
            batches,
        )

    def run_settings(self) -> DataFrame:
        """Return each run's environment name and batching settings."""
        return first_per_key(
            self.steps.select(*STEP, "env_name"), RUN, ["step"]
        ).selectExpr(
            "run_id",
            "env_name",
            f"{self.cap}D AS max_path_length",
            f"{self.budget}L AS min_timesteps_per_batch",
        )


def has_valid_observation() -> Column:
    return is_finite_vector("observation", OBSERVATION_SIZE)


def network_output(
    network: Network, weights: Weights, condition: Column | None = None
) -> Column:
    """Return the network's outputs for each observation, or null on rows that do not satisfy ``condition``."""
    predict = make_batch_udf(
        lambda observations: network.predict(weights, observations), "array<double>"
    )
    return predict(
        "observation" if condition is None else when(condition, col("observation"))
    )


def episode_segments(
    spark: SparkSession, data_dir: str, cap: int = MAX_EPISODE_STEPS
) -> DataFrame:
    """Label each step with its episode, its index in that episode and, for final steps, the termination reason."""
    return PolicyLog(spark, data_dir, cap).labelled_steps.select(
        *STEP, "episode", "t", "ending"
    )


def episode_records(
    spark: SparkSession, data_dir: str, cap: int = MAX_EPISODE_STEPS
) -> DataFrame:
    """Return one record per episode, with its length, total reward and ordered arrays of step values.

    Nulls keep their positions in the arrays. Only a run's last episode can have ``finished`` false.
    """
    collect_columns = ["observation", "action", "action_vector", "reward"]
    return summarize_episodes(
        PolicyLog(spark, data_dir, cap).labelled_steps, collect_columns
    ).selectExpr(
        *EPISODE,
        "first_step",
        "n_steps",
        "ending IS NOT NULL AS finished",
        "total_reward",
        *[f"{name} AS {name}s" for name in collect_columns],
    )


def padded_episodes(
    spark: SparkSession, data_dir: str, cap: int = MAX_EPISODE_STEPS
) -> DataFrame:
    """Zero-pad each episode's rewards to length ``cap`` and add a mask of the non-padding steps."""
    return summarize_episodes(
        PolicyLog(spark, data_dir, cap).labelled_steps, ["reward"]
    ).select(
        *EPISODE,
        "n_steps",
        pad_array("reward", cap).alias("rewards"),
        length_mask("n_steps", cap).alias("mask"),
        expr("reward[n_steps - 1] AS last_reward"),
    )


def discounted_returns(
    spark: SparkSession, data_dir: str, cap: int = MAX_EPISODE_STEPS
) -> DataFrame:
    """Compute each step's reward-to-go and episode return using its run's discount factor.

    A run whose ``params.json`` has no ``gamma`` in [0, 1] is not discounted. An unfinished last episode uses the
    rewards logged so far.
    """
    log = PolicyLog(spark, data_dir, cap)
    episodes = log.with_returns(
        summarize_episodes(log.labelled_steps, ["step", "reward"])
    )
    return _explode_to_steps(episodes, "gamma", ["step"]).select(
        *STEP, "gamma", "reward_to_go", "episode_return"
    )


def timestep_batches(
    spark: SparkSession,
    data_dir: str,
    cap: int = MAX_EPISODE_STEPS,
    budget: int = BATCH_STEPS,
) -> DataFrame:
    """Return each finished episode with its training batch and that batch's step count.

    Episodes are never split and excess steps do not carry over, so only a run's last batch may not be ``complete``.
    """
    batches = PolicyLog(spark, data_dir, cap, budget).batches()
    with_batch_steps = batches.selectExpr(
        *EPISODE, "n_steps", "batch", f"sum(n_steps) {BATCH_WINDOW_SQL} AS batch_steps"
    )
    return with_batch_steps.withColumn("complete", col("batch_steps") > budget)


def elite_episodes(
    spark: SparkSession,
    data_dir: str,
    cap: int = MAX_EPISODE_STEPS,
    budget: int = BATCH_STEPS,
    keep: int = ELITE_EPISODES,
) -> DataFrame:
    """Return the run's top ``keep`` episodes as of each batch, which are replayed with that batch.

    ``place`` is the 1-based rank. ``is_new`` marks episodes from the current batch, which are used twice in it.
    """
    return rank_elites(PolicyLog(spark, data_dir, cap, budget).batches(), keep)


def policy_iteration_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = MAX_EPISODE_STEPS,
    budget: int = BATCH_STEPS,
) -> DataFrame:
    """Compute per-batch return and length statistics, and write ``runs/<run_id>/log.txt`` alongside ``params.json``."""
    output = JobOutput(spark, output_dir, "policy_iteration_log")
    log = PolicyLog(spark, data_dir, cap, budget)
    progress = output.save("progress", summarize_batches(log.batches()))
    _write_runs(progress, log.run_settings(), output)
    return progress


def step_advantages(
    spark: SparkSession,
    data_dir: str,
    cap: int = MAX_EPISODE_STEPS,
    budget: int = BATCH_STEPS,
) -> DataFrame:
    """Compute each batched step's advantage over the saved value baseline, and the target for refitting the baseline.

    The advantage compares the step's reward-to-go with the baseline, which is 0 for an invalid observation. The
    target is the episode's return, standardised within the batch.
    """
    log = PolicyLog(spark, data_dir, cap, budget)
    (weights,) = load_latest_weights(spark, data_dir, BASELINE)
    baseline = coalesce(
        network_output(BASELINE_NETWORK, weights, has_valid_observation())[0], lit(0.0)
    )
    episodes, _ = log.batched_episodes(
        log.labelled_steps.withColumn("baseline", baseline), ["step", "baseline"]
    )
    steps = add_advantages(
        _explode_to_steps(episodes, "batch", ["step", "baseline"]),
        "reward_to_go",
        "baseline",
    )
    target = standardize_in_batch("episode_return", TARGET_EPSILON)
    return steps.select(
        *STEP, "batch", "raw_advantage", "advantage", target.alias("baseline_target")
    )


def action_log_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged action's negative log-probability under the saved categorical or Gaussian policy.

    A valid discrete action takes precedence over an action vector. Steps with neither, or with an invalid
    observation, get nulls.
    """
    discrete_weights, gaussian_weights = load_latest_weights(
        spark, data_dir, DISCRETE, GAUSSIAN
    )
    steps = PolicyLog(spark, data_dir).steps.dropDuplicates(STEP)
    return _score_actions(steps, discrete_weights, gaussian_weights).select(
        *STEP, "kind", "neg_log_prob"
    )


def policy_batch_loss(
    spark: SparkSession,
    data_dir: str,
    cap: int = MAX_EPISODE_STEPS,
    budget: int = BATCH_STEPS,
) -> DataFrame:
    """Compute the saved policies' vanilla policy-gradient loss per batch, without a baseline or elite replay."""
    log = PolicyLog(spark, data_dir, cap, budget)
    discrete_weights, gaussian_weights = load_latest_weights(
        spark, data_dir, DISCRETE, GAUSSIAN
    )
    episodes, _ = log.batched_episodes(
        _score_actions(log.labelled_steps, discrete_weights, gaussian_weights),
        ["neg_log_prob"],
    )
    return (
        _explode_to_steps(episodes, "batch", ["neg_log_prob"])
        .where("neg_log_prob IS NOT NULL")
        .withColumn(
            "advantage", standardize_in_batch("episode_return", ADVANTAGE_EPSILON)
        )
        .groupBy("run_id", "batch")
        .agg(
            count("*").alias("rows_used"),
            policy_loss("neg_log_prob", "advantage").alias("loss"),
        )
    )


def policy_action_sampling(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample a discrete and a continuous action from the saved policies for each valid observation."""
    discrete_weights, gaussian_weights = load_latest_weights(
        spark, data_dir, DISCRETE, GAUSSIAN
    )
    steps = (
        PolicyLog(spark, data_dir)
        .steps.where(has_valid_observation())
        .dropDuplicates(STEP)
    )
    scored = steps.select(
        *STEP,
        network_output(POLICY_NETWORK, discrete_weights).alias("logits"),
        network_output(POLICY_NETWORK, gaussian_weights).alias("mean_vector"),
    )
    draws = Draws(seed, *STEP)
    return scored.select(
        *STEP,
        softmax("logits")[1].alias("p_one"),
        sample_categorical("logits", draws.fork("class")).alias("sampled_action"),
        "mean_vector",
        sample_gaussian(
            "mean_vector", gaussian_weights["scale"].item(), draws.fork("noise")
        ).alias("sampled_vector"),
    )


def policy_gradient_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = MAX_EPISODE_STEPS,
    budget: int = BATCH_STEPS,
    keep: int = ELITE_EPISODES,
    method: PolicyGradientVariant = PolicyGradientVariant(),
    wave_batches: int = 512,
    initial: Mapping[str, Weights] | None = None,
) -> DataFrame:
    """Train a separate policy and baseline for each run, replaying the run's elite episodes with every batch.

    Returns the policy loss before and after each update. Writes the ``runs`` directories and the final ``weights``.
    Training starts from the saved models, or from ``initial`` weights of any layer sizes, e.g. from ``init_models``.
    """
    output = JobOutput(spark, output_dir, "policy_gradient_train")
    losses = _train(
        PolicyLog(spark, data_dir, cap, budget),
        [method],
        initial,
        keep,
        wave_batches,
        "run_id",
        output,
    )
    return losses.select("run_id", *LOSS_COLUMNS)


def policy_gradient_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reward_to_go: bool | None = None,
    nn_baseline: bool | None = None,
    normalize_advantages: bool | None = None,
    initial: Mapping[str, Weights] | None = None,
    wave_batches: int = 512,
) -> DataFrame:
    """Run an ablation over reward-to-go, the value baseline and advantage normalisation for every run.

    Flags that are set stay fixed, and flags left as None take both values. Each combination is trained as in
    :func:`policy_gradient_train` and logged as an experiment: its settings, log and latest weights are written to
    ``runs/<exp_name>/<run_id>`` for ``compare_experiments``. Returns the policy loss before and after each update.
    """
    output = JobOutput(spark, output_dir, "policy_gradient_variants")
    flags = (reward_to_go, nn_baseline, normalize_advantages)
    flag_grid = [(True, False) if value is None else (value,) for value in flags]
    methods = [
        PolicyGradientVariant(**dict(zip(VARIANT_FLAGS, combination)))
        for combination in product(*flag_grid)
    ]
    run_dir_sql = "exp_name || '/' || run_id"
    losses = _train(
        PolicyLog(spark, data_dir),
        methods,
        initial,
        ELITE_EPISODES,
        wave_batches,
        run_dir_sql,
        output,
    )
    return losses.select("run_id", *VARIANT_FLAGS, *LOSS_COLUMNS)


def _train(
    log: PolicyLog,
    methods: Sequence[PolicyGradientVariant],
    initial: Mapping[str, Weights] | None,
    keep: int,
    wave_batches: int,
    run_dir_sql: str,
    output: JobOutput,
) -> DataFrame:
    """Train each variant in ``methods``, write ``losses``, ``weights`` and ``runs``, and return the losses.

    ``run_dir_sql`` is a SQL expression for a run's directory, relative to ``runs``.
    """
    initial = initial or dict(
        zip(MODELS, load_latest_weights(log.spark, log.data_dir, *MODELS))
    )
    (observation_size, *hidden_sizes, num_actions), vector_size = (
        layer_sizes(initial[DISCRETE]),
        layer_sizes(initial[GAUSSIAN])[-1],
    )
    shared_config = {
        "store_rewards": keep > 0,
        "n_layers": len(hidden_sizes),
        "size": max(hidden_sizes, default=0),
    }
    configs = [
        vars(method) | shared_config | {"exp_name": method.name, "variant": i}
        for i, method in enumerate(methods)
    ]
    variants = array(
        *[
            struct(*[lit(value).alias(name) for name, value in config.items()])
            for config in configs
        ]
    )

    def add_variant_columns(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                name: variants[col("variant")][name]
                for name in ("exp_name", *VARIANT_FLAGS)
            }
        )

    def replace_run_id_with_dir(rows: DataFrame) -> DataFrame:
        return rows.withColumn("run_id", expr(run_dir_sql))

    with scratch_scope(log.spark):
        labelled_steps = log.labelled_steps.withColumn(
            "kind", _action_kind(observation_size, num_actions, vector_size)
        )
        episodes, batches = log.batched_episodes(
            labelled_steps.withColumn("example", encode_step(vector_size)), ["example"]
        )
        last_elite_batches = (
            rank_elites(batches, keep)
            .groupBy(*EPISODE)
            .agg(F.max("batch").alias("elite_until"))
        )
        training = episodes.select(
            *EPISODE, "batch", "n_steps", "example", "reward_to_go"
        )
        training = training.join(last_elite_batches, EPISODE, "left")
        last_batch = batches.agg(F.max("batch")).first()[0] or 0
        losses, tensors = map(
            add_variant_columns,
            train_runs(training, last_batch, initial, methods, wave_batches),
        )

        def write_runs() -> None:
            progress = summarize_batches(batches).select("*", inline(variants))
            metrics = losses.selectExpr(
                *RUN_VARIANT_KEYS, "batch AS iteration", "loss_after AS loss", "elapsed"
            )
            settings = (
                log.with_discount(log.run_settings())
                .select("*", inline(variants))
                .drop("variant")
            )
            tensor_map_sql = "map_from_entries(sort_array(collect_list((model_name || '/' || tensor, (shape, weights)))))"
            weights = (
                replace_run_id_with_dir(tensors)
                .groupBy("run_id")
                .agg(expr(f"{tensor_map_sql} AS tensors"))
            )
            _write_runs(
                replace_run_id_with_dir(
                    progress.join(metrics, [*RUN_VARIANT_KEYS, "iteration"], "left")
                ),
                replace_run_id_with_dir(settings),
                output,
                weights,
            )

        write_tasks = [
            partial(output.save, "losses", losses),
            partial(output.save, "weights", tensors),
            write_runs,
        ]
        return run_concurrently(log.spark, write_tasks)[0]


def _explode_to_steps(
    episodes: DataFrame, episode_column: str, array_columns: Sequence[str]
) -> DataFrame:
    """Explode episodes to one row per step, with its ``array_columns`` elements, returns and ``episode_column``."""
    explode_sql = f"inline(arrays_zip({', '.join(array_columns)}, reward_to_go))"
    return episodes.selectExpr(
        "run_id", episode_column, "reward_to_go[0] AS episode_return", explode_sql
    )


def _action_kind(
    seen: int = OBSERVATION_SIZE,
    choices: int = ACTION_SIZE,
    vector_size: int = ACTION_SIZE,
) -> Column:
    """Return the policy type that can score the step (categorical or Gaussian), or null if neither can.

    ``seen`` is the observation size and ``choices`` is the number of discrete actions.
    """
    is_discrete = col("action").between(0, choices - 1)
    kind = when(is_discrete, "categorical").when(
        is_finite_vector("action_vector", vector_size), "gaussian"
    )
    return when(is_finite_vector("observation", seen), kind)


def _score_actions(
    steps: DataFrame, discrete_weights: Weights, gaussian_weights: Weights
) -> DataFrame:
    """Add each step's ``kind`` and ``neg_log_prob``."""
    outputs = {
        "logits": network_output(
            POLICY_NETWORK, discrete_weights, expr("kind = 'categorical'")
        ),
        "means": network_output(
            POLICY_NETWORK, gaussian_weights, expr("kind = 'gaussian'")
        ),
    }
    neg_log_prob = coalesce(
        categorical_neg_log_prob("logits", "action"),
        gaussian_neg_log_prob(
            "means", gaussian_weights["scale"].item(), "action_vector"
        ),
    )
    return (
        steps.withColumn("kind", _action_kind())
        .withColumns(outputs)
        .withColumn("neg_log_prob", neg_log_prob)
    )


def _write_runs(
    progress: DataFrame,
    settings: DataFrame,
    output: JobOutput,
    weights: DataFrame | None = None,
) -> None:
    """Write each run's log, settings and optional weights. Runs with no finished episodes get a header-only log."""
    settings = materialize(settings)
    documents = {SETTINGS_FILE: settings} | (
        {} if weights is None else {WEIGHTS_FILE: weights}
    )
    write_run_logs(
        format_log(union_all([progress, settings.select("run_id")])),
        output.path("runs"),
        documents,
    )

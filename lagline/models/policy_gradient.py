"""Policy-gradient training on logged episodes, parallelized across runs.

Updates within a run are sequential, so runs are the unit of parallelism. Long runs are trained in *waves* of
batches: each wave is one Spark job with bounded group sizes whose result is persisted, so losing an executor
recomputes at most one wave.
"""

import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagline.arrow import create_local_dataframe, to_numpy
from lagline.models.networks import ForwardContext, Weights, dense_network, tanh
from lagline.models.objectives import log_softmax, mean_squares
from lagline.models.optimizers import Adam, ModelState
from lagline.operators.returns import ADVANTAGE_EPSILON, TARGET_EPSILON
from lagline.session import shuffle_partitions
from lagline.workspace import materialize, save_table, scratch_folder

OBSERVATION_SIZE, ACTION_SIZE = 4, 2
POLICY_NETWORK = dense_network([OBSERVATION_SIZE, 32, ACTION_SIZE], tanh)
BASELINE_NETWORK = dense_network([OBSERVATION_SIZE, 32, 1], tanh)
MODELS = BASELINE, DISCRETE, GAUSSIAN = (
    "value_baseline",
    "policy_discrete",
    "policy_gaussian",
)

# Model states for a single run, keyed by model name.
ModelStates = dict[str, ModelState]

VARIANT_FLAGS = ("reward_to_go", "nn_baseline", "normalize_advantages")
LOSS_COLUMNS = ["batch", "rows_used", "loss_before", "loss_after"]
RUN_VARIANT_KEYS = ["run_id", "variant"]
_WAVE_SCHEMA = """run_id bigint, variant int, batch bigint, rows_used bigint, loss_before double, loss_after double,
    elapsed double, model_name string, train_step bigint, tensor string, shape array<int>, weights array<double>"""


@dataclass(frozen=True)
class PolicyGradientVariant:
    """Configuration for one policy-gradient variant.

    Attributes:
        reward_to_go: Use the return from each step onward instead of the full episode return.
        nn_baseline: Subtract a learned value baseline.
        normalize_advantages: Normalize advantages by the mean and standard deviation of the batch's returns.
    """

    learning_rate: float = 0.005
    reward_to_go: bool = True
    nn_baseline: bool = True
    normalize_advantages: bool = True

    @property
    def name(self) -> str:
        """The experiment name for this variant, such as ``togo_baseline_normalized``."""
        labels = (("whole", "togo"), ("nobaseline", "baseline"), ("raw", "normalized"))
        return "_".join(
            pair[getattr(self, flag)] for pair, flag in zip(labels, VARIANT_FLAGS)
        )


def layer_sizes(weights: Weights) -> list[int]:
    """Infer a dense network's layer sizes from its weights, starting with the input size."""
    num_layers = sum(name.startswith("w") for name in weights)
    return [
        len(weights["w1"]),
        *(weights[f"w{index}"].shape[1] for index in range(1, num_layers + 1)),
    ]


def init_models(
    obs_size: int, action_size: int, hidden: Sequence[int] = (32,), seed: int = 0
) -> dict[str, Weights]:
    """Initialize baseline and policy networks of the given sizes, for runs that do not start from saved weights."""
    output_sizes = {BASELINE: 1, DISCRETE: action_size, GAUSSIAN: action_size}
    networks = {
        name: dense_network([obs_size, *hidden, output_sizes[name]], tanh)
        for name in MODELS
    }
    models = {name: network.initial_weights(seed) for name, network in networks.items()}
    models[GAUSSIAN]["scale"] = np.ones(1)
    return {
        model: {name: tensor.astype(float) for name, tensor in models[model].items()}
        for model in MODELS
    }


def encode_step(vector_size: int) -> Column:
    """Encode a step as one array: observation, discrete action (or -1), and continuous action (or zeros).

    Returns null if the step's ``kind`` is neither categorical nor Gaussian.
    """
    return expr(f"""CASE kind
        WHEN 'categorical' THEN concat(observation, array(float(action)), array_repeat(0F, {vector_size}))
        WHEN 'gaussian' THEN concat(observation, array(-1F), action_vector) END""")


def train_runs(
    episodes: DataFrame,
    last_batch: int,
    initial: Mapping[str, Weights],
    variants: Sequence[PolicyGradientVariant],
    wave_batches: int,
) -> tuple[DataFrame, DataFrame]:
    """Train a copy of the ``initial`` models per run and variant. The ``variant`` column indexes ``variants``.

    Returns the per-batch losses, with seconds ``elapsed`` since training started, and the final tensors. Each episode
    has a ``batch`` (at most ``last_batch``), ``elite_until`` (the last batch that replays it, or null), and per-step
    ``reward_to_go`` and ``example`` arrays, the latter built with :func:`encode_step`.
    """
    spark = episodes.sparkSession
    schema = StructType.fromDDL(_WAVE_SCHEMA)
    start_time = time.time()
    arrow_schema = to_arrow_schema(schema)

    def train_wave(group: pa.Table, checkpoint: pa.Table) -> pa.Table:
        if not len(group):
            return arrow_schema.empty_table()
        (group_key,) = group.select(RUN_VARIANT_KEYS)[:1].to_pylist()
        variant = variants[group_key["variant"]]
        active_models = {
            model: weights
            for model, weights in initial.items()
            if model != BASELINE or variant.nn_baseline
        }
        states = _restore_states(checkpoint.to_pylist(), active_models)
        losses = [
            row | {"elapsed": time.time() - start_time}
            for row in _train_batches(group, states, variant, wave_batches)
        ]
        return pa.Table.from_pylist(
            [group_key | row for row in [*losses, *_to_tensor_rows(states)]],
            arrow_schema,
        )

    def group_by_run_variant(df: DataFrame):
        return df.repartition(shuffle_partitions(spark), *RUN_VARIANT_KEYS).groupBy(
            *RUN_VARIANT_KEYS
        )

    wave_range_sql = f"sequence(batch div {wave_batches}, coalesce(elite_until, batch) div {wave_batches})"
    waves_df = episodes.selectExpr("*", f"explode({wave_range_sql}) AS wave")
    if last_batch >= wave_batches:
        waves_df = materialize(waves_df, partition_by=["wave"])
    scratch_dir = scratch_folder(spark)
    wave_result_df = create_local_dataframe(spark, [], schema)
    for wave in range(last_batch // wave_batches + 1):
        wave_df = waves_df.where(f"wave = {wave}").selectExpr(
            "*", f"explode(sequence(0, {len(variants) - 1})) AS variant"
        )
        cogrouped = group_by_run_variant(wave_df).cogroup(
            group_by_run_variant(wave_result_df.where("batch IS NULL"))
        )
        wave_result_df = save_table(
            cogrouped.applyInArrow(train_wave, schema), f"{scratch_dir}/wave={wave}"
        )
    results_df = spark.read.schema(f"{_WAVE_SCHEMA}, wave bigint").parquet(scratch_dir)
    latest_aggs = [
        max_by(name, "wave").alias(name) for name in ("train_step", "shape", "weights")
    ]
    tensors_df = (
        results_df.where("NOT contains(tensor, '/')")
        .groupBy(*RUN_VARIANT_KEYS, "model_name", "tensor")
        .agg(*latest_aggs)
    )
    return (
        results_df.where("batch IS NOT NULL").select(
            *RUN_VARIANT_KEYS, *LOSS_COLUMNS, "elapsed"
        ),
        tensors_df,
    )


class _StepBatch(NamedTuple):
    """A batch of encoded steps and their returns, split into columns."""

    observation: np.ndarray
    action: np.ndarray
    action_vector: np.ndarray
    reward_to_go: np.ndarray
    episode_return: np.ndarray


def _train_batches(
    episodes: pa.Table,
    states: ModelStates,
    variant: PolicyGradientVariant,
    wave_batches: int,
) -> Iterator[dict]:
    """Update ``states`` in place for each batch in one run's wave, yielding the per-batch losses.

    Only the current batch's episodes are unpacked, which avoids copying the whole wave.
    """
    order = np.argsort(to_numpy(episodes["episode"]), kind="stable")
    obs_size = layer_sizes(states[DISCRETE].weights)[0]
    batch_ids, elite_until, steps = (
        to_numpy(episodes["batch"])[order],
        to_numpy(episodes["elite_until"].fill_null(-1))[order],
        {},
    )
    for batch in range(episodes["wave"][0].as_py() * wave_batches, batch_ids.max() + 1):
        selected = [
            *order[batch_ids == batch],
            *order[(batch_ids <= batch) & (batch <= elite_until)],
        ]
        uncached = [
            episode for episode in dict.fromkeys(selected) if episode not in steps
        ]
        steps |= zip(uncached, _extract_valid_steps(episodes, uncached))
        steps = {episode: steps[episode] for episode in selected}
        rows = np.concatenate(
            [steps[episode] for episode in selected if len(steps[episode])]
            or [np.empty(0)]
        )
        if len(rows):
            step_batch = _StepBatch(
                rows[:, :obs_size],
                rows[:, obs_size].astype(int),
                rows[:, obs_size + 1 : -2],
                rows[:, -2],
                rows[:, -1],
            )
            yield {
                "batch": batch,
                "rows_used": len(rows),
                **_update(step_batch, states, variant),
            }


def _extract_valid_steps(
    episodes: pa.Table, indices: Sequence[int]
) -> list[np.ndarray]:
    """Return one matrix per episode in ``indices``: each non-null example, its reward-to-go and the episode return."""
    if not indices:
        return []
    columns = episodes["example"], episodes["reward_to_go"]
    examples, returns = (
        [column[index].values for index in indices] for column in columns
    )
    lengths = np.array([len(step_returns) for step_returns in returns])
    examples = pa.concat_arrays(examples)
    is_valid, returns = to_numpy(examples.is_valid()), to_numpy(
        pa.concat_arrays(returns)
    )
    if not is_valid.any():
        return [np.empty(0)] * len(indices)
    offsets = np.cumsum(lengths) - lengths
    episode_returns = np.repeat(returns[offsets], lengths)
    steps = np.column_stack(
        [to_numpy(examples.drop_null()), returns[is_valid], episode_returns[is_valid]]
    )
    return np.split(steps, np.cumsum(is_valid)[offsets[1:] - 1])


def _update(
    steps: _StepBatch, states: ModelStates, variant: PolicyGradientVariant
) -> dict[str, float]:
    """Apply one optimizer step to the baseline and each policy. Advantages use the pre-update baseline."""
    optimizer = Adam(variant.learning_rate)
    advantage = q = steps.reward_to_go if variant.reward_to_go else steps.episode_return
    q_mean, q_std = _mean_and_std(q)
    if variant.nn_baseline:
        baseline, backward = _forward(states[BASELINE].weights, steps.observation)
        advantage = q - (baseline[:, 0] * q_std + q_mean)
        return_mean, return_std = _mean_and_std(steps.episode_return)
        target = (steps.episode_return - return_mean) / (return_std + TARGET_EPSILON)
        optimizer.step(states[BASELINE], backward(mean_squares(baseline, target)[1]))
    if variant.normalize_advantages:
        advantage = (advantage - q_mean) / (q_std + ADVANTAGE_EPSILON)

    losses = {"loss_before": 0.0, "loss_after": 0.0}
    is_discrete = steps.action >= 0
    for name, loss_fn, mask in (
        (DISCRETE, _categorical_loss, is_discrete),
        (GAUSSIAN, _gaussian_loss, ~is_discrete),
    ):
        policy_steps = _StepBatch(*(column[mask] for column in steps))
        loss_args = states[name].weights, policy_steps, advantage[mask, None] / len(q)
        loss_before, compute_gradients = loss_fn(*loss_args)
        optimizer.step(states[name], compute_gradients())
        losses["loss_before"] += loss_before
        losses["loss_after"] += loss_fn(*loss_args)[0]
    return losses


def _mean_and_std(values: np.ndarray) -> tuple[float, float]:
    """Return the mean and standard deviation, avoiding rounding error when all values are equal."""
    return (
        (values.mean(), values.std())
        if values.min() < values.max()
        else (values[0], 0.0)
    )


def _forward(weights: Weights, observations: np.ndarray) -> tuple[np.ndarray, Callable]:
    return dense_network(layer_sizes(weights), tanh).forward(
        observations, ForwardContext(weights)
    )


def _categorical_loss(
    weights: Weights, steps: _StepBatch, share: np.ndarray
) -> tuple[float, Callable]:
    """Return the ``share``-weighted negative log-likelihood of the discrete actions and a gradient function."""
    logits, backward = _forward(weights, steps.observation)
    log_probs = log_softmax(logits)
    one_hot = np.eye(logits.shape[1])[steps.action]
    return -(share * one_hot * log_probs).sum(), lambda: backward(
        share * (np.exp(log_probs) - one_hot)
    )


def _gaussian_loss(
    weights: Weights, steps: _StepBatch, share: np.ndarray
) -> tuple[float, Callable]:
    """Like :func:`_categorical_loss`, but for continuous actions. The ``scale`` parameter is also trained."""
    means, backward = _forward(weights, steps.observation)
    scale = weights["scale"]
    z = (steps.action_vector - means) / scale

    def compute_gradients() -> Weights:
        return {
            **backward(-share * z / scale),
            "scale": (share * (1 - z * z)).sum() / scale,
        }

    return (
        share * (z * z + np.log(2 * math.pi * scale * scale)) / 2
    ).sum(), compute_gradients


def _restore_states(
    checkpoint_rows: list[dict], initial: Mapping[str, Weights]
) -> ModelStates:
    """Copy the initial models, then load any weights and optimizer slots saved by the previous wave."""
    states = {
        model: ModelState(
            {name: tensor.copy() for name, tensor in initial[model].items()}
        )
        for model in initial
    }
    for row in checkpoint_rows:
        state = states[row["model_name"]]
        state.updates = row["train_step"]
        tensors = state.slots if "/" in row["tensor"] else state.weights
        tensors[row["tensor"]] = np.reshape(row["weights"], row["shape"])
    return states


def _to_tensor_rows(states: ModelStates) -> list[dict]:
    return [
        {
            "model_name": model,
            "train_step": state.updates,
            "tensor": name,
            "shape": tensor.shape,
            "weights": tensor.ravel(),
        }
        for model, state in states.items()
        for name, tensor in (state.weights | state.slots).items()
    ]

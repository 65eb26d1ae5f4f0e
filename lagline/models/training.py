"""Distributed training of a single network on a table of any size.

Examples are shuffled once into shards on shared storage. Each Spark job sends the weights to the shards
and sums the results, so only model-sized aggregates ever leave the executors.

* :func:`run_gradient_descent` takes exact full-batch steps: one job per update.
* :func:`fit` runs mini-batch steps on each shard and then averages the shards' weights (Zinkevich et al.,
  2010; McMahan et al., 2017): one job per *cycle* of hundreds of updates.
"""

import copy
import itertools
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, size

from lagline.arrow import to_numpy
from lagline.functions.draws import Draws
from lagline.models.networks import Weights, to_float64
from lagline.models.objectives import Objective
from lagline.models.optimizers import GradientDescent, ModelState
from lagline.sources.checkpoints import CheckpointStore, export_weights
from lagline.workspace import JobOutput, log, scratch_folder, scratch_scope

# Maximum total size, in bytes, of the partial sums received by any one task or by the driver.
MERGE_BYTES = 256 * 2**20

Sums = dict[object, np.ndarray | float]


class ShardLayout(NamedTuple):
    """Dataset partitioning: the number of ``portions`` (one per cycle), ``shards`` per portion and ``batches`` per shard."""

    portions: int
    shards: int
    batches: int


@dataclass(frozen=True)
class Schedule:
    """Training length and sharding settings. These are independent of the cluster, so training results are too.

    Attributes:
        cycles: Minimum number of cycles. A table too small to fill them is trained on for multiple passes.
        batch_size: Average number of examples per batch.
        min_batches: Minimum batches per shard per cycle. A shard's data is repeated if necessary.
        max_batches: Maximum batches per shard per cycle. Larger tables get more cycles per epoch, up to
            ``max_portions``, and then more shards.
        epochs: Minimum number of passes over all examples.
        min_shard_rows: Minimum rows per shard. Small tables use fewer than ``shards`` so each has enough to train on.
        shard_bytes: Approximate maximum shard size, since a task loads a whole shard into memory.
        checkpoint_every: Cycles between checkpoints, if a checkpoint store is configured.
    """

    cycles: int
    batch_size: int
    min_batches: int = 1
    max_batches: int = 2000
    epochs: int = 1
    shards: int = 8
    min_shard_rows: int = 256
    shard_bytes: int = 2**26
    max_portions: int = 64
    checkpoint_every: int = 2
    seed: int = 0

    def layout(self, rows: int, row_bytes: float) -> ShardLayout:
        """Compute the shard layout for a table of the given size.

        The portion count is the largest divisor of ``cycles`` the data can fill, or more if the size limits require it.
        """
        shards = min(max(rows // self.min_shard_rows, 1), self.shards)
        full_cycles = min(
            self.cycles, rows // (shards * self.batch_size * self.min_batches)
        )
        largest_divisor = max(
            (count for count in range(1, full_cycles + 1) if self.cycles % count == 0),
            default=1,
        )
        required_shards = rows / min(
            self.max_batches * self.batch_size, self.shard_bytes / max(row_bytes, 1)
        )
        portions = max(
            largest_divisor, min(math.ceil(required_shards / shards), self.max_portions)
        )
        shards = max(shards, math.ceil(required_shards / portions))
        return ShardLayout(
            portions,
            shards,
            max(math.ceil(rows / (portions * shards * self.batch_size)), 1),
        )


# A single portion of unbounded size, for full-batch gradient descent.
FULL_BATCH = Schedule(cycles=1, batch_size=sys.maxsize, max_portions=1)


class Fit(NamedTuple):
    """Training result: float64 weights, the update count, and the mean and total loss of each epoch trained."""

    weights: Weights
    updates: int
    history: list[dict]

    @staticmethod
    def of(state: ModelState, history: list[dict]) -> "Fit":
        return Fit(to_float64(state.weights), state.updates, history)

    def deliver(
        self, output: JobOutput, model: str, fixed: Weights | None = None
    ) -> Weights:
        """Report the history as ``training``, and export the weights and any ``fixed`` tensors to ``model``."""
        tensors = self.weights | (fixed or {})
        output.report("training", history=self.history)
        export_weights(
            output.spark, output.path("model"), {model: tensors}, self.updates
        )
        return tensors


class TrainingDataset:
    """Training rows, randomly sharded using a :class:`ShardLayout` derived from the row count and row size.

    ``ids`` are the key columns that determine a row's shard; ``columns`` are passed to the objective.
    """

    def __init__(
        self,
        rows: DataFrame,
        ids: Sequence[str],
        columns: Sequence[str],
        schedule: Schedule = FULL_BATCH,
    ):
        self._rows = rows.select(
            *columns, Draws(schedule.seed, *ids).bits().alias("lot")
        )
        self.schedule = schedule
        self.count, row_bytes = rows.agg(
            F.count("*"), F.max(_estimate_row_bytes(rows.select(*columns)))
        ).first()
        self.layout = schedule.layout(self.count, row_bytes or 0)
        self._portion = None

    @property
    def cycle_batches(self) -> int:
        """The number of batches per shard per cycle."""
        return max(self.layout.batches, self.schedule.min_batches)

    def cycles(self) -> list[int]:
        """Return the portion index for each cycle in the schedule."""
        num_passes = (
            max(
                self.schedule.epochs,
                math.ceil(self.schedule.cycles / self.layout.portions),
            )
            if self.count
            else 0
        )
        return list(range(self.layout.portions)) * num_passes

    @contextmanager
    def dealt(self) -> Iterator[Callable[[int], DataFrame]]:
        """Write the shards to scratch storage and yield a function that reads a portion by index.

        The shards exist until the context exits, and training calls inside the context reuse them.
        """
        if self._portion:
            yield self._portion
            return
        spark, (portions, shards, _) = self._rows.sparkSession, self.layout
        sharded_df = self._rows.withColumn(
            "shard", pmod("lot", lit(portions * shards)).cast("int")
        )
        partitioned_df = sharded_df.repartitionById(
            portions * shards, "shard"
        ).withColumn("portion", col("shard") % portions)
        with scratch_scope(spark):
            path = f"{scratch_folder(spark)}/rows"
            # Write each shard as one file with a single row group, so readers cannot split it across tasks.
            writer = partitioned_df.sortWithinPartitions(
                "portion", "shard", "lot"
            ).write.partitionBy("portion")
            writer.option("parquet.block.size", 2**31 - 1).parquet(path)
            stored_df = spark.read.schema(partitioned_df.drop("lot").schema).parquet(
                path
            )
            self._portion = lambda portion_id: stored_df.where(
                col("portion") == portion_id
            ).drop("portion")
            try:
                yield self._portion
            finally:
                self._portion = None


def sum_chunks(
    rows: DataFrame,
    chunk_fn: Callable[[list[np.ndarray]], Sums],
    result_bytes: int,
    chunk_rows: int = 1024,
) -> Sums:
    """Apply ``chunk_fn`` to the columns of each chunk of rows and sum the results."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Sums:
        return _merge_sums(
            chunk_fn(
                [to_numpy(column) for column in batch.slice(start, chunk_rows).columns]
            )
            for batch in batches
            for start in range(0, batch.num_rows, chunk_rows)
        )

    return sum_partitions(rows, aggregate_partition, result_bytes)


def sum_partitions(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Sums],
    result_bytes: int,
) -> Sums:
    """Apply ``partition_fn`` to each partition and sum the results, using tree aggregation if their size requires it."""
    fan_in = min(max(MERGE_BYTES // result_bytes, 2), 256)

    def make_mapper(aggregate_fn: Callable) -> Callable:
        def map_partition(batches):
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch(
                {"part": [partition_id], "sums": [pickle.dumps(aggregate_fn(batches))]}
            )

        return map_partition

    def merge(batches):
        return _merge_sums(
            pickle.loads(sums.as_py()) for batch in batches for sums in batch["sums"]
        )

    schema = "part bigint, sums binary"
    num_partitions = rows.rdd.getNumPartitions()
    partials_df = rows.mapInArrow(make_mapper(partition_fn), schema)
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partials_df = (
            partials_df.repartition(num_partitions, "part")
            .sortWithinPartitions("part")
            .mapInArrow(make_mapper(merge), schema)
        )
    return _merge_sums(pickle.loads(row["sums"]) for row in partials_df.collect())


def run_gradient_descent(
    dataset: TrainingDataset,
    objective: Objective,
    weights: Weights,
    optimizers: Mapping[str, GradientDescent],
    updates: int,
    per_example: bool = False,
) -> Iterator[tuple[str, ModelState, float]]:
    """Run full-batch gradient descent on the total loss, or on the mean loss if ``per_example`` is set.

    All optimizers share each scan. Yields each optimizer's name, state and loss after 0, 1, ... ``updates`` updates.
    """
    if not dataset.count:
        return
    states = {name: ModelState(copy.deepcopy(weights)) for name in optimizers}
    scale = 1 / dataset.count if per_example else 1.0

    def compute_loss_and_gradients(batch: list[np.ndarray]) -> Sums:
        sums = {}
        for name, state in states.items():
            ((sums[name], gradients),) = objective(state.weights, batch, None)
            sums |= {(name, tensor): gradient for tensor, gradient in gradients.items()}
        return sums

    with dataset.dealt() as read_portion:
        for step in range(updates + 1):
            sums = sum_chunks(
                read_portion(0).drop("shard"),
                compute_loss_and_gradients,
                len(states) * _weight_bytes(weights),
            )
            for name, optimizer in optimizers.items():
                yield name, states[name], scale * sums[name] + optimizer.penalty(
                    states[name].weights
                )
                if step < updates:
                    optimizer.step(
                        states[name],
                        {tensor: scale * sums[name, tensor] for tensor in weights},
                    )


def train_cycle(
    dataset: TrainingDataset,
    portion_df: DataFrame,
    objective: Objective,
    initial_state: ModelState,
    optimizer: GradientDescent,
    steps: range | None = None,
) -> tuple[ModelState, np.ndarray]:
    """Train a copy of ``initial_state`` on each shard of a portion and average the copies, weighted by row count.

    Also returns the total loss of each complete pass. Pass a range as ``steps`` to run only part of a cycle.
    """
    batches_per_pass = dataset.layout.batches
    seed = dataset.schedule.seed
    cycle_batches = dataset.cycle_batches
    steps = steps or range(cycle_batches)

    def train_shard(shard_id: int, columns: list[np.ndarray]) -> Sums:
        shuffle_rng = np.random.default_rng(
            [seed, shard_id, initial_state.updates - steps.start]
        )
        rng = np.random.default_rng([seed, shard_id, initial_state.updates, 1])
        state = copy.deepcopy(initial_state)
        num_rows = len(columns[0])
        losses = np.zeros(cycle_batches // batches_per_pass + 1)
        passes = (
            np.array_split(shuffle_rng.permutation(num_rows), batches_per_pass)
            for _ in itertools.count()
        )
        for step, indices in zip(
            steps,
            itertools.islice(itertools.chain.from_iterable(passes), steps.start, None),
        ):
            if len(indices):
                for loss, gradients in objective(
                    state.weights, [column[indices] for column in columns], rng
                ):
                    optimizer.step(state, gradients)
                    losses[step // batches_per_pass] += loss
        # Sum in float64 and cast back later, so the average does not depend on how shards are grouped into tasks.
        tensors = {"weights": state.weights, "slots": state.slots}
        sums = {
            (kind, name): np.float64(num_rows) * tensor
            for kind in tensors
            for name, tensor in tensors[kind].items()
        }
        return sums | {
            "rows": num_rows,
            "updates": num_rows * state.updates,
            "losses": losses,
        }

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Sums:
        return _merge_sums(itertools.starmap(train_shard, _iter_shards(batches)))

    sums = sum_partitions(
        portion_df, train_shards, 6 * _weight_bytes(initial_state.weights)
    )
    if not np.isfinite(sums["losses"]).all():
        raise FloatingPointError(
            f"Training diverged after update {initial_state.updates}"
        )

    def average_tensors(kind: str) -> Weights:
        dtype = initial_state.weights["w1"].dtype
        return {
            key[1]: (value / sums["rows"]).astype(dtype)
            for key, value in sums.items()
            if key[0] == kind
        }

    updates = max(
        round(sums["updates"] / sums["rows"]), initial_state.updates + len(steps)
    )
    return (
        ModelState(average_tensors("weights"), average_tensors("slots"), updates),
        sums["losses"][:-1],
    )


def fit(
    dataset: TrainingDataset,
    objective: Objective,
    weights: Weights,
    optimizer: GradientDescent,
    checkpoints: "TrainingCheckpoints | None" = None,
) -> Fit:
    """Train a model from the initial ``weights``, following the dataset's schedule.

    With ``checkpoints``, training resumes from the latest checkpoint. An interrupted schedule is completed with its
    original layout, and a completed schedule is run again.
    """
    state, progress = (checkpoints and checkpoints.restore()) or (
        ModelState(weights),
        TrainingProgress(dataset.layout),
    )
    if progress.cycles % progress.layout.portions:
        dataset.layout = progress.layout
    if progress.layout != dataset.layout or progress.cycles >= len(dataset.cycles()):
        progress = TrainingProgress(dataset.layout)
    cycles = dataset.cycles()
    portions = dataset.layout.portions
    history = []
    with dataset.dealt() as read_portion:
        for portion_id in cycles[progress.cycles :]:
            state, losses = train_cycle(
                dataset, read_portion(portion_id), objective, state, optimizer
            )
            progress = TrainingProgress(
                dataset.layout,
                progress.cycles + 1,
                (progress.loss if portion_id else 0) + losses[0],
            )
            if portion_id == portions - 1:
                # A cycle can span multiple epochs only when the table is a single portion.
                epoch_losses = losses if portions == 1 else [progress.loss]
                first_epoch = (progress.cycles // portions - 1) * len(epoch_losses)
                history += [
                    log_epoch(epoch, loss, dataset.count)
                    for epoch, loss in enumerate(epoch_losses, first_epoch)
                ]
            checkpoint_due = (
                progress.cycles % dataset.schedule.checkpoint_every == 0
                or progress.cycles == len(cycles)
            )
            if checkpoints and checkpoint_due:
                checkpoints.save(state, progress, losses[-1] * portions / dataset.count)
    return Fit.of(state, history)


def log_epoch(epoch: int, total_loss: float, num_examples: int) -> dict:
    """Log an epoch's mean and total loss, and return them as a history entry."""
    entry = {
        "epoch": epoch,
        "mean_loss": float(total_loss) / num_examples,
        "total_loss": float(total_loss),
    }
    log.info("training: %s", entry)
    return entry


class TrainingProgress(NamedTuple):
    """The number of ``cycles`` completed with ``layout``, and the cumulative ``loss`` of the current epoch."""

    layout: ShardLayout
    cycles: int = 0
    loss: float = 0.0


@dataclass(frozen=True)
class TrainingCheckpoints:
    """Saves and restores all state needed to resume training exactly, as one model in a checkpoint store.

    ``fixed`` tensors, such as input scaling parameters, are saved with every checkpoint.
    """

    store: CheckpointStore
    model: str
    fixed: Weights | None = None

    def save(
        self, state: ModelState, progress: TrainingProgress, mean_loss: float
    ) -> None:
        slots = {f"optimizer/{name}": tensor for name, tensor in state.slots.items()}
        metadata = {
            "layout": progress.layout,
            "cycles": progress.cycles,
            "epoch_loss": progress.loss,
            "loss": mean_loss,
        }
        progress_tensors = {
            f"progress/{name}": np.atleast_1d(value) for name, value in metadata.items()
        }
        self.store.save_weights(
            {self.model: state.weights | slots | progress_tensors | (self.fixed or {})},
            state.updates,
        )

    def restore(self) -> tuple[ModelState, TrainingProgress] | None:
        """Return the model state and training progress from the latest checkpoint, or None if there is none."""
        latest = self.store.restore(self.model)
        if latest is None:
            return None
        tensors = {
            name: tensor.astype(np.float32) for name, tensor in latest.weights.items()
        }
        weights = {name: tensor for name, tensor in tensors.items() if "/" not in name}
        slots = {
            name.removeprefix("optimizer/"): tensor
            for name, tensor in tensors.items()
            if name.startswith("optimizer/")
        }
        layout, (cycles,), (loss,) = (
            tensors[f"progress/{name}"] for name in ("layout", "cycles", "epoch_loss")
        )
        return ModelState(weights, slots, latest.step), TrainingProgress(
            ShardLayout(*map(int, layout)), int(cycles), float(loss)
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield the shard ID and remaining columns for each shard in a partition."""

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:stop] for start, stop in itertools.pairwise(bounds))

    chunks = itertools.chain.from_iterable(map(split_by_shard, batches))
    for shard_id, shard_chunks in itertools.groupby(
        chunks, lambda chunk: chunk["shard"][0].as_py()
    ):
        yield shard_id, [
            to_numpy(column)
            for column in pa.Table.from_batches(shard_chunks)
            .drop_columns("shard")
            .columns
        ]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size, in bytes, of a row of numeric, flat array and binary columns."""
    size_fns = {"binary": length, "array": lambda name: 8 * size(name)}
    return sum(
        size_fns.get(field.dataType.typeName(), lambda _: lit(8))(field.name)
        for field in rows.schema
    )


def _merge_sums(partials: Iterable[Sums]) -> Sums:
    total = {}
    for partial in partials:
        for key, value in partial.items():
            total[key] = total[key] + value if key in total else value
    return total


def _weight_bytes(weights: Weights) -> int:
    return sum(tensor.nbytes for tensor in weights.values())

"""Model checkpoint storage, with one table row per model, training step and named tensor."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from lagline.sources.tables import SCHEMAS, read_table
from lagline.workspace import Storage

CHECKPOINT_KEYS = ["model_name", "train_step"]

# Loaded weights are sent to every executor, so limit the total number of values in a model's loaded checkpoints.
MAX_LOADED_VALUES = 32_000_000


class Checkpoint(NamedTuple):
    step: int
    weights: dict[str, np.ndarray]


def load_checkpoints(
    tensors: DataFrame, models: Sequence[str], newest: int = 1
) -> dict[str, list[Checkpoint]]:
    """Load up to ``newest`` of each model's most recent checkpoints as float64, latest first."""
    size_error_sql = f"raise_error(model_name || ' has over {MAX_LOADED_VALUES} values, too many to send to every task')"
    arrow_table = (
        tensors.where(col("model_name").isin(list(models)))
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY model_name ORDER BY train_step DESC) AS age",
        )
        .where(f"age <= {newest}")
        .selectExpr("*", "sum(size(weights)) OVER (PARTITION BY model_name) AS held")
        .selectExpr(
            *CHECKPOINT_KEYS,
            "tensor",
            "shape",
            f"if(held > {MAX_LOADED_VALUES}, {size_error_sql}, weights) AS weights",
        )
        .toArrow()
    )
    weights_by_model = defaultdict(lambda: defaultdict(dict))
    for row, values in zip(
        arrow_table.drop_columns("weights").to_pylist(), arrow_table["weights"]
    ):
        tensor = values.values.to_numpy().astype(np.float64).reshape(row["shape"])
        weights_by_model[row["model_name"]][row["train_step"]][row["tensor"]] = tensor
    return {
        model: [
            Checkpoint(step, weights_by_model[model][step])
            for step in sorted(weights_by_model[model], reverse=True)
        ]
        for model in models
    }


def load_latest_weights(
    spark: SparkSession, data_dir: str, *models: str, model_dir: str | None = None
) -> list[dict[str, np.ndarray]]:
    """Load each model's latest weights from the store at ``model_dir`` if given, otherwise from ``model_weights``."""
    tensors = (
        CheckpointStore(spark, model_dir).complete()
        if model_dir
        else read_table(spark, data_dir, "model_weights")
    )
    checkpoints = load_checkpoints(tensors, models)
    if missing_models := [model for model in models if not checkpoints[model]]:
        raise LookupError(
            f"{model_dir or 'model_weights'} has no checkpoint of {missing_models}"
        )
    return [checkpoints[model][0].weights for model in models]


class CheckpointStore:
    """A Parquet table of checkpoints, partitioned by model and training step.

    Every row records its checkpoint's tensor count, so partially written checkpoints are detected and skipped
    on any file system, with or without atomic renames.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def save(self, tensors: DataFrame, keep_others: bool = True) -> None:
        """Upsert complete checkpoints by model and step. Fails if a tensor's size does not match its shape."""
        size_check_sql = (
            "size(weights) <=> aggregate(shape, 1L, (values, side) -> values * side)"
        )
        size_error_sql = "raise_error(concat_ws(' ', 'Size does not match shape:', model_name, train_step, tensor))"
        validated = tensors.selectExpr(
            *CHECKPOINT_KEYS,
            "tensor",
            "shape",
            f"if({size_check_sql}, weights, {size_error_sql}) AS weights",
            "count(*) OVER (PARTITION BY model_name, train_step) AS tensors",
            "url_encode(model_name) AS model",
        )
        writer = validated.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic" if keep_others else "static"
        )
        writer.partitionBy("model", "train_step").parquet(self._folder)

    def save_weights(
        self,
        models: Mapping[str, Mapping[str, np.ndarray]],
        step: int,
        keep_others: bool = True,
    ) -> None:
        """Save one checkpoint per model at ``step``."""
        rows = [
            (
                model,
                step,
                name,
                np.array(tensor.shape, np.int32),
                tensor.astype(np.float32).ravel(),
            )
            for model, weights in models.items()
            for name, tensor in weights.items()
        ]
        table = pa.table(
            list(map(list, zip(*rows))),
            [*CHECKPOINT_KEYS, "tensor", "shape", "weights"],
        )
        self.save(self._spark.createDataFrame(table).coalesce(1), keep_others)

    def complete(self) -> DataFrame:
        """Return the tensors of all complete checkpoints."""
        schema = f"{SCHEMAS['model_weights']}, tensors bigint, model string"
        tensors = self._spark.read.schema(schema).parquet(self._folder)
        complete_keys = (
            tensors.groupBy(*CHECKPOINT_KEYS, "tensors")
            .count()
            .where("count = tensors")
        )
        return tensors.join(complete_keys, CHECKPOINT_KEYS, "left_semi").drop(
            "tensors", "model"
        )

    def latest(self) -> DataFrame:
        """Return the tensors of each model's latest complete checkpoint, with the model's ``checkpoints`` count."""
        tensors = self.complete()
        latest_steps = tensors.groupBy("model_name").agg(
            F.max("train_step").alias("train_step"),
            count_distinct("train_step").alias("checkpoints"),
        )
        return tensors.join(latest_steps, CHECKPOINT_KEYS)

    def restore(self, model: str, step: int | None = None) -> Checkpoint | None:
        """Load the complete checkpoint of ``model`` at ``step`` (latest by default), or return None if not found."""
        if not Storage(self._spark, self._folder).exists(self._folder):
            return None
        tensors = (
            self.complete()
            if step is None
            else self.complete().where(col("train_step") == step)
        )
        return next(iter(load_checkpoints(tensors, [model])[model]), None)


def export_weights(
    spark: SparkSession,
    folder: str,
    models: Mapping[str, Mapping[str, np.ndarray]],
    step: int,
) -> None:
    """Make ``folder`` a store of just these models, so that no checkpoint of an earlier run can pass for the latest."""
    CheckpointStore(spark, folder).save_weights(models, step, keep_others=False)

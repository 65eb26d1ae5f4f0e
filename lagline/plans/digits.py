"""Jobs for handwritten digits: loading, mean centring, batching, classification and autoencoding.

Images stay in their raw 784-byte form and are scaled to [0, 1] only inside Spark tasks.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, lit, posexplode, when

from lagline.arrow import create_local_dataframe
from lagline.functions.arrays import argmax, one_hot, softmax
from lagline.functions.batched import make_batch_udf
from lagline.functions.losses import accuracy, cross_entropy
from lagline.functions.values import has_bytes
from lagline.models.autoencoders import (
    RESULT_TYPES,
    Autoencoder,
    Design,
    normalize_image_shape,
)
from lagline.models.networks import (
    Convolution,
    Dense,
    Network,
    Weights,
    dropout,
    flatten,
    max_pool,
    relu,
)
from lagline.models.objectives import (
    mean_cross_entropy,
    summed_cross_entropy,
    supervised_objective,
)
from lagline.models.optimizers import Adam, GradientDescent
from lagline.models.stopping import (
    EpochCheckpoints,
    Patience,
    StopRule,
    ValidatedFit,
    fit_until,
)
from lagline.models.training import (
    FULL_BATCH,
    TrainingDataset,
    Schedule,
    TrainingCheckpoints,
    run_gradient_descent,
    fit,
    sum_chunks,
)
from lagline.operators.ordering import Ordering, number_rows
from lagline.operators.relational import union_all
from lagline.operators.sampling import assign_epoch_batches
from lagline.session import ensure_scan_parallelism, run_concurrently
from lagline.sources.checkpoints import (
    Checkpoint,
    CheckpointStore,
    export_weights,
    load_latest_weights,
    load_checkpoints,
)
from lagline.sources.idx import read_idx, write_idx
from lagline.sources.tables import read_table
from lagline.workspace import JobOutput, materialize

SIDE, CLASSES = 28, 10
PIXELS = SIDE * SIDE
# Root mean square pixel value of a typical digit image, in which most pixels are blank.
PIXEL_SIZE = 0.3
IS_LABELLED = f"label BETWEEN 0 AND {CLASSES - 1}"
IMAGES_PER_CHUNK = 16
CHECKPOINTS_PER_PASS = 32
MEAN_IMAGE_PATH = "scaling/mean_image"

LINEAR_NETWORK = Network(flatten, Dense(1, PIXELS, CLASSES))
# Pooling before the ReLU gives the same result as pooling after it, with a quarter of the ReLU operations.
SMALL_CNN = Network(
    [Convolution(1, side=28, inputs=1, filters=4, size=5), max_pool, relu],
    [Convolution(2, side=12, inputs=4, filters=12, size=5), max_pool, relu],
    [
        Convolution(3, side=4, inputs=12, filters=26, size=4),
        relu,
        flatten,
        dropout(0.4),
    ],
    Dense(4, 26, CLASSES),
)
WIDE_CNN = Network(
    [
        Convolution(1, side=28, inputs=1, filters=32, size=5, padded=True),
        max_pool,
        relu,
    ],
    [
        Convolution(2, side=14, inputs=32, filters=64, size=5, padded=True),
        max_pool,
        relu,
        flatten,
    ],
    [Dense(3, 7 * 7 * 64, 100), relu, dropout(0.4)],
    Dense(4, 100, CLASSES),
)
AUTOENCODER_ARCHITECTURES = ("10/3 10/3 10/3", "8/5 3/5", "6/5 12/3 10/3")


def as_images(pixels: np.ndarray) -> np.ndarray:
    return pixels.reshape(-1, SIDE, SIDE, 1) / 255


def image_file_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    images_per_file: int = 4096,
) -> DataFrame:
    """Export labelled train and test images to IDX files and reload them as scaled pixels and one-hot labels.

    Images are ordered by ID across files. Rows with malformed pixels, an invalid label or any other split are
    quarantined in ``unusable``.
    """
    output = JobOutput(spark, output_dir, "image_file_load")
    images = read_table(spark, data_dir, "digit_images")
    is_valid = has_bytes("pixels", PIXELS) & expr(
        f"({IS_LABELLED} AND split IN ('train', 'test')) <=> true"
    )
    output.set_aside("unusable", images.where(~is_valid))
    numbered = number_rows(
        images.where(is_valid),
        Ordering(("split",), ("image_id",), has_copies=False, span_rows=1024),
    )
    idx_dir = output.new_path("idx")
    write_idx(numbered, idx_dir, SIDE, images_per_file)
    return load_idx_images(spark, idx_dir)


def load_idx_images(spark: SparkSession, idx_dir: str) -> DataFrame:
    """Load the IDX file pairs in a directory as scaled pixels with integer and one-hot labels."""
    one_hot_label = one_hot(col("label"), CLASSES, "int").alias("one_hot")
    return read_idx(spark, idx_dir, SIDE).select(
        "split", "position", "label", one_hot_label, "pixels"
    )


def image_mean_center(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Subtract the mean training image from each image and return 2D pixel arrays. Also writes ``mean_image``."""
    output = JobOutput(spark, output_dir, "image_mean_center")
    images, mean = _with_mean_image(_read_valid_images(spark, data_dir, output))
    mean_image = create_local_dataframe(
        spark,
        [{"pixels": mean.reshape(SIDE, SIDE).tolist()}],
        "pixels array<array<double>>",
    )
    output.save("mean_image", mean_image)
    center_udf = make_batch_udf(
        lambda pixels: (as_images(pixels) - mean)[..., 0], "array<array<double>>", 128
    )
    return ensure_scan_parallelism(images).select(
        "image_id", "split", center_udf("pixels").alias("centered")
    )


def image_epoch_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 10,
    batch_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Assign training images to mini-batches, reshuffling for each epoch."""
    train_images = _read_valid_images(spark, data_dir).where("split = 'train'")
    return assign_epoch_batches(
        train_images.select("image_id"), epochs, batch_size, seed
    )


def digit_cnn_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each image's class and probabilities with the saved ``digit_cnn``. Malformed images yield nulls.

    To use another model, set ``model_dir`` to the ``model`` output of :func:`digit_cnn_small` or :func:`digit_cnn_wide`.
    """
    (weights,) = load_latest_weights(spark, data_dir, "digit_cnn", model_dir=model_dir)
    network = SMALL_CNN if weights["w3"].ndim == 4 else WIDE_CNN
    images = read_table(spark, data_dir, "digit_images")
    cleaned_images = ensure_scan_parallelism(
        images.select(
            "image_id", when(has_bytes("pixels", PIXELS), col("pixels")).alias("pixels")
        )
    )
    return cleaned_images.select("image_id", _logits(network, weights)).select(
        "image_id", *_prediction_columns()
    )


def digit_checkpoint_evaluation(
    spark: SparkSession, data_dir: str, model: str = "digit_cnn"
) -> DataFrame:
    """Compute accuracy and cross-entropy per checkpoint and split, evaluating multiple checkpoints in each pass."""
    tensors = read_table(spark, data_dir, "model_weights").where(
        col("model_name") == model
    )
    images = ensure_scan_parallelism(
        _read_valid_images(spark, data_dir).where(IS_LABELLED)
    )

    def evaluate_checkpoints(checkpoints: list[Checkpoint]) -> DataFrame:
        def predict_logits(pixels: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    SMALL_CNN.predict(weights, as_images(pixels))
                    for _, weights in checkpoints
                ],
                axis=1,
            )

        checkpoint_logits = make_batch_udf(
            predict_logits, "array<array<double>>", IMAGES_PER_CHUNK
        )("pixels")
        train_steps = lit([step for step, _ in checkpoints]).cast("array<bigint>")
        return (
            images.select(
                "split", "label", posexplode(checkpoint_logits).alias("at", "logits")
            )
            .groupBy(get(train_steps, "at").alias("train_step"), "split")
            .agg(
                count("*").alias("images"),
                accuracy("logits", "label").alias("accuracy"),
                cross_entropy("logits", "label").alias("cross_entropy"),
            )
        )

    metric_dfs = []
    while checkpoints := load_checkpoints(tensors, [model], CHECKPOINTS_PER_PASS)[
        model
    ]:
        metric_dfs.append(evaluate_checkpoints(checkpoints))
        if len(checkpoints) < CHECKPOINTS_PER_PASS:
            break
        tensors = tensors.where(col("train_step") < checkpoints[-1].step)
    return union_all(metric_dfs)


def autoencoder_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each centred image's latent code and squared reconstruction error with the saved ``digit_coder``.

    ``model_dir`` may point to the ``model`` output of :func:`digit_autoencoder` or :func:`autoencoder_design_search`,
    in which case that model's architecture and mean image are used.
    """
    (weights,) = load_latest_weights(
        spark, data_dir, "digit_coder", model_dir=model_dir
    )
    if (mean := weights.get(MEAN_IMAGE_PATH)) is None:
        images, mean = _with_mean_image(_read_valid_images(spark, data_dir))
    else:
        images = _read_valid_images(spark, data_dir, size=mean.size)
    return Autoencoder(Design.of(weights), mean).apply(
        ensure_scan_parallelism(images), weights, ["code", "sse"]
    )


def digit_autoencoder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = Adam(0.01),
    schedule: Schedule = Schedule(cycles=4, batch_size=16, min_batches=100),
) -> DataFrame:
    """Train a convolutional autoencoder with tied weights, then encode and reconstruct the test images.

    ``baseline_sse`` is the error from always predicting the mean training image, for comparison with ``sse``.
    Writes the weights and mean image to ``model`` and reports the loss after each epoch as ``training``.
    """
    output = JobOutput(spark, output_dir, "digit_autoencoder")
    images, mean = _with_mean_image(_read_valid_images(spark, data_dir, output))
    train_dataset = TrainingDataset(
        images.where("split = 'train'"), ["image_id"], ["pixels"], schedule
    )
    autoencoder = Autoencoder(Design.named(AUTOENCODER_ARCHITECTURES[0]), mean)
    fit_result = fit(
        train_dataset,
        autoencoder.objective(),
        autoencoder.network.initial_weights(schedule.seed),
        optimizer,
    )
    weights = fit_result.deliver(output, "digit_coder", {MEAN_IMAGE_PATH: mean})
    return autoencoder.apply(
        ensure_scan_parallelism(images.where("split = 'test'")), weights
    )


def autoencoder_design_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    designs: Sequence[Design | str] = AUTOENCODER_ARCHITECTURES,
    image_shape: int | Sequence[int] = PIXELS,
    stop: StopRule = Patience(),
    optimizer: GradientDescent = Adam(0.01),
    schedule: Schedule = Schedule(cycles=1, batch_size=16, min_shard_rows=1024),
) -> DataFrame:
    """Train several autoencoder architectures with early stopping and select the best.

    After each epoch, ``stop`` receives the architecture's validation loss history (mean ``sse`` on the test images).
    Returns one row per architecture and test image, scored with the ``best_epoch`` checkpoint. The architecture with
    the lowest loss is marked ``chosen``, with ties going to the first. None is selected if either split is empty.

    Writes the selected weights and mean image to ``model`` and reports all losses as ``search``. Architectures train
    concurrently and save ``checkpoints``, so a rerun with the same output directory resumes training.
    """
    output = JobOutput(spark, output_dir, "autoencoder_design_search")
    shape = normalize_image_shape(image_shape)
    images, mean = _with_mean_image(
        _read_valid_images(spark, data_dir, output, math.prod(shape)), shape
    )
    parsed_designs = [
        Design.named(design) if isinstance(design, str) else design
        for design in designs
    ]
    autoencoders = {design.name: Autoencoder(design, mean) for design in parsed_designs}
    train_dataset = TrainingDataset(
        images.where("split = 'train'"), ["image_id"], ["pixels"], schedule
    )
    test_images = materialize(
        ensure_scan_parallelism(
            images.where("split = 'test'").select("image_id", "pixels")
        )
    )

    def train_design(name: str) -> ValidatedFit:
        autoencoder = autoencoders[name]
        checkpoint_dir = output.path(
            f"checkpoints/{name.replace('/', 'x').replace(' ', '-')}"
        )
        initial_weights = autoencoder.network.initial_weights(schedule.seed)
        checkpoints = EpochCheckpoints(spark, checkpoint_dir)
        validation_loss_fn = partial(autoencoder.cost, test_images)
        return fit_until(
            stop,
            validation_loss_fn,
            train_dataset,
            lambda _: autoencoder.objective(),
            initial_weights,
            optimizer,
            checkpoints,
        )

    def score_design(name: str, fit_result: ValidatedFit, is_best: bool) -> DataFrame:
        metric_cols = {
            "costs": lit(fit_result.costs).cast("array<double>"),
            "best_epoch": lit(fit_result.best_epoch),
        }
        scored = (
            autoencoders[name]
            .apply(test_images, fit_result.weights)
            .withColumns(metric_cols | {"chosen": lit(is_best)})
        )
        return scored.select(
            lit(name).alias("design"), "image_id", *metric_cols, "chosen", *RESULT_TYPES
        )

    if test_images.isEmpty():
        return score_design(parsed_designs[0].name, ValidatedFit([], 0, {}), False)
    with train_dataset.dealt():
        fit_results = dict(
            zip(
                autoencoders,
                run_concurrently(
                    spark, [partial(train_design, name) for name in autoencoders]
                ),
            )
        )
    best_name = min(fit_results, key=lambda name: min(fit_results[name].costs))
    output.report(
        "search",
        chosen=best_name,
        costs={name: fit_result.costs for name, fit_result in fit_results.items()},
    )
    tensors = fit_results[best_name].weights | {MEAN_IMAGE_PATH: mean}
    export_weights(
        spark,
        output.path("model"),
        {"digit_coder": tensors},
        fit_results[best_name].best_epoch,
    )
    return union_all(
        score_design(name, fit_result, name == best_name)
        for name, fit_result in fit_results.items()
    )


def digit_softmax_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = GradientDescent(0.5),
    schedule: Schedule = Schedule(cycles=4, batch_size=100, min_batches=250),
) -> DataFrame:
    """Train multinomial logistic regression from zero weights and classify the test images."""
    output = JobOutput(spark, output_dir, "digit_softmax_classifier")
    images = _read_valid_images(spark, data_dir)
    objective = supervised_objective(LINEAR_NETWORK, mean_cross_entropy, as_images)
    fit_result = fit(
        _build_training_examples(images, schedule),
        objective,
        _init_zero_weights(np.float32),
        optimizer,
    )
    return _classify_test_split(
        images, LINEAR_NETWORK, fit_result.deliver(output, "digit_softmax"), output
    )


def digit_cnn_small(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = GradientDescent(0.01),
    schedule: Schedule = Schedule(cycles=4, batch_size=8, min_batches=400),
) -> DataFrame:
    """Train a CNN with three narrow convolutional layers and classify the test images.

    Reruns resume from the latest checkpoint.
    """
    output = JobOutput(spark, output_dir, "digit_cnn_small")
    return _train_and_classify(
        _read_valid_images(spark, data_dir), SMALL_CNN, optimizer, schedule, output
    )


def digit_cnn_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimizer: GradientDescent = GradientDescent(0.001),
    schedule: Schedule = Schedule(cycles=4, batch_size=4, min_batches=100),
) -> DataFrame:
    """Train a CNN with two wide convolutional layers and a dense hidden layer, and classify the test images.

    Reruns resume from the latest checkpoint.
    """
    output = JobOutput(spark, output_dir, "digit_cnn_wide")
    return _train_and_classify(
        _read_valid_images(spark, data_dir), WIDE_CNN, optimizer, schedule, output
    )


def softmax_gradient_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    updates: int = 50,
    rate: float = 0.5,
) -> DataFrame:
    """Train a softmax classifier with exact full-batch gradient descent and return the loss history.

    Every update sums the gradient over all training images, so the history does not depend on the partitioning.
    Writes the final weights to ``weights``.
    """
    output = JobOutput(spark, output_dir, "softmax_gradient_descent")
    train_dataset = _build_training_examples(
        _read_valid_images(spark, data_dir), FULL_BATCH
    )
    objective = supervised_objective(LINEAR_NETWORK, summed_cross_entropy, as_images)
    initial_weights = _init_zero_weights(np.float64)
    optimizers = {"digit_softmax": GradientDescent(rate)}
    history = []
    for name, state, loss in run_gradient_descent(
        train_dataset, objective, initial_weights, optimizers, updates, per_example=True
    ):
        weight_norm = math.hypot(*map(np.linalg.norm, state.weights.values()))
        history.append(
            {"updates": state.updates, "loss": loss, "weight_norm": weight_norm}
        )
        if state.updates == updates:
            export_weights(
                spark, output.path("weights"), {name: state.weights}, updates
            )
    return create_local_dataframe(
        spark, history, "updates int, loss double, weight_norm double"
    )


def _read_valid_images(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput | None = None,
    size: int = PIXELS,
) -> DataFrame:
    images = read_table(spark, data_dir, "digit_images")
    if output:
        output.set_aside("wrong_size", images.where(~has_bytes("pixels", size)))
    return images.where(has_bytes("pixels", size))


def _with_mean_image(
    images: DataFrame, shape: Sequence[int] = (SIDE, SIDE, 1)
) -> tuple[DataFrame, np.ndarray]:
    """Return the images and the mean training image, or an empty DataFrame and zeros if the train split is empty."""
    sums = sum_chunks(
        images.where("split = 'train'").select("pixels"),
        lambda batch: {
            "images": len(batch[0]),
            "pixels": batch[0].sum(axis=0, dtype=np.int64),
        },
        8 * math.prod(shape),
    )
    if not sums:
        return images.where(lit(False)), np.zeros((1, *shape))
    return images, (sums["pixels"] / sums["images"]).reshape(1, *shape) / 255


def _init_zero_weights(dtype: type) -> Weights:
    return {
        name: np.zeros_like(tensor, dtype)
        for name, tensor in LINEAR_NETWORK.initial_weights(0).items()
    }


def _build_training_examples(images: DataFrame, schedule: Schedule) -> TrainingDataset:
    return TrainingDataset(
        images.where(f"split = 'train' AND {IS_LABELLED}"),
        ["image_id"],
        ["pixels", "label"],
        schedule,
    )


def _logits(network: Network, weights: Weights) -> Column:
    def predict_logits(pixels: np.ndarray) -> np.ndarray:
        return network.predict(weights, as_images(pixels))

    return make_batch_udf(predict_logits, "array<double>", IMAGES_PER_CHUNK)(
        "pixels"
    ).alias("logits")


def _prediction_columns() -> list[Column]:
    return [
        argmax("logits").alias("predicted"),
        softmax("logits").alias("probabilities"),
    ]


def _train_and_classify(
    images: DataFrame,
    network: Network,
    optimizer: GradientDescent,
    schedule: Schedule,
    output: JobOutput,
) -> DataFrame:
    """Train a CNN, saving checkpoints to ``model``, and classify the test split."""
    fit_result = fit(
        _build_training_examples(images, schedule),
        supervised_objective(network, mean_cross_entropy, as_images),
        network.initial_weights(schedule.seed, PIXEL_SIZE),
        optimizer,
        TrainingCheckpoints(
            CheckpointStore(output.spark, output.path("model")), "digit_cnn"
        ),
    )
    output.report("training", history=fit_result.history)
    return _classify_test_split(images, network, fit_result.weights, output)


def _classify_test_split(
    images: DataFrame, network: Network, weights: Weights, output: JobOutput
) -> DataFrame:
    """Classify the test images and report accuracy and cross-entropy on the labelled ones as ``test``."""
    test_images = ensure_scan_parallelism(images.where("split = 'test'"))
    scored = materialize(
        test_images.select("image_id", "label", _logits(network, weights))
    )
    metrics = (
        scored.where(IS_LABELLED)
        .agg(accuracy("logits", "label"), cross_entropy("logits", "label"))
        .first()
    )
    output.report("test", accuracy=metrics[0], cross_entropy=metrics[1])
    return scored.select("image_id", "label", *_prediction_columns())

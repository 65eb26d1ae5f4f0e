import json
import math

import numpy as np
import pytest

from lagline.models.training import Schedule
from lagline.plans import digits
from lagline.sources.checkpoints import CheckpointStore
from tests.plain_networks import digit_logits, encode_and_decode, softmax
from tests.support import (
    assert_rows_equal,
    load_latest_weights,
    collect_rows,
    load_checkpoints,
    group_sorted_rows,
    read_table_rows,
)


def load_valid_images(data_dir: str) -> list[dict]:
    rows = [
        row
        for row in read_table_rows(data_dir, "digit_images")
        if len(row["pixels"] or b"") == 784
    ]
    return [
        row | {"image": np.frombuffer(row["pixels"], np.uint8).reshape(28, 28, 1) / 255}
        for row in rows
    ]


def load_labelled_images_by_split(data_dir: str) -> dict[str, list[dict]]:
    return group_sorted_rows(
        (row for row in load_valid_images(data_dir) if row["label"] in range(10)),
        "split",
        "image_id",
    )


def compute_mean_train_image(data_dir: str) -> np.ndarray:
    return np.mean(
        [
            row["image"]
            for row in load_valid_images(data_dir)
            if row["split"] == "train"
        ],
        axis=0,
    )


@pytest.mark.parametrize("images_per_file", [40, 4096])
def test_images_round_trip_through_idx_files(spark, tables, tmp_path, images_per_file):
    expected = [
        {
            "split": split,
            "position": position,
            "label": row["label"],
            "one_hot": np.eye(10, dtype=int)[row["label"]],
            "pixels": row["image"].ravel().astype(np.float32),
        }
        for split in ("train", "test")
        for position, row in enumerate(load_labelled_images_by_split(tables)[split])
    ]
    assert_rows_equal(
        digits.image_file_load(spark, tables, str(tmp_path), images_per_file),
        expected,
        0,
    )
    assert json.loads((tmp_path / "unusable.json").read_text())["rows"] == len(
        read_table_rows(tables, "digit_images")
    ) - len(expected)


def test_centering_subtracts_mean_train_image(spark, tables):
    mean = compute_mean_train_image(tables)
    expected = [
        {
            "image_id": row["image_id"],
            "split": row["split"],
            "centered": (row["image"] - mean)[:, :, 0],
        }
        for row in load_valid_images(tables)
    ]
    assert_rows_equal(digits.image_mean_center(spark, tables), expected)


def test_every_epoch_is_an_independent_permutation(spark, tables):
    ids = sorted(
        row["image_id"] for row in load_valid_images(tables) if row["split"] == "train"
    )
    epochs = group_sorted_rows(
        collect_rows(digits.image_epoch_batches(spark, tables, batch_size=16)),
        "epoch",
        "image_id",
    )
    assert sorted(epochs) == list(range(10))
    for rows in epochs.values():
        assert [row["image_id"] for row in rows] == ids
        assert sorted((row["position"], row["batch"]) for row in rows) == [
            (i, i // 16) for i in range(len(ids))
        ]
    permutations = [
        range(len(ids)),
        *[[row["position"] for row in rows] for rows in epochs.values()],
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(11)).max() < 4.5 / math.sqrt(
        len(ids)
    )


def test_saved_classifier_scores_every_image(spark, tables):
    weights = load_latest_weights(tables, "digit_cnn")
    expected = {
        row["image_id"]: {"predicted": None, "probabilities": None}
        for row in read_table_rows(tables, "digit_images")
    }
    for row in load_valid_images(tables):
        logits = digit_logits(weights, row["image"])
        expected[row["image_id"]] = {
            "predicted": logits.argmax(),
            "probabilities": softmax(logits),
        }
    actual = collect_rows(digits.digit_cnn_scoring(spark, tables))
    assert_rows_equal(
        actual,
        [
            {"image_id": image_id, **prediction}
            for image_id, prediction in expected.items()
        ],
    )
    probs_by_id = {row["image_id"]: row["probabilities"] for row in actual}
    input_output_pairs = {
        (row["pixels"], tuple(probs_by_id[row["image_id"]]))
        for row in load_valid_images(tables)
    }
    assert len(input_output_pairs) == len(dict(input_output_pairs))


def test_checkpoints_are_evaluated_on_every_split(spark, tables, monkeypatch):
    monkeypatch.setattr(digits, "CHECKPOINTS_PER_PASS", 2)
    expected = []
    for step, weights in load_checkpoints(tables, "digit_cnn").items():
        for split, rows in load_labelled_images_by_split(tables).items():
            probs_and_labels = [
                (softmax(digit_logits(weights, row["image"])), row["label"])
                for row in rows
            ]
            metrics = {
                "accuracy": np.mean(
                    [probs.argmax() == label for probs, label in probs_and_labels]
                ),
                "cross_entropy": np.mean(
                    [-math.log(probs[label]) for probs, label in probs_and_labels]
                ),
            }
            expected.append(
                {"train_step": step, "split": split, "images": len(rows), **metrics}
            )
    assert_rows_equal(digits.digit_checkpoint_evaluation(spark, tables), expected)


def test_saved_autoencoder_scores_every_image(spark, tables):
    weights = load_latest_weights(tables, "digit_coder")
    mean = compute_mean_train_image(tables)
    expected = []
    for row in load_valid_images(tables):
        latent, decoded = encode_and_decode(weights, row["image"] - mean)
        expected.append(
            {
                "image_id": row["image_id"],
                "code": latent,
                "sse": ((decoded + mean - row["image"]) ** 2).sum(),
            }
        )
    assert_rows_equal(digits.autoencoder_scoring(spark, tables), expected)


def test_gradient_descent_matches_numpy_reference(spark, learning_tables):
    rows = load_labelled_images_by_split(learning_tables)["train"]
    x = np.array([[*row["image"].ravel(), 1] for row in rows])
    one_hot = np.eye(10)[[row["label"] for row in rows]]
    weights, expected = np.zeros((785, 10)), []
    for updates in range(51):
        probs = np.array([softmax(logits) for logits in x @ weights])
        expected.append(
            {
                "updates": updates,
                "loss": -np.log(probs[one_hot > 0]).mean(),
                "weight_norm": np.linalg.norm(weights),
            }
        )
        weights -= 0.5 * x.T @ (probs - one_hot) / len(rows)
    assert_rows_equal(digits.softmax_gradient_descent(spark, learning_tables), expected)


@pytest.mark.parametrize(
    "job, needed",
    [
        ("digit_softmax_classifier", 0.8),
        ("digit_cnn_small", 0.8),
        ("digit_cnn_wide", 0.5),
    ],
)
def test_classifiers_reach_minimum_accuracy(
    spark, learning_tables, tmp_path, job, needed
):
    actual = collect_rows(getattr(digits, job)(spark, learning_tables, str(tmp_path)))
    test_labels = {
        row["image_id"]: row["label"]
        for row in load_valid_images(learning_tables)
        if row["split"] == "test"
    }
    assert {row["image_id"]: row["label"] for row in actual} == test_labels
    for row in actual:
        assert (sum(row["probabilities"]), row["predicted"]) == (
            pytest.approx(1),
            np.argmax(row["probabilities"]),
        )
    accuracy = np.mean(
        [
            row["predicted"] == row["label"]
            for row in actual
            if row["label"] in range(10)
        ]
    )
    assert (
        needed
        <= accuracy
        == pytest.approx(json.loads((tmp_path / "test.json").read_text())["accuracy"])
    )


def test_autoencoder_beats_mean_image_baseline(spark, learning_tables):
    images = {
        row["image_id"]: row["image"].ravel()
        for row in load_valid_images(learning_tables)
        if row["split"] == "test"
    }
    actual = collect_rows(digits.digit_autoencoder(spark, learning_tables))
    mean = compute_mean_train_image(learning_tables).ravel()
    assert sorted(row["image_id"] for row in actual) == sorted(images)
    for row in actual:
        assert len(row["code"]) == 160 and min(row["code"]) >= 0
        assert row["sse"] == pytest.approx(
            ((row["reconstruction"] - images[row["image_id"]]) ** 2).sum()
        )
        assert row["baseline_sse"] == pytest.approx(
            ((mean - images[row["image_id"]]) ** 2).sum()
        )
    assert sum(row["sse"] for row in actual) < 0.8 * sum(
        row["baseline_sse"] for row in actual
    )


def test_rerun_resumes_training_from_latest_checkpoint(spark, tables, tmp_path):
    short_schedule = Schedule(cycles=1, batch_size=8)
    steps = []
    for _ in range(2):
        digits.digit_cnn_small(spark, tables, str(tmp_path), schedule=short_schedule)
        steps.append(
            CheckpointStore(spark, f"{tmp_path}/model").restore("digit_cnn").step
        )
    assert steps[1] == 2 * steps[0] > 0


def test_scoring_from_model_dir_matches_training_output(spark, tables, tmp_path):
    short_schedule = Schedule(cycles=2, batch_size=8, min_batches=30)
    for train, score in (
        (digits.digit_cnn_wide, digits.digit_cnn_scoring),
        (digits.digit_autoencoder, digits.autoencoder_scoring),
    ):
        trained_df = train(
            spark, tables, f"{tmp_path}/{train.__name__}", schedule=short_schedule
        )
        scored_df = score(spark, tables, f"{tmp_path}/{train.__name__}/model")
        assert_rows_equal(
            scored_df.join(trained_df, "image_id", "left_semi"),
            collect_rows(trained_df.select(scored_df.columns)),
            1e-5,
        )


def test_autoencoder_reports_loss_once_per_epoch(spark, tables, tmp_path):
    train_count = sum(row["split"] == "train" for row in load_valid_images(tables))
    digits.digit_autoencoder(
        spark,
        tables,
        str(tmp_path),
        schedule=Schedule(2, batch_size=train_count, min_batches=3),
    )
    history = json.loads((tmp_path / "training.json").read_text())["history"]
    assert [entry["epoch"] for entry in history] == list(range(6))
    assert all(
        entry["total_loss"] == pytest.approx(train_count * entry["mean_loss"])
        for entry in history
    )

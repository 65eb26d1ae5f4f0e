"""Tests for autoencoder design search: stopping criteria, checkpoint recovery and model selection."""

import json

import numpy as np
import pytest

from lagline.models.autoencoders import Design, normalize_image_shape
from lagline.plans import digits
from lagline.workspace import Storage
from tests.awkward_tables import write_table
from tests.support import assert_rows_equal, collect_rows


def test_rejects_invalid_shapes_and_designs():
    assert normalize_image_shape(784) == normalize_image_shape([28, 28]) == (28, 28, 1)
    assert Design.named("8/5 3/5") == Design((8, 3), (5, 5))
    for invalid_call in (
        lambda: normalize_image_shape(783),
        lambda: Design([4, 4], [3]),
        lambda: Design([0], [3]),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_resumed_search_matches_uninterrupted_run_on_non_square_rgb_images(
    spark, tmp_path
):
    rng, checked_epochs = np.random.default_rng(0), []
    images = [
        (i, "test" if i % 4 == 0 else "train", None, rng.bytes(90 - (i % 25 == 1)))
        for i in range(100)
    ]
    write_table(tmp_path, "digit_images", images)

    def run_search(output_dir: str, crash_after: int | None = None):
        def should_stop(losses) -> bool:
            checked_epochs.append(len(losses))
            assert len(losses) != crash_after, "interrupted"
            return len(losses) == 4

        checked_epochs.clear()
        designs = [Design([3], [2]), "2/3 4/1"]
        return digits.autoencoder_design_search(
            spark,
            str(tmp_path),
            f"{tmp_path}/{output_dir}",
            designs,
            (5, 6, 3),
            should_stop,
        )

    expected = collect_rows(run_search("whole"))
    assert all(
        len(row["costs"]) == 4 and len(row["reconstruction"]) == 90 for row in expected
    )
    assert json.loads((tmp_path / "whole/wrong_size.json").read_text())["rows"] == 4
    with pytest.raises(AssertionError, match="interrupted"):
        run_search("parts", crash_after=3)
    # Truncate one design's latest checkpoint record to simulate a crash mid-write.
    truncated_path = f"{tmp_path}/parts/checkpoints/3x2/epoch-000003.json"
    Storage(spark, truncated_path).write_text(truncated_path, '{"costs": [0.1, ')
    assert_rows_equal(run_search("parts"), expected, 0)
    assert sorted(checked_epochs) == [2, 3, 3, 4, 4]

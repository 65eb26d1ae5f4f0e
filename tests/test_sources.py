"""Tests for file sources and stores, including synthetic corrupt inputs."""

import struct
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from lagline import cli
from lagline.sources import checkpoints
from lagline.sources.idx import read_idx
from lagline.sources.named_files import write_named_files
from lagline.sources.text_lines import read_lines
from lagline.workspace import (
    materialize,
    releases_scratch,
    scratch_folder,
    scratch_scope,
    shared_folder,
)

IMAGES = struct.pack(">4I", 2051, 2, 2, 2) + bytes([0, 51, 102, 255] * 2)
LABELS = struct.pack(">2I", 2049, 2) + bytes([7, 0])


def test_reads_idx_pair_without_shard_number(spark, tmp_path):
    (tmp_path / "t10k-images-idx3-ubyte").write_bytes(IMAGES)
    (tmp_path / "t10k-labels-idx1-ubyte").write_bytes(LABELS)
    actual = read_idx(spark, str(tmp_path), side=2).collect()
    assert [row[:3] for row in actual] == [("t10k", 0, 7), ("t10k", 1, 0)]
    assert actual[0]["pixels"] == pytest.approx([0, 0.2, 0.4, 1])


def test_single_idx_file_is_split_across_tasks(spark, tmp_path):
    pixels = np.random.default_rng(0).integers(0, 256, (130, 4), np.uint8)
    (folder := tmp_path / "hand writing").mkdir()
    for shard, part in enumerate((pixels[:101], pixels[:0], pixels[101:])):
        image_header = struct.pack(">4I", 2051, len(part), 2, 2)
        label_header = struct.pack(">2I", 2049, len(part))
        (folder / f"train-{shard}-images-idx3-ubyte").write_bytes(
            image_header + part.tobytes()
        )
        (folder / f"train-{shard}-labels-idx1-ubyte").write_bytes(
            label_header + (part[:, 0] % 10).tobytes()
        )
    df = read_idx(spark, str(folder), side=2, images_per_range=10)
    actual = sorted(df.selectExpr("*", "spark_partition_id() AS task").collect())
    assert [row[:3] for row in actual] == [
        ("train", i, image[0] % 10) for i, image in enumerate(pixels)
    ]
    assert np.array([row["pixels"] for row in actual]) == pytest.approx(pixels / 255)
    assert len({row["task"] for row in actual[:101]}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


@pytest.mark.parametrize(
    "images, labels, complaint",
    [
        (LABELS + IMAGES, LABELS, "magic number"),
        (IMAGES[:-1], LABELS, "wrong size"),
        (IMAGES, struct.pack(">2I", 2049, 1) + b"\x07", "2 images but 1 labels"),
        (IMAGES, b"", "needs one image and one label file"),
    ],
    ids=["magic", "truncated", "counts", "partner"],
)
def test_rejects_corrupt_idx_files(spark, tmp_path, images, labels, complaint):
    (tmp_path / "train-images-idx3-ubyte").write_bytes(images)
    (tmp_path / "train-labels-idx1-ubyte").write_bytes(labels)
    with pytest.raises(Exception, match=complaint):
        read_idx(spark, str(tmp_path), side=2).collect()


def test_checkpoint_store_overwrites_steps_and_skips_partial_writes(spark, tmp_path):
    store = checkpoints.CheckpointStore(spark, f"{tmp_path}/store")
    name = "näme/1"
    assert store.restore(name) is None
    store.save_weights(
        {
            name: {"w1": np.zeros((2, 3)), "old": np.zeros(1)},
            "other": {"w1": np.ones(1)},
        },
        10,
    )
    store.save_weights({name: {"w1": np.ones((2, 3))}}, 10)
    store.save_weights({name: {"w1": np.zeros((2, 3)), "b1": np.zeros(3)}}, 9)
    (older_dir,) = tmp_path.glob("store/*/train_step=9")
    spark.read.parquet(str(older_dir)).where("tensor = 'w1'").write.parquet(
        str(older_dir.with_name("train_step=11"))
    )
    step, weights = store.restore(name)
    assert (step, list(weights), weights["w1"].tolist()) == (
        10,
        ["w1"],
        [[1, 1, 1]] * 2,
    )
    assert store.restore("other").step == 10


def test_rejects_tensors_with_wrong_shape_or_over_load_limit(
    spark, tmp_path, monkeypatch
):
    tensors_df = spark.sql(
        "SELECT 'm' model_name, 1L train_step, 'w1' tensor, array(2, 2) shape, array(1F, 2F, 3F) weights"
    )
    with pytest.raises(Exception, match="Size does not match shape"):
        checkpoints.CheckpointStore(spark, str(tmp_path)).save(tensors_df)
    monkeypatch.setattr(checkpoints, "MAX_LOADED_VALUES", 2)
    with pytest.raises(Exception, match="too many to send"):
        checkpoints.load_checkpoints(tensors_df, ["m"])


def test_write_named_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of"):
        write_named_files(
            spark.sql("SELECT '../x' path, 0 piece, 'text' content"),
            f"{tmp_path}/inner",
        )


def test_intermediate_tables_use_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(9)).inputFiles()
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_removes_only_data_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = Path(scratch_folder(spark).removeprefix("file:"))
        assert scoped_dir.exists()
    assert not scoped_dir.exists() and outer_df.count() == 3


def test_releases_scratch_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_files = []

    @releases_scratch
    def job(df):
        intermediate_files.extend((materialized_df := materialize(df)).inputFiles())
        return materialized_df.where("id > 0")

    assert job(spark.range(3)).count() == 2
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )


def test_cli_runs_batch_and_streaming_jobs(spark, tables, tmp_path):
    cli.main(
        ["series_chunks", tables, "--output", f"{tmp_path}/batch", "--set", "length=7"],
        spark,
    )
    assert len(spark.read.parquet(f"{tmp_path}/batch/result").first()["inputs"]) == 7
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/sales.parquet").write_bytes(
        Path(tables, "daily_sales.parquet").read_bytes()
    )
    cli.main(
        ["stream_item_means", f"{tmp_path}/inbox", "--output", f"{tmp_path}/live"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/live/table/changes").count() > 0


def test_many_small_folders_are_listed_and_read_by_few_tasks(spark, tmp_path):
    context = spark.sparkContext
    num_folders = 40 * spark.sparkContext.defaultParallelism
    for i in range(num_folders):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "log.txt").write_text(f"{i}\n")
    context.setLocalProperty("spark.jobGroup.id", "small folders")
    try:
        lines_df = read_lines(spark, [str(tmp_path)], "log.txt")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("small folders")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        < num_folders / 2
    )
    assert sorted(int(row["line"]) for row in lines_df.collect()) == list(
        range(num_folders)
    )

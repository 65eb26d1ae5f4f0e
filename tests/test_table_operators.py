"""Example-based tests for relational, encoding, splitting and resampling operators."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import date_add, expr, lit

from lagline.arrow import create_local_dataframe, to_arrow, to_numpy
from lagline.operators import bootstrap
from lagline.operators.bootstrap import bootstrap_means
from lagline.operators.relational import first_per_key, new_keys, union_all
from lagline.operators.returns import add_advantages
from lagline.operators.sampling import assign_epoch_batches
from lagline.operators.splits import split_by_date, split_by_ids, split_by_position


def column(df, name, order_by="id"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def test_splits(spark):
    days_df = spark.range(11).withColumn(
        "day", date_add(lit(date(2016, 1, 1)), expr("int(id)"))
    )
    assert column(
        days_df.withColumn("split", split_by_date(days_df, "day")), "split"
    ) == ["train"] * 10 + ["test"]
    by_count_df = days_df.selectExpr("id", "id AS position").withColumn(
        "split", split_by_position(count=2)
    )
    assert column(by_count_df, "split") == ["train"] * 2 + ["test"] * 9
    holdout_df = spark.sql("VALUES 9L, 10L, 10L, 99L AS held(id)")
    assert (
        column(split_by_ids(days_df, holdout_df, ["id"]), "split")
        == ["train"] * 9 + ["test"] * 2
    )


def test_keys_and_unions(spark):
    df = spark.sql(
        "VALUES (1, 5, 'late'), (1, 2, 'early'), (2, 9, NULL), (3, 0, 'new') AS rows(id, at, note)"
    )
    assert column(first_per_key(df, ["id"], ["at"]), "note") == ["early", None, "new"]
    assert column(new_keys(df, df.where("at > 0"), ["id"]), "id") == [3]
    assert union_all([df, df.select("note", "id")]).where("at IS NULL").count() == 4


def test_epoch_batches_preserve_order_without_seed(spark):
    batches_df = assign_epoch_batches(spark.range(5), epochs=2, batch_size=2, seed=None)
    assert column(batches_df, "batch", ["epoch", "id"]) == [0, 0, 1, 1, 2] * 2


def test_advantages_without_baseline_or_with_own_moments(spark):
    steps_df = spark.range(1, 4).selectExpr(
        "id", "0 AS run_id", "0 AS batch", "double(id) AS q", "-double(id) AS b"
    )
    for actual_df in (
        add_advantages(steps_df, "q", None),
        add_advantages(steps_df, "q", "b", own_moments=True),
    ):
        assert column(actual_df, "advantage") == pytest.approx(
            [-1.224745, 0, 1.224745], abs=1e-5
        )


@pytest.mark.parametrize("shard_rows", [2048, 50], ids=["whole", "sharded"])
def test_bootstrap_intervals_for_normal_skewed_and_constant_groups(spark, shard_rows):
    groups = {
        "smooth": np.random.default_rng(0).normal(size=400),
        "one outlier": [400.0] + [0.0] * 399,
        "flat": [0.1] * 3,
    }
    rows = [
        {"name": name, "id": i, "x": x}
        for name, values in groups.items()
        for i, x in enumerate(values)
    ]
    df = create_local_dataframe(spark, rows, "name string, id int, x double")
    intervals_df = bootstrap_means(df, ["name"], "id", "x", shard_rows=shard_rows)
    actual = {
        row["name"]: (row["band_low"], row["band_high"])
        for row in intervals_df.collect()
    }
    mean = groups["smooth"].mean()
    std_error = groups["smooth"].std() / 20
    assert actual["smooth"] == pytest.approx(
        (mean - std_error, mean + std_error), abs=0.12 * std_error
    )
    assert (actual["one outlier"], actual["flat"]) == (
        pytest.approx((0, 2)),
        (0.1, 0.1),
    )


def test_bootstrap_intervals_are_independent_of_sharding(spark):
    df = spark.range(330).selectExpr(
        "id", "id < 300 AS is_large", "exp(sin(id) * 3) AS x"
    )
    unsharded, sharded = (
        np.array(
            sorted(
                bootstrap_means(
                    df, ["is_large"], "id", "x", shard_rows=shard_rows
                ).collect()
            )
        )
        for shard_rows in (2048, 7)
    )
    assert sharded == pytest.approx(unsharded, rel=1e-12)


def test_large_groups_of_equal_size_reuse_resample_weights(monkeypatch):
    calls, resample = [], bootstrap._resample_shares
    monkeypatch.setattr(
        bootstrap,
        "_resample_shares",
        lambda *args: calls.append(args[:2]) or resample(*args),
    )
    values = np.random.default_rng(0).normal(size=(6, 20))
    shards = to_arrow(values.reshape(12, 10))
    partials = bootstrap._partial_means(
        shards, pa.array([20] * 12), pa.array([0, 10] * 6), 50, 0
    )
    assert calls == [(20, range(10)), (20, range(10, 20))]
    assert to_numpy(partials).reshape(6, 2, 50).sum(axis=1) == pytest.approx(
        values @ resample(20, range(20), 50, 0)
    )

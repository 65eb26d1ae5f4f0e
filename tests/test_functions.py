"""Example-based tests for column functions."""

import math
from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit, sort_array

from lagline.functions.arrays import (
    argmax,
    is_finite_vector,
    length_mask,
    one_hot,
    softmax,
    reshape_to_square,
)
from lagline.functions.calendar import calendar_vector, payday_distance
from lagline.functions.draws import Draws
from lagline.functions.losses import categorical_neg_log_prob, huber, weighted_log_error
from lagline.functions.schedules import linear_schedule, piecewise_schedule
from lagline.functions.values import clip, map_values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column for each comma-separated SQL expression, bound as ``x``."""
    return lambda column, values: [
        row[0]
        for row in spark.sql(f"SELECT explode(array({values})) x")
        .select(column)
        .collect()
    ]


def test_payday_distance_assumes_31_day_months(apply):
    assert apply(
        payday_distance(expr("make_date(2016, 1, x)")), "1, 8, 15, 16, 23, 28, 31"
    ) == [0, 7, 0, 1, 8, 3, 0]
    assert apply(payday_distance("x"), "date'2017-02-28'") == [3]


def test_calendar_vector_encodes_last_second_of_year(apply):
    (vector,) = apply(calendar_vector("x"), "timestamp_ntz'2017-12-31 23:59:59'")
    assert [i for i, value in enumerate(vector) if value] == [11, 42, 49, 73, 79]


def test_scalar_mappings(apply):
    assert apply(huber("x"), "0.5D, 1D, -3D") == [0.125, 0.5, 2.5]
    assert apply(clip("x", -1, 2), "-4, 1, 9, NULL") == [-1, 1, 2, None]
    assert apply(map_values("x", {0: 1.0, 1: 1.25}), "0, 1, 2, NULL") == [
        1.0,
        1.25,
        None,
        None,
    ]


def test_softmax_and_log_probability_are_stable_for_large_logits(apply):
    assert apply(softmax("x"), "array(1000D, 1000D, -1000D), NULL") == [
        [0.5, 0.5, 0.0],
        None,
    ]
    assert apply(categorical_neg_log_prob("x", lit(1)), "array(1000D, -1000D)") == [
        2000
    ]
    assert apply(argmax("x"), "array(1, 7, 7)") == [1]


def test_array_encoding_and_reshaping(apply):
    assert apply(one_hot(col("x"), 3, "int"), "0, 2") == [[1, 0, 0], [0, 0, 1]]
    assert apply(length_mask("x", 2), "0, 1, 5") == [
        [False, False],
        [True, False],
        [True, True],
    ]
    assert apply(reshape_to_square("x"), "array(1, 2, 3, 4)") == [[[1, 2], [3, 4]]]
    with pytest.raises(SparkRuntimeException, match="not a square"):
        apply(reshape_to_square("x"), "array(1, 2, 3)")


def test_is_finite_vector_rejects_incomplete_and_non_finite_vectors(apply):
    invalid = "array(1F, NULL), array(1F, float('nan')), array(float('-inf'), 1F), array(1F), array(), NULL"
    assert (
        apply(is_finite_vector("x", 2), f"array(1F, 2F), {invalid}")
        == [True] + [False] * 6
    )


def test_schedules(apply):
    knots = [(0, 1.0), (10, 0.1)]
    assert apply(
        piecewise_schedule("x", knots, outside=0.01), "-1, 0, 5, 10"
    ) == pytest.approx([0.01, 1, 0.55, 0.01])
    assert apply(
        piecewise_schedule(
            "x", knots, interpolate=lambda left, right, fraction: lit(left)
        ),
        "5",
    ) == [1.0]
    assert apply(linear_schedule("x", 10, final=0.2), "0, 5, 50") == pytest.approx(
        [1, 0.6, 0.2]
    )
    with pytest.raises(SparkRuntimeException, match="outside the schedule: 10"):
        apply(piecewise_schedule("x", knots), "10")
    with pytest.raises(ValueError, match="time order"):
        piecewise_schedule("x", knots[::-1])


def test_weighted_log_error_clamps_negatives_and_skips_unlabelled_rows(spark):
    df = spark.sql(
        f"VALUES (3D, 0D, 1D), (0, {math.e - 1}, 1.25), (-2, 0, 1), (NULL, 5, 9) AS rows(y, p, w)"
    )
    assert df.agg(weighted_log_error("y", "p", "w")).first()[0] == pytest.approx(
        0.987898, abs=1e-6
    )
    error_without_first_row = weighted_log_error("y", "p", "w", skip_first_by=-col("y"))
    assert df.agg(error_without_first_row).first()[0] == pytest.approx(
        0.620174, abs=1e-6
    )


def test_draws_depend_on_seed_and_key_but_not_on_partitioning(spark):
    def collect_draws(seed, num_partitions):
        return sorted(
            spark.range(0, 100, 1, num_partitions)
            .select("id", Draws(seed, "id").uniform())
            .collect()
        )

    assert collect_draws(1, 1) == collect_draws(1, 7) != collect_draws(2, 7)


def test_distinct_integers_samples_combinations_uniformly(spark):
    sample = sort_array(Draws(0, "id").distinct_integers(3, lit(5).cast("long")))
    counts = {
        tuple(numbers): count
        for numbers, count in spark.range(20_000).groupBy(sample).count().collect()
    }
    assert counts == pytest.approx(
        dict.fromkeys(combinations(range(5), 3), 2000), rel=0.1
    )

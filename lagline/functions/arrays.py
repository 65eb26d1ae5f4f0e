"""Expressions on array columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    exp,
    least,
    lit,
    log,
    raise_error,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lagline.functions.values import ColumnOrName, as_column, is_finite


def is_finite_vector(vector: ColumnOrName, size: int | None = None) -> Column:
    """Check that the array is non-empty, has length ``size`` if given, and contains no null, NaN or infinite values."""
    # NaN sorts above infinity, and array_contains returns null if there is a null and no match. Neither needs a
    # lambda, which would exclude the filter from whole-stage codegen.
    all_finite = (array_max(vector) < math.inf) & ~array_contains(
        vector, lit(-math.inf).cast("float")
    )
    is_valid = all_finite if size is None else (array_size(vector) == size) & all_finite
    return coalesce(is_valid, lit(False))


def one_hot(index: Column, size: Column | int, value_type: str = "double") -> Column:
    """One-hot encode the 0-based ``index`` as an array of length ``size``. An index of -1 gives all zeros."""
    zeros = array_repeat(lit(0).cast(value_type), size)
    # For a fixed size, the array being sliced is constant-folded.
    return F.slice(
        concat(zeros, array(lit(1)), zeros), (size + 1 - index).cast("int"), size
    )


def argmax(vector: ColumnOrName) -> Column:
    """Return the 0-based index of the maximum value, taking the first on ties."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def array_sum(vector: ColumnOrName) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def log_sum_exp(logits: ColumnOrName) -> Column:
    """Compute ``ln(sum(exp(logits)))``, shifting by the maximum logit to avoid overflow."""
    max_logit = array_max(logits)
    return max_logit + log(
        aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))
    )


def softmax(logits: ColumnOrName) -> Column:
    max_logit = array_max(logits)
    return aggregate(
        logits,
        lit(0.0),
        lambda acc, logit: acc + exp(logit - max_logit),
        lambda total: transform(logits, lambda logit: exp(logit - max_logit) / total),
    )


def pad_array(vector: ColumnOrName, size: int, fill_value: float = 0.0) -> Column:
    """Right-pad the array to length ``size`` with ``fill_value``."""
    return concat(vector, array_repeat(lit(fill_value), size - array_size(vector)))


def length_mask(length: ColumnOrName, size: int) -> Column:
    """Return a boolean mask of ``size`` elements that is true at indices below ``length``."""
    valid_length = least(as_column(length).cast("int"), lit(size))
    return concat(
        array_repeat(lit(True), valid_length),
        array_repeat(lit(False), size - valid_length),
    )


def reshape_to_square(vector: ColumnOrName) -> Column:
    """Reshape a flat array into a square matrix, the inverse of ``flatten``.

    Fails if the length is not a perfect square.
    """
    size = array_size(vector)
    side = sqrt(size).cast("int")
    rows = transform(
        array_repeat(lit(0), side), lambda _, i: F.slice(vector, i * side + 1, side)
    )
    return when(
        side * side != size, raise_error("The array is not a square")
    ).otherwise(rows)


def vector_summary(vector: ColumnOrName) -> Column:
    """Compute the count, sum, mean, population variance and standard deviation, min and max of the finite values."""

    def summarize(values: Column) -> Column:
        count = array_size(values)
        min_value = array_min(values)
        max_value = array_max(values)

        def build_stats(total: Column) -> Column:
            mean = try_divide(total, count)
            sum_of_squares = aggregate(
                values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )
            variance = when(min_value == max_value, 0.0).otherwise(
                try_divide(sum_of_squares, count)
            )
            return struct(
                count.cast("bigint").alias("n"),
                total.alias("total"),
                mean.alias("mean"),
                variance.alias("variance"),
                sqrt(variance).alias("deviation"),
                min_value.alias("least"),
                max_value.alias("greatest"),
            )

        return aggregate(values, lit(0.0), lambda acc, x: acc + x, build_stats)

    finite_values = F.filter(as_column(vector).cast("array<double>"), is_finite)
    return transform(array(finite_values), summarize)[0]

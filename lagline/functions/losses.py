"""Per-row loss functions and aggregate evaluation metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    get,
    greatest,
    lit,
    log,
    log1p,
    min_by,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from lagline.functions.arrays import argmax, array_sum, log_sum_exp
from lagline.functions.values import ColumnOrName, as_column


def huber(error: ColumnOrName, delta: float = 1.0) -> Column:
    """Compute the Huber loss: quadratic within ``delta`` of zero and linear beyond."""
    abs_error = F.abs(error)
    return when(abs_error < delta, abs_error * abs_error / 2).otherwise(
        delta * (abs_error - delta / 2)
    )


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance between two arrays."""
    return array_sum(zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2)))


def categorical_neg_log_prob(logits: ColumnOrName, index: ColumnOrName) -> Column:
    """Compute the negative log of the softmax probability at the 0-based ``index``."""
    return log_sum_exp(logits) - get(logits, index)


def gaussian_neg_log_prob(
    means: ColumnOrName, scale: float, values: ColumnOrName
) -> Column:
    """Compute the negative log-density under independent Gaussians with standard deviation ``abs(scale)``."""
    variance = lit(scale * scale)
    log_normalizer = array_size(means) * log(2 * math.pi * variance) / 2
    return try_divide(squared_distance(means, values), 2 * variance) + log_normalizer


def mean_squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate function: return the mean squared error."""
    return avg(F.pow(as_column(actual) - as_column(predicted), 2))


def accuracy(scores: ColumnOrName, label: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of rows where the argmax of ``scores`` equals ``label``."""
    return avg((argmax(scores) == as_column(label)).cast("double"))


def cross_entropy(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Aggregate function: return the mean negative log-probability of the labels."""
    return avg(categorical_neg_log_prob(logits, label))


def policy_loss(neg_log_prob: ColumnOrName, advantage: ColumnOrName) -> Column:
    """Aggregate function: return the policy gradient surrogate loss."""
    return avg(as_column(neg_log_prob) * as_column(advantage))


def weighted_log_error(
    actual: ColumnOrName,
    predicted: ColumnOrName,
    weight: ColumnOrName,
    skip_first_by: ColumnOrName | None = None,
) -> Column:
    """Aggregate function: return the normalised weighted root mean squared logarithmic error (NWRMSLE).

    Negative values and null predictions are treated as 0. Rows with a null actual value are excluded. With
    ``skip_first_by``, the first row in that order keeps its weight but contributes zero error.
    """
    log_diff = log1p(greatest(actual, lit(0.0))) - log1p(greatest(predicted, lit(0.0)))
    valid_weight = when(as_column(actual).isNotNull(), as_column(weight))
    error = coalesce(valid_weight * log_diff * log_diff, lit(0.0))
    total_error = (
        F.sum(error)
        if skip_first_by is None
        else F.sum(error) - min_by(error, skip_first_by)
    )
    return sqrt(try_divide(total_error, F.sum(valid_weight)))

"""Deterministic random sampling based only on a seed and a row key.

Unlike ``rand()``, results are unaffected by row order, partitioning or recomputation.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    cos,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from lagline.functions.arrays import argmax
from lagline.functions.values import ColumnOrName, as_column


class Draws:
    """Random number generator with one independent sample per key. Use :meth:`fork` for each extra sample per row."""

    def __init__(self, seed: int, *key: ColumnOrName):
        self._seed, self._key = seed, key

    def fork(self, label: Column | str) -> "Draws":
        return Draws(self._seed, *self._key, lit(label))

    def bits(self) -> Column:
        """Return 64 random bits."""
        return xxhash64(lit(self._seed).cast("bigint"), *self._key)

    def uniform(self) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (shiftrightunsigned(self.bits(), 12) + 0.5) / float(2**52)

    def integer(self, num_choices: Column | int) -> Column:
        """Sample an integer uniformly from ``[0, num_choices)``."""
        return pmod(self.bits(), lit(num_choices))

    def normal(self) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.fork("radius").uniform()))
        return radius * cos(2 * math.pi * self.fork("angle").uniform())

    def distinct_integers(self, count: int, num_choices: Column) -> Column:
        """Sample ``count`` integers uniformly from ``[0, num_choices)`` without replacement (Floyd's algorithm)."""

        def add_sample(samples: Column, max_value: Column) -> Column:
            candidate = self.fork(max_value).integer(max_value + 1)
            return array_append(
                samples,
                when(array_contains(samples, candidate), max_value).otherwise(
                    candidate
                ),
            )

        return aggregate(
            sequence(num_choices - count, num_choices - 1),
            array().cast("array<bigint>"),
            add_sample,
        )


def sample_categorical(logits: ColumnOrName, rng: Draws) -> Column:
    """Sample a 0-based class index from the softmax of ``logits`` using the Gumbel-max trick."""
    return argmax(
        transform(logits, lambda logit, i: logit - log(-log(rng.fork(i).uniform())))
    )


def sample_gaussian(means: ColumnOrName, scale: float, rng: Draws) -> Column:
    """Add independent standard normal noise, multiplied by ``scale``, to each element of ``means``."""
    return transform(means, lambda mean, i: mean + scale * rng.fork(i).normal())


def epsilon_greedy(
    greedy_action: ColumnOrName, epsilon: ColumnOrName, num_actions: int, rng: Draws
) -> dict:
    """Return the epsilon-greedy ``explored`` and ``chosen`` columns. Rows with a null greedy action always explore."""
    greedy_action = as_column(greedy_action)
    explored = greedy_action.isNull() | (
        rng.fork("explore").uniform() < as_column(epsilon)
    )
    random_action = rng.fork("action").integer(num_actions).cast("int")
    return {
        "explored": explored,
        "chosen": when(explored, random_action).otherwise(greedy_action),
    }

"""Predicates and transformations for scalar columns."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, signum, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow Parquet predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def has_bytes(value: ColumnOrName, size: int) -> Column:
    """Check that a binary value is non-null and exactly ``size`` bytes long."""
    return length(value).eqNullSafe(size)


def map_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Replace values according to ``mapping``; unmapped values become null."""
    column = as_column(value)
    return coalesce(*[when(column == old, new) for old, new in mapping.items()])


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``, preserving nulls."""
    column = as_column(value)
    return when(column < low, low).when(column > high, high).otherwise(column)


def clip_reward(reward: ColumnOrName) -> Column:
    """Return the sign of the reward (-1, 0 or 1), so games with different score scales are weighted equally."""
    return signum(reward)

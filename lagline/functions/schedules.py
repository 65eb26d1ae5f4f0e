"""Hyperparameter schedules as a function of the training step."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, least, lit, raise_error, when

from lagline.functions.values import ColumnOrName, as_column


def interpolate_linearly(left: float, right: float, share: Column) -> Column:
    return left + share * (right - left)


def piecewise_schedule(
    step: ColumnOrName,
    knots: Sequence[tuple[float, float]],
    outside: float | None = None,
    interpolate: Callable[[float, float, Column], Column] = interpolate_linearly,
) -> Column:
    """Interpolate between the ``(time, value)`` knots around ``step``.

    Steps before the first knot, or at or after the last, return ``outside``, or fail the query if it is not set.
    """
    if any(left[0] > right[0] for left, right in pairwise(knots)):
        raise ValueError(f"Knots must be in time order: {knots}")
    step = as_column(step)
    segments = [
        when(
            (step >= start) & (step < end),
            interpolate(left, right, (step - start) / (end - start)),
        )
        for (start, left), (end, right) in pairwise(knots)
        if start < end
    ]
    error_message = concat_ws(" ", lit("Step outside the schedule:"), step)
    return coalesce(
        *segments,
        raise_error(error_message) if outside is None else lit(float(outside)),
    )


def linear_schedule(
    step: ColumnOrName, num_steps: int, final: float, initial: float = 1.0
) -> Column:
    """Anneal linearly from ``initial`` to ``final`` over ``num_steps``, then hold at ``final``.

    Equal endpoints give a constant schedule.
    """
    return interpolate_linearly(
        initial, final, least(as_column(step) / num_steps, lit(1.0))
    )

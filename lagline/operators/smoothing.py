"""Exponential moving averages, in parallel and without leaving the JVM."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

MAX_BLOCK_ROWS = 65_536
# Natural logarithms of the least weight inside a block, and of the least positive double.
LOG_MIN_WEIGHT = -230
LOG_UNDERFLOW = -745


def add_exponential_moving_average(
    numbered: DataFrame,
    keys: Sequence[str],
    averages: Mapping[str, tuple[str, float]],
    decay: float,
) -> DataFrame:
    """Add ``s = decay * previous s + (1 - decay) * x`` for each entry ``name: (column, starting value)``.

    Within a block of positions this is a running sum of weighted values, and blocks are short enough for no
    weight to underflow. Each block passes its total on to as many later blocks as it can still affect in
    double precision, so no pass over a whole series is needed.
    """
    if not 0 < decay < 1:
        raise ValueError(f"The decay must lie between 0 and 1, not {decay}")
    size = min(max(int(LOG_MIN_WEIGHT / math.log(decay)), 1), MAX_BLOCK_ROWS)
    reach = math.ceil(LOG_UNDERFLOW / (size * math.log(decay)))

    def faded(steps: str) -> str:
        return f"pow({decay!r}D, {steps})"

    block = [*keys, "_block"]
    to_block_end = faded(f"{size - 1} - _index")
    totals = {
        name: f"sum({1 - decay!r}D * {to_block_end} * {value})"
        for name, (value, _) in averages.items()
    }
    placed = numbered.selectExpr(
        "*", f"position div {size} AS _block", f"position % {size} AS _index"
    )
    carried = (
        placed.groupBy(*block)
        .agg(
            count("*").alias("_rows"),
            *[expr(total).alias(name) for name, total in totals.items()],
        )
        .where(f"_rows = {size}")
        .selectExpr("*", f"explode(sequence(0L, {reach - 1})) AS _skipped")
        .groupBy(*keys, expr("_block + 1 + _skipped").alias("_block"))
        .agg(
            *[
                expr(f"sum({name} * {faded(f'_skipped * {size}')}) AS _carried_{name}")
                for name in totals
            ]
        )
    )
    so_far = f"OVER (PARTITION BY {', '.join(block)} ORDER BY position ROWS UNBOUNDED PRECEDING)"
    summed = placed.selectExpr(
        "*", *[f"{total} {so_far} AS {name}" for name, total in totals.items()]
    )

    def average(name: str, start: float) -> str:
        from_earlier_blocks = f"coalesce(_carried_{name}, 0D) * {faded('_index + 1')}"
        return f"{name} / {to_block_end} + {from_earlier_blocks} + {float(start)!r}D * {faded('position + 1')} {name}"

    finished = [average(name, start) for name, (_, start) in averages.items()]
    return summed.join(carried, block, "left").selectExpr(*numbered.columns, *finished)

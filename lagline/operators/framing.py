"""Convert series into supervised learning examples: lags, windows, chunks and batch lanes.

Operators that take ``numbered_rows`` expect the ``position`` and ``length`` columns added by ``number_rows``. They
group by position range, so group size is bounded by the window size rather than the series length.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from lagline.functions.values import is_finite
from lagline.operators.ordering import Ordering, Shift, number_rows

WINDOWS_PER_BLOCK = 256


def lag_column_names(prefix: str, lags: int) -> list[str]:
    return [f"{prefix}{lag}" for lag in range(1, lags + 1)]


def add_lag_features(
    rows: DataFrame,
    ordering: Ordering,
    value_col: str,
    lag_cols: Sequence[str],
    skip_head: int = 0,
) -> DataFrame:
    """Add lags of ``value_col`` as ``lag_cols``, most recent first, and drop rows without a full lag history.

    ``skip_head`` drops that many more leading rows. ``position`` and ``length`` refer to the remaining rows.
    """
    num_dropped = len(lag_cols) + skip_head
    lagged = number_rows(
        rows,
        ordering,
        {name: Shift(value_col, -lag) for lag, name in enumerate(lag_cols, start=1)},
    )
    renumbered_cols = {
        name: expr(f"{name} - {num_dropped}") for name in ("position", "length")
    }
    return lagged.where(f"position >= {num_dropped}").withColumns(renumbered_cols)


def build_supervised_frame(
    rows: DataFrame,
    ordering: Ordering,
    variables: Sequence[str],
    lags: int,
    leads: int,
    drop_missing: bool = True,
) -> DataFrame:
    """Replace ``variables`` with their lag, current and lead values: ``var1_lag1``, ``var1_t``, ``var1_lead1``..."""

    def format_offset(offset: int) -> str:
        return f"lag{-offset}" if offset < 0 else f"lead{offset}" if offset else "t"

    shifts = {
        f"var{index}_{format_offset(offset)}": Shift(variable, offset)
        for offset in range(-lags, leads + 1)
        for index, variable in enumerate(variables, start=1)
    }
    shifted = number_rows(rows, ordering, shifts).drop(*variables, "position", "length")
    return (
        shifted.where(reduce(and_, map(is_finite, shifts))) if drop_missing else shifted
    )


def collect_blocks(
    numbered_rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    size: int,
    stride: int,
) -> DataFrame:
    """Return one row per ``block`` k, with each column collected into an array starting at position ``k * stride``.

    A block has ``size`` positions, or fewer at the end of a series. ``size`` must be at least ``stride``.
    """
    first_block = f"greatest(position - {size - stride}, 0) div {stride}"
    last_block = f"position div {stride}"
    block_expr = (
        last_block
        if size == stride
        else f"explode(sequence({first_block}, {last_block}))"
    )
    return (
        numbered_rows.selectExpr(
            *keys,
            f"struct(position, {', '.join(columns)}) AS _row",
            f"{block_expr} AS block",
        )
        .groupBy(*keys, "block")
        .agg(expr("sort_array(collect_list(_row)) AS _rows"))
        .selectExpr(*keys, "block", *[f"_rows.{name} AS {name}" for name in columns])
    )


def build_sequence_chunks(
    numbered_rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    size: int,
    horizon: int = 1,
    at_start: Sequence[str] = (),
) -> DataFrame:
    """Split each series into consecutive chunks of ``inputs``, with ``targets`` shifted ``horizon`` rows ahead.

    Chunks with missing targets are dropped. Columns in ``at_start`` take their value from the first input row.
    """
    blocks = collect_blocks(
        numbered_rows, keys, [value_col, *at_start], size + horizon, size
    )
    return blocks.where(f"size({value_col}) = {size + horizon}").selectExpr(
        *keys,
        "block AS chunk_no",
        *[f"{name}[0] AS {name}" for name in at_start],
        f"slice({value_col}, 1, {size}) AS inputs",
        f"slice({value_col}, {1 + horizon}, {size}) AS targets",
    )


def build_sliding_windows(
    numbered_rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    input_length: int,
    target_length: int,
    at_target: Sequence[str] = (),
    skip_tail: int = 0,
) -> DataFrame:
    """Build a window of ``inputs`` and subsequent ``targets`` at every position, excluding the last ``skip_tail``.

    Windows are sliced from blocks after the shuffle, which avoids shuffling each value once per window.
    Columns in ``at_target`` take their value from the first target row.
    """
    window_size = input_length + target_length
    trimmed = (
        numbered_rows.where(f"position < length - {skip_tail}")
        if skip_tail
        else numbered_rows
    )
    blocks = collect_blocks(
        trimmed,
        keys,
        [value_col, *at_target],
        WINDOWS_PER_BLOCK + window_size - 1,
        WINDOWS_PER_BLOCK,
    )
    return (
        blocks.where(f"size({value_col}) >= {window_size}")
        .selectExpr(
            "*", f"explode(sequence(0, size({value_col}) - {window_size})) AS _start"
        )
        .selectExpr(
            *keys,
            f"block * {WINDOWS_PER_BLOCK} + _start AS window_no",
            *[f"{name}[_start + {input_length}] AS {name}" for name in at_target],
            f"slice({value_col}, _start + 1, {input_length}) AS inputs",
            f"slice({value_col}, _start + {input_length + 1}, {target_length}) AS targets",
        )
    )


def collect_tail(
    numbered_rows: DataFrame, keys: Sequence[str], columns: Sequence[str], size: int
) -> DataFrame:
    """Return each series' ``length`` and the last ``size`` values of each column, dropping shorter series."""
    tail = numbered_rows.where(f"length >= {size} AND position >= length - {size}")
    reindexed = tail.withColumn("position", expr(f"position - length + {size}"))
    return collect_blocks(reindexed, [*keys, "length"], columns, size, size).drop(
        "block"
    )


def assign_lanes(
    numbered_rows: DataFrame, num_lanes: int, slice_length: int
) -> DataFrame:
    """Split each series into equal-length contiguous lanes and each lane into slices, dropping the remainders.

    Adds ``lane`` and ``slice_no``; ``position`` becomes the index within the lane.
    """
    lane_length = f"greatest(length div {num_lanes}, 1)"
    with_lanes = numbered_rows.where(
        f"length >= {num_lanes * slice_length}"
    ).withColumns(
        {
            "lane": expr(f"int(position div {lane_length})"),
            "position": expr(f"position % {lane_length}"),
        }
    )
    with_slices = with_lanes.withColumn(
        "slice_no", expr(f"position div {slice_length}")
    )
    return with_slices.where(
        f"lane < {num_lanes} AND slice_no < {lane_length} div {slice_length}"
    ).drop("length")


def build_lane_slices(
    numbered_rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_lanes: int,
    slice_length: int,
) -> DataFrame:
    """Return one row per series and ``slice_no``, where each array in ``lanes`` continues in the next slice."""
    return (
        assign_lanes(numbered_rows, num_lanes, slice_length)
        .groupBy(*keys, "slice_no")
        .agg(
            expr(
                f"sort_array(collect_list(struct(lane, position, {value_col}))).{value_col} AS _values"
            )
        )
        .select(
            *keys,
            "slice_no",
            array(
                *[
                    F.slice("_values", lane * slice_length + 1, slice_length)
                    for lane in range(num_lanes)
                ]
            ).alias("lanes"),
        )
    )

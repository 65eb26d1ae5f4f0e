"""Compute lags and leads over an out-of-order stream using Spark's state store.

State is keyed by sequence and position range, in a hierarchy of levels. Ranges at the lowest level store all their
rows. Each higher-level range spans many child ranges and stores only their boundary rows, which is enough to link them
across any gap. A new row therefore updates at most one range per level, no matter how late it arrives.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lagline.operators.ordering import Ordering, Shift
from lagline.streaming.ranges import (
    IS_NEW,
    STATE_SCHEMA,
    sort_and_deduplicate,
    merge_into_state,
    assign_group_ids,
    serialize_state,
    clear_interior_values,
)

# Number of low-order position bits dropped to get the range ID at each level. The last level spans the whole sequence.
_RANGE_BITS = (10, 21, 32, 43, 54, 64)
_RANGE_KEYS = ("_level", "_range")


def shift_stream(
    stream_df: DataFrame,
    ordering: Ordering,
    position: Column | None,
    shifts: Mapping[str, Shift],
) -> DataFrame:
    """Deduplicate a stream and add the lag and lead columns defined by ``shifts``, in update mode.

    A row is emitted once all its shifted values are available, and re-emitted whenever one of them changes.

    ``position`` is an integer column that is non-decreasing in sort order and grows by about a thousand per thousand
    rows. State never expires, since rows can be arbitrarily late. Pass None if the sort key is itself such an integer:
    no row can then fall between consecutive positions, so the state retains values only for rows near a gap.
    """
    offsets = [0, *(shift.offset for shift in shifts.values())]
    max_lag = -min(offsets)
    window_span = max(offsets) - min(offsets)
    positioned_df = stream_df.withColumn(
        "_position",
        (col(*ordering.order) if position is None else position).cast("long"),
    )
    row_schema = to_arrow_schema(positioned_df.schema.toNullable())
    dedup_keys = ordering.keys + ordering.order
    value_columns = stream_df.drop(*dedup_keys).columns if position is None else []

    def expand_to_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign rows to ranges at each level, propagating only potential boundary rows upward to avoid hot keys."""
        for rows in batches:
            rows = sort_and_deduplicate(rows, dedup_keys)
            for level in range(len(_RANGE_BITS)):
                range_ids = _compute_range_ids(rows, level)
                yield pa.record_batch(
                    [*rows.columns, np.full(len(rows), level), range_ids],
                    [*row_schema.names, *_RANGE_KEYS],
                )
                rows = rows.filter(
                    _boundary_mask(
                        assign_group_ids(
                            *(rows[name] for name in ordering.keys), range_ids
                        ),
                        window_span,
                    )
                )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        level, rows = key[-2], merge_into_state(state, batches, row_schema, dedup_keys)
        if level:
            rows = rows.filter(
                _boundary_mask(
                    assign_group_ids(_compute_range_ids(rows, level - 1)), window_span
                )
            )
        state.update(
            serialize_state(
                clear_interior_values(rows, "_position", value_columns, window_span)
            )
        )
        # Skip windows that lie within a single child range, since a lower level handles them.
        child_ids = (
            _compute_range_ids(rows, level - 1) if level else np.arange(len(rows))
        )
        starts = np.arange(len(rows) - window_span)
        new_row_cumsum = np.append(0, np.cumsum(rows[IS_NEW]))
        changed_indices = (
            starts[
                (child_ids[starts] != child_ids[starts + window_span])
                & (new_row_cumsum[starts] < new_row_cumsum[starts + window_span + 1])
            ]
            + max_lag
        )
        if len(changed_indices):
            shifted_columns = {
                name: rows[shift.column].take(changed_indices + shift.offset)
                for name, shift in shifts.items()
            }
            input_columns = {
                name: rows[name].take(changed_indices) for name in row_schema.names[:-1]
            }
            yield pa.record_batch(input_columns | shifted_columns).to_pandas()

    expanded_df = positioned_df.mapInArrow(
        expand_to_levels,
        positioned_df.selectExpr(
            "*", "0L AS _level", "0L AS _range"
        ).schema.toNullable(),
    )
    output_schema = stream_df.withColumns(
        {name: col(shift.column) for name, shift in shifts.items()}
    ).schema
    grouped_by_range = expanded_df.groupBy(*ordering.keys, *_RANGE_KEYS)
    return grouped_by_range.applyInPandasWithState(
        update_state, output_schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def _compute_range_ids(rows: pa.RecordBatch, level: int) -> np.ndarray:
    return (np.asarray(rows["_position"]).view(np.uint64) >> _RANGE_BITS[level]).view(
        np.int64
    )


def _boundary_mask(group_ids: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the first and last ``width`` rows of each contiguous group."""
    padded = np.pad(group_ids, width, constant_values=-1)
    return (padded[: len(group_ids)] != group_ids) | (padded[2 * width :] != group_ids)

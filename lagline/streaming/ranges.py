"""Sort and deduplicate each run's steps in fixed-size step ranges, using Spark's state store.

However late a step arrives, it only updates the state of its own range, so a hot run is spread across all state
partitions. Per-range results are upserted into a table, from which a job combines results that span range boundaries.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

RANGE_KEYS = ["run_id", "range_no"]
IS_NEW = "_is_new"
STATE_SCHEMA = "rows binary"

# Maps a range's sorted, deduplicated steps (new ones flagged by ``IS_NEW``) to the output columns.
DigestFunction = Callable[[pa.RecordBatch], dict]


def digest_ranges(
    steps_df: DataFrame,
    range_bits: int,
    digest_fn: DigestFunction,
    digest_schema: str,
    bulky: Sequence[str] = (),
) -> DataFrame:
    """Return an update-mode stream of ``RANGE_KEYS`` and the ``digest_fn`` output for each range with new steps.

    A range with all ``2 ** range_bits`` steps can only receive duplicates, so its state is reduced to an empty marker.
    Until then, the ``bulky`` columns are retained only for steps that could still be adjacent to a late-arriving step.
    """
    arrow_schema = to_arrow_schema(steps_df.schema.toNullable())

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.exists and not state.get[0]:
            return
        batch = merge_into_state(state, pdfs, arrow_schema, ["step"])
        if np.any(batch[IS_NEW]):
            is_full = len(batch) == 2**range_bits
            state.update(
                (b"",)
                if is_full
                else serialize_state(
                    clear_interior_values(batch, "step", bulky, reach=1)
                )
            )
            yield pd.DataFrame(dict(zip(RANGE_KEYS, key)) | digest_fn(batch))

    grouped_steps = steps_df.withColumn(
        "range_no", shiftright("step", range_bits)
    ).groupBy(*RANGE_KEYS)
    output_schema = f"run_id bigint, range_no bigint, {digest_schema}"
    return grouped_steps.applyInPandasWithState(
        update_state, output_schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def merge_into_state(
    state: GroupState,
    pdfs: Iterable[pd.DataFrame],
    schema: pa.Schema,
    key_columns: Sequence[str],
) -> pa.RecordBatch:
    """Return a group's stored and incoming rows, sorted and deduplicated, with unseen rows flagged by ``IS_NEW``."""
    state_batches = list(pa.ipc.open_stream(state.get[0])) if state.exists else []
    new_batches = [
        pa.record_batch([pdf[name] for name in schema.names], schema=schema)
        for pdf in pdfs
    ]
    combined = pa.concat_batches(state_batches + new_batches)
    is_new = pa.array(np.arange(len(combined)) >= sum(map(len, state_batches)))
    return sort_and_deduplicate(combined.append_column(IS_NEW, is_new), key_columns)


def serialize_state(batch: pa.RecordBatch) -> tuple[bytes]:
    """Serialize merged rows, without ``IS_NEW``, to a state tuple matching ``STATE_SCHEMA``."""
    batch = batch.drop_columns(IS_NEW)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return (sink.getvalue().to_pybytes(),)


def clear_interior_values(
    batch: pa.RecordBatch, position_column: str, columns: Sequence[str], reach: int
) -> pa.RecordBatch:
    """Set ``columns`` to null in rows that have ``reach`` consecutive positions on both sides."""
    is_gap = np.concatenate([[True], np.diff(batch[position_column]) != 1, [True]])
    gaps_before = np.append(0, np.cumsum(np.pad(is_gap, reach - 1)))
    masked_indices = pa.array(
        np.arange(len(batch)),
        mask=gaps_before[2 * reach :] == gaps_before[: -2 * reach],
    )
    arrays = [
        batch[name].take(masked_indices) if name in columns else batch[name]
        for name in batch.column_names
    ]
    return pa.record_batch(arrays, schema=batch.schema)


def sort_and_deduplicate(
    batch: pa.RecordBatch, key_columns: Sequence[str]
) -> pa.RecordBatch:
    """Sort by ``key_columns`` and keep the first occurrence of each key."""
    batch = batch.sort_by([(name, "ascending") for name in key_columns])
    return batch.filter(
        np.diff(assign_group_ids(*(batch[name] for name in key_columns)), prepend=-1)
        > 0
    )


def assign_group_ids(*columns: pa.Array | np.ndarray) -> np.ndarray:
    """Assign a sequential ID to each group of consecutive rows that are equal in all the sorted columns."""
    is_boundary = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in map(np.asarray, columns)]
    )
    return np.append(0, np.cumsum(is_boundary))

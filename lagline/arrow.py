"""Vectorised conversions between Arrow and NumPy for batches of uniformly shaped values."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array with rows on the first axis.

    Each level of list nesting adds an axis; binary values become ``uint8`` arrays.
    """
    if isinstance(column, pa.ChunkedArray):
        return np.concatenate(
            [to_numpy(chunk) for chunk in column.chunks if len(chunk)]
        )
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        width = _get_uniform_length(pc.binary_length(column))
        offset_type = np.int32 if pa.types.is_binary(column.type) else np.int64
        start = np.frombuffer(column.buffers()[1], offset_type)[column.offset]
        return np.frombuffer(
            column.buffers()[2], np.uint8, len(column) * width, start
        ).reshape(-1, width)
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        width = _get_uniform_length(column.value_lengths())
        values = to_numpy(column.flatten())
        return values.reshape(len(column), width, *values.shape[1:])
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray | Mapping[str, np.ndarray]) -> pa.Array:
    """Convert a NumPy array to Arrow, the inverse of :func:`to_numpy`. A mapping becomes a struct array."""
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [to_arrow(field) for field in values.values()], list(values)
        )
    if values.ndim == 1:
        return pa.array(values)
    if values.dtype == np.uint8:
        buffers = [None, pa.py_buffer(np.ascontiguousarray(values))]
        return pa.Array.from_buffers(
            pa.binary(values[0].size), len(values), buffers
        ).cast(pa.binary())
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, to_arrow(values.reshape(-1, *values.shape[2:]))
    )


def list_offsets(column: pa.Array) -> np.ndarray:
    """Return the start offset of each list in ``column.flatten()``, followed by the end offset of the last list."""
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting a small slice at a time.

    Intended for coarse-grained rows that each represent many records.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def create_local_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan, so reading them needs no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _get_uniform_length(lengths: pa.Array) -> int:
    bounds = pc.min_max(lengths).as_py()
    if bounds["min"] != bounds["max"]:
        raise ValueError(
            f"Expected values of one length, found {bounds['min']} to {bounds['max']}"
        )
    return bounds["max"]

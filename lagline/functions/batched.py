"""Arrow UDFs that apply NumPy functions, such as fitted models, to batch or streaming DataFrames."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lagline.arrow import to_arrow, to_numpy


def make_batch_udf(
    func: Callable, return_type: str, chunk_rows: int = 1024, forbid_nan: bool = False
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF. It must take NumPy arrays with rows on the first axis and return one such
    array, or a dictionary of them for a struct.

    Rows with a null argument return null. ``func`` always receives exactly ``chunk_rows`` rows, which bounds memory
    use and makes floating-point rounding independent of row position. With ``forbid_nan``, a NaN result fails the job.
    """
    result_type = DataType.fromDDL(return_type)
    return arrow_udf(
        _make_chunked_function(
            func, to_arrow_type(result_type), chunk_rows, forbid_nan
        ),
        result_type,
    )


def make_dispatch_udf(
    funcs: Sequence[Callable], return_type: str, chunk_rows: int = 1024
) -> Callable[..., Column]:
    """Like :func:`make_batch_udf`, but the UDF's first argument is the index of the function to apply to each row.

    Out-of-range indices return null. All functions run in a single pass over the rows, and each may take different
    input shapes.
    """
    result_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(result_type)
    chunked_funcs = [
        _make_chunked_function(func, arrow_type, chunk_rows, False) for func in funcs
    ]

    def dispatch(func_indices: pa.Array, *columns: pa.Array) -> pa.Array:
        func_indices = to_numpy(func_indices.fill_null(-1))
        group_ids = np.where(func_indices < len(chunked_funcs), func_indices, -1)
        results = [pa.nulls((group_ids < 0).sum(), arrow_type)]
        for i in np.unique(group_ids[group_ids >= 0]):
            results.append(
                chunked_funcs[i](
                    *(column.filter(group_ids == i) for column in columns)
                ).cast(arrow_type)
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(group_ids, kind="stable"))
        )

    return arrow_udf(dispatch, result_type)


def _make_chunked_function(
    func: Callable, arrow_type: pa.DataType, chunk_rows: int, forbid_nan: bool
) -> Callable:
    def process_chunks(inputs: list[np.ndarray]) -> Iterator[pa.Array]:
        num_rows = len(inputs[0])
        for start in range(0, num_rows, chunk_rows):
            row_indices = np.minimum(np.arange(start, start + chunk_rows), num_rows - 1)
            result = func(*[values[row_indices] for values in inputs])
            outputs = result.values() if isinstance(result, Mapping) else [result]
            if forbid_nan and any(np.isnan(output).any() for output in outputs):
                raise ValueError("A prediction holds NaN")
            yield to_arrow(result).slice(0, num_rows - start)

    def apply(*columns: pa.Array) -> pa.Array:
        valid_mask = np.logical_and.reduce(
            [to_numpy(column.is_valid()) for column in columns]
        )
        if not valid_mask.any():
            return pa.nulls(len(valid_mask), arrow_type)
        if valid_mask.all():
            return pa.concat_arrays(
                process_chunks([to_numpy(column) for column in columns])
            )
        results = pa.concat_arrays(
            process_chunks([to_numpy(column.filter(valid_mask)) for column in columns])
        )
        return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    return apply

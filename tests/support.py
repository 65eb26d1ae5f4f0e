"""Test helpers for reading tables without Spark and comparing results."""

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lagline.definitions import load_reference_sql


def query_rows(data_dir: str, query: str) -> list[dict]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(query).to_arrow_table().to_pylist()


def query_reference_rows(data_dir: str, name: str) -> list[dict]:
    return query_rows(data_dir, load_reference_sql(name))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def group_sorted_rows(
    rows: Iterable[dict], key: str, *order_by: str
) -> dict[object, list[dict]]:
    """Group rows by `key`, then deduplicate and sort each group on the `order_by` columns."""
    grouped = defaultdict(dict)
    for row in rows:
        grouped[row[key]][tuple(row[name] for name in order_by)] = row
    return {
        value: [group[sort_key] for sort_key in sorted(group)]
        for value, group in grouped.items()
    }


def load_checkpoints(data_dir: str, model: str) -> dict[int, dict[str, np.ndarray]]:
    """Return a model's checkpoints keyed by training step, in ascending order."""
    return group_weights_by_step(
        row
        for row in read_table_rows(data_dir, "model_weights")
        if row["model_name"] == model
    )


def group_weights_by_step(tensors: Iterable[dict]) -> dict[int, dict[str, np.ndarray]]:
    weights_by_step = defaultdict(dict)
    for row in tensors:
        weights_by_step[row["train_step"]][row["tensor"]] = np.reshape(
            row["weights"], row["shape"]
        )
    return dict(sorted(weights_by_step.items()))


def load_latest_weights(data_dir: str, model: str) -> dict[str, np.ndarray]:
    return list(load_checkpoints(data_dir, model).values())[-1]


def is_finite_vector(vector: Sequence | None, size: int) -> bool:
    return (
        vector is not None
        and len(vector) == size
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    assert len(actual) == len(expected)
    assert actual, "an empty result proves nothing"
    assert sorted(actual[0]) == sorted(expected[0])
    sort_cols = [
        name
        for name in actual[0]
        if not any(isinstance(row[name], float | list | bytes) for row in actual)
    ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: [(row[name] is None, row[name]) for name in sort_cols]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name, value in actual_row.items():
            expected_value = (
                expected_row[name].tolist()
                if isinstance(expected_row[name], np.ndarray | np.generic)
                else expected_row[name]
            )
            assert is_close(value, expected_value, tolerance), (
                name,
                {key: actual_row[key] for key in sort_cols},
                value,
                expected_value,
            )

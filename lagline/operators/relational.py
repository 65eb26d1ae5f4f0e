"""Joins, set operations and table-level data quality checks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, min_by, struct

from lagline.workspace import materialize


def join_statistics(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join per-key statistics to ``df``, leaving nulls for unmatched keys.

    The statistics are materialized first so that Spark knows their size and can broadcast them if they are small.
    Otherwise both sides are plain shuffles, the only plan shape in which AQE can split a skewed join key.
    """
    return df.join(materialize(stats_df), list(keys), "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def new_keys(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in ``df`` that are not in ``existing_df``."""
    return distinct_keys(df, keys).subtract(distinct_keys(existing_df, keys))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation means each task shuffles one row per key."""
    first_row = min_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select("_first.*")


def group_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the per-key mean of ``value_col`` as ``output_col`` and its non-null count as ``support``."""
    return df.groupBy(*keys).agg(
        avg(value_col).alias(output_col), count(value_col).alias("support")
    )


def feature_array(columns: Sequence[str], exclude: Sequence[str] = ()) -> Column:
    """Assemble ``columns`` into an array of doubles, omitting the label and key columns in ``exclude``."""
    return expr(
        f"array({', '.join(f'double(`{name}`)' for name in columns if name not in exclude)})"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with ``total_rows`` and the count of ``missing`` (null or NaN) values."""
    count_exprs = [
        f"'{name}', count_if(`{name}` IS NULL{f' OR isnan(`{name}`)' if dtype in ('float', 'double') else ''})"
        for name, dtype in df.dtypes
    ]
    totals_df = df.selectExpr(
        "count(*) AS total_rows", f"map({', '.join(count_exprs)}) AS counts"
    )
    return totals_df.selectExpr(
        "total_rows", "explode(counts) AS (column_name, missing)"
    ).select("column_name", "total_rows", "missing")

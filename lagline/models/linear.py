"""Per-key least squares regression. Spark aggregates each key's moments, and only those are passed to the solver."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lagline.functions.batched import make_batch_udf

# Eigenvalues of the scaled Gram matrix below this threshold are rounding noise from collinear features.
RANK_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit least squares ``coefficients`` for each key, using the minimum-norm solution if there is no unique one."""

    def cross_products_sql(col_name: str) -> str:
        return f"array({', '.join(f'sum(double(`{col_name}`) * `{feature}`)' for feature in feature_cols)})"

    moments_df = df.groupBy(*keys).agg(
        expr(f"array({', '.join(map(cross_products_sql, feature_cols))}) AS gram"),
        expr(f"{cross_products_sql(target_col)} AS pull"),
    )
    return moments_df.select(
        *keys,
        make_batch_udf(_solve_normal_equations, "array<double>")("gram", "pull").alias(
            "coefficients"
        ),
    )


def linear_prediction(feature_cols: Sequence[str]) -> Column:
    """Return the prediction expression for rows that have been joined to their ``coefficients``."""
    return expr(
        " + ".join(
            f"coefficients[{index}] * `{name}`"
            for index, name in enumerate(feature_cols)
        )
    )


def fit_lines(
    df: DataFrame, keys: Sequence[str], x: str, y: str, is_train: Column
) -> DataFrame:
    """Fit a simple linear regression to each key's training rows, and compute its training and evaluation MSE.

    Both errors are derived from each split's central moments, so a single pass over the data is enough.
    """

    def aggregate_moments(split: str, condition: str) -> Column:
        x_sql = f"if({condition}, `{x}`, NULL)"
        y_sql = f"if({condition}, `{y}`, NULL)"
        return expr(
            f"""struct(count({x_sql}) AS n, avg({x_sql}) AS x, avg({y_sql}) AS y, min({x_sql}) < max({x_sql}) AS varies,
            var_pop({x_sql}) AS xx, var_pop({y_sql}) AS yy, covar_pop({x_sql}, {y_sql}) AS xy) AS {split}"""
        )

    def mse_sql(split: str) -> str:
        residual_variance = (
            f"{split}.yy - 2 * slope * {split}.xy + slope * slope * {split}.xx"
        )
        return f"greatest({residual_variance}, 0D) + pow({split}.y - slope * {split}.x - intercept, 2) AS {split}_mse"

    return (
        df.withColumn("_train", is_train)
        .groupBy(*keys)
        .agg(
            aggregate_moments("train", "_train"),
            aggregate_moments("eval", "NOT _train"),
        )
        .withColumn(
            "slope", expr("if(train.varies, try_divide(train.xy, train.xx), NULL)")
        )
        .withColumn("intercept", expr("train.y - slope * train.x"))
        .selectExpr(
            *keys,
            "train.n AS train_rows",
            "eval.n AS eval_rows",
            "slope",
            "intercept",
            mse_sql("train"),
            mse_sql("eval"),
        )
    )


def _solve_normal_equations(gram: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Solve ``gram @ w = pull``. Rank is found on scaled features; the null space is removed at the original scale."""
    scale = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))[:, :, None]
    scale = np.where(scale > 0, scale, 1.0)
    eigvals, eigvecs = np.linalg.eigh(gram / scale / scale.mT)
    eigvecs = eigvecs / scale
    is_nonzero = (eigvals > RANK_TOLERANCE)[:, None, :]
    solution = (
        (eigvecs / np.where(is_nonzero, eigvals[:, None, :], np.inf))
        @ eigvecs.mT
        @ pull[:, :, None]
    )
    null_space = eigvecs * ~is_nonzero
    return (solution - null_space @ np.linalg.pinv(null_space) @ solution)[:, :, 0]

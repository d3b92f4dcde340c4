"""Linear models over an array column."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit


def linear_predictor(
    features_col: str, weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Apply a linear model to an array column, using native arithmetic expressions that Spark can compile."""
    return sum(
        (
            col(features_col)[index] * float(weight)
            for index, weight in enumerate(weights)
        ),
        lit(intercept),
    )


def fit_lad_regression(
    train_df: DataFrame,
    features_col: str,
    label_col: str,
    prior: np.ndarray,
    reg_param: float = 10.0,
    num_iterations: int = 8,
) -> np.ndarray:
    """Fit least absolute deviations weights, with a ridge penalty of strength `reg_param` towards `prior`.

    Uses iteratively reweighted least squares: each pass over the materialized training data aggregates
    the normal equations, weighted by the inverse of the previous absolute residuals.
    """
    num_features, weights = len(prior), prior
    feature_exprs = [f"{features_col}[{index}]" for index in range(num_features)]
    sums_sql = ", ".join(
        f"coalesce(sum({a} * {b} / _error), 0)"
        for a in feature_exprs
        for b in [*feature_exprs, label_col]
    )
    for _ in range(num_iterations):
        abs_residual = greatest(
            F.abs(col(label_col) - linear_predictor(features_col, weights)), lit(1.0)
        )
        equations = np.reshape(
            train_df.withColumn("_error", abs_residual)
            .selectExpr(f"array({sums_sql})")
            .first()[0],
            (num_features, -1),
        )
        weights = np.linalg.solve(
            equations[:, :num_features] + reg_param * np.eye(num_features),
            equations[:, num_features] + reg_param * prior,
        )
    return weights

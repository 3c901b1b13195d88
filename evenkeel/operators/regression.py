"""Linear regression models, either pooled or fitted per key.

A single aggregation reduces any number of rows to means and covariances. Only the resulting small
system of equations is solved in Python, vectorised over batches of models.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.numeric import stddev_or_null, finite_or_null
from evenkeel.runtime import get_max_group_rows

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-12

# Number of bits by which each pass of the search for the test cutoff narrows the hash range.
HASH_BUCKET_BITS = 8


def all_finite(columns: Sequence[str]) -> Column:
    """Return a predicate for rows whose ``columns`` are all non-null and finite, and so usable in a fit."""
    return reduce(
        and_,
        (finite_or_null(F.col(name).cast("double")).isNotNull() for name in columns),
    )


def random_split(
    df: DataFrame, id_column: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(test_share * n)`` rows regardless of order or partitioning.

    Test rows are those with the lowest seeded hashes of a unique id. The cutoff is found by counting rows
    in progressively narrower hash buckets, so the full dataset is never sorted or shuffled.
    """
    row_hash = F.xxhash64(F.lit(seed), F.col(id_column))
    bucket_df, bucket_size = df, df.count()
    cutoff_rank = math.ceil(Fraction(str(test_share)) * bucket_size)
    if cutoff_rank == 0:
        return df.withColumn("is_test", F.lit(False))
    for shift in range(64 - HASH_BUCKET_BITS, -1, -HASH_BUCKET_BITS):
        if bucket_size <= get_max_group_rows(df.sparkSession):
            break
        for prefix, bucket_size in sorted(
            bucket_df.groupBy(F.shiftright(row_hash, shift)).count().collect()
        ):
            if cutoff_rank <= bucket_size:
                bucket_df = df.where(F.shiftright(row_hash, shift) == prefix)
                break
            cutoff_rank -= bucket_size
    cutoff = (
        bucket_df.select(row_hash.alias("draw"), id_column)
        .orderBy("draw", id_column)
        .offset(cutoff_rank - 1)
        .first()
    )
    return df.withColumn(
        "is_test",
        (row_hash < cutoff[0])
        | ((row_hash == cutoff[0]) & (F.col(id_column) <= cutoff[1])),
    )


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit least squares per key, returning ``n_rows``, ``intercept`` and ``w_<feature>``. Coefficients are null if not unique."""
    variables = [F.col(name).cast("double") for name in (*features, target)]
    moments = {
        "means": [F.avg(variable) for variable in variables],
        "deviations": [stddev_or_null(variable) for variable in variables],
        "covariances": [F.covar_pop(a, b) for a, b in combinations(variables, 2)],
    }
    moments_df = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *[
            F.array(*[F.coalesce(expr, F.lit(0.0)) for expr in exprs]).alias(name)
            for name, exprs in moments.items()
        ],
    )
    solved_df = moments_df.withColumn(
        "solution", F.pandas_udf(_solve_least_squares, "array<double>")(*moments)
    )
    coefficient_names = ["intercept", *[f"w_{name}" for name in features]]
    return solved_df.select(
        *keys,
        "n_rows",
        *[
            F.col("solution")[index].alias(name)
            for index, name in enumerate(coefficient_names)
        ],
    )


def _solve_least_squares(
    means: pd.Series, deviations: pd.Series, covariances: pd.Series
) -> pd.Series:
    means, deviations, covariances = (
        np.stack(column.to_numpy()) for column in (means, deviations, covariances)
    )
    n_models, n_variables = means.shape
    scale = np.where(deviations > 0, deviations, 1.0)
    row_idx, col_idx = np.triu_indices(n_variables, 1)
    correlations = np.tile(np.eye(n_variables), (n_models, 1, 1))
    correlations[:, row_idx, col_idx] = correlations[:, col_idx, row_idx] = (
        covariances / (scale[:, row_idx] * scale[:, col_idx])
    )

    is_unique = (deviations[:, :-1] > 0).all(axis=1) & np.isfinite(correlations).all(
        axis=(1, 2)
    )
    is_unique[is_unique] = (
        np.linalg.eigvalsh(correlations[is_unique, :-1, :-1])[:, 0]
        > COLLINEARITY_TOLERANCE
    )
    correlations[~is_unique] = np.eye(n_variables)
    standardised_weights = np.linalg.solve(
        correlations[:, :-1, :-1], correlations[:, :-1, -1:]
    )[..., 0]
    weights = standardised_weights * deviations[:, -1:] / scale[:, :-1]
    solutions = np.column_stack(
        [means[:, -1] - (weights * means[:, :-1]).sum(axis=1), weights]
    )
    return pd.Series(
        [
            solution if unique else None
            for solution, unique in zip(solutions, is_unique)
        ],
        dtype=object,
    )


def linear_prediction(features: Sequence[str]) -> Column:
    """Return the predicted value. Rows must hold both the features and the coefficients from ``fit_linear``."""
    return sum(
        (F.col(f"w_{name}") * F.col(name) for name in features), F.col("intercept")
    )


def format_formula(features: Sequence[str], target: str = "cost") -> Column:
    """Format a fit as a formula that can be pasted elsewhere, such as ``cost = 1.5000 + (0.6200 * lots)``."""
    template = " + ".join(
        [f"{target} = %.4f", *[f"(%.4f * {name})" for name in features]]
    )
    formula = F.format_string(
        template, "intercept", *[f"w_{name}" for name in features]
    )
    return F.when(
        F.isnotnull("intercept"), F.replace(formula, F.lit("-0.0000"), F.lit("0.0000"))
    )


def rank_coefficients(
    fits: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fit and parameter. Features are ranked by signed weight, descending; the intercept is unranked."""
    sort_keys = {
        name: F.struct(
            (-F.col(f"w_{name}")).alias("rank_by"), F.lit(name).alias("name")
        )
        for name in features
    }
    ranking = F.sort_array(F.array(*sort_keys.values()))

    def build_coefficient_struct(
        parameter: str, weight_col: str, rank: Column
    ) -> Column:
        weight_rank = (
            F.when(F.isnotnull(weight_col), rank).cast("int").alias("weight_rank")
        )
        return F.struct(
            F.lit(parameter).alias("parameter"),
            F.col(weight_col).alias("weight"),
            weight_rank,
        )

    feature_structs = [
        build_coefficient_struct(name, f"w_{name}", F.array_position(ranking, sort_key))
        for name, sort_key in sort_keys.items()
    ]
    return fits.select(
        *keys,
        F.inline(
            F.array(
                build_coefficient_struct("intercept", "intercept", F.lit(None)),
                *feature_structs,
            )
        ),
        "n_rows",
    )


def compute_regression_metrics(
    df: DataFrame, target: str, prediction_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute mean absolute error and R-squared. R-squared can be negative, and is null for a constant target."""
    residual = F.col(target) - F.col(prediction_col)
    unexplained_fraction = F.try_divide(
        F.avg(residual * residual), F.pow(stddev_or_null(target), 2)
    )
    return df.groupBy(*keys).agg(
        F.avg(F.abs(residual)).alias("mae"), (1 - unexplained_fraction).alias("r2")
    )

"""Augmented Dickey-Fuller (ADF) regression, computed from QR factors instead of raw rows.

The regression matrix has these columns: constant, lagged level, lagged differences, and finally the
response (the current difference). Its R factor is small, and the factors of separate row blocks can be
merged by stacking them.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon's (1994) response surface for a regression with a constant: the supported range of the statistic,
# the breakpoint between its two polynomials, and their coefficients in order of increasing degree.
LOWEST_STATISTIC = -18.83
PIECES_MEET = -1.61
HIGHEST_STATISTIC = 2.74
P_VALUE_LOWER_COEFFS = (2.1659, 1.4412, 0.038269)
P_VALUE_UPPER_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)

# A column is collinear if its component orthogonal to the preceding columns is below this fraction of its norm.
COLLINEARITY_TOLERANCE = 1e-10


def build_regression_rows(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the regression matrix, with one row per value that has ``lags`` lagged differences."""
    if len(values) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def reduce_to_r_factor(rows: np.ndarray) -> np.ndarray:
    """Return the R factor of ``rows``, which has the same Gram matrix and at most one row per column."""
    return np.linalg.qr(rows, mode="r")


def select_lag_by_aic(r_factor: np.ndarray, n_observations: int) -> int | None:
    """Return the lag order with the lowest AIC, or None if the regressors are collinear or fit perfectly."""
    residual_norms = np.abs(np.diag(r_factor))
    column_norms = np.linalg.norm(r_factor, axis=0)
    if len(residual_norms) < len(column_norms) or not np.all(
        residual_norms > COLLINEARITY_TOLERANCE * column_norms
    ):
        return None
    # Dropping a trailing regressor adds the square of its last-column entry to the residual sum of squares.
    rss_by_lag = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    return int(
        np.argmin(n_observations * np.log(rss_by_lag) + 2 * np.arange(len(rss_by_lag)))
    )


def compute_adf_statistic(
    r_factor: np.ndarray, initial_values: np.ndarray, lags: int, n_values: int
) -> float:
    """Return the ADF statistic at ``lags``. ``initial_values`` are the values too early for the maximum lag."""
    selected_columns = r_factor[:, [*range(lags + 2), -1]]
    rows = np.vstack([selected_columns, build_regression_rows(initial_values, lags)])
    r_level_last = reduce_to_r_factor(rows[:, [0, *range(2, lags + 2), 1, -1]])
    degrees_of_freedom = (n_values - 1 - lags) - (lags + 2)
    residual_std = abs(r_level_last[-1, -1]) / math.sqrt(degrees_of_freedom)
    return float(np.sign(r_level_last[-2, -2]) * r_level_last[-2, -1] / residual_std)


def compute_p_value(statistic: float) -> float:
    """Return the approximate left-tail p-value under the null hypothesis of a unit root."""
    if statistic < LOWEST_STATISTIC:
        return 0.0
    if statistic > HIGHEST_STATISTIC:
        return 1.0
    coeffs = P_VALUE_LOWER_COEFFS if statistic <= PIECES_MEET else P_VALUE_UPPER_COEFFS
    return 0.5 * math.erfc(-np.polyval(coeffs[::-1], statistic) / math.sqrt(2))

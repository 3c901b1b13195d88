"""Vectorised metrics for evaluating many allocations against the same strategy histories.

Money is stored in ticks, its smallest unit, so that sums and drawdowns stay exact. Matrices have one
row per strategy or allocation and one column per day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.settings import INFEASIBLE_PENALTY, SLOPE_EPSILON

TICKS_PER_UNIT = 10_000

# A weighted sum this small relative to its terms is treated as rounding error from cancellation.
CANCELLATION_TOLERANCE = 1e-13


def build_daily_tick_matrix(
    histories: pa.ChunkedArray, n_days: int, max_lots: float = 1
) -> np.ndarray:
    """Convert sparse ``(t, pnl)`` arrays to a dense daily matrix. A null history gives a row of zeros.

    The result uses doubles if they can represent every sum over ``max_lots`` lots exactly, and Python
    integers otherwise.
    """
    histories = histories.combine_chunks()
    entries = histories.flatten()
    unscaled_pnl = entries.field("pnl").view(pa.decimal128(38, 0))
    ticks = unscaled_pnl.cast(pa.float64()).to_numpy()
    if np.abs(ticks).sum() * max_lots >= 2.0**53:
        ticks = np.array([int(value) for value in unscaled_pnl.to_pylist()], object)
    daily_ticks = np.zeros((len(histories), n_days), ticks.dtype)
    daily_ticks[
        pc.list_parent_indices(histories).to_numpy(), entries.field("t").to_numpy()
    ] = ticks
    return daily_ticks


def ticks_to_decimal(ticks: np.ndarray) -> pa.Array:
    return pa.array([int(value) for value in ticks], pa.decimal128(38, 0)).view(
        pa.decimal128(38, 4)
    )


def centre_rows(rows: np.ndarray) -> np.ndarray:
    """Subtract the mean from each row. A constant row gives exact zeros."""
    shifted = (rows - rows[:, :1]).astype(np.float64, copy=False)
    return shifted - shifted.mean(axis=1, keepdims=True)


def _centred_day_index(n_days: int) -> np.ndarray:
    return np.arange(n_days) - (n_days - 1) / 2


def r_squared(equity: np.ndarray) -> np.ndarray:
    """Return each curve's R-squared against the day index, or 1 if it is flat. Requires at least two days."""
    days = _centred_day_index(equity.shape[1])
    deviations = centre_rows(equity)
    explained_ss = (deviations * days).sum(axis=1) ** 2 / (days @ days)
    total_ss = (deviations * deviations).sum(axis=1)
    return np.minimum(
        np.divide(
            explained_ss, total_ss, out=np.ones_like(total_ss), where=total_ss > 0
        ),
        1.0,
    )


def volatility(daily_pnl: np.ndarray) -> np.ndarray:
    """Return the sample standard deviation of daily PnL."""
    return np.sqrt((centre_rows(daily_pnl) ** 2).sum(axis=1) / (daily_pnl.shape[1] - 1))


def max_drawdown(equity: np.ndarray) -> np.ndarray:
    """Return the largest peak-to-trough decline, assuming an initial equity of 0."""
    return np.maximum(
        (np.maximum.accumulate(equity, axis=1) - equity).max(axis=1),
        -equity.min(axis=1),
    )


class Moments:
    """Per-strategy summary statistics of a portfolio, which combine linearly under allocation weights.

    Equity is linear in the weights, and so are its profit, slope and residuals. The triangular QR factor
    of the residuals (``scatter``) gives the MSE of any allocation without rebuilding its curve.
    """

    def __init__(self, ticks: np.ndarray):
        self.n_strategies, self.n_days = ticks.shape
        equity = np.cumsum(ticks, axis=1)
        days = _centred_day_index(self.n_days)
        deviations = centre_rows(equity) / TICKS_PER_UNIT
        self.total_ticks = equity[:, -1]
        self.rises = (equity[:, -1] - equity[:, 0]).astype(np.float64) / TICKS_PER_UNIT
        self.slopes = deviations @ days / (days @ days or 1.0)
        self.scatter = np.linalg.qr(
            (deviations - np.outer(self.slopes, days)).T / np.sqrt(self.n_days),
            mode="r",
        )
        stddevs = np.sqrt((deviations**2).mean(axis=1))
        self.effects = np.column_stack(
            [self.total_ticks.astype(np.float64), self.slopes, stddevs, self.scatter.T]
        )

    def r_squared(self, weights: np.ndarray) -> np.ndarray:
        return profit_and_r_squared(weights @ self.effects, self.n_days)[1]

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Return MSE divided by slope, heavily penalising a non-positive slope or net change."""
        slope = np.maximum(weights @ self.slopes, 0)
        mse = ((weights @ self.scatter.T) ** 2).sum(axis=-1)
        base_score = np.where(
            is_weighted_sum_positive(weights, self.slopes),
            mse / (slope + SLOPE_EPSILON),
            mse * INFEASIBLE_PENALTY,
        )
        return base_score + np.where(
            is_weighted_sum_positive(weights, self.rises), 0.0, INFEASIBLE_PENALTY
        )


def profit_and_r_squared(
    effects: np.ndarray, n_days: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute profit in ticks and R-squared from weighted sums of ``Moments.effects``."""
    profit = effects[..., 0]
    slope = effects[..., 1]
    weighted_stddev = effects[..., 2]
    residuals = effects[..., 3:]
    explained_variance = slope * slope * ((n_days**2 - 1) / 12)
    total_variance = explained_variance + np.einsum("...i,...i", residuals, residuals)
    is_flat = total_variance <= (CANCELLATION_TOLERANCE * weighted_stddev) ** 2
    return profit, np.where(
        is_flat, 1.0, explained_variance / (total_variance + is_flat)
    )


def is_weighted_sum_positive(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return whether the weighted sum exceeds 0 by more than rounding error."""
    return weights @ values > CANCELLATION_TOLERANCE * (weights @ np.abs(values))

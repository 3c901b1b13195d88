"""Reference implementations of equity metrics, computed from the full equity curve."""

from decimal import Decimal

import numpy as np

from tests.support import group_rows


def build_matrices(pnl_rows):
    """Map each portfolio to its sorted strategy names and a P&L matrix in integer ticks, one row per strategy."""
    result = {}
    for portfolio_id, rows in group_rows(pnl_rows, "portfolio_id").items():
        strategies = sorted({row["strategy"] for row in rows})
        ticks = np.zeros((len(strategies), max(row["t"] for row in rows) + 1), object)
        for row in rows:
            ticks[strategies.index(row["strategy"]), row["t"]] = int(
                row["pnl"] * 10_000
            )
        result[portfolio_id] = strategies, ticks
    return result


def profit(lots, ticks):
    return Decimal(int(np.dot(np.array(lots, object), ticks.sum(axis=1)))) / 10_000


def compute_equity(weights, ticks):
    return np.cumsum(np.asarray(weights, float) @ ticks.astype(float), axis=-1) / 10_000


def fit_line(equity):
    """Return the slope, intercept, MSE and R-squared of a linear fit to one curve or a batch of curves."""
    t = np.arange(equity.shape[-1])
    rebased = equity - equity[..., :1]
    slope, intercept = np.polyfit(t, rebased.T, 1)
    mse = np.mean((rebased.T - np.multiply.outer(t, slope) - intercept) ** 2, axis=0)
    variance = rebased.var(axis=-1)
    return (
        slope,
        intercept + equity[..., 0],
        mse,
        1 - mse / np.where(variance > 1e-20, variance, np.inf),
    )


def score(weights, ticks):
    equity = compute_equity(weights, ticks)
    if len(equity) < 2:
        return 1e12
    slope, _, mse, _ = fit_line(equity)
    return (mse / (slope + 1e-6) if slope > 0 else mse * 1e12) + (
        1e12 if equity[-1] <= equity[0] else 0
    )


def dominates(left, right):
    """Return whether the objective tuple ``left`` Pareto-dominates ``right``, where higher is better."""
    return all(a >= b for a, b in zip(left, right)) and left != right

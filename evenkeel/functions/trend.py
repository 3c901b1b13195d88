"""Least-squares regression of an equity curve on its day index.

The expressions require the columns ``t`` (zero-based day index) and ``n_days`` (curve length). Equity
is a cumulative sum, so its slope and mean are weighted sums of daily PnL, and days without trades
need no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.settings import INFEASIBLE_PENALTY, SLOPE_EPSILON


def _n_days_as_double() -> Column:
    return F.col("n_days").cast("double")


def slope_contribution(pnl: Column) -> Column:
    """Return the contribution of one day's PnL to the slope, or null for a single-day curve."""
    n, t = _n_days_as_double(), F.col("t")
    return pnl * F.try_divide(6 * (n - t) * t, n * (n * n - 1))


def mean_equity_contribution(pnl: Column) -> Column:
    """Return the contribution of one day's PnL to the mean equity."""
    return pnl * ((_n_days_as_double() - F.col("t")) / _n_days_as_double())


def trend_variance(slope: Column) -> Column:
    """Return the variance of the fitted trend line."""
    return slope * slope * (_n_days_as_double() * _n_days_as_double() - 1) / 12


def r_squared(explained_variance: Column, total_variance: Column) -> Column:
    """Return the fraction of variance explained: 1 for a flat curve, null if the trend is undefined."""
    return F.when(
        explained_variance.isNotNull(),
        F.least(F.try_divide(explained_variance, total_variance), F.lit(1.0)),
    )


def allocation_score(slope: Column, mse: Column, net_change: Column) -> Column:
    """Return MSE divided by slope, heavily penalising a non-positive slope or net change. Lower is better."""
    base_score = F.when(slope > 0, mse / (slope + SLOPE_EPSILON)).otherwise(
        mse * INFEASIBLE_PENALTY
    )
    return F.coalesce(
        base_score + F.when(net_change > 0, 0.0).otherwise(INFEASIBLE_PENALTY),
        F.lit(INFEASIBLE_PENALTY),
    )

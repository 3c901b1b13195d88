"""Rolling-window statistics for one series. NaN marks a missing value and propagates to every window containing it.

Spark recomputes a sliding window frame for every row, so a 200-bar window costs 200 updates per bar.
These kernels build each window by merging half-windows, in about eight vectorised steps for the whole series.
"""

from __future__ import annotations

import numpy as np


def lag(values: np.ndarray, periods: int) -> np.ndarray:
    return np.concatenate([np.full(periods, np.nan), values])[: len(values)]


def rolling_mean_and_std(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample standard deviation of the trailing window at each position.

    Values are never subtracted from a running total, so a constant window has a standard deviation of
    exactly 0 and results are bit-identical however the series is partitioned.
    """
    mean, m2, count = values, np.zeros(len(values)), 1
    for bit in f"{window_size:b}"[1:]:
        delta = lag(mean, count) - mean
        mean = mean + delta / 2
        m2 = m2 + lag(m2, count) + delta * delta * (count / 2)
        count *= 2
        if bit == "1":
            delta = lag(values, count) - mean
            mean = mean + delta / (count + 1)
            m2 = m2 + delta * delta * (count / (count + 1))
            count += 1
    return mean, np.sqrt(m2 / max(window_size - 1, 1))


def rolling_mean(values: np.ndarray, window_size: int) -> np.ndarray:
    return rolling_mean_and_std(values, window_size)[0]


def rolling_extremum(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce the trailing window at each position with ``ufunc`` (``np.maximum`` or ``np.minimum``)."""
    count = 1
    while count < window_size:
        step = min(count, window_size - count)
        values = ufunc(values, lag(values, step))
        count = count + step
    return values


def rolling_linear_regression(
    changes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Regress the cumulative sum of ``changes`` over each trailing window. Return slope, R-squared and total change."""
    t = np.arange(window_size)
    padded = np.concatenate([np.full(window_size - 1, np.nan), changes])
    slope = np.correlate(
        padded, 6 * t * (window_size - t) / (window_size * (window_size**2 - 1))
    )
    _, stddev = rolling_mean_and_std(np.cumsum(changes), window_size)
    correlation = np.divide(
        slope * t.std(ddof=1), stddev, out=np.ones_like(slope), where=stddev != 0
    )
    return (
        slope,
        np.minimum(correlation**2, 1),
        np.correlate(padded, np.ones(window_size)),
    )

"""Resample a feed of any frequency to daily bars, and compute a chart export's moving averages and stochastic oscillator."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.kernels.rolling import rolling_mean, rolling_extremum
from evenkeel.operators.bars import BAR_KEYS, current_bars
from evenkeel.operators.series import Series
from evenkeel.runtime import materialize
from evenkeel.settings import IndicatorSettings

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def aggregate_daily_bars(raw_bars: DataFrame) -> DataFrame:
    """Aggregate bars to OHLC prices and ``n_bars`` for each symbol and ``bar_day`` that has a close.

    Only the latest version of each bar is used, and the bar is dropped if that version has no close. Both steps
    are aggregations, so a symbol with any number of bars is partially aggregated before the shuffle.
    """
    bars = current_bars(raw_bars.select(*BAR_KEYS, "bar_id", *PRICE_COLUMNS)).where(
        F.isnotnull("close_price")
    )
    return bars.groupBy("symbol", F.col("bar_time").cast("date").alias("bar_day")).agg(
        F.count("*").alias("n_bars"),
        F.min_by(
            "open_price", F.when(F.isnotnull("open_price"), F.col("bar_time"))
        ).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bar_time").alias("close_price"),
    )


def with_indicators(
    days: DataFrame, settings: IndicatorSettings = IndicatorSettings()
) -> DataFrame:
    """Add the moving averages (such as ``ma_9``) and the stochastic oscillator's ``k`` and ``d``.

    Windows are row-based and yield null if they are incomplete or contain nulls. ``k`` is the position of the
    close between the window's lowest low (0) and highest high (100). It is not clipped, and is null unless the
    high is above the low. ``d`` is the moving average of ``k``.
    """
    indicator_names = [*(f"ma_{span}" for span in settings.moving_averages), "k", "d"]
    series = Series.of(materialize(days), ["symbol"], ["bar_day"])
    schema = ", ".join(f"{name} double" for name in indicator_names)
    return series.sliding_arrays(
        partial(_compute_indicators, settings), schema, before=settings.warm_up
    ).rows()


def _compute_indicators(
    settings: IndicatorSettings, days: pa.Table
) -> dict[str, np.ndarray]:
    high, low, close = (days[name].to_numpy() for name in PRICE_COLUMNS[1:])
    highest = rolling_extremum(np.maximum, high, settings.k_span)
    lowest = rolling_extremum(np.minimum, low, settings.k_span)
    k = 100 * (close - lowest) / np.where(highest > lowest, highest - lowest, np.nan)
    indicators = {
        f"ma_{span}": rolling_mean(close, span) for span in settings.moving_averages
    }
    indicators |= {"k": k, "d": rolling_mean(k, settings.d_span)}
    return {
        name: np.where(np.isfinite(values), values, np.nan)
        for name, values in indicators.items()
    }

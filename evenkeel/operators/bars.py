"""Build clean series and technical features from a vendor's bar feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.numeric import all_not_null, finite_or_null
from evenkeel.kernels.rolling import lag, rolling_mean_and_std
from evenkeel.operators.rows import get_latest_records
from evenkeel.operators.series import Series
from evenkeel.settings import FeatureWindows

BAR_KEYS = ("symbol", "bar_time")

# Numeric bar columns. The moving averages and the stochastic oscillator come from the vendor.
BAR_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "ma_9",
    "ma_20",
    "k",
    "d",
)
FEATURE_INPUTS = ("high_price", "low_price", "close_price", "ma_9", "ma_20", "k")
FEATURES = (
    "log_ret",
    "z_score_200",
    "z_score_9",
    "ma_spread",
    "volatility_20",
    "vol_ratio",
    "rel_range",
    "k_velocity",
)

OVERSOLD_Z_SCORE = -1.5


def current_bars(deliveries: DataFrame, version: str | Column = "bar_id") -> DataFrame:
    """Return the latest record for each symbol and bar time, replacing non-finite values with null."""
    bars = get_latest_records(
        deliveries.where(F.col("bar_time").isNotNull()), BAR_KEYS, version
    )
    return bars.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name in BAR_VALUE_COLUMNS
            if name in deliveries.columns
        }
    )


def build_bar_series(
    deliveries: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> Series:
    """Return each symbol's deduplicated bars in time order, keeping only the values in ``value_cols``."""
    timestamped = deliveries.where(F.col("bar_time").isNotNull()).select(
        *BAR_KEYS, "bar_id", *value_cols
    )
    return Series.of(timestamped, ["symbol"], ["bar_time"]).map(current_bars)


def build_close_series(deliveries: DataFrame) -> Series:
    """Return each symbol's close prices in time order, dropping bars with a null close."""
    return build_bar_series(deliveries, ["close_price"]).where(
        F.col("close_price").isNotNull()
    )


def with_features(bars: Series, windows: FeatureWindows = FeatureWindows()) -> Series:
    """Add the eight features. A feature is null until its window is full and free of nulls."""
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return bars.sliding_arrays(
        partial(_compute_features, windows), feature_schema, before=windows.warm_up
    )


def _compute_features(windows: FeatureWindows, bars: pa.Table) -> dict[str, np.ndarray]:
    high, low, close, ma_9, ma_20, k = (
        bars[name].to_numpy() for name in FEATURE_INPUTS
    )
    price_ratio = _safe_divide(close, lag(close, 1))
    log_return = np.log(np.where(price_ratio > 0, price_ratio, np.nan))
    long_mean, long_std = rolling_mean_and_std(close, windows.long)
    _, short_std = rolling_mean_and_std(close, windows.short)
    _, volatility = rolling_mean_and_std(log_return, windows.volatility)
    mean_volatility, _ = rolling_mean_and_std(volatility, windows.usual_volatility)
    return {
        "log_ret": log_return,
        "z_score_200": _safe_divide(close - long_mean, long_std),
        "z_score_9": _safe_divide(close - ma_9, short_std),
        "ma_spread": _safe_divide(ma_9, ma_20) - 1,
        "volatility_20": volatility,
        "vol_ratio": _safe_divide(volatility, mean_volatility),
        "rel_range": _safe_divide(high - low, close),
        "k_velocity": k - lag(k, windows.velocity),
    }


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(divisor == 0, np.nan, divisor)


def is_complete() -> Column:
    """Return whether all of a bar's values and features are non-null, as required for model input."""
    return all_not_null(*BAR_VALUE_COLUMNS, *FEATURES)


def is_oversold() -> Column:
    """Return whether the long-window z-score is below ``OVERSOLD_Z_SCORE``; false if it is null."""
    return F.coalesce(F.col("z_score_200") < OVERSOLD_Z_SCORE, F.lit(False))


def oversold_zones(features: Series) -> DataFrame:
    """Return one row per buy zone, a run of consecutive oversold bars."""
    numbered = features.select("bar_time", "close_price", "z_score_200").numbered()
    oversold = numbered.map(
        lambda bars: bars.where(is_oversold()).withColumnsRenamed(
            {"row_no": "bar_no", "n_rows": "n_all_bars"}
        )
    )
    # Gaps and islands: the difference between the overall and oversold-only row numbers is constant within a run.
    zone_id = (F.col("bar_no") - F.col("row_no")).alias("zone")
    return (
        oversold.numbered()
        .rows()
        .groupBy("symbol", zone_id)
        .agg(
            F.min("bar_time").alias("start_time"),
            F.max("bar_time").alias("end_time"),
            F.count("*").alias("n_bars"),
            F.min("z_score_200").alias("min_z"),
            F.min_by("close_price", "bar_time").alias("entry_close"),
            F.min("close_price").alias("lowest_close"),
            F.min(F.struct("close_price", "bar_time"))["bar_time"].alias("lowest_time"),
            F.bool_or(F.col("bar_no") == F.col("n_all_bars") - 1).alias("is_open"),
        )
        .drop("zone")
    )

"""Equity curves and linearity metrics for weighted portfolios.

PnL is a monetary amount per lot, so equity is a cumulative sum with no starting capital or compounding.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from evenkeel.functions import trend
from evenkeel.functions.numeric import sum_with_tolerance
from evenkeel.kernels.rolling import rolling_linear_regression
from evenkeel.operators.ledger import STRATEGY_KEYS, DailyResults
from evenkeel.operators.rows import with_group_columns

CURVE_COLUMNS = ("portfolio_id", "trade_day", "t", "pnl", "equity", "trend", "residual")
ROLLING_DAYS = 90


def _portfolio_day_window() -> WindowSpec:
    return Window.partitionBy("portfolio_id").orderBy("t")


def compute_weighted_daily_pnl(results: DailyResults, weights: DataFrame) -> DataFrame:
    """Compute weighted ``pnl`` per portfolio and trading day. Strategies missing from either input contribute 0."""
    weighted_pnl = F.coalesce("weight", F.lit(0.0)) * F.col("pnl").cast("double")
    joined = results.days.join(weights, STRATEGY_KEYS, "left")
    return joined.groupBy("portfolio_id", "trade_day").agg(
        sum_with_tolerance(weighted_pnl).alias("pnl")
    )


def build_equity_curves(results: DailyResults, weights: DataFrame) -> DataFrame:
    """Return one row per portfolio and calendar day, with ``equity``, its linear ``trend`` and the ``residual``."""
    cumulative_window = _portfolio_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = _portfolio_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pnl, slope = F.col("pnl"), F.col("slope")
    window_sums = {
        "equity": F.sum(pnl).over(cumulative_window),
        "slope": sum_with_tolerance(trend.slope_contribution(pnl), full_window),
        "mean_equity": F.sum(trend.mean_equity_contribution(pnl)).over(full_window),
    }
    return (
        results.fill(compute_weighted_daily_pnl(results, weights), ["portfolio_id"])
        .withColumns(window_sums)
        .withColumn(
            "intercept", F.col("mean_equity") - slope * (F.col("n_days") - 1) / 2
        )
        .withColumn("trend", F.col("intercept") + slope * F.col("t"))
        .withColumn("residual", F.col("equity") - F.col("trend"))
        .select(*CURVE_COLUMNS, "n_days", "slope", "intercept")
    )


def compute_linearity(curves: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each curve to its profit, slope, intercept, MSE, R-squared, allocation score and any ``extra_aggs``."""
    slope, mse = F.col("slope"), F.col("mse")
    explained_variance = trend.trend_variance(slope)
    return (
        curves.groupBy("portfolio_id", "n_days")
        .agg(
            F.max_by("equity", "t").alias("total_profit"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            F.avg(F.col("residual") * F.col("residual")).alias("mse"),
            sum_with_tolerance(F.when(F.col("t") > 0, F.col("pnl"))).alias("rise"),
            *extra_aggs,
        )
        .withColumn(
            "linearity_r2",
            trend.r_squared(explained_variance, explained_variance + mse),
        )
        .withColumn("score", trend.allocation_score(slope, mse, F.col("rise")))
        .drop("rise")
    )


def summarize_curves(curves: DataFrame) -> DataFrame:
    """Return each curve's last day, final equity, current and maximum drawdown, and R-squared."""
    cumulative_window = _portfolio_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdown = F.greatest(F.max("equity").over(cumulative_window), F.lit(0.0)) - F.col(
        "equity"
    )
    summary = compute_linearity(
        curves.withColumn("drawdown", drawdown),
        F.max("trade_day").alias("last_day"),
        F.max_by("drawdown", "t").alias("current_drawdown"),
        F.max("drawdown").alias("max_drawdown"),
    )
    equity = F.col("total_profit").alias("equity")
    return summary.select(
        "portfolio_id",
        "last_day",
        equity,
        "current_drawdown",
        "max_drawdown",
        "linearity_r2",
    )


def rolling_linearity(curves: DataFrame, window_days: int = ROLLING_DAYS) -> DataFrame:
    """Compute slope, R-squared and profit over a trailing window of ``window_days`` days."""

    def compute_metrics(group: pa.Table) -> dict:
        return dict(
            zip(
                ("slope", "linearity_r2", "period_profit"),
                rolling_linear_regression(group["pnl"].to_numpy(), window_days),
            )
        )

    daily_pnl = curves.select("portfolio_id", "trade_day", "pnl")
    metrics_schema = "slope double, linearity_r2 double, period_profit double"
    metrics = with_group_columns(
        daily_pnl, ["portfolio_id"], ["trade_day"], compute_metrics, metrics_schema
    )
    return metrics.where(F.isnotnull("period_profit")).drop("pnl")

"""Per-strategy performance metrics, correlations and portfolio impact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions import trend
from evenkeel.functions.numeric import MONEY_TYPE, money_sum
from evenkeel.kernels import curves
from evenkeel.operators.candidates import rounded_r2
from evenkeel.operators.equity import compute_weighted_daily_pnl
from evenkeel.operators.ledger import STRATEGY_KEYS, DailyResults
from evenkeel.operators.rows import (
    GroupBatcher,
    replicate_to_batch_pairs,
    apply_per_group,
)
from evenkeel.operators.series import Series
from evenkeel.operators.weights import active_weights
from evenkeel.runtime import materialize

# Approximate number of strategies per side of each square tile of the correlation matrix.
STRATEGIES_PER_TILE = 256

_IMPACT_SCHEMA = "strategy string, linearity_r2 double, r2_without double, profit_added double, profit_without double"


def build_leaderboard(results: DailyResults) -> DataFrame:
    """Compute each strategy's profit and linearity, and rank the profitable strategies within each portfolio."""
    window = Window.partitionBy(*STRATEGY_KEYS).orderBy("t")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pnl = F.col("pnl").cast("double")
    mean = F.col("mean_equity")
    equity_columns = {
        "equity": F.sum("pnl").over(window).cast("double"),
        "days_held": F.coalesce(F.lead("t").over(window), "n_days") - F.col("t"),
        "mean_equity": F.sum(trend.mean_equity_contribution(pnl)).over(
            unbounded_window
        ),
    }
    # Equity is 0 until the first trade and constant between trades, so idle days need no rows.
    sum_of_squares = F.min("t") * F.pow(F.max(mean), 2) + F.sum(
        F.col("days_held") * F.pow(F.col("equity") - mean, 2)
    )
    metrics = (
        results.place(results.days)
        .withColumns(equity_columns)
        .groupBy(*STRATEGY_KEYS, "n_days")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            money_sum("pnl").alias("total_profit"),
            F.sum(trend.slope_contribution(pnl)).alias("slope"),
            (sum_of_squares / F.col("n_days")).alias("variance"),
        )
        .withColumn(
            "linearity_r2",
            trend.r_squared(trend.trend_variance(F.col("slope")), F.col("variance")),
        )
        .withColumn(
            "is_ranked", F.isnotnull("linearity_r2") & (F.col("total_profit") > 0)
        )
    )
    order = [
        F.desc("is_ranked"),
        rounded_r2().desc(),
        F.desc("total_profit"),
        "strategy",
    ]
    rank = (
        F.when(F.col("is_ranked"), F.col("row_no") + 1)
        .cast("int")
        .alias("linearity_rank")
    )
    ranked = Series.of(materialize(metrics), ["portfolio_id"], order).numbered().rows()
    return ranked.select(
        *STRATEGY_KEYS, "n_trades", "total_profit", "slope", "linearity_r2", rank
    )


def drawdown_episodes(daily_pnl: DataFrame) -> DataFrame:
    """Find every period in which a strategy's equity stays below its running peak, which is floored at 0."""
    window = Window.partitionBy(*STRATEGY_KEYS).orderBy("trade_day")
    day, depth = F.col("trade_day"), F.col("depth")
    recovery_day = F.max_by("next_day", day)
    return (
        daily_pnl.withColumns(
            {"equity": F.sum("pnl").over(window), "next_day": F.lead(day).over(window)}
        )
        .withColumn(
            "peak_equity",
            F.greatest(F.max("equity").over(window), F.lit(0)).cast(MONEY_TYPE),
        )
        .withColumn("depth", (F.col("peak_equity") - F.col("equity")).cast(MONEY_TYPE))
        .withColumn("episode", F.count_if(depth == 0).over(window))
        .where(depth > 0)
        .groupBy(*STRATEGY_KEYS, "episode")
        .agg(
            F.min(day).alias("start_day"),
            F.datediff(
                F.coalesce(recovery_day, F.date_add(F.max(day), 1)), F.min(day)
            ).alias("n_days"),
            F.max("peak_equity").alias("peak_equity"),
            F.max(depth).alias("depth"),
            F.min_by(day, F.struct(-depth, day)).alias("trough_day"),
            recovery_day.alias("recovery_day"),
        )
        .drop("episode")
    )


def compute_strategy_correlations(
    results: DailyResults,
    weights: DataFrame,
    tile_strategies: int = STRATEGIES_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation matrix of daily PnL for each portfolio's active strategies.

    Idle days count as 0. Each tile is one matrix product, which avoids joining strategy pairs by day.
    """
    active_histories = results.histories().join(
        active_weights(weights), STRATEGY_KEYS, "left_semi"
    )
    tile_keys = ["portfolio_id", "low_batch", "high_batch"]
    tiles = replicate_to_batch_pairs(
        materialize(active_histories), ["portfolio_id"], ["strategy"], tile_strategies
    )
    correlations = apply_per_group(
        tiles,
        [*tile_keys, "n_days"],
        _correlate_tile,
        "strategy_a string, strategy_b string, correlation double",
    )
    return correlations.select(
        "portfolio_id", "strategy_a", "strategy_b", "n_days", "correlation"
    )


def _correlate_tile(key: dict, strategies: pa.Table) -> dict:
    deviations = curves.centre_rows(
        curves.build_daily_tick_matrix(strategies["history"], key["n_days"])
    )
    products = deviations @ deviations.T
    batch = strategies["batch"].to_numpy()
    a, b = np.nonzero(
        (batch[:, None] != batch) | (key["low_batch"] == key["high_batch"])
    )
    scale = np.sqrt(products[a, a] * products[b, b])
    correlations = np.clip(
        products[np.minimum(a, b), np.maximum(a, b)] / np.where(scale > 0, scale, 1.0),
        -1,
        1,
    )
    names = strategies["strategy"]
    return {
        "strategy_a": names.take(a),
        "strategy_b": names.take(b),
        "correlation": pa.array(correlations, mask=scale == 0),
    }


def compute_removal_impact(
    results: DailyResults, weights: DataFrame, batch_size: int = STRATEGIES_PER_TILE
) -> DataFrame:
    """Compute the portfolio's leave-one-out profit and linearity for each active strategy.

    Each batch of strategies is processed as one matrix. The portfolio's daily PnL is replicated once
    per batch, as a separate row.
    """
    portfolio_histories = (
        results.place(compute_weighted_daily_pnl(results, weights))
        .groupBy("portfolio_id", "n_days")
        .agg(F.collect_list(F.struct("t", "pnl")).alias("whole"))
    )
    batcher = GroupBatcher(active_weights(weights), ["portfolio_id"], batch_size)
    active_histories = results.histories().join(
        batcher.deal(active_weights(weights), ["strategy"]), STRATEGY_KEYS
    )
    rows = active_histories.unionByName(
        batcher.copy(portfolio_histories, ["portfolio_id"]), allowMissingColumns=True
    )
    return apply_per_group(
        rows,
        ["portfolio_id", "batch", "n_days"],
        _compute_leave_one_out,
        _IMPACT_SCHEMA,
    ).drop("batch", "n_days")


def _compute_leave_one_out(key: dict, rows: pa.Table) -> dict | None:
    strategies = rows.filter(rows["strategy"].is_valid())
    portfolio_history = rows["whole"].combine_chunks().flatten()
    if not strategies.num_rows:
        return None
    portfolio_pnl = np.zeros(key["n_days"])
    portfolio_pnl[portfolio_history.field("t").to_numpy()] = portfolio_history.field(
        "pnl"
    ).to_numpy()
    pnl_per_lot = (
        curves.build_daily_tick_matrix(strategies["history"], key["n_days"]).astype(
            np.float64
        )
        / curves.TICKS_PER_UNIT
    )
    strategy_pnl = strategies["weight"].to_numpy()[:, None] * pnl_per_lot
    remaining_pnl = np.where(
        np.abs(portfolio_pnl - strategy_pnl)
        < curves.CANCELLATION_TOLERANCE * np.abs(strategy_pnl),
        0.0,
        portfolio_pnl - strategy_pnl,
    )
    impact = {
        "strategy": strategies["strategy"],
        "profit_added": strategy_pnl.sum(axis=1),
        "profit_without": remaining_pnl.sum(axis=1),
    }
    if key["n_days"] > 1:
        r2 = curves.r_squared(
            np.cumsum(np.vstack([portfolio_pnl, remaining_pnl]), axis=1)
        )
        impact |= {"linearity_r2": r2[0], "r2_without": r2[1:]}
    return impact

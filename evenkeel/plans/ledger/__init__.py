"""Queries for daily PnL, equity curves and strategy metrics from the live ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import equity, ledger, strategies
from evenkeel.operators.ledger import DAY_KEYS, STRATEGY_KEYS, DailyResults
from evenkeel.operators.similarity import find_similar_strategies
from evenkeel.operators.weights import get_latest_weights, rank_allocation_shares
from evenkeel.sources.tables import read_table


def _load_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.aggregate_daily_pnl(read_table(spark, data_dir, "trades"))


def _load_daily_results(spark: SparkSession, data_dir: str) -> DailyResults:
    return DailyResults.unbroken(_load_daily_pnl(spark, data_dir))


def _load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_weights(read_table(spark, data_dir, "strategy_weights"))


def _load_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.build_equity_curves(
        _load_daily_results(spark, data_dir), _load_weights(spark, data_dir)
    )


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's PnL for every calendar day from its first trade to its last."""
    return ledger.fill_idle_days(_load_daily_pnl(spark, data_dir))


def returns_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each portfolio's day-by-strategy PnL matrix over a continuous calendar, in long format.

    Use ``evenkeel.operators.ledger.pivot_daily_matrix`` to pivot a single portfolio to one column per strategy.
    """
    results = _load_daily_results(spark, data_dir)
    indexed_pnl = results.days.join(
        ledger.assign_column_indices(results.days.select(*STRATEGY_KEYS).distinct()),
        STRATEGY_KEYS,
    )
    return results.fill(indexed_pnl, STRATEGY_KEYS).select(
        *DAY_KEYS, "t", "column_no", "pnl"
    )


def align_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each portfolio's PnL matrix over the union of its strategies' date ranges."""
    return (
        DailyResults.on_own_spans(_load_daily_pnl(spark, data_dir))
        .matrix()
        .select(*DAY_KEYS, "t", "pnl", "in_span")
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily equity under its current weights, with the trend line and residuals."""
    return _load_equity_curves(spark, data_dir).select(*equity.CURVE_COLUMNS)


def equity_linearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope and linearity of each portfolio's equity curve under its current weights."""
    return equity.compute_linearity(_load_equity_curves(spark, data_dir))


def rolling_linearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's slope, linearity and profit over a trailing 90-day window."""
    return equity.rolling_linearity(_load_equity_curves(spark, data_dir))


def allocation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each portfolio's active strategies by weight, with their percentage of the total allocation."""
    return rank_allocation_shares(_load_weights(spark, data_dir))


def strategy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily PnL between each portfolio's active strategies."""
    return strategies.compute_strategy_correlations(
        _load_daily_results(spark, data_dir), _load_weights(spark, data_dir)
    )


def strategy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's profit and linearity, and rank the profitable strategies within each portfolio."""
    return strategies.build_leaderboard(_load_daily_results(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each strategy's drawdown periods, with their depth and recovery date."""
    return strategies.drawdown_episodes(_load_daily_pnl(spark, data_dir))


def strategy_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's profit and linearity with each active strategy excluded in turn."""
    return strategies.compute_removal_impact(
        _load_daily_results(spark, data_dir), _load_weights(spark, data_dir)
    )


def similar_strategy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strategies in different portfolios whose daily PnL has a correlation of at least 0.9."""
    return find_similar_strategies(_load_daily_pnl(spark, data_dir))

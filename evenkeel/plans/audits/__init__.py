"""Data quality checks for ledgers, price feeds and current allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import audits
from evenkeel.operators.ledger import get_traded_strategies
from evenkeel.operators.weights import get_latest_weights
from evenkeel.settings import LOT_BUDGET, AllocationLimits
from evenkeel.sources.reports import report_trades
from evenkeel.sources.tables import read_table


def amount_misread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheet amounts that cannot be parsed, appear to use a decimal point, or lose their minus sign when parsed."""
    return audits.find_misparsed_amounts(read_table(spark, data_dir, "sheet_rows"))


def master_folder_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each portfolio's master sheet and its per-strategy reports, by strategy and day."""
    return audits.reconcile_layouts(
        report_trades(read_table(spark, data_dir, "report_files"))
    )


def ledger_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields, duplicate rows, late uploads and near-duplicate names for each portfolio."""
    return audits.audit_ledger_quality(read_table(spark, data_dir, "trades"))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's duplicates, corrections, invalid prices and gaps, and whether it has enough bars for features."""
    return audits.audit_bar_quality(read_table(spark, data_dir, "price_bars"))


def allocation_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each portfolio's current weights are within the budget and cap, and reference traded strategies."""
    weights = get_latest_weights(read_table(spark, data_dir, "strategy_weights"))
    traded_strategies = get_traded_strategies(read_table(spark, data_dir, "trades"))
    return audits.check_allocation_limits(
        weights, traded_strategies, AllocationLimits(LOT_BUDGET)
    )


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of trade PnL per portfolio, with the exact minimum and maximum."""
    return audits.estimate_trade_percentiles(
        read_table(spark, data_dir, "trades"), pcts=(1, 5, 50, 95, 99)
    )
